"""The corpus pipeline's stages on rows made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from audience.llm.secrets import MASK
from tests.llm.conftest import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id string"
STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", f"own{i}", 0, "r", "i") for i, (k, t) in enumerate(texts)], SCHEMA)


def kept(spark, folder, stage, texts):
    docs = documents(spark, texts)
    found = STAGES[stage](spark, docs, folder)
    assert found.columns == docs.columns
    assert STAGES[stage](spark, docs.limit(0), folder).count() == 0
    return sorted(map(tuple, found.select("doc_id", "text").collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # "zilfwurm" is an invented insult.
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, sentence(i, 60) + (" you zilfwurm" if i % 4 == 0 else "")) for i in range(200)]
    texts += [(1, texts[1][1]), (1, texts[1][1]), (500, texts[5][1] + " end"), (501, None), (None, "no id"), (502, "")]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.range(200).selectExpr("id as doc_id", "1 as quality", "if(id % 4 = 0, 1, 0) as toxic").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, sentence(9001, 30)), (2, sentence(7, 60))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_document_of_each_group_stays(spark, folder):
    a, b = sentence(1, 80), sentence(2, 80)
    texts = [(1, a), (1, a), (2, a + " end"), (3, b), (4, None), (4, None), (5, ""), (6, ""), (None, a)]
    assert kept(spark, folder, "near_duplicates", texts) == sorted([(1, a), (3, b), (4, None), (5, ""), (6, ""), (None, a)], key=str)


def test_clean_text_stays_beside_a_contaminated_one_of_the_same_id(spark, folder):
    passage, clean = sentence(9001, 30), sentence(3, 80)
    texts = [(1, passage), (1, clean), (None, passage), (None, clean), (2, None), (3, "")]
    assert kept(spark, folder, "decontamination", texts) == sorted([(1, clean), (None, clean), (2, None), (3, "")], key=str)


def test_each_row_is_masked_by_its_own_secrets(spark, folder):
    # Credentials made up for the test; none has ever been in use.
    first, second = "password=q7Rt5Zp2Lm9Xc4Vb8N", "a token: 8hG2kd93MsQ0xLw7Tz"
    texts = [(1, first), (1, second), (1, second), (None, first), (2, None), (3, "nothing")]
    masked = [(1, MASK), (1, f"a {MASK}"), (1, f"a {MASK}"), (None, MASK), (2, None), (3, "nothing")]
    assert kept(spark, folder, "secrets", texts) == sorted(masked, key=str)


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    clean = {i for i in range(200) if i % 4 and i != 7} | {501, None, 502}
    assert {r["doc_id"] for r in packed} == clean
    assert sum(r["length"] for r in packed) == sum({r["doc_id"]: r["doc_tokens"] for r in packed}.values())
