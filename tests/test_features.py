"""Encoder fitting and feature vectors against DuckDB and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from audience.operators.encoding import bin_edges, bin_number, fit_encoding
from audience.plans import features as Q
from audience.tasks import FEATURE_BLOCKS, GENDER_TASK
from tests.compare import assert_same_rows

CASES = [
    (Q.category_levels, Q.CATEGORY_LEVELS_SQL),
    (Q.viewtime_bin_edges, Q.VIEWTIME_BIN_EDGES_SQL),
    (Q.equal_width_bins, Q.EQUAL_WIDTH_BINS_SQL),
    (Q.one_hot_encode, Q.ONE_HOT_ENCODE_SQL),
    (Q.gender_training_vectors, Q.GENDER_TRAINING_VECTORS_SQL),
    (Q.gender_scoring_vectors, Q.GENDER_SCORING_VECTORS_SQL),
    (Q.age_training_vectors, Q.AGE_TRAINING_VECTORS_SQL),
    (Q.age_scoring_vectors, Q.AGE_SCORING_VECTORS_SQL),
    (Q.viewtime_histogram, Q.VIEWTIME_HISTOGRAM_SQL),
    (Q.approx_level_cardinality, Q.APPROX_LEVEL_CARDINALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_folder, job, sql):
    assert_same_rows(job(spark, small_folder), small_folder, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), odd_folder, sql)


def test_bins_are_right_closed(spark):
    edges = bin_edges(0, 48)
    df = spark.createDataFrame([(v,) for v in (0, 1, 2, 3, 24, 47, 48, -5, 99)], "v long")
    got = [r[0] for r in df.select(bin_number(F.col("v"), edges)).collect()]
    assert got == [0, 0, 0, 1, 11, 23, 23, 0, 23]


def test_bin_float_order_matches_definition(spark):
    edges = bin_edges(0, 392)
    df = spark.createDataFrame([(245,)], "v long")
    assert df.select(bin_number(F.col("v"), edges)).first()[0] == 15


def test_constant_range_goes_to_middle_bin(spark):
    edges = bin_edges(5, 5)
    df = spark.createDataFrame([(5,)], "v long")
    assert df.select(bin_number(F.col("v"), edges)).first()[0] == 11
    assert bin_edges(0, 0)[0] == pytest.approx(-0.001 + 0.002 / 24)


def test_text_levels_sort_as_text_and_blank_first(spark):
    from tests.test_log_quality import _log, _row

    log = _log(spark, [_row(1, education="2"), _row(2, education="10"), _row(3, education=""),
                       _row(4, education=None), _row(5, education=" 2")])
    enc = fit_encoding(log, GENDER_TASK)
    assert enc.level_values(FEATURE_BLOCKS[0]) == ["", " 2", "10", "2"]
    assert enc.training_rows == 5
    vectors = enc.slot_vectors(log, label=True).select("record_id", enc.dense_features().alias("f")).collect()
    for row in vectors:
        assert len(row["f"]) == enc.width
        assert row["f"][0] == 1.0 and row["f"][1] == 34.0
        # every block holds exactly one 1 on training rows
        assert sum(row["f"][2:]) == 10.0


def test_unseen_level_gives_zero_block(spark):
    from tests.test_log_quality import _log, _row

    train = _log(spark, [_row(1, region="11"), _row(2, region="12")])
    enc = fit_encoding(train, GENDER_TASK)
    scoring = _log(spark, [_row(3, region="99", gender=None, viewtime=1000.0)])
    row = enc.slot_vectors(scoring, label=False).select(enc.dense_features().alias("f"), "slot_region", "slot_viewtime").first()
    assert row["slot_region"] is None
    assert row["slot_viewtime"] == enc.offset("viewtime") + 23
    assert len(row["f"]) == enc.width
    first = enc.offset("region")
    assert row["f"][first:first + 2] == [0.0, 0.0]


def test_wide_table_matches_pandas_get_dummies(spark, small_folder):
    import pandas as pd

    table = Q.gender_feature_table(spark, small_folder).toPandas()
    training = spark.read.parquet(f"{small_folder}/gender_log.parquet")
    from audience.operators import rows as R

    raw = R.prepared_rows(R.labeled_rows(training, GENDER_TASK)).select("record_id", "education", "genre3", "weekday").toPandas()
    by_id = table.sort_values("record_id", kind="stable").reset_index(drop=True)
    raw = raw.sort_values("record_id", kind="stable").reset_index(drop=True)
    # rows repeat, so compare block sums per record id, which do not depend on row order
    for column in ("education", "genre3", "weekday"):
        values = raw[column].fillna("") if column == "education" else raw[column]
        dummies = pd.get_dummies(values, prefix=column, prefix_sep="#").astype(int)
        dummies["record_id"] = raw["record_id"]
        expected = dummies.groupby("record_id").sum().sort_index()
        ours = by_id[["record_id"] + list(expected.columns)].groupby("record_id").sum().sort_index()
        assert list(ours.columns) == list(expected.columns)
        assert (ours.values == expected.values).all()


def _write_log(spark, folder, rows):
    from tests.test_log_quality import _log

    _log(spark, rows).write.parquet(f"{folder}/gender_log.parquet")


def test_very_many_levels(spark, tmp_path):
    from tests.test_log_quality import _log, _row

    one = _log(spark, [_row(1)])
    many = one.drop("record_id", "region").crossJoin(
        spark.range(210_000).select(F.col("id").alias("record_id"), F.format_string("r%06d", "id").alias("region"))
    )
    many.select(one.columns).write.parquet(f"{tmp_path}/gender_log.parquet")
    regions = Q.category_levels(spark, str(tmp_path)).where("block = 'region'")
    assert regions.count() == 210_000
    assert regions.where("cast(substring(level, 2) as int) <> position").count() == 0
    assert len(Q.viewtime_bin_edges(spark, str(tmp_path)).first()["edges"]) == 23
    slots = Q.one_hot_encode(spark, str(tmp_path)).where("block = 'region'")
    assert slots.where("slot = record_id and width = 210000").count() == 210_000


def test_extreme_viewing_times_go_to_the_end_bins(spark, tmp_path):
    from tests.test_log_quality import _row

    _write_log(spark, tmp_path, [_row(1, viewtime=0.0), _row(2, viewtime=48.0), _row(3, viewtime=1e30, gender=None),
                                 _row(4, viewtime=-1e30, gender=None)])
    bins = {r["record_id"]: r["bin"] for r in Q.equal_width_bins(spark, str(tmp_path)).collect()}
    assert bins == {1: 0, 2: 23, 3: 23, 4: 0}


def test_wide_table_with_levels_that_differ_in_case_can_be_saved(spark, tmp_path):
    from tests.test_log_quality import _row

    _write_log(spark, tmp_path, [_row(1, region="a"), _row(2, region="A"), _row(3, region="b")])
    Q.gender_feature_table(spark, str(tmp_path)).write.parquet(f"{tmp_path}/wide")
    wide = spark.read.parquet(f"{tmp_path}/wide")
    assert [c for c in wide.columns if c.startswith("region#")] == ["region#A~0", "region#a~1", "region#b"]
    assert {r["record_id"]: r["region#a~1"] for r in wide.collect()} == {1: 1, 2: 0, 3: 0}


def test_vectors_filled_in_batches_equal_those_put_together_row_by_row(spark, monkeypatch):
    from audience.operators import encoding as E
    from audience.tasks import GENDER_TASK

    widths = {block.name: 3 for block in GENDER_TASK.blocks}
    fitted = E.Encoding(task=GENDER_TASK, lo=0, hi=1, edges=(), widths=widths, training_rows=3, levels=None)
    firsts = {f"slot_{name}": first for name, first, _ in fitted.layout()}
    # a missing age and levels that training rows don't have
    found = [(age, *[None if i == k else firsts[c] + i % 3 for k, c in enumerate(fitted.slot_columns)]) for i, age in enumerate((30, None, 51))]
    rows = spark.createDataFrame(found, ", ".join(f"{c} int" for c in ("age", *fitted.slot_columns)))
    batches = [r[0] for r in rows.select(fitted.dense_features()).collect()]
    monkeypatch.setattr(E, "BATCH_WIDTH", 0)
    assert batches == [r[0] for r in rows.select(fitted.dense_features()).collect()]
    assert [v[1] for v in batches] == [30.0, None, 51.0] and {len(v) for v in batches} == {fitted.width}
