"""Raw and hand-picked layouts against DuckDB; the raw model by its laws."""

from __future__ import annotations

import pytest

from audience.plans import baseline as Q
from tests.compare import assert_same_rows

CASES = [
    (Q.raw_training_vectors, Q.RAW_TRAINING_VECTORS_SQL),
    (Q.raw_scoring_vectors, Q.RAW_SCORING_VECTORS_SQL),
    (Q.selected_features, Q.SELECTED_FEATURES_SQL),
    (Q.selected_training_vectors, Q.SELECTED_TRAINING_VECTORS_SQL),
    (Q.selected_scoring_vectors, Q.SELECTED_SCORING_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_folder, job, sql):
    assert_same_rows(job(spark, small_folder), small_folder, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), odd_folder, sql)


def test_worked_row_layouts(spark, tmp_path):
    from tests.test_log_quality import _log, _row

    folder = str(tmp_path)
    _log(spark, [_row(7, region="11", gender=2, occupation="3", income=" 5 ", channel=9)]).write.parquet(
        f"{folder}/gender_log.parquet"
    )
    raw = Q.raw_training_vectors(spark, folder).first()
    assert raw["label"] == 2.0
    assert raw["features"] == [1.0, 5.0, 9.0, 1200.0, 1245.0, 45.9, 5001.0, 1200.0, 1300.0, 102003004.0]
    sel = Q.selected_training_vectors(spark, folder).first()
    assert sel["label"] == 1.0
    assert sel["features"] == [1.0, 11.0, 3.0, 5.0, 102003004.0, 102003004.0, 102003004.0, 9.0, 45.0, 45.9, 1.0]


def test_raw_model_laws(spark, small_folder):
    acc = Q.raw_gender_baseline(spark, small_folder).first()
    assert acc["training_rows"] > 0
    assert 0.0 <= acc["accuracy"] <= 1.0
    predicted = {r["predicted"] for r in Q.predict_gender_raw(spark, small_folder).collect()}
    assert predicted <= {0, 1, 2}
    scoring = Q.raw_scoring_vectors(spark, small_folder).count()
    assert Q.predict_gender_raw(spark, small_folder).count() == scoring
