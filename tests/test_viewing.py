"""Audience reports, delivery drift and held-out comparisons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience.operators.metrics import error_by_decade
from audience.plans import age as A
from audience.plans import drift, viewing
from audience.plans import gender as G
from audience.sources.tables import age_log, table_path
from tests.compare import assert_same_rows
from tests.test_log_quality import _log, _row


@pytest.mark.parametrize(
    "job,sql",
    [
        (viewing.audience_by_quarter_hour, viewing.AUDIENCE_BY_QUARTER_HOUR_SQL),
        (drift.delivery_drift_report, drift.DELIVERY_DRIFT_REPORT_SQL),
    ],
    ids=["quarter hours", "drift"],
)
def test_reports_match_sql(spark, small_folder, job, sql):
    assert_same_rows(job(spark, small_folder), small_folder, sql)


def test_views_past_midnight_and_bad_clock_times(spark):
    views = _log(
        spark,
        [
            _row(1, view_date="20160301", channel=5, channel_start=2350, channel_end=10),
            _row(2, view_date="20160301", channel=5, channel_start=2355, channel_end=2358, gender=2),
            _row(3, view_date="20160301", channel=5, channel_start=1000, channel_end=1000),
            _row(4, view_date="20160301", channel=5, channel_start=1060, channel_end=1100),
            _row(5, view_date="20160301", channel=5, channel_start=None, channel_end=1100),
            _row(6, view_date="20160301", channel=None, channel_start=900, channel_end=1100),
        ],
    )
    found = sorted((str(r[0]), *r[1:]) for r in viewing.minutes_by_quarter_hour(views).collect())
    assert found == [("2016-03-01", 5, 95, 10, 3), ("2016-03-02", 5, 0, 10, 0)]


def test_cube_adds_up_every_subset(spark):
    ages = [5, 10, 47, 99, 120, 30]
    regions = ["n", "", None, "n", "s", " n"]
    rows_ = [_row(i, region=regions[i], gender=1 + i % 2, age=ages[i], genre=(1 + i % 3) * 100000000, viewtime=float(2**i)) for i in range(6)]
    expected = {}
    for i in range(6):
        values = {"region": regions[i] or None, "gender": 1 + i % 2, "genre1": 1 + i % 3}
        for subset in range(8):
            kept = [c for k, c in enumerate(values) if subset >> k & 1]
            total = expected.setdefault((",".join(kept), *[values[c] if c in kept else None for c in values]), [0, 0.0, [0.0] * 10])
            total[0] += 1
            total[1] += 2**i
            total[2][min(ages[i] // 10, 9)] += 2**i
    found = viewing.cube_of_views(_log(spark, rows_)).collect()
    assert len(found) == len(expected)
    assert {tuple(r[:4]): list(r[4:]) for r in found} == expected


VIEWING_CASES = [
    (viewing.peak_audience_minute, viewing.PEAK_AUDIENCE_MINUTE_SQL),
    (viewing.programme_minutes_watched, viewing.PROGRAMME_MINUTES_WATCHED_SQL),
]


@pytest.mark.parametrize("job,sql", VIEWING_CASES, ids=["peak minute", "broadcasts"])
def test_sweeps_match_minute_by_minute_sql(spark, small_folder, odd_folder, job, sql):
    for folder in (small_folder, odd_folder):
        assert_same_rows(job(spark, folder), folder, sql)


def test_peak_minute_counts_views_that_touch_apart(spark):
    def peaks(*times):
        views = [_row(i, view_date="20160301", channel=5, channel_start=a, channel_end=b) for i, (a, b) in enumerate(times)]
        return sorted((str(r[0]), *r[1:]) for r in viewing.peak_minutes(_log(spark, views)).collect())

    assert peaks((1200, 1210), (1205, 1220)) == [("2016-03-01", 5, 2, 1205, 5)]
    assert peaks((1200, 1210), (1210, 1220)) == [("2016-03-01", 5, 1, 1200, 20)]
    assert peaks((2350, 10), (5, 2355), (700, 700)) == [("2016-03-01", 5, 2, 2350, 5), ("2016-03-02", 5, 1, 0, 10)]


def test_broadcast_counts_views_filed_elsewhere(spark):
    views = [
        _row(1, view_date="20160302", channel=5, channel_start=10, channel_end=30, prog_code="late", prog_start=2330, prog_end=20),
        _row(2, view_date="20160301", channel=5, channel_start=2340, channel_end=2350, prog_code="", prog_start=2340, prog_end=2340),
        _row(3, view_date="20160302", channel=6, channel_start=0, channel_end=30, prog_code=None, prog_start=0, prog_end=100),
    ]
    found = sorted((r["channel"], r["prog_code"], str(r["air_day"]), r["minutes"], r["own_minutes"], r["average_audience"])
                   for r in viewing.minutes_by_broadcast(_log(spark, views)).collect())
    assert found == [(5, "late", "2016-03-01", 20, 10, 20 / 50), (6, None, "2016-03-02", 30, 30, 0.5)]


def test_error_by_decade(spark):
    pairs = spark.createDataFrame([(0, 3), (9, 9), (10, 8), (99, 90)], "age int, predicted_age int")
    assert sorted(map(tuple, error_by_decade(pairs, "age", "predicted_age").collect())) == [(0, 2, 1.5), (10, 1, 2.0), (90, 1, 9.0)]


def test_ablation_matches_numpy(spark, small_folder):
    found = {r["left_out"]: r for r in G.gender_feature_ablation(spark, small_folder).collect()}
    data, heldout = G.split_gender(spark, small_folder)
    features = data.encoding.dense_features().alias("f")
    fit, held = (v.select("label", features).toPandas() for v in (data.training_vectors(), heldout))
    x, y, hx, hy = np.stack(fit.f), fit.label.to_numpy(), np.stack(held.f), held.label.to_numpy()
    for name, first, size in [("none", 0, 0)] + [p for p in data.encoding.layout() if p[0] != "const"]:
        keep = np.r_[0:first, first + size : x.shape[1]]
        sums = np.stack([x[y == c][:, keep].sum(0) + 1 for c in (0, 1)])
        prior = np.log([(np.sum(y == c) + 1) / (len(y) + 2) for c in (0, 1)])
        scores = hx[:, keep] @ np.log(sums / sums.sum(1, keepdims=True)).T + prior
        correct = int(np.sum((scores[:, 1] > scores[:, 0]) == (hy == 1)))
        assert (found[name]["width"], found[name]["heldout_rows"], found[name]["correct"]) == (len(keep), len(hy), correct)


def test_completed_age_log_and_programme_report(spark, tmp_path):
    folder = str(tmp_path / "tables")
    ages = [_row(i, age=30 + i % 2 * 20, region=str(i % 2), prog_code="7") for i in range(1, 9)]
    ages += [_row(20, age=None, region="1", prog_code=""), _row(20, age=None, region="1", prog_code="")]
    _log(spark, ages).write.parquet(table_path(folder, "age_log"))
    _log(spark, [_row(30, gender=1, prog_code="7"), _row(31, gender=2, prog_code="7")]).write.parquet(table_path(folder, "gender_log"))

    filled = A.fill_age_in_log(spark, folder)
    assert filled.columns == age_log(spark, folder).columns + ["imputed"]
    assert [r["age"] for r in filled.where("imputed").collect()] == [50, 50]
    assert filled.where("NOT imputed").drop("imputed").exceptAll(age_log(spark, folder).where("age IS NOT NULL")).count() == 0

    predictions = A.impute_age_lbfgs(spark, folder)
    assert sorted(map(tuple, predictions.collect())) == [(20, 50), (20, 50)]

    report = {r["prog_code"]: r for r in viewing.programme_audience_report(spark, folder).collect()}
    assert (report[None]["views"], report[None]["filled_views"], report[None]["mean_age"]) == (1, 1, 50.0)
    assert (report["7"]["views"], report["7"]["filled_views"]) == (10, 0)
    assert report["7"]["minutes"] == pytest.approx(459.0) and report["7"]["gender2_minutes"] == pytest.approx(45.9)


def test_age_coefficients_reproduce_the_predictions(spark, tmp_path):
    folder = str(tmp_path / "tables")
    _log(spark, [_row(i, age=30 + i % 2 * 20, region=str(i % 2)) for i in range(1, 9)]).write.parquet(table_path(folder, "age_log"))
    weights = A.fit_age_multinomial(spark, folder)
    fitted = A.train_age_model(spark, folder)
    assert {r["age"] for r in weights.select("age").distinct().collect()} == {30, 50}
    assert weights.count() == 2 * fitted.encoding.width
    assert fitted.training_pairs().where(F.col("age") != F.col("predicted_age")).count() == 0
