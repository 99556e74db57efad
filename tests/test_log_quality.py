"""Row selection, projections and profiles against DuckDB and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from audience.plans import log_quality as Q
from tests.compare import assert_same_rows

CASES = [
    (Q.labeled_gender_rows, Q.LABELED_GENDER_ROWS_SQL),
    (Q.unlabeled_gender_rows, Q.UNLABELED_GENDER_ROWS_SQL),
    (Q.labeled_age_rows, Q.LABELED_AGE_ROWS_SQL),
    (Q.unlabeled_age_rows, Q.UNLABELED_AGE_ROWS_SQL),
    (Q.drop_unused_columns, Q.DROP_UNUSED_COLUMNS_SQL),
    (Q.preview_first_row, Q.PREVIEW_FIRST_ROW_SQL),
    (Q.reject_invalid_rows, Q.REJECT_INVALID_ROWS_SQL),
    (Q.distinct_log_rows, Q.DISTINCT_LOG_ROWS_SQL),
    (Q.conflicting_record_ids, Q.CONFLICTING_RECORD_IDS_SQL),
    (Q.level_counts, Q.LEVEL_COUNTS_SQL),
    (Q.label_coverage_by_day, Q.LABEL_COVERAGE_BY_DAY_SQL),
    (Q.parse_view_date, Q.PARSE_VIEW_DATE_SQL),
    (Q.day_of_week, Q.DAY_OF_WEEK_SQL),
    (Q.split_genre, Q.SPLIT_GENRE_SQL),
    (Q.channel_duration, Q.CHANNEL_DURATION_SQL),
    (Q.truncate_viewtime, Q.TRUNCATE_VIEWTIME_SQL),
    (Q.gender_share_by_genre_day, Q.GENDER_SHARE_BY_GENRE_DAY_SQL),
    (Q.age_profile_by_occupation, Q.AGE_PROFILE_BY_OCCUPATION_SQL),
    (Q.age_label_coverage_by_day, Q.AGE_LABEL_COVERAGE_BY_DAY_SQL),
    (Q.reject_invalid_age_rows, Q.REJECT_INVALID_AGE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_folder, job, sql):
    assert_same_rows(job(spark, small_folder), small_folder, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), odd_folder, sql)


def _log(spark, rows):
    from audience.schema import LOG_SCHEMA

    return spark.createDataFrame(rows, LOG_SCHEMA)


def _row(record_id, view_date="20160104", gender=1, age=34, viewtime=45.9, genre=102003004, **kw):
    base = dict(
        record_id=record_id, view_date=view_date, region="11", gender=gender, age=age, occupation="3",
        education="4", income="5", channel=9, channel_start=1200, channel_end=1245, viewtime=viewtime,
        prog_code="5001", prog_start=1200, prog_end=1300, genre=genre, program_type="1",
    )
    base.update(kw)
    return tuple(base.values())


def test_rules_on_edge_rows(spark):
    from audience.functions.rules import GENDER_TASK_REASONS
    from audience.operators import rows
    from audience.tasks import GENDER_TASK

    log = _log(
        spark,
        [
            _row(1),
            _row(2, view_date="20160230"),
            _row(3, view_date="2016-02-11"),
            _row(4, view_date=None),
            _row(5, viewtime=None),
            _row(6, genre=None),
            _row(7, gender=3),
            _row(8, gender=None),
            _row(9, gender=0, view_date=" 20160104"),
        ],
    )
    reasons = {r["record_id"]: r["reason"] for r in rows.rejected_rows(log, GENDER_TASK).collect()}
    assert set(reasons.values()) <= set(GENDER_TASK_REASONS)
    assert reasons == {2: "bad_date", 3: "bad_date", 4: "bad_date", 5: "no_viewtime", 6: "no_genre",
                       7: "bad_gender", 9: "bad_date"}
    assert [r["record_id"] for r in rows.labeled_rows(log, GENDER_TASK).collect()] == [1]
    assert [r["record_id"] for r in rows.unlabeled_rows(log, GENDER_TASK).collect()] == [8]


def test_worked_row_transforms(spark):
    from pyspark.sql import functions as F

    from audience.functions import compact_date, genre_levels, truncate_toward_zero, weekday_number

    df = spark.createDataFrame([("20160104", 102003004, 45.9), ("20240230", 1203004056, -12.7)], "d string, g long, v double")
    g1, g2, g3 = genre_levels("g")
    out = df.select(
        compact_date("d").alias("day"), weekday_number(compact_date("d")).alias("wd"),
        g1.alias("g1"), g2.alias("g2"), g3.alias("g3"), truncate_toward_zero("v").alias("v"),
    ).collect()
    assert out[0] == (dt.date(2016, 1, 4), 0, 1, 20, 30, 45)
    assert out[1] == (None, None, 12, 30, 40, -12)
    assert df.select(F.lit(1)).count() == 2


def test_age_rules_on_edge_rows(spark):
    from audience.functions.rules import AGE_TASK_REASONS
    from audience.operators import rows
    from audience.tasks import AGE_TASK

    log = _log(
        spark,
        [
            _row(1, age=30),
            _row(2, age=None),
            _row(3, age=120),
            _row(4, age=-1),
            _row(5, gender=None, age=30),
            _row(6, gender=3, age=None),
            _row(7, age=0),
            _row(8, age=99),
        ],
    )
    reasons = {r["record_id"]: r["reason"] for r in rows.rejected_rows(log, AGE_TASK).collect()}
    assert set(reasons.values()) <= set(AGE_TASK_REASONS)
    assert reasons == {3: "bad_age", 4: "bad_age", 5: "bad_gender", 6: "bad_gender"}
    assert sorted(r["record_id"] for r in rows.labeled_rows(log, AGE_TASK).collect()) == [1, 7, 8]
    assert [r["record_id"] for r in rows.unlabeled_rows(log, AGE_TASK).collect()] == [2]


def test_distinct_rows_of_one_large_file_are_combined_in_small_tasks(spark, monkeypatch):
    from audience.operators import persist, profiles

    monkeypatch.setattr(persist, "TASK_ROWS", 10)
    dealt = persist.dealt_out(spark.range(200, numPartitions=1), 200)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert dealt.columns == ["id"] and len(sizes) > 15 and max(sizes) <= 25 and sum(sizes) == 200
    log = _log(spark, [_row(i % 30, gender=1) for i in range(90)])
    found = profiles.distinct_log_rows(log)
    assert "__place" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["record_id"], r["copies"]) for r in found.collect()) == [(i, 3) for i in range(30)]
