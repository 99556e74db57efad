"""Delivered-line ingestion against DuckDB and hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest

from audience.operators import lines as L
from audience.plans import ingest as Q
from tests.compare import assert_same_rows

CASES = [
    (Q.read_viewing_log, Q.READ_VIEWING_LOG_SQL),
    (Q.drop_header_rows, Q.DROP_HEADER_ROWS_SQL),
    (Q.coerce_numeric, Q.COERCE_NUMERIC_SQL),
    (Q.ingest_log_files, Q.INGEST_LOG_FILES_SQL),
    (Q.quarantine_summary, Q.QUARANTINE_SUMMARY_SQL),
    (Q.late_lines, Q.LATE_LINES_SQL),
    (Q.file_arrival_summary, Q.FILE_ARRIVAL_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_folder, job, sql):
    assert_same_rows(job(spark, small_folder), small_folder, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), odd_folder, sql)


HEADER = "INDEX,DATE,REGION,GENDER,AGE,OCCUPATION,EDUCATION,INCOME,CHANNEL,CHANNEL_START,CHANNEL_END,VIEWTIME,PROG_CODE,PROG_START,PROG_END,GENRE,PROGRAM_TYPE"
GOOD = "7,20160104,11,2,34,3,4,5,9,1200,1245,45.9,5001,1200,1300,102003004,1"


def _lines(spark, texts, source="gender/20160105_b000.csv"):
    # Lines made up for the test: a header, good rows and deliberately broken ones.
    rows = [(source, i + 1, dt.datetime(2016, 1, 6), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no long, arrived_at timestamp, line string")


def test_line_rules(spark):
    texts = [
        HEADER,
        GOOD,
        "   ",
        "",
        '5,"a,b"',
        GOOD.replace(",2,34,", ",,34,"),
        GOOD.replace(",2,34,", ", ,34,"),
        GOOD.replace(",2,34,", ",1.0,34,"),
        GOOD.replace(",2,34,", ",2,,"),
        GOOD.replace("20160104", "20240230"),
        GOOD.replace("45.9", "n/a"),
        GOOD + ",",
        HEADER,
    ]
    classified = {r["line_no"]: (r["status"], r["reason"]) for r in L.classified_lines(_lines(spark, texts)).collect()}
    assert classified[1] == ("skipped", None)
    assert classified[2] == ("accepted", None)
    assert classified[3] == ("skipped", None)
    assert classified[4] == ("skipped", None)
    assert classified[5] == ("rejected", "field_count")
    assert classified[6] == ("accepted", None)
    assert classified[7] == ("rejected", "bad_target")
    assert classified[8] == ("accepted", None)
    assert classified[9] == ("rejected", "bad_target")
    assert classified[10] == ("rejected", "bad_date")
    assert classified[11] == ("rejected", "bad_number")
    assert classified[12] == ("rejected", "field_count")
    assert classified[13] == ("skipped", None)
    typed = {r["line_no"]: r for r in L.accepted_lines(_lines(spark, texts)).collect()}
    assert typed[6]["gender"] is None and typed[8]["gender"] == 1
    assert typed[2]["view_date"] == dt.date(2016, 1, 4) and typed[2]["viewtime"] == 45.9


def test_quoted_comma_splits(spark):
    named = L.named_text_fields(_lines(spark, ['"a,b"' + ",x" * 15]))
    row = named.first()
    assert row["index"] == '"a' and row["date"] == 'b"'


def test_rerun_replaces_output(spark, tmp_path):
    from audience.sources.tables import table_path

    folder = str(tmp_path / "tables")
    _lines(spark, [HEADER, GOOD]).write.parquet(table_path(folder, "log_lines"))
    target = str(tmp_path / "out")
    first = Q.ingest_log_files_to(spark, folder, target).count()
    second = Q.ingest_log_files_to(spark, folder, target).count()
    assert first == second == 1
    assert Q.read_quarantine(spark, target).count() == 0


def test_targets_beyond_the_integer_range_are_quarantined(spark, tmp_path):
    from audience.sources.tables import table_path

    folder = str(tmp_path / "tables")
    texts = [HEADER, GOOD, GOOD.replace(",2,34,", ",2,99999999999,"), GOOD.replace(",2,34,", ",99999999999,34,"), GOOD.replace("45.9", "1e30")]
    _lines(spark, texts).write.parquet(table_path(folder, "log_lines"))
    assert sorted(r["line_no"] for r in Q.ingest_log_files_to(spark, folder, str(tmp_path / "out")).collect()) == [2, 5]
    assert [tuple(r) for r in Q.quarantine_summary(spark, folder).collect()] == [("gender/20160105_b000.csv", "bad_target", 2)]


@pytest.mark.parametrize("texts,rejected", [([HEADER], 0), ([HEADER, "junk"], 1)], ids=["header only", "all rejected"])
def test_deliveries_without_accepted_lines_give_no_rows(spark, tmp_path, texts, rejected):
    from audience.sources.tables import table_path
    from audience.streaming import jobs

    folder, target = str(tmp_path / "tables"), str(tmp_path / "out")
    _lines(spark, texts).write.parquet(table_path(folder, "log_lines"))
    assert Q.ingest_log_files_to(spark, folder, target).count() == 0
    assert Q.read_quarantine(spark, target).count() == rejected
    assert jobs.ingest_log_stream(spark, folder).count() == 0
