"""Feeds that restart, close days, drop copies and keep totals, against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from audience.plans import daily_totals as T
from audience.plans.ingest import ACCEPTED_LINES_SQL
from audience.sources.tables import log_lines
from audience.streaming import distinct as D
from audience.streaming import final_counts as C
from tests.compare import assert_same_rows
from tests.test_streaming import _run, _split_lines, _stage


@pytest.fixture
def arriving(small_folder, tmp_path):
    return _split_lines(small_folder, str(tmp_path / "parts"), 5), str(tmp_path / "landing"), str(tmp_path / "out")


def accepted(folder: str) -> list[tuple]:
    """(task, line, arrival, file, line number, view date) of accepted lines in order of arrival."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW log_lines AS SELECT * FROM '{folder}/log_lines.parquet'")
    return con.execute(
        f"SELECT task, l.line, arrived_at, source_file, line_no, view_date FROM ({ACCEPTED_LINES_SQL}) a JOIN log_lines l USING (source_file, line_no) ORDER BY 3, 4, 5"
    ).fetchall()


def test_days_close_once_across_restarts(spark, small_folder, arriving):
    paths, landing, out = arriving
    _stage(paths, landing, range(0, 3))
    _run(C.start_final_counts(spark, landing, out, max_files_per_trigger=1))
    before = {(r["task"], r["view_date"]): r for r in C.read_final_counts(spark, out).collect()}
    _stage(paths, landing, range(3, 5))
    _run(C.start_final_counts(spark, landing, out, max_files_per_trigger=2))
    found = C.read_final_counts(spark, out)
    assert_same_rows(found, small_folder, C.FINAL_DAY_COUNTS_STREAM_SQL)
    after = {(r["task"], r["view_date"]): r for r in found.collect()}
    assert before and all(after[day] == row for day, row in before.items()) and len(after) > len(before)
    late = {(r["source_file"], r["line_no"]) for r in C.read_late_lines(spark, out).collect()}
    closing = lambda day: dt.datetime.combine(day, dt.time()) + dt.timedelta(days=C.OPEN_DAYS)
    assert late == {(f, n) for _, _, at, f, n, day in accepted(small_folder) if at >= closing(day)}


def without_copies(rows: list[tuple]) -> set[tuple]:
    """(file, line number) of the lines that no kept copy covers, one line after another."""
    last, kept = {}, set()
    for task, line, at, file, number, *_ in rows:
        if (task, line) not in last or at - last[task, line] > dt.timedelta(hours=168):
            last[task, line] = at
            kept.add((file, number))
    return kept


def test_copies_are_dropped_across_restarts(spark, small_folder, arriving):
    paths, landing, out = arriving
    for upto in (2, 5):
        _stage(paths, landing, range(upto - 2 if upto == 2 else 2, upto))
        _run(D.start_distinct_lines(spark, landing, out, max_files_per_trigger=1))
    found = [(r["source_file"], r["line_no"]) for r in D.read_distinct_lines(spark, out).collect()]
    assert len(found) == len(set(found)) and set(found) == without_copies(accepted(small_folder))


def test_a_copy_is_kept_again_after_a_week(spark, tmp_path):
    """The lines are made up for the test."""
    text = "1,20160101,11,1,30,3,4,5,9,1200,1245,45.0,5001,1200,1300,102003004,1"
    start = dt.datetime(2016, 1, 2, tzinfo=dt.timezone.utc)
    hours = [0, 0, 1, 168, 169, 300, 337, 338, 505.5, 2000]
    rows = [("gender/20160101_b000.csv", i, start + dt.timedelta(hours=h), text) for i, h in enumerate(hours)]
    rows += [("gender/20160101_b000.csv", 90, start, text + " "), ("age/20160101_b000.csv", 91, start, text)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    schema = "source_file string, line_no long, arrived_at timestamp, line string"
    expected = without_copies([(f.split("/")[0], line, at, f, n) for f, n, at, line in sorted(rows, key=lambda r: r[2])])
    for part in (rows[:5], rows[5:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        _run(D.start_distinct_lines(spark, landing, out))
    assert {(r["source_file"], r["line_no"]) for r in D.read_distinct_lines(spark, out).collect()} == expected
    assert {n for _, n in expected} == {0, 4, 7, 9, 90, 91}


def test_totals_do_not_depend_on_order_or_repeats(spark, small_folder, scratch):
    lines = log_lines(spark, small_folder)
    part = F.pmod(F.xxhash64("source_file"), F.lit(3))
    for taken in (2, 0, 1, 0):
        T.take_in_files(lines.where(part == taken), f"{scratch}/store")
    assert_same_rows(T.read_daily_totals(spark, f"{scratch}/store"), small_folder, T.REFRESH_DAILY_TOTALS_SQL)


def test_only_touched_days_are_rewritten_and_unfinished_runs_ignored(spark, small_folder, scratch):
    lines, store = log_lines(spark, small_folder), f"{scratch}/store"
    first = lines.agg(F.min("source_file")).first()[0]
    T.take_in_files(lines, store)
    totals = {(r["task"], r["view_date"]): r["run"] for r in T._current(spark, store).collect()}
    # what a run leaves that ended before its last write: days without totals
    spark.createDataFrame([("x", 1.0)], "digest string, viewtime double").write.parquet(f"{store}/lines/run=0000000002-{uuid.uuid4().hex}/task=gender/view_date=2016-01-04")
    T.take_in_files(lines.where(F.col("source_file") == first), store)
    days = {(r[0], r[5]) for r in accepted(small_folder) if r[3] == first}
    now = {(r["task"], r["view_date"]): r["run"] for r in T._current(spark, store).collect()}
    assert days and {day for day in now if now[day] != totals[day]} == days
    assert_same_rows(T.read_daily_totals(spark, store), small_folder, T.REFRESH_DAILY_TOTALS_SQL)
