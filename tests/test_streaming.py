"""Streaming jobs: stop after part of the input, restart from the checkpoint, and
the final result equals the batch result over all lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from audience.operators import lines as L
from audience.operators.naive_bayes import slot_totals
from audience.plans import ingest
from audience.plans.gender import load_gender
from audience.plans.saved_models import load_model, save_model
from audience.streaming import jobs as S
from tests.compare import assert_same_rows


def _split_lines(folder: str, into: str, parts: int) -> list[str]:
    """Write the folder's log lines as ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(os.path.join(folder, "log_lines.parquet")).sort_by("arrived_at")
    os.makedirs(into, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(into, f"lines-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], landing: str, chosen: range) -> None:
    os.makedirs(landing, exist_ok=True)
    for i in chosen:
        os.link(paths[i], os.path.join(landing, os.path.basename(paths[i])))


@pytest.fixture
def arriving(small_folder, tmp_path):
    paths = _split_lines(small_folder, str(tmp_path / "parts"), 4)
    return paths, str(tmp_path / "landing"), str(tmp_path / "out")


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def test_ingest_stream_restarts_without_loss_or_repeats(spark, small_folder, arriving):
    paths, landing, out = arriving
    _stage(paths, landing, range(0, 2))
    _run(S.start_ingest_stream(spark, landing, out, max_files_per_trigger=1))
    first = S.read_ingested(spark, out).count()
    _stage(paths, landing, range(2, 4))
    _run(S.start_ingest_stream(spark, landing, out, max_files_per_trigger=1))
    result = S.read_ingested(spark, out)
    assert result.count() > first
    assert result.groupBy("source_file", "line_no").count().where("count > 1").count() == 0
    assert_same_rows(result, small_folder, ingest.INGEST_LOG_FILES_SQL)
    quarantined = S.read_stream_quarantine(spark, out)
    assert {r["reason"] for r in quarantined.select("reason").distinct().collect()} <= set(L.REASONS)
    lines = spark.read.parquet(f"{small_folder}/log_lines.parquet")
    kept = lines.where(~(L.is_blank() | L.is_header())).count()
    assert result.count() + quarantined.count() == kept


def test_coverage_stream_restarts_without_loss_or_doubling(spark, small_folder, arriving):
    paths, landing, out = arriving
    _stage(paths, landing, range(0, 3))
    _run(S.start_coverage_stream(spark, landing, out, max_files_per_trigger=1))
    _stage(paths, landing, range(3, 4))
    _run(S.start_coverage_stream(spark, landing, out, max_files_per_trigger=1))
    assert_same_rows(S.read_coverage(spark, out), small_folder, S.LABEL_COVERAGE_STREAM_SQL)


def test_scoring_stream_restarts_without_repeats(spark, small_folder, arriving):
    paths, landing, out = arriving
    _stage(paths, landing, range(0, 1))
    _run(S.start_scoring_stream(spark, small_folder, landing, out, max_files_per_trigger=1))
    _stage(paths, landing, range(1, 4))
    _run(S.start_scoring_stream(spark, small_folder, landing, out, max_files_per_trigger=1))
    assert_same_rows(S.read_scores(spark, out), small_folder, S.SCORE_GENDER_STREAM_SQL)


def test_quarantine_stream_restarts_without_loss_or_doubling(spark, small_folder, arriving):
    paths, landing, out = arriving
    _stage(paths, landing, range(0, 2))
    _run(S.start_quarantine_stream(spark, landing, out, max_files_per_trigger=1))
    _stage(paths, landing, range(2, 4))
    _run(S.start_quarantine_stream(spark, landing, out, max_files_per_trigger=1))
    assert_same_rows(S.read_quarantine_counts(spark, out), small_folder, S.STREAM_QUARANTINE_SUMMARY_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (S.ingest_log_stream, S.INGEST_LOG_STREAM_SQL),
        (S.label_coverage_stream, S.LABEL_COVERAGE_STREAM_SQL),
        (S.score_gender_stream, S.SCORE_GENDER_STREAM_SQL),
        (S.stream_quarantine_summary, S.STREAM_QUARANTINE_SUMMARY_SQL),
    ],
    ids=["ingest", "coverage", "scoring", "quarantine"],
)
def test_stream_jobs_over_table_folder(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), odd_folder, sql)


def test_table_stored_as_a_folder_streams_too(spark, small_folder, tmp_path):
    from audience.sources.tables import table_path

    folder = str(tmp_path / "tables")
    spark.read.parquet(table_path(small_folder, "log_lines")).repartition(3).write.parquet(
        table_path(folder, "log_lines")
    )
    assert_same_rows(S.ingest_log_stream(spark, folder), small_folder, S.INGEST_LOG_STREAM_SQL)


def test_scoring_model_stays_fixed_when_the_log_changes(spark, small_folder, arriving, tmp_path):
    paths, landing, out = arriving
    _stage(paths, landing, range(0, 1))
    _run(S.start_scoring_stream(spark, small_folder, landing, out))
    _stage(paths, landing, range(1, 4))
    # the restart finds no log at all: the saved model is all it needs
    _run(S.start_scoring_stream(spark, str(tmp_path / "no-log"), landing, out))
    assert_same_rows(S.read_scores(spark, out), small_folder, S.SCORE_GENDER_STREAM_SQL)


def test_running_counts_are_folded(spark, small_folder, arriving, monkeypatch):
    monkeypatch.setattr(S, "FOLD_AFTER", 2)
    paths, landing, out = arriving
    _stage(paths, landing, range(0, 3))
    _run(S.start_coverage_stream(spark, landing, out, max_files_per_trigger=1))
    # a batch replayed after a crash writes its rows a second time
    last = spark.read.parquet(f"{out}/updates/part=1")
    last.write.mode("append").parquet(f"{out}/updates/part=1")
    _stage(paths, landing, range(3, 4))
    _run(S.start_coverage_stream(spark, landing, out, max_files_per_trigger=1))
    assert_same_rows(S.read_coverage(spark, out), small_folder, S.LABEL_COVERAGE_STREAM_SQL)


def test_updated_model_learns_every_line_once(spark, small_folder, arriving):
    paths, landing, out = arriving
    _stage(paths, landing, range(0, 2))
    _run(S.start_model_stream(spark, small_folder, landing, out, max_files_per_trigger=1))
    _stage(paths, landing, range(2, 4))
    _run(S.start_model_stream(spark, small_folder, landing, out, max_files_per_trigger=1))
    encoding, totals = S.updated_model(spark, out)
    # the same sums in one batch, over the log's rows and the known lines together
    data = load_gender(spark, small_folder)
    lines = L.accepted_lines(spark.read.parquet(f"{small_folder}/log_lines.parquet"))
    known = L.as_log_rows(lines.where("task = 'gender' AND gender IS NOT NULL"))
    both = data.training_vectors().unionByName(data.encoding.slot_vectors(known, label=True))
    assert totals == slot_totals(both, data.encoding)
    # scoring jobs can load the saved model
    save_model(encoding, totals, f"{out}/updated")
    assert load_model(spark, f"{out}/updated")[1] == totals
