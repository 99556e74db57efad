"""Streaming ingestion, label coverage and gender scoring of arriving log lines.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off:

* ingestion appends every parsed line to one Parquet file sink partitioned by
  status and task (accepted rows form the typed table, rejected ones the
  quarantine); the sink's commit log makes output exactly-once;
* label coverage keeps running counts per task and viewing day in the state
  store (no watermark: a late line updates its day however late) and appends each
  batch's updated counts, tagged with the batch id, to an update log. The current
  counts are the latest update per key; a replayed batch rewrites identical rows,
  so nothing is lost or doubled;
* quarantine counts per file and reason are kept the same way;
* gender scoring fits Naive Bayes once on the typed gender log, saves it beside its
  output and appends a prediction for every arriving gender line whose gender is empty;
  a restart loads the saved model, whatever has become of the log;
* the updated gender model starts from the gender log and keeps running slot sums of the
  arriving lines whose gender is known. Scoring can start from any saved model.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience.operators import lines as L
from audience.operators.encoding import Encoding
from audience.operators.naive_bayes import Totals, naive_bayes_of, slot_sums, slot_totals, totals_of
from audience.plans.features import task_sql_prefix
from audience.plans.gender import load_gender, naive_bayes_sql
from audience.plans.ingest import (
    ACCEPTED_LINES_SQL,
    INGEST_LOG_FILES_SQL,
    QUARANTINE_SUMMARY_SQL,
    read_accepted,
    read_quarantine,
)
from audience.plans.saved_models import load_model, save_model
from audience.session import job_folder
from audience.sources.tables import LOG_LINES
from audience.streaming.sources import line_stream, table_stream_source
from audience.tasks import GENDER_TASK

#: Batches after which the current counts are folded into a fresh part of the update log.
FOLD_AFTER = 100


def start_file_sink(df: DataFrame, path: str, checkpoint: str, once: bool, partition_by=None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Start ingestion into ``target/lines``, partitioned by status and task.

    Each line is parsed once; accepted partitions form the typed table split by
    task and the rejected partition the quarantine, as in batch ingestion.
    """
    lines = line_stream(spark, source, file_pattern, max_files_per_trigger)
    rows = L.ingestion_rows(lines)
    return start_file_sink(rows, f"{target}/lines", f"{target}/_checkpoints/lines", once, partition_by=["status", "task"])


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return read_accepted(spark, f"{target}/lines")


def read_stream_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return read_quarantine(spark, f"{target}/lines")


def _coverage_counts(lines: DataFrame) -> DataFrame:
    accepted = L.accepted_lines(lines)
    own_missing = F.when(F.col("task") == "gender", F.col("gender").isNull()).otherwise(F.col("age").isNull())
    return accepted.groupBy("task", "view_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(own_missing).alias("missing")
    )


def _start_running_counts(counts: DataFrame, target: str, name: str, keys: list[str], once: bool) -> StreamingQuery:
    """Keep ``counts`` (a streaming aggregation) in the state store and append each
    batch's updated rows, tagged with the batch id, to ``target/updates``.

    The log is kept in parts of ``FOLD_AFTER`` batches. The first batch of a part also
    carries over the current counts, so readers need the latest part only. A replayed
    batch writes the same rows again, which changes no count.
    """
    updates = f"{target}/updates"
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        part, place = divmod(batch_id, FOLD_AFTER)
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if part and not place:
            rows = rows.unionByName(_latest(batch.sparkSession, f"{updates}/part={part - 1}", keys, schema))
        rows.write.mode("append").parquet(f"{updates}/part={part}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/_checkpoints/{name}")
        .foreachBatch(append_updates)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Each key's update from the latest batch in a part of the log, with its batch id."""
    log = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    values = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("c")).select(*keys, "c.*")


def _read_running_counts(spark: SparkSession, target: str, keys: list[str], schema: str) -> DataFrame:
    """Current counts: for each key, its update from the latest batch."""
    try:
        parts = spark.read.schema(f"{schema}, batch_id bigint, part int").parquet(f"{target}/updates")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parts = None
    last = parts.agg(F.max("part")).first()[0] if parts else None
    if last is None:
        # No batch has produced counts yet.
        return spark.createDataFrame([], schema)
    return _latest(spark, f"{target}/updates/part={last}", keys, schema).drop("batch_id")


def start_coverage_stream(
    spark: SparkSession,
    source: str,
    target: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Start the running label-coverage counts, logging updates under ``target/updates``."""
    counts = _coverage_counts(line_stream(spark, source, file_pattern, max_files_per_trigger))
    return _start_running_counts(counts, target, "coverage", ["task", "view_date"], once)


def read_coverage(spark: SparkSession, target: str) -> DataFrame:
    """Current coverage counts per task and viewing day."""
    schema = "task string, view_date date, lines bigint, missing bigint"
    return _read_running_counts(spark, target, ["task", "view_date"], schema)


def start_quarantine_stream(
    spark: SparkSession,
    source: str,
    target: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Start running counts of quarantined lines per file and reason."""
    rejected = L.rejected_lines(line_stream(spark, source, file_pattern, max_files_per_trigger))
    counts = rejected.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))
    return _start_running_counts(counts, target, "quarantine", ["source_file", "reason"], once)


def read_quarantine_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current quarantine counts per file and reason."""
    schema = "source_file string, reason string, lines bigint"
    return _read_running_counts(spark, target, ["source_file", "reason"], schema)


def _saved_or_fitted(spark: SparkSession, log_folder: str, path: str) -> tuple[Encoding, Totals]:
    """The gender model saved in ``path``; if there is none, one fitted on ``log_folder``
    and saved there first."""
    if not load_model(spark, path):
        data = load_gender(spark, log_folder)
        save_model(data.encoding, slot_totals(data.training_vectors(), data.encoding), path)
    return load_model(spark, path)


def start_scoring_stream(
    spark: SparkSession,
    log_folder: str,
    source: str,
    target: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    model_path: str | None = None,
) -> StreamingQuery:
    """Start gender scoring of arriving lines with a fixed model.

    The model is the one saved in ``model_path``, by default ``target/model``. If there is
    none yet, it is fitted on ``log_folder`` and saved there, and restarts load it.
    """
    encoding, totals = _saved_or_fitted(spark, log_folder, model_path or f"{target}/model")
    label = naive_bayes_of(totals).prediction(encoding)
    accepted = L.accepted_lines(line_stream(spark, source, file_pattern, max_files_per_trigger))
    missing = accepted.where((F.col("task") == "gender") & F.col("gender").isNull())
    encoded = encoding.encode(L.as_log_rows(missing))
    scored = encoded.select("source_file", "line_no", "record_id", (label + 1).cast("int").alias("gender"))
    return start_file_sink(scored, f"{target}/predictions", f"{target}/_checkpoints/predictions", once)


def start_model_stream(
    spark: SparkSession,
    log_folder: str,
    source: str,
    target: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Start learning from arriving gender lines whose gender is known.

    The first start fits levels, bins and slot sums on ``log_folder`` and saves them in
    ``target/model``; they stay as they are. What the lines add is kept as running sums.
    """
    encoding, _ = _saved_or_fitted(spark, log_folder, f"{target}/model")
    accepted = L.accepted_lines(line_stream(spark, source, file_pattern, max_files_per_trigger))
    known = accepted.where((F.col("task") == "gender") & F.col("gender").isNotNull())
    sums = slot_sums(encoding.slot_vectors(L.as_log_rows(known), label=True), encoding)
    return _start_running_counts(sums, target, "model", ["label", "slot"], once)


def updated_model(spark: SparkSession, target: str) -> tuple[Encoding, Totals]:
    """The current model of a learning stream: its encoding and the slot sums of the log
    and all lines learned so far. ``save_model`` stores it for scoring jobs."""
    encoding, totals = load_model(spark, f"{target}/model")
    learned = totals_of(
        _read_running_counts(spark, target, ["label", "slot"], "label double, slot int, total double"), encoding.width
    )
    return encoding, {label: [a + b for a, b in zip(totals[label], learned[label])] for label in totals}


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/predictions").select("source_file", "line_no", "record_id", "gender")


def await_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


# ----- jobs over a table folder -------------------------------------------------------


def ingest_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's log lines through ingestion to completion; read the result."""
    target = job_folder(spark, "ingest-stream")
    source, pattern = table_stream_source(spark, folder, LOG_LINES)
    await_all(start_ingest_stream(spark, source, target, file_pattern=pattern))
    return read_ingested(spark, target)


def label_coverage_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's log lines through the running coverage counts; read them."""
    target = job_folder(spark, "coverage-stream")
    source, pattern = table_stream_source(spark, folder, LOG_LINES)
    await_all(start_coverage_stream(spark, source, target, file_pattern=pattern))
    return read_coverage(spark, target)


def stream_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's log lines through the running quarantine counts; read them."""
    target = job_folder(spark, "quarantine-stream")
    source, pattern = table_stream_source(spark, folder, LOG_LINES)
    await_all(start_quarantine_stream(spark, source, target, file_pattern=pattern))
    return read_quarantine_counts(spark, target)


def score_gender_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's gender lines through the fixed Naive Bayes model; read the scores."""
    target = job_folder(spark, "score-stream")
    source, pattern = table_stream_source(spark, folder, LOG_LINES)
    await_all(start_scoring_stream(spark, folder, source, target, file_pattern=pattern))
    return read_scores(spark, target)


def update_gender_model_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's lines through the learning gender model to completion, save the
    model for scoring jobs and return its parameters per gender and slot."""
    target = job_folder(spark, "model-stream")
    source, pattern = table_stream_source(spark, folder, LOG_LINES)
    await_all(start_model_stream(spark, folder, source, target, file_pattern=pattern))
    encoding, totals = updated_model(spark, target)
    save_model(encoding, totals, f"{target}/updated")
    parameters = naive_bayes_of(totals).parameters(spark, label_to_class=lambda label: int(label) + 1)
    return parameters.withColumnRenamed("class", "gender")


# ----- DuckDB statements: the final result once every line has been read --------------

INGEST_LOG_STREAM_SQL = INGEST_LOG_FILES_SQL

STREAM_QUARANTINE_SUMMARY_SQL = QUARANTINE_SUMMARY_SQL

LABEL_COVERAGE_STREAM_SQL = f"""
SELECT task, view_date, count(*) AS lines,
       count(*) FILTER (WHERE CASE WHEN task = 'gender' THEN gender IS NULL ELSE age IS NULL END) AS missing
FROM ({ACCEPTED_LINES_SQL})
GROUP BY task, view_date
"""

_GENDER_LINES_TO_SCORE = f"""
SELECT source_file, line_no, record_id, strftime(view_date, '%Y%m%d') AS view_date, region, gender, age,
       occupation, education, income, channel, channel_start, channel_end, viewtime, prog_code,
       prog_start, prog_end, genre, program_type
FROM ({ACCEPTED_LINES_SQL})
WHERE task = 'gender' AND gender IS NULL
"""

SCORE_GENDER_STREAM_SQL = (
    naive_bayes_sql(task_sql_prefix(GENDER_TASK, scoring_sql=_GENDER_LINES_TO_SCORE))
    + """
SELECT s.source_file, s.line_no, s.record_id, p.gender
FROM score s JOIN spred p ON p.rid = s.rid
"""
)
