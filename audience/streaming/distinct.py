"""Passing on arriving lines without re-sent copies.

A line is dropped when a kept copy arrived at most a week before it. The kept lines
themselves are the memory: they are stored by day of arrival, and a batch reads the days of
the last week only, so what is looked up doesn't grow with the age of the feed. Within a
batch, the next line to keep is a grouped minimum over the lines that no kept copy covers;
copies are never gathered, however many there are.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience.operators import lines as L
from audience.session import checkpoint_folder, job_folder
from audience.sources.tables import LOG_LINES
from audience.streaming.jobs import await_all
from audience.streaming.sources import line_stream, table_stream_source

MEMORY = timedelta(hours=168)
_KEPT = "source_file string, line_no bigint, arrived_at timestamp, task string, line string, digest string, batch bigint, day date"


def _remembered(spark: SparkSession, kept: str, batch: int, first: datetime, last: datetime) -> DataFrame:
    """``(task, digest, covered)``: the latest arrival of each line that earlier batches kept,
    from a week before ``first`` on."""
    since = first - MEMORY
    days = ",".join(str(since.date() + timedelta(n)) for n in range((last.date() - since.date()).days + 1))
    try:
        lines = spark.read.schema(_KEPT).option("basePath", kept).parquet(f"{kept}/day={{{days}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        lines = spark.createDataFrame([], _KEPT)
    # a batch that is run again after a failure must not find its own lines
    return lines.where(F.col("batch") < batch).groupBy("task", "digest").agg(F.max("arrived_at").alias("covered"))


def new_lines(lines: DataFrame, remembered: DataFrame) -> DataFrame:
    """Those of a batch's ``lines`` that no copy kept in the week before them covers.

    Each round keeps the first uncovered line of every text. There are as many rounds as a
    text has kept copies, which for a batch of less than a week is one.
    """
    checkpoint_folder(lines.sparkSession)
    order = ["arrived_at", "source_file", "line_no"]
    open_lines, covered, kept = lines, remembered, None
    while True:
        uncovered = F.col("covered").isNull() | (F.col("arrived_at") > F.col("covered") + F.lit(MEMORY))
        open_lines = open_lines.join(covered, ["task", "digest"], "left").where(uncovered).drop("covered").checkpoint()
        first = open_lines.groupBy("task", "digest").agg(F.min(F.struct(*order)).alias("first"), F.first("line").alias("line")).checkpoint()
        if kept is not None and first.isEmpty():
            return kept
        found = first.select("first.*", "task", "line", "digest")
        kept = found if kept is None else kept.unionByName(found)
        covered = first.select("task", "digest", F.col("first.arrived_at").alias("covered"))


def start_distinct_lines(
    spark: SparkSession,
    source: str,
    target: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Write accepted lines without re-sent copies to ``target/kept``; progress is kept beside them."""
    kept = f"{target}/kept"
    accepted = L.parsed_lines(line_stream(spark, source, file_pattern, max_files_per_trigger), "arrived_at").where("status = 'accepted'")
    # equal digests of 256 bits stand for equal texts
    keyed = accepted.select("source_file", "line_no", "arrived_at", "task", "line", F.sha2("line", 256).alias("digest"))

    def keep_new(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        checkpoint_folder(session)
        lines = batch.checkpoint()
        first, last = lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
        if first is None:
            return
        found = new_lines(lines, _remembered(session, kept, number, first, last))
        found.withColumns({"batch": F.lit(number).cast("long"), "day": F.to_date("arrived_at")}).write.partitionBy("day").mode("append").parquet(kept)

    writer = keyed.writeStream.option("checkpointLocation", f"{target}/_checkpoints/kept").foreachBatch(keep_new)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_distinct_lines(spark: SparkSession, target: str) -> DataFrame:
    """The kept lines; a batch that was written again after a failure counts once."""
    columns = ["source_file", "line_no", "arrived_at", "task", "line"]
    try:
        kept = spark.read.schema(_KEPT).parquet(f"{target}/kept")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        kept = spark.createDataFrame([], _KEPT)
    return kept.dropDuplicates(["source_file", "line_no"]).select(*columns)


def distinct_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's log lines to their end; the accepted ones without re-sent copies."""
    target = job_folder(spark, "distinct-lines")
    source, pattern = table_stream_source(spark, folder, LOG_LINES)
    await_all([start_distinct_lines(spark, source, target, file_pattern=pattern)])
    return read_distinct_lines(spark, target)
