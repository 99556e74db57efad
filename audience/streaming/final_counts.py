"""Counts per viewing day that are published once, when the day closes.

Spark's watermark is the clock: the latest arrival of any line so far. A day's counts stay
in the state store until the clock reaches the day's closing; then they are written and
forgotten. Whether a line is late depends on its own arrival alone, so the results don't
depend on how lines are dealt out to batches, as long as they are read in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience.operators import lines as L
from audience.plans.ingest import ACCEPTED_LINES_SQL
from audience.session import job_folder
from audience.sources.tables import LOG_LINES
from audience.streaming.jobs import await_all, start_file_sink
from audience.streaming.sources import line_stream, table_stream_source

#: Days from the beginning of a viewing day to its closing.
OPEN_DAYS = 15
#: Marks a column whose values the watermark passes; ``withWatermark`` sets the same mark.
_EVENT_TIME = {"spark.watermarkDelayMs": 0}


def _closing(day: Column) -> Column:
    return F.timestamp_seconds((F.unix_date(day) + OPEN_DAYS).cast("long") * 86_400)


def _dated_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines with their arrival and their viewing day's closing."""
    accepted = L.parsed_lines(lines, "arrived_at").where("status = 'accepted'")
    return accepted.withColumn("closes_at", _closing(F.col("view_date")))


def final_counts(lines: DataFrame) -> DataFrame:
    """Streamed lines as ``(task, view_date, lines, missing)``, for append mode."""
    clocked = lines.withWatermark("arrived_at", "0 seconds")
    # lines that are dropped later still move the clock: no filter passes a generator
    ticking = clocked.select(F.inline(F.array(F.struct(*clocked.columns))))
    own_missing = F.when(F.col("task") == "gender", F.col("gender").isNull()).otherwise(F.col("age").isNull())
    timely = _dated_lines(ticking).where("arrived_at < closes_at")
    return (
        timely.select("task", "view_date", F.col("closes_at").alias("closes_at", metadata=_EVENT_TIME), own_missing.alias("lacking"))
        .groupBy("task", "view_date", "closes_at")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("lacking").alias("missing"))
        .select("task", "view_date", "lines", "missing")
    )


def start_final_counts(
    spark: SparkSession,
    source: str,
    target: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> list[StreamingQuery]:
    """Write closed days to ``target/days`` and late lines to ``target/late``.

    Both queries keep their progress under ``target/_checkpoints`` and go on from there.
    """
    lines = line_stream(spark, source, file_pattern, max_files_per_trigger)
    late = _dated_lines(lines).where("arrived_at >= closes_at").select("source_file", "line_no", "task", "view_date", "arrived_at")
    return [
        start_file_sink(final_counts(lines), f"{target}/days", f"{target}/_checkpoints/days", once),
        start_file_sink(late, f"{target}/late", f"{target}/_checkpoints/late", once),
    ]


def read_final_counts(spark: SparkSession, target: str) -> DataFrame:
    """The days closed so far."""
    return spark.read.schema("task string, view_date date, lines bigint, missing bigint").parquet(f"{target}/days")


def read_late_lines(spark: SparkSession, target: str) -> DataFrame:
    """Lines that came after their day had closed."""
    schema = "source_file string, line_no bigint, task string, view_date date, arrived_at timestamp"
    return spark.read.schema(schema).parquet(f"{target}/late")


def final_day_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's log lines to their end; the counts of all days that have closed."""
    target = job_folder(spark, "final-counts")
    source, pattern = table_stream_source(spark, folder, LOG_LINES)
    await_all(start_final_counts(spark, source, target, file_pattern=pattern))
    return read_final_counts(spark, target)


FINAL_DAY_COUNTS_STREAM_SQL = f"""
SELECT task, view_date, count(*) AS lines,
       count(*) FILTER (WHERE CASE WHEN task = 'gender' THEN gender IS NULL ELSE age IS NULL END) AS missing
FROM ({ACCEPTED_LINES_SQL}) JOIN (SELECT source_file, line_no, arrived_at FROM log_lines) USING (source_file, line_no)
WHERE arrived_at < view_date + INTERVAL {OPEN_DAYS} DAY
  AND view_date + INTERVAL {OPEN_DAYS} DAY <= (SELECT max(arrived_at) FROM log_lines)
GROUP BY task, view_date
"""
