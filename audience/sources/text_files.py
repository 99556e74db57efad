"""Delivered log files as text: one row per physical line, with its file and number.

Files are named ``<task>/<yyyyMMdd>_b<NNN>.csv`` under a landing folder. They are
read as splittable text, so a large file is spread over many tasks like any other
input. Line numbers are exact: every split's lines keep their order within the
split, a small aggregation counts the lines of each split, and a running sum over
each file's splits (ordered by their byte offset) gives the number of lines
before the split. The files are scanned once, into a table in the shared folder. A
file's modification time stands for the arrival time of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience.session import job_folder


def read_delivered_files(spark: SparkSession, folder: str, pattern: str = "*/*.csv") -> DataFrame:
    """``(source_file, line_no, arrived_at, line)`` for every line of the files in ``folder``.

    ``source_file`` is the path relative to ``folder`` (``task/file.csv``); lines
    end at line feeds, a carriage return before a line feed is dropped, a final
    line feed does not make an extra empty line, and an empty file has no lines.
    """
    scanned = spark.read.text(f"{folder.rstrip('/')}/{pattern}", lineSep="\n").select(
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("seq"),
    )
    # A second scan may split the files differently, so lines and counts come from one.
    stored = job_folder(spark, "delivered-lines")
    scanned.write.parquet(stored)
    raw = spark.read.schema(scanned.schema).parquet(stored)
    splits = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "block", "first_seq", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before")
    )
    numbered = raw.join(offsets, ["path", "block"])
    return numbered.select(
        F.regexp_extract(F.col("path"), r"([^/]+/[^/]+)$", 1).alias("source_file"),
        (F.col("before") + F.col("seq") - F.col("first_seq") + F.lit(1)).cast("bigint").alias("line_no"),
        "arrived_at",
        "line",
    )
