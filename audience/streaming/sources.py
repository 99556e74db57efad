"""Arriving log lines as a Structured Streaming source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from audience.schema import LINES_SCHEMA
from audience.sources.tables import table_path


def line_stream(
    spark: SparkSession,
    source: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of ``(source_file, line_no, arrived_at, line)`` from Parquet files in ``source``.

    New files dropped into ``source`` are picked up in modification-time order;
    ``file_pattern`` restricts which file names count (for a folder that also
    holds other tables).
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("latestFirst", "false")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """``(source folder, file pattern)`` that streams the Parquet table ``name`` in ``folder``.

    A table stored as a folder of part files is streamed from that folder; a table
    stored as a single file is streamed from its parent folder, restricted to the
    file's name.
    """
    path = table_path(folder, name)
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("://")[-1])
    if single:
        return os.path.dirname(path.rstrip("/")) or ".", os.path.basename(path.rstrip("/"))
    return path, None
