"""Reading the typed tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from audience.schema import LINES_SCHEMA, LOG_SCHEMA

GENDER_LOG = "gender_log"
AGE_LOG = "age_log"
LOG_LINES = "log_lines"

_SCHEMAS = {GENDER_LOG: LOG_SCHEMA, AGE_LOG: LOG_SCHEMA, LOG_LINES: LINES_SCHEMA}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table; known tables are read with their fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def gender_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed gender log."""
    return read_table(spark, folder, GENDER_LOG)


def age_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed age log."""
    return read_table(spark, folder, AGE_LOG)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines."""
    return read_table(spark, folder, LOG_LINES)
