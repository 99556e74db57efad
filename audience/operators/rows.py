"""Row selection and simple per-row projections of a typed viewing log.

Every function keeps repeated rows as often as they occur: a viewing record
delivered twice counts twice, as it would in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.functions.dates import compact_date, weekday_number
from audience.functions.genre import genre_levels
from audience.functions.numbers import truncate_toward_zero
from audience.schema import LOG_COLUMNS, UNUSED_COLUMNS
from audience.tasks import Task


def with_reason(log: DataFrame, task: Task) -> DataFrame:
    """Add ``reason``: the first task rule the row breaks, NULL when valid."""
    return log.withColumn("reason", task.reason())


def valid_rows(log: DataFrame, task: Task) -> DataFrame:
    """Rows that can enter the task, whether their target is known or missing.

    The plain conditions repeat part of the rules in a form that a Parquet scan can use
    to skip data.
    """
    present = F.col("viewtime").isNotNull() & F.col("genre").isNotNull()
    return log.where(present & task.reason().isNull())


def rejected_rows(log: DataFrame, task: Task) -> DataFrame:
    """Rows that cannot enter the task, with all their columns and ``reason``."""
    return with_reason(log, task).where(F.col("reason").isNotNull())


def labeled_rows(log: DataFrame, task: Task) -> DataFrame:
    """Valid rows whose target is known: the training rows."""
    return valid_rows(log, task).where(F.col(task.target).isNotNull())


def unlabeled_rows(log: DataFrame, task: Task) -> DataFrame:
    """Valid rows whose target is missing: the rows to fill in."""
    return valid_rows(log, task).where(F.col(task.target).isNull())


def drop_unused_columns(log: DataFrame) -> DataFrame:
    """The eleven columns the feature preparation uses, in log order."""
    return log.select(*[c for c in LOG_COLUMNS if c not in UNUSED_COLUMNS])


def preview_first_row(log: DataFrame, task: Task) -> DataFrame:
    """The training row with the smallest record_id (smallest viewtime on a tie).

    A distributed top-1: each partition keeps its own smallest row, so no group is
    gathered in one place.
    """
    order = ["record_id", "viewtime"] + [c for c in LOG_COLUMNS if c not in ("record_id", "viewtime")]
    return (
        labeled_rows(log, task)
        .select(*LOG_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .limit(1)
    )


def prepared_rows(log: DataFrame) -> DataFrame:
    """Add the derived feature columns.

    ``viewtime_min`` is viewtime truncated toward zero, ``weekday`` the weekday of
    the compact view date (Monday 0), and ``genre1``-``genre3`` the genre levels.
    """
    g1, g2, g3 = genre_levels("genre")
    return log.select(
        "*",
        truncate_toward_zero("viewtime").alias("viewtime_min"),
        weekday_number(compact_date("view_date")).alias("weekday"),
        g1.alias("genre1"),
        g2.alias("genre2"),
        g3.alias("genre3"),
    )
