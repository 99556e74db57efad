"""Fit metrics over ``(label, prediction)`` pairs, each a single aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def accuracy(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: ``training_rows``, ``correct`` and ``accuracy`` (correct / rows)."""
    return pairs.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.count_if(F.col(actual) == F.col(predicted)).alias("correct"),
    ).select(
        "training_rows",
        "correct",
        (F.col("correct") / F.col("training_rows")).alias("accuracy"),
    )


def confusion_matrix(pairs: DataFrame, actual: str, predicted: str, classes) -> DataFrame:
    """Rows per ``(actual, predicted)`` pair of ``classes``, absent pairs as 0."""
    spark: SparkSession = pairs.sparkSession
    counts = pairs.groupBy(F.col(actual).alias("a"), F.col(predicted).alias("p")).agg(F.count(F.lit(1)).alias("rows"))
    n = len(classes)
    grid = spark.range(n * n, numPartitions=1).select(
        F.get(F.lit(list(classes)), (F.col("id") / n).cast("int")).alias("a"),
        F.get(F.lit(list(classes)), (F.col("id") % n).cast("int")).alias("p"),
    )
    return grid.join(F.broadcast(counts), ["a", "p"], "left").select(
        F.col("a").alias(actual), F.col("p").alias(predicted), F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )


def misclassified(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Pairs whose prediction differs from the stored value."""
    return pairs.where(F.col(actual) != F.col(predicted))


def error_summary(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: ``training_rows``, ``mse`` and ``legacy_score``.

    ``legacy_score`` keeps an older report's figure for comparison: the stored
    value of the misclassified row with the smallest ``record_id`` (smallest value
    on a tie) divided by the row count, NULL when nothing is misclassified.
    """
    wrong = F.col(actual) != F.col(predicted)
    first_wrong = F.min(F.when(wrong, F.struct(F.col("record_id"), F.col(actual).alias("v"))))
    return pairs.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.avg((F.col(actual) - F.col(predicted)).cast("double") ** 2).alias("mse"),
        first_wrong.alias("first_wrong"),
    ).select(
        "training_rows",
        "mse",
        (F.col("first_wrong.v").cast("double") / F.col("training_rows")).alias("legacy_score"),
    )


def error_by_decade(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows and mean absolute error per ten-year band of the stored value; ``decade`` is
    the band's lowest age."""
    decade = (F.floor(F.col(actual) / 10) * 10).cast("int")
    return pairs.groupBy(decade.alias("decade")).agg(
        F.count("*").alias("rows"), F.avg(F.abs(F.col(actual) - F.col(predicted))).alias("mean_abs_error")
    )
