"""Saved gender models: a Naive Bayes model with the levels and bins it was fitted on.

A saved model is a folder with a one-row table ``model`` and the level table it names.
The row is written last, so a save that was cut short leaves no model, and the next save
into the same folder puts its levels beside the unfinished ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from audience.operators.encoding import Encoding, bin_edges
from audience.operators.naive_bayes import LABELS, Totals
from audience.tasks import GENDER_TASK

_MODEL = "levels string, lo bigint, hi bigint, training_rows bigint, widths map<string, int>, totals array<array<double>>"
_LEVELS = "text string, number bigint, position bigint, block string"


def save_model(encoding: Encoding, totals: Totals, path: str) -> None:
    """Save a gender encoding and the slot sums per label that its model follows from.

    A saved model never changes: saving another one into its folder is an error.
    """
    spark = encoding.levels.sparkSession
    if load_model(spark, path):
        raise ValueError(f"{path} already holds a model")
    levels = f"levels-{uuid.uuid4().hex}"
    encoding.levels.write.partitionBy("block").parquet(f"{path}/{levels}")
    row = (levels, encoding.lo, encoding.hi, encoding.training_rows, encoding.widths, [totals[label] for label in LABELS])
    spark.createDataFrame([row], _MODEL).coalesce(1).write.mode("append").parquet(f"{path}/model")


def load_model(spark: SparkSession, path: str) -> tuple[Encoding, Totals] | None:
    """The encoding and slot sums saved in ``path``, or None when there are none."""
    try:
        row = spark.read.schema(_MODEL).parquet(f"{path}/model").orderBy("levels").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if row is None:
        return None
    levels = spark.read.schema(_LEVELS).parquet(f"{path}/{row['levels']}").select("block", "text", "number", "position")
    encoding = Encoding(
        task=GENDER_TASK, lo=row["lo"], hi=row["hi"], edges=bin_edges(row["lo"], row["hi"]),
        widths=row["widths"], training_rows=row["training_rows"], levels=levels,
    )
    return encoding, dict(zip(LABELS, row["totals"]))
