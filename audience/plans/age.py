"""Age imputation jobs: multinomial logistic regression with each seen age a class.

The model is fitted over the ages seen on training rows (never more than the 100
allowed ages), with no penalty and no separate intercept: the constant slot and
the full indicator blocks carry the bias. The lower age wins ties. ``run_age_imputation`` is the complete job: quarantine rejected rows,
report the training error, write predictions as CSV headed ``INDEX,AGE``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.operators import rows
from audience.operators.encoding import Encoding, fit_encoding
from audience.operators.metrics import error_by_decade, error_summary, misclassified
from audience.operators.multinomial import fit_multinomial, predicted_class
from audience.operators.persist import reusable
from audience.schema import LOG_COLUMNS
from audience.session import job_folder
from audience.sources.predictions import read_predictions, write_predictions
from audience.sources.tables import age_log
from audience.tasks import AGE_TASK

LBFGS_ITERATIONS = 500


@dataclass
class AgeModel:
    """The age task's encoding, the ages seen in training, a weight per slot and age, and the
    checkpointed vectors the weights were fitted on."""

    encoding: Encoding
    ages: tuple[int, ...]
    weights: np.ndarray
    log: DataFrame
    training: DataFrame

    def _scored(self, vectors: DataFrame) -> DataFrame:
        return vectors.withColumn("predicted_age", predicted_class(self.encoding, self.weights, self.ages))

    def predictions(self) -> DataFrame:
        """``(record_id, age)`` for every valid row whose age is missing."""
        scoring = self.encoding.slot_vectors(rows.unlabeled_rows(self.log, AGE_TASK), label=False)
        return self._scored(scoring).select("record_id", F.col("predicted_age").alias("age"))

    def training_pairs(self) -> DataFrame:
        """``(record_id, age, predicted_age)`` for every training row."""
        return self._scored(self.training).select("record_id", F.col("label").cast("int").alias("age"), "predicted_age")

    def completed_log(self) -> DataFrame:
        """Every valid row; a missing age replaced by the prediction and flagged ``imputed``.

        Only rows without an age are encoded and scored.
        """
        known = rows.labeled_rows(self.log, AGE_TASK).select(*LOG_COLUMNS, F.lit(False).alias("imputed"))
        missing = self.encoding.encode(rows.unlabeled_rows(self.log, AGE_TASK))
        filled = self._scored(missing).select(
            *[F.col("predicted_age").alias("age") if c == "age" else F.col(c) for c in LOG_COLUMNS],
            F.lit(True).alias("imputed"),
        )
        return known.unionByName(filled)


def train_age_model(spark: SparkSession, folder: str, max_iter: int = LBFGS_ITERATIONS) -> AgeModel:
    log = age_log(spark, folder)
    training = rows.prepared_rows(rows.labeled_rows(log, AGE_TASK))
    enc = fit_encoding(training, AGE_TASK)
    prepared = reusable(enc.slot_vectors(training, label=True), checkpoint=True, rows=enc.training_rows)
    try:
        ages = tuple(sorted(int(r[0]) for r in prepared.select("label").distinct().collect()))
        weights = fit_multinomial(prepared, enc, ages, max_iter=max_iter)
    finally:
        prepared.unpersist()
    return AgeModel(encoding=enc, ages=ages, weights=weights, log=log, training=prepared)


# ----- jobs -------------------------------------------------------------------------


def fit_age_multinomial(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients per age class and slot of the multinomial age model."""
    fitted = train_age_model(spark, folder)
    weights = [(age, slot, weight) for age, row in zip(fitted.ages, fitted.weights.T.tolist()) for slot, weight in enumerate(row)]
    return spark.createDataFrame(weights, "age int, slot int, weight double")


def age_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Lazy ``(record_id, age)`` predictions, with no files written."""
    return train_age_model(spark, folder).predictions()


def impute_age_lbfgs(spark: SparkSession, folder: str) -> DataFrame:
    """Missing age filled in by multinomial logistic regression (the complete job, read back)."""
    return run_age_imputation(spark, folder, job_folder(spark, "impute-age")).predictions


def misclassified_age_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows whose predicted age differs from the stored one."""
    return misclassified(train_age_model(spark, folder).training_pairs(), "age", "predicted_age")


def age_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Training error of the age model: mean squared error and the legacy score."""
    return error_summary(train_age_model(spark, folder).training_pairs(), "age", "predicted_age")


def age_error_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute training error, in years, per ten-year band of the stored age."""
    return error_by_decade(train_age_model(spark, folder).training_pairs(), "age", "predicted_age")


def fill_age_in_log(spark: SparkSession, folder: str) -> DataFrame:
    """The completed age log, with rejected rows quarantined, in a new run folder."""
    return fill_age_in_log_to(spark, folder, job_folder(spark, "filled-age-log"))


def fill_age_in_log_to(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write ``target/quarantine`` and ``target/completed``; return the completed log."""
    fitted = train_age_model(spark, folder)
    rows.rejected_rows(fitted.log, AGE_TASK).write.mode("overwrite").parquet(f"{target}/quarantine")
    fitted.completed_log().write.mode("overwrite").parquet(f"{target}/completed")
    return spark.read.parquet(f"{target}/completed")


@dataclass
class AgeRun:
    """What an age imputation run reports and the predictions it wrote, read back."""

    report: dict
    predictions: DataFrame


def run_age_imputation(spark: SparkSession, folder: str, output: str) -> AgeRun:
    """The complete job: quarantine, train, report the error, write predictions.

    Writes ``output/quarantine``, ``output/report`` (training rows, mse, legacy
    score, classes, width) and ``output/predictions`` (CSV headed ``INDEX,AGE``).
    """
    fitted = train_age_model(spark, folder)
    rows.rejected_rows(fitted.log, AGE_TASK).write.mode("overwrite").parquet(f"{output}/quarantine")
    summary = error_summary(fitted.training_pairs(), "age", "predicted_age").first()
    report = {
        "training_rows": int(summary["training_rows"]),
        "mse": float(summary["mse"]),
        "legacy_score": None if summary["legacy_score"] is None else float(summary["legacy_score"]),
        "classes": len(fitted.ages),
        "width": fitted.encoding.width,
    }
    spark.createDataFrame(
        [report], "training_rows bigint, mse double, legacy_score double, classes int, width int"
    ).write.mode("overwrite").parquet(f"{output}/report")
    write_predictions(fitted.predictions(), f"{output}/predictions", "AGE")
    written = read_predictions(spark, f"{output}/predictions", "AGE")
    return AgeRun(
        report=report,
        predictions=written.select(F.col("INDEX").alias("record_id"), F.col("AGE").alias("age")),
    )
