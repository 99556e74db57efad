"""Gender imputation that also learns from the rows whose gender is missing.

Expectation maximisation with Naive Bayes: the model of the training rows gives every other
row a chance per gender, the model is fitted anew with those rows counted by their chances,
and so on. A round is one grouped sum over the rows without gender; the sums of the training
rows never change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.operators import rows
from audience.operators.encoding import Encoding
from audience.operators.metrics import accuracy
from audience.operators.naive_bayes import LABELS, NaiveBayesModel, Totals, naive_bayes_of, slot_totals
from audience.operators.persist import reusable
from audience.plans.gender import load_gender
from audience.session import job_folder
from audience.sources.predictions import write_predictions
from audience.tasks import GENDER_TASK

ROUNDS = 10


def second_chance(model: NaiveBayesModel, encoding: Encoding) -> Column:
    """The chance of label 1 under the model."""
    first, second = model.scores(encoding)
    return 1 / (1 + F.exp(first - second))


def expected_totals(vectors: DataFrame, encoding: Encoding, model: NaiveBayesModel) -> Totals:
    """Each label's slot sums when every row counts for each label by its chance."""
    chance = second_chance(model, encoding)
    sums = (
        encoding.exploded_slots(vectors.withColumn("chance", chance), scales=[1 - F.col("chance"), F.col("chance")])
        .groupBy("slot").agg(F.sum("value_0").alias("first"), F.sum("value_1").alias("second")).collect()
    )
    totals = {label: [0.0] * encoding.width for label in LABELS}
    for row in sums:
        totals[LABELS[0]][row["slot"]], totals[LABELS[1]][row["slot"]] = row["first"], row["second"]
    return totals


def fit_with_unlabeled(known: Totals, missing: DataFrame, encoding: Encoding, rounds: int = ROUNDS) -> NaiveBayesModel:
    """The model after so many rounds over the ``missing`` vectors; cache them beforehand."""
    model = naive_bayes_of(known)
    for _ in range(rounds):
        expected = expected_totals(missing, encoding, model)
        model = naive_bayes_of({label: [a + b for a, b in zip(known[label], expected[label])] for label in LABELS})
    return model


@dataclass
class EmRun:
    """What a run reports, and its predictions with their chances, read back."""

    report: dict
    predictions: DataFrame


def run_gender_em(spark: SparkSession, folder: str, output: str, rounds: int = ROUNDS) -> EmRun:
    """The complete job: quarantine, learn, report accuracy, write predictions.

    Writes ``output/quarantine``, ``output/report``, ``output/chances`` (each filled-in
    gender with its chance) and ``output/predictions`` (CSV headed ``INDEX,GENDER``).
    """
    data = load_gender(spark, folder)
    enc = data.encoding
    rows.rejected_rows(data.log, GENDER_TASK).write.mode("overwrite").parquet(f"{output}/quarantine")
    training = reusable(data.training_vectors())
    missing = reusable(data.scoring_vectors(), checkpoint=True)
    try:
        model = fit_with_unlabeled(slot_totals(training, enc), missing, enc, rounds)
        fit = accuracy(training.select("label", model.prediction(enc).alias("p")), "label", "p").first()
        chance = second_chance(model, enc)
        scored = missing.select("record_id", (F.when(chance > 0.5, 2).otherwise(1)).alias("gender"), F.greatest(chance, 1 - chance).alias("probability"))
        scored.write.mode("overwrite").parquet(f"{output}/chances")
    finally:
        training.unpersist()
        missing.unpersist()
    report = {"rounds": rounds, "training_rows": int(fit["training_rows"]), "training_accuracy": float(fit["accuracy"]), "width": enc.width}
    spark.createDataFrame([report], "rounds int, training_rows bigint, training_accuracy double, width int").write.mode("overwrite").parquet(f"{output}/report")
    found = spark.read.schema("record_id bigint, gender int, probability double").parquet(f"{output}/chances")
    write_predictions(found, f"{output}/predictions", "GENDER")
    return EmRun(report=report, predictions=found)


def impute_gender_em(spark: SparkSession, folder: str) -> DataFrame:
    """Missing gender filled in by Naive Bayes that learned from all valid rows, with each one's chance."""
    return run_gender_em(spark, folder, job_folder(spark, "impute-gender-em")).predictions
