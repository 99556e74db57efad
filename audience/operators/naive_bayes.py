"""Multinomial Naive Bayes over slot-form vectors.

Fitting is one grouped sum: every training row contributes its non-zero
``(slot, value)`` entries, summed per class and slot with map-side partial
aggregation. The result has ``classes x width`` rows whatever the data size.
Scoring is a projection that adds up a dozen looked-up log likelihoods per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.operators.encoding import Encoding

#: The labels of a two-class task.
LABELS = (0.0, 1.0)

#: Slot sums per class label.
Totals = dict[float, list[float]]


@dataclass(frozen=True)
class NaiveBayesModel:
    """Log priors and per-slot log likelihoods of each class label."""

    labels: tuple[float, ...]
    class_rows: tuple[float, ...]
    log_prior: tuple[float, ...]
    log_likelihood: tuple[tuple[float, ...], ...]

    def scores(self, encoding: Encoding) -> list[Column]:
        """One column per class: log prior plus the weighted sum of log likelihoods."""
        return [
            F.lit(prior) + encoding.margin(theta)
            for prior, theta in zip(self.log_prior, self.log_likelihood)
        ]

    def prediction(self, encoding: Encoding) -> Column:
        """The label of the highest score; the first class wins ties."""
        scores = self.scores(encoding)
        best_label = F.lit(self.labels[0])
        best_score = scores[0]
        for label, score in zip(self.labels[1:], scores[1:]):
            better = score > best_score
            best_label = F.when(better, F.lit(label)).otherwise(best_label)
            best_score = F.when(better, score).otherwise(best_score)
        return best_label

    def parameters(self, spark: SparkSession, label_to_class=lambda x: int(x)) -> DataFrame:
        """``(class, slot, log_prior, log_likelihood)``, one row per class and slot."""
        rows = [
            (label_to_class(label), slot, prior, value)
            for label, prior, theta in zip(self.labels, self.log_prior, self.log_likelihood)
            for slot, value in enumerate(theta)
        ]
        return spark.createDataFrame(rows, "class int, slot int, log_prior double, log_likelihood double")


def slot_sums(vectors: DataFrame, encoding: Encoding) -> DataFrame:
    """``(label, slot, total)``: the sum of each slot's values per class label."""
    return (
        encoding.exploded_slots(vectors, keep=("label",))
        .groupBy("label", "slot")
        .agg(F.sum("value").alias("total"))
    )


def slot_totals(vectors: DataFrame, encoding: Encoding, labels: Sequence[float] = LABELS) -> Totals:
    """Each label's slot sums over slot-form vectors, as lists of the encoding's width."""
    return totals_of(slot_sums(vectors, encoding), encoding.width, labels)


def totals_of(sums: DataFrame, width: int, labels: Sequence[float] = LABELS) -> Totals:
    """``(label, slot, total)`` rows as one list per label; absent slots are 0."""
    totals = {float(lab): [0.0] * width for lab in labels}
    for row in sums.collect():
        label = float(row["label"])
        if label not in totals:
            raise ValueError(f"label {label} is not one of {tuple(labels)}")
        totals[label][row["slot"]] = float(row["total"])
    return totals


def naive_bayes_of(totals: Totals, smoothing: float = 1.0, left_out: Collection[int] = ()) -> NaiveBayesModel:
    """The multinomial Naive Bayes model with additive smoothing of given slot sums.

    With ``N`` rows, ``K`` classes, ``d`` slots, ``n_c`` rows of class ``c`` and
    ``S_cj`` the sum of slot ``j`` over class ``c``: the log prior is
    ``ln((n_c + s) / (N + K s))`` and the log likelihood
    ``ln((S_cj + s) / (sum_j S_cj + d s))``. The constant slot is 1 on every row,
    so its sum is the class row count, which has a fraction where rows count for each
    class by chance. Slots in ``left_out`` count in no sum and not
    in ``d``, and weigh nothing in a row's score.
    """
    counts = [sums[0] for sums in totals.values()]
    n = sum(counts)
    if n == 0:
        raise ValueError("no training rows")
    priors, thetas = [], []
    for count, sums in zip(counts, totals.values()):
        kept = [s for slot, s in enumerate(sums) if slot not in left_out]
        denominator = sum(kept) + len(kept) * smoothing
        if min(kept) + smoothing <= 0 or denominator <= 0:
            raise ValueError("Naive Bayes needs non-negative feature values")
        priors.append(math.log((count + smoothing) / (n + len(totals) * smoothing)))
        thetas.append(
            tuple(0.0 if slot in left_out else math.log((s + smoothing) / denominator) for slot, s in enumerate(sums))
        )
    return NaiveBayesModel(
        labels=tuple(totals), class_rows=tuple(counts), log_prior=tuple(priors), log_likelihood=tuple(thetas)
    )


def fit_naive_bayes(
    vectors: DataFrame, encoding: Encoding, labels: Sequence[float] = LABELS, smoothing: float = 1.0
) -> NaiveBayesModel:
    """Fit multinomial Naive Bayes with additive smoothing on slot-form vectors."""
    return naive_bayes_of(slot_totals(vectors, encoding, labels), smoothing)
