"""L2-penalised linear classifiers trained by full-batch gradient descent.

Every step uses all training rows, so nothing is random: start at ``w = 0``; at
step ``t`` the rate is ``eta = step / sqrt(t)``; the update is
``w <- (1 - reg * eta) w - eta g`` with ``g`` the mean per-row gradient; from the
second step, stop after the update once ``||w' - w|| < tol * max(||w'||, 1)``.

* logistic loss: per-row gradient ``(sigmoid(w.x) - y) x``
* hinge loss: per-row gradient ``-z x`` where ``z (w.x) < 1`` (``z = 2y - 1``), else 0

One step is one Spark job over the rows packed into blocks of numbers: each task sums
its own rows' gradients, and only ``width`` sums per task leave it. Models trained
together share every pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience.operators.encoding import Encoding
from audience.operators.packed import (
    Block,
    SlotColumn,
    combination_codes,
    combination_tables,
    packed,
    slot_groups,
    summed,
    sums_by_slot,
)

LOGISTIC = "logistic"
HINGE = "hinge"


@dataclass(frozen=True)
class LinearModel:
    """Weights of a linear classifier over a task's slot layout."""

    loss: str
    weights: tuple[float, ...]
    steps: int

    def margin(self, encoding: Encoding) -> Column:
        return encoding.margin(self.weights)

    def prediction(self, encoding: Encoding) -> Column:
        """Label 1.0 when the margin is positive (probability above 0.5), else 0.0."""
        return F.when(self.margin(encoding) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def _norm(values) -> float:
    return math.sqrt(sum(v * v for v in values))


def residual(loss: str, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The per-row gradient multiplier of ``x`` for a loss."""
    if loss == LOGISTIC:
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.exp(-margin)) - label
    if loss == HINGE:
        z = 2.0 * label - 1.0
        return np.where(z * margin < 1.0, -z, 0.0)
    raise ValueError(f"unknown loss {loss!r}")


class Rows(NamedTuple):
    """A block's combination of levels per group of slot columns, its value columns and labels."""

    codes: list[np.ndarray]
    values: np.ndarray
    labels: np.ndarray


def _rows(vectors: DataFrame, encoding: Encoding, groups: list[list[SlotColumn]]) -> RDD:
    """Labelled slot-form rows as cached blocks of ``Rows``."""
    width = encoding.width

    def form(block: Block) -> Rows:
        return Rows([combination_codes(block.slots, group, width) for group in groups], block.values, block.labels)

    return packed(vectors, encoding, form)


def gradient_sums(blocks: RDD, groups: list[list[SlotColumn]], models: list[tuple[list[float], str]]) -> np.ndarray:
    """Sum over rows of each slot's gradient contribution, for several ``(weights, loss)`` models in one pass."""
    shared = blocks.context.broadcast((np.array([weights for weights, _ in models]), [loss for _, loss in models]))

    def sums(own: Iterator[Rows]) -> np.ndarray:
        weights, losses = shared.value
        tables = [combination_tables(w[:, None], groups) for w in weights]
        totals = [[np.zeros(len(table)) for table in each] for each in tables]
        of_values = 0.0
        for codes, values, labels in own:
            numbers = slice(1, 1 + values.shape[1])
            factors = []
            for w, loss, each, total in zip(weights, losses, tables, totals):
                margin = values @ w[numbers]
                for table, code in zip(each, codes):
                    margin += table[:, 0].take(code)
                factors.append(residual(loss, margin, labels))
                for part, code in zip(total, codes):
                    np.add.at(part, code, factors[-1])
            of_values = of_values + np.array(factors) @ values
        found = np.array([sums_by_slot([part[:, None] for part in total], groups, weights.shape[1])[:, 0] for total in totals])
        if np.ndim(of_values):
            found[:, 1 : 1 + of_values.shape[1]] += of_values
        return found

    found = summed(blocks, sums)
    shared.destroy()
    return found


def fit_descent(
    vectors: DataFrame,
    encoding: Encoding,
    loss: str,
    max_steps: int = 100,
    step_size: float = 1.0,
    reg: float = 0.01,
    tol: float = 0.001,
    rows: int | None = None,
) -> LinearModel:
    """Train on slot-form ``vectors`` (with ``label`` 0/1)."""
    return fit_descents(vectors, encoding, [loss], max_steps, step_size, reg, tol, rows)[0]


def fit_descents(
    vectors: DataFrame,
    encoding: Encoding,
    losses,
    max_steps: int = 100,
    step_size: float = 1.0,
    reg: float = 0.01,
    tol: float = 0.001,
    rows: int | None = None,
) -> list[LinearModel]:
    """Train one model per loss in lockstep: each step is one pass computing every
    unfinished model's gradient; each model stops by its own convergence rule."""
    n = rows if rows is not None else vectors.count()
    if n == 0:
        raise ValueError("no training rows")
    width = encoding.width
    weights = [[0.0] * width for _ in losses]
    done = [0] * len(losses)
    groups = slot_groups(encoding)
    blocks = _rows(vectors, encoding, groups)
    for step in range(1, max_steps + 1):
        active = [i for i, finished in enumerate(done) if not finished]
        if not active:
            break
        eta = step_size / math.sqrt(step)
        shrink = 1.0 - reg * eta
        all_sums = gradient_sums(blocks, groups, [(weights[i], losses[i]) for i in active]).tolist()
        for i, sums in zip(active, all_sums):
            w = weights[i]
            new = [shrink * w[j] - eta * (sums[j] / n) for j in range(width)]
            change = _norm([a - b for a, b in zip(new, w)])
            weights[i] = new
            if step >= 2 and change < tol * max(_norm(new), 1.0):
                done[i] = step
        for i in active:
            if not done[i] and step == max_steps:
                done[i] = step
    blocks.unpersist()
    return [LinearModel(loss=loss, weights=tuple(w), steps=done[i] or max_steps) for i, (loss, w) in enumerate(zip(losses, weights))]
