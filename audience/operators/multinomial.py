"""Unpenalised multinomial logistic regression over slot-form rows, by L-BFGS.

The curvature of the loss differs by orders of magnitude between common and rare pairs of a
level and a class. At the best fit it is close to the share of rows that have the pair, so
these shares scale every step. This takes a fraction of the passes that L-BFGS needs with
features scaled by their deviation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience.operators.encoding import Encoding
from audience.operators.packed import BLOCK_ROWS, Block, SlotColumn, packed, summed
from audience.operators.packed import combination_codes as _codes
from audience.operators.packed import combination_tables as _tables
from audience.operators.packed import slot_groups as _groups
from audience.operators.packed import sums_by_slot as _by_slot

#: Steps whose changes of gradient are remembered.
MEMORY = 10
#: Part of the share expected of a pair by chance that is added to its own, which may be 0.
CHANCE = 0.02
#: The fit ends when so many steps together lower the loss by less than the tolerance.
WINDOW = 20
#: Rows of one combination that are added up together.
RUN = 16
#: Rows that are scored or added up at a time, a multiple of ``RUN``.
PIECE = 1024


class Ordered(NamedTuple):
    """A block's combination of levels per group and row, and its rows in order of them.

    ``order`` has the rows of each combination, one group after the other, in runs of ``RUN``;
    the last run of a combination is filled up with ``BLOCK_ROWS``, which is no row. ``starts``
    has the first run of each combination and ``found`` its place among those of all groups.
    """

    codes: list[np.ndarray]
    order: np.ndarray
    starts: np.ndarray
    found: np.ndarray


def in_order(codes: list[np.ndarray], sizes: Sequence[int]) -> Ordered:
    """Rows with these ``codes`` per group, of which there are ``sizes``."""
    firsts = np.cumsum([0, *sizes[:-1]])
    places = np.concatenate([own + first for own, first in zip(codes, firsts)])
    found, counts = np.unique(places, return_counts=True)
    runs = -(-counts // RUN)
    starts = np.cumsum(runs) - runs
    order = np.full(runs.sum() * RUN, BLOCK_ROWS, np.int32)
    filled = np.arange(len(places)) + np.repeat(starts * RUN - (np.cumsum(counts) - counts), counts)
    order[filled] = np.argsort(places, kind="stable") % len(codes[0])
    return Ordered(codes, order, starts, found)


def _scores(codes: Iterable[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
    """Each row's sum of weights per class."""
    found = None
    for own, table in zip(codes, tables):
        part = table.take(own, axis=0)
        found = part if found is None else np.add(found, part, out=found)
    return found


def _ordered(vectors: DataFrame, encoding: Encoding, groups: list[list[SlotColumn]], classes: np.ndarray) -> RDD:
    """Cached blocks: their rows as ``Ordered``, and each row's place in ``classes``."""
    width, sizes = encoding.width, [_combinations(group) for group in groups]

    def form(block: Block) -> tuple[Ordered, np.ndarray]:
        codes = [_codes(block.slots, group, width) for group in groups]
        return in_order(codes, sizes), np.searchsorted(classes, block.labels).astype(np.int32)

    return packed(vectors, encoding, form)


def _combinations(group: list[SlotColumn]) -> int:
    return math.prod(c.levels + 1 for c in group)


def _shares(blocks: RDD, groups: list[list[SlotColumn]], width: int, classes: int, rows: int) -> np.ndarray:
    """Share of the rows that have each slot and class."""

    def sums(own: Iterator[tuple[Ordered, np.ndarray]]) -> np.ndarray:
        totals = [np.zeros((_combinations(group), classes)) for group in groups]
        for block, labels in own:
            for total, codes in zip(totals, block.codes):
                np.add.at(total, (codes, labels), 1.0)
        return _by_slot(totals, groups, width)

    return summed(blocks, sums) / rows


def loss_sums(blocks: Iterable[Ordered], tables: list[np.ndarray]) -> tuple[float, list[np.ndarray]]:
    """Sum over rows of the log of their classes' total odds, and per group the sum of the
    classes' probabilities over the rows of each combination.

    ``tables`` has each combination's weights per class. Work on some rows at a time stays
    in the processor's cache.
    """
    classes, loss = tables[0].shape[1], 0.0
    total = np.zeros((sum(map(len, tables)), classes))
    # the last row stays 0: it fills up runs
    chances = np.zeros((BLOCK_ROWS + 1, classes), np.float32)
    for codes, order, starts, found in blocks:
        for first in range(0, len(codes[0]), PIECE):
            score = _scores((own[first : first + PIECE] for own in codes), tables)
            highest = score.max(axis=1, keepdims=True)
            score -= highest
            np.exp(score, out=score)
            norm = score.sum(axis=1, keepdims=True)
            loss += float((np.log(norm) + highest).sum(dtype=np.float64))
            np.divide(score, norm, out=chances[first : first + len(score)])
        runs = np.empty((len(order) // RUN, classes), np.float32)
        for first in range(0, len(order), PIECE):
            part = chances.take(order[first : first + PIECE], axis=0).reshape(-1, RUN, classes)
            np.add.reduce(part, axis=1, out=runs[first // RUN : first // RUN + len(part)])
        total[found] += np.add.reduceat(runs, starts, axis=0)
    return loss, np.split(total, np.cumsum([len(table) for table in tables])[:-1])


def _loss(blocks: RDD, groups: list[list[SlotColumn]], weights: np.ndarray, shares: np.ndarray, rows: int) -> tuple[float, np.ndarray]:
    """Mean loss over the rows and its gradient.

    Rows are scored in single precision and added up in double, with ``weights`` that
    single precision holds exactly.
    """
    shared = blocks.context.broadcast(weights.astype(np.float32))

    def sums(own: Iterator[tuple[Ordered, np.ndarray]]) -> np.ndarray:
        loss, totals = loss_sums((block for block, _ in own), _tables(shared.value, groups))
        found = _by_slot(totals, groups, len(shared.value))
        return np.vstack([found, np.full((1, found.shape[1]), loss)])

    total = summed(blocks, sums) / rows
    shared.destroy()
    return float(total[-1, 0] - (weights * shares).sum()), total[:-1] - shares


def _direction(gradient: np.ndarray, curvature: np.ndarray, steps: list, features: int) -> np.ndarray:
    """The L-BFGS direction, with ``curvature`` as first guess."""
    direction, factors = -gradient, []
    for moved, change, product in reversed(steps):
        factors.append((moved * direction).sum() / product)
        direction = direction - factors[-1] * change
    scale = 1.0 / features
    if steps:
        _, change, product = steps[-1]
        scale = product / (change * change / curvature).sum()
    direction = scale * direction / curvature
    for (moved, change, product), factor in zip(steps, reversed(factors)):
        direction = direction + moved * (factor - (change * direction).sum() / product)
    return direction


def fit_multinomial(
    vectors: DataFrame, encoding: Encoding, classes: Sequence[int], max_iter: int = 500, tol: float = 1e-6
) -> np.ndarray:
    """Weights per slot and class for slot-form ``vectors`` whose labels are ``classes``, in ascending order."""
    groups = _groups(encoding)
    blocks = _ordered(vectors, encoding, groups, np.array(classes, float))
    rows, features = encoding.training_rows, len(encoding.slot_columns) + 1
    try:
        shares = _shares(blocks, groups, encoding.width, len(classes), rows)
        # the constant slot has the share of each class
        curvature = shares + CHANCE * shares.sum(axis=1, keepdims=True) * shares[0]
        # viewing-time bins between the least and the greatest time may have no rows: their weights stay 0
        curvature[curvature == 0] = 1.0
        weights = np.zeros_like(shares)
        loss, gradient = _loss(blocks, groups, weights, shares, rows)
        losses, steps = [loss], []
        for _ in range(max_iter):
            direction = _direction(gradient, curvature, steps, features)
            slope, length = float((gradient * direction).sum()), 1.0
            if -slope <= 1e-12 * losses[0]:
                break
            while True:
                # as single precision holds them
                tried = (weights + length * direction).astype(np.float32).astype(float)
                found, new_gradient = _loss(blocks, groups, tried, shares, rows)
                if found <= loss + 1e-4 * length * slope or length < 1e-9:
                    break
                # the lowest point of the parabola through both losses and the slope
                length = float(np.clip(-slope * length**2 / 2 / (found - loss - length * slope), 0.1 * length, 0.5 * length))
            if found >= loss:
                break
            moved, change = tried - weights, new_gradient - gradient
            product = float((moved * change).sum())
            if product > 0:
                steps = [*steps, (moved, change, product)][-MEMORY:]
            weights, loss, gradient = tried, found, new_gradient
            losses.append(loss)
            if len(losses) > WINDOW and losses[-1 - WINDOW] - loss <= tol * losses[0]:
                break
    finally:
        blocks.unpersist()
    return weights - weights.mean(axis=1, keepdims=True)


def predicted_class(encoding: Encoding, weights: np.ndarray, classes: Sequence[int]) -> Column:
    """The class with the highest score for a slot-form row; the lower one wins ties."""
    width, groups, labels = encoding.width, _groups(encoding), np.array(classes, np.int32)
    shared = encoding.levels.sparkSession.sparkContext.broadcast(_tables(weights, groups))

    @F.pandas_udf("int")
    def best(slots: pd.DataFrame) -> pd.Series:
        table = slots.fillna(width).to_numpy(np.int32)
        found = np.empty(len(table), np.int32)
        for first in range(0, len(table), PIECE):
            part = table[first : first + PIECE]
            found[first : first + PIECE] = labels[_scores((_codes(part, g, width) for g in groups), shared.value).argmax(axis=1)]
        return pd.Series(found)

    return best(F.struct(F.lit(0).alias("constant"), *encoding.slot_columns))
