"""Slot-form rows packed into blocks of numbers, for trainers that go over them many times.

A block holds some thousand rows as NumPy arrays. Each pass sums arrays over all blocks:
every task adds up its own blocks, and only those sums leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from operator import add
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.operators.encoding import Encoding

#: Rows of a block at most. Small blocks take longer: each costs some time besides that of its rows.
BLOCK_ROWS = 10_000
#: From so many partial sums on, executors add them up before the last ones are collected.
MANY_SUMS = 64
#: Partitions whose packed rows one task goes over, where there are more than cores.
TASK_PARTS = 8
#: Columns of slots are looked up together while they have at most so many combinations of levels.
COMBINATIONS = 1024


class Block(NamedTuple):
    """Rows of slots that hold a 1 (the width stands for an unseen level), value columns and labels."""

    slots: np.ndarray
    values: np.ndarray
    labels: np.ndarray


class SlotColumn(NamedTuple):
    """A column of slots: its place in a block, its first slot and its number of levels."""

    place: int
    first: int
    levels: int


def slot_groups(encoding: Encoding) -> list[list[SlotColumn]]:
    """The columns of slots, put together while their levels have few combinations, so that a row needs fewer look-ups.

    Columns with many levels come first; those with few then fill up the groups.
    """
    layout = {name: (first, levels) for name, first, levels in encoding.layout()}
    columns = [SlotColumn(i, *layout[name.removeprefix("slot_")]) for i, name in enumerate(encoding.slot_columns, start=1)]
    groups: list[list[SlotColumn]] = []
    for column in sorted(columns, key=lambda c: -c.levels):
        room = (g for g in groups if math.prod(c.levels + 1 for c in [*g, column]) <= COMBINATIONS)
        group = next(room, None)
        if group is None:
            groups.append([column])
        else:
            group.append(column)
    return groups


def combination_codes(slots: np.ndarray, group: list[SlotColumn], width: int) -> np.ndarray:
    """Number of each row's combination of levels; an unseen level, in slot ``width``, counts as a column's last."""
    codes = np.zeros(len(slots), np.int32)
    for place, first, levels in group:
        own = slots[:, place]
        codes = codes * (levels + 1) + np.where(own == width, levels, own - first)
    return codes


def combination_tables(weights: np.ndarray, groups: list[list[SlotColumn]]) -> list[np.ndarray]:
    """Per group, the sum of the weights of every combination; the first has the constant's too."""
    tables, unseen = [], np.zeros((1, weights.shape[1]), weights.dtype)
    for group in groups:
        table = unseen if tables else weights[:1]
        for _, first, levels in group:
            table = (table[:, None] + np.vstack([weights[first : first + levels], unseen])).reshape(-1, weights.shape[1])
        tables.append(table)
    return tables


def sums_by_slot(totals: list[np.ndarray], groups: list[list[SlotColumn]], width: int) -> np.ndarray:
    """Sums per slot from sums per combination."""
    found = np.zeros((width, totals[0].shape[1]))
    found[0] = totals[0].sum(axis=0)
    for total, group in zip(totals, groups):
        split = total.reshape(*[c.levels + 1 for c in group], -1)
        for axis, (_, first, levels) in enumerate(group):
            found[first : first + levels] = split.sum(axis=tuple(i for i in range(len(group)) if i != axis))[:levels]
    return found


def packed(vectors: DataFrame, encoding: Encoding, form: Callable[[Block], Any] = lambda block: block) -> RDD:
    """Labelled slot-form rows as cached blocks; rows without a value or label are left out.

    ``form`` turns each block into what the trainer goes over.
    """
    names, values = encoding.slot_columns, list(encoding.task.value_columns)
    width = encoding.width

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = [column[first : first + BLOCK_ROWS] for column in columns]
                slots = np.column_stack([np.zeros(len(part[0])), *part[: len(names)]]).astype(np.int32)
                numbers = np.column_stack(part[len(names) :]).astype(np.float64)
                yield pa.RecordBatch.from_pydict({"slots": [slots.tobytes()], "numbers": [numbers.tobytes()]})

    def block(row) -> Block:
        numbers = np.frombuffer(row.numbers).reshape(-1, len(values) + 1)
        return Block(np.frombuffer(row.slots, np.int32).reshape(len(numbers), -1), numbers[:, :-1], numbers[:, -1])

    plain = vectors.dropna(subset=[*values, "label"]).select(
        *[F.coalesce(name, F.lit(width)).alias(name) for name in names], *values, "label"
    )
    rows = plain.mapInArrow(pack, "slots binary, numbers binary").rdd
    parts, cores = rows.getNumPartitions(), rows.context.defaultParallelism
    # packed rows are small, and starting a task takes longer than going over those of one partition
    rows = rows.coalesce(max(cores, -(-parts // TASK_PARTS)))
    return rows.map(lambda row: form(block(row))).persist(StorageLevel.MEMORY_AND_DISK)


def summed(blocks: RDD, sums: Callable[[Iterator], np.ndarray]) -> np.ndarray:
    """The total of the arrays that ``sums`` gives for the blocks of each partition."""
    parts = blocks.mapPartitions(lambda own: [sums(own)])
    return parts.treeReduce(add) if parts.getNumPartitions() > MANY_SUMS else parts.reduce(add)
