"""The fitted feature encoder of a task: level lists and viewing-time bins.

Fitting is one aggregation over the training rows: the distinct levels of every block
(grouped with map-side partial aggregation, so each task ships at most its own distinct
levels), each carrying the least and greatest truncated viewing time and the row count of
its rows. The levels are sorted, numbered and written as a table in the shared folder,
one partition per block, and rows are encoded by joins with it. Only the number of levels
per block and the viewing-time range reach the driver.

Encoded rows are held in *slot form*: for every block, the global 0-based slot of
the row's level (NULL when the level was not seen in training), plus the numeric
value slots. A row touches at most a dozen slots, so the slot form is a compact,
columnar stand-in for a sparse vector. Dense arrays, wide indicator tables and
``pyspark.ml`` vectors are all projections of it, and trainers aggregate over it
with ordinary grouped sums.

Level lookups are hash joins against the fitted level tables, broadcast when a
block's level count is under a bound and shuffled otherwise.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from functools import reduce
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience.functions.literals import double_array
from audience.operators.rows import prepared_rows
from audience.schema import VIEWTIME_BINS
from audience.session import checkpoint_folder, job_folder
from audience.tasks import FEATURE_BLOCKS, NUMBER, TEXT, Block, Task

VIEWTIME = "viewtime"
CONSTANT = "const"
#: Dense vectors up to this width are filled in batches of 10,000 rows, 80 MB each.
BATCH_WIDTH = 1000

def bin_edges(lo: int, hi: int, bins: int = VIEWTIME_BINS) -> tuple[float, ...]:
    """Inner edges of equal-width bins over ``[lo, hi]``, ``k * step + lo`` for k = 1..bins-1.

    A zero-width range is first widened by 0.1% of its value (0.001 at zero) on
    each side. The order of floating-point operations is part of the definition.
    """
    low, high = float(lo), float(hi)
    if lo == hi:
        widen = 0.001 * abs(low) if lo != 0 else 0.001
        low, high = low - widen, high + widen
    step = (high - low) / bins
    return tuple(k * step + low for k in range(1, bins))


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Number of inner edges strictly below ``value``: right-closed bins 0..len(edges).

    Written as a sum of comparisons against literal edges so that it stays inside
    generated code.
    """
    terms = [F.when(F.lit(float(e)) < value, F.lit(1)).otherwise(F.lit(0)) for e in edges]
    return reduce(lambda a, b: a + b, terms).cast("int")


def one_hot_array(position: Column, width: int) -> Column:
    """``array<double>`` of ``width`` zeros with a one at ``position`` (all zeros if NULL)."""
    zeros = F.array_repeat(F.lit(0.0), width)
    hot = F.concat(
        F.array_repeat(F.lit(0.0), position),
        F.array(F.lit(1.0)),
        F.array_repeat(F.lit(0.0), F.lit(width - 1) - position),
    )
    return F.when(position.isNull(), zeros).otherwise(hot)


@dataclass(frozen=True)
class Encoding:
    """Levels and bin edges of a task, fitted on its training rows."""

    task: Task
    lo: int
    hi: int
    edges: tuple[float, ...]
    widths: dict
    training_rows: int
    # Rows (block, text, number, position): the numbered levels of every block.
    levels: DataFrame = field(compare=False, repr=False)
    # Column expressions built once per encoding and reused across training steps.
    _columns: dict = field(default_factory=dict, compare=False, repr=False)

    # ----- layout -------------------------------------------------------------

    def layout(self) -> list[tuple[str, int, int]]:
        """``(name, first slot, width)`` of each layout part, in slot order."""
        parts = [(CONSTANT, 0, 1)]
        offset = 1
        for name in self.task.value_columns:
            parts.append((name, offset, 1))
            offset += 1
        for block in self.task.leading_blocks:
            parts.append((block.name, offset, self.widths[block.name]))
            offset += self.widths[block.name]
        parts.append((VIEWTIME, offset, VIEWTIME_BINS))
        offset += VIEWTIME_BINS
        for block in FEATURE_BLOCKS:
            parts.append((block.name, offset, self.widths[block.name]))
            offset += self.widths[block.name]
        return parts

    @property
    def width(self) -> int:
        _, first, size = self.layout()[-1]
        return first + size

    def offset(self, name: str) -> int:
        return {n: first for n, first, _ in self.layout()}[name]

    def block_width(self, name: str) -> int:
        return {n: size for n, _, size in self.layout()}[name]

    @property
    def slot_columns(self) -> list[str]:
        """Slot-form indicator columns, in layout order."""
        names = [b.name for b in self.task.leading_blocks] + [VIEWTIME] + [b.name for b in FEATURE_BLOCKS]
        return [f"slot_{n}" for n in names]

    def value_terms(self) -> list[tuple[int, Column]]:
        """``(slot, value)`` of the numeric slots: the constant 1, then value columns."""
        terms = [(0, F.lit(1.0))]
        for i, name in enumerate(self.task.value_columns, start=1):
            terms.append((i, F.col(name).cast("double")))
        return terms

    # ----- encoding -----------------------------------------------------------

    def bin_of(self, value: Column) -> Column:
        return bin_number(value, self.edges)

    def _lookup(self, block: Block) -> DataFrame:
        """``(__level, slot_<block>)``, read from the block's own partition of the level table."""
        return self.levels.where(F.col("block") == block.name).select(
            F.col(block.kind).alias("__level"),
            (F.col("position") + F.lit(self.offset(block.name))).cast("int").alias(f"slot_{block.name}"),
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the slot-form columns to log rows (derived columns are added as needed)."""
        if "viewtime_min" not in rows.columns:
            rows = prepared_rows(rows)
        out = rows.withColumn(
            f"slot_{VIEWTIME}", (F.lit(self.offset(VIEWTIME)) + self.bin_of(F.col("viewtime_min"))).cast("int")
        )
        for block in self.task.blocks:
            out = (
                out.withColumn("__level", block.key())
                .join(self._lookup(block), on="__level", how="left")
                .drop("__level")
            )
        return out

    def slot_vectors(self, rows: DataFrame, label: bool) -> DataFrame:
        """Compact slot form: record_id, optional label, value columns, slot columns."""
        encoded = self.encode(rows)
        cols = [F.col("record_id")]
        if label:
            cols.append(self.task.label().alias("label"))
        cols += [F.col(c) for c in self.task.value_columns]
        cols += [F.col(c) for c in self.slot_columns]
        return encoded.select(*cols)

    # ----- projections of the slot form ---------------------------------------

    def dense_features(self) -> Column:
        """The full feature vector as ``array<double>`` of width ``self.width``.

        Vectors are filled a batch of rows at a time. Very wide ones, of which a batch
        would not fit in memory, are put together row by row from the value slots and
        one one-hot array per block (all zeros for an unseen level).
        """
        if self.width <= BATCH_WIDTH:
            return self._batch_features()
        parts = [F.array(*[value for _, value in self.value_terms()])]
        for name, first, size in self.layout():
            if name == CONSTANT or name in self.task.value_columns:
                continue
            parts.append(one_hot_array(F.col(f"slot_{name}") - F.lit(first), size))
        return F.concat(*parts)

    def _batch_features(self) -> Column:
        width, numbers = self.width, len(self.value_terms())

        @F.arrow_udf("array<double>")
        def filled(entries: pa.Array) -> pa.Array:
            columns, rows = entries.flatten(), len(entries)
            vectors, missing = np.zeros((rows, width)), None
            for place, column in enumerate(columns[:numbers]):
                vectors[:, place] = column.fill_null(0.0).to_numpy(zero_copy_only=False)
                if column.null_count:
                    missing = np.zeros((rows, width), bool) if missing is None else missing
                    missing[:, place] = column.is_null().to_numpy(zero_copy_only=False)
            for column in columns[numbers:]:
                slots = column.fill_null(-1).to_numpy(zero_copy_only=False)
                seen = np.flatnonzero(slots >= 0)
                vectors[seen, slots[seen]] = 1.0
            values = pa.array(vectors.ravel(), mask=None if missing is None else missing.ravel())
            return pa.ListArray.from_arrays(np.arange(0, rows * width + 1, width, dtype=np.int32), values)

        entries = [value.alias(f"value_{slot}") for slot, value in self.value_terms()]
        return filled(F.struct(*entries, *self.slot_columns))

    def margin(self, weights: Sequence[float]) -> Column:
        """``w · x`` of a slot-form row."""
        w = [float(x) for x in weights]
        if len(w) != self.width:
            raise ValueError(f"expected {self.width} weights, got {len(w)}")
        return self.margin_of(double_array(self.levels.sparkSession, w))

    def margin_of(self, weights: Column) -> Column:
        """``w · x`` with the weights read from an ``array<double>`` column.

        Every weight is looked up in that one array, so successive weight vectors
        reuse the same generated code.
        """
        terms = [F.get(weights, F.lit(slot)) * value for slot, value in self.value_terms()]
        terms += [F.coalesce(F.get(weights, F.col(c)), F.lit(0.0)) for c in self.slot_columns]
        return reduce(lambda a, b: a + b, terms)

    def _entries(self, factors: int) -> Column:
        """Array of ``(slot, value...)`` structs per row, values multiplied by the
        ``__scale_i`` columns when ``factors`` > 0; built once per factor count."""
        key = ("entries", factors)
        if key not in self._columns:
            names = [f"value_{i}" for i in range(factors)] if factors else ["value"]
            base = [(F.lit(slot), value) for slot, value in self.value_terms()]
            base += [(F.col(c), F.lit(1.0)) for c in self.slot_columns]
            entries = []
            for slot, value in base:
                fields = [slot.cast("int").alias("slot")]
                if factors:
                    fields += [(value * F.col(f"__scale_{i}")).alias(name) for i, name in enumerate(names)]
                else:
                    fields.append(value.alias("value"))
                entries.append(F.struct(*fields))
            self._columns[key] = F.array(*entries)
        return self._columns[key]

    def exploded_slots(
        self,
        vectors: DataFrame,
        scale: Column | None = None,
        keep: tuple[str, ...] = (),
        scales: Sequence[Column] = (),
    ) -> DataFrame:
        """One row per non-zero ``(slot, value)`` entry of each slot-form row.

        ``scale`` multiplies every value (column ``value``); several ``scales`` give
        columns ``value_0``, ``value_1``, ... Factors are evaluated once per row, in
        a projection below the explode, so an expensive per-row factor (such as a
        residual) is not repeated per entry.
        """
        factors = list(scales) if scales else ([scale] if scale is not None else [])
        cols = [F.col(c) for c in keep] + [F.col(c) for c in self.task.value_columns] + [
            F.col(c) for c in self.slot_columns
        ]
        cols += [f.alias(f"__scale_{i}") for i, f in enumerate(factors)]
        inner = [f"value_{i}" for i in range(len(factors))] if factors else ["value"]
        outer = inner if scales else ["value"]
        out = [F.col(c) for c in keep] + [F.col("e.slot").alias("slot")]
        out += [F.col(f"e.{a}").alias(b) for a, b in zip(inner, outer)]
        return (
            vectors.select(*cols)
            .select(*[F.col(c) for c in keep], F.explode(self._entries(len(factors))).alias("e"))
            .where(F.col("e.slot").isNotNull())
            .select(*out)
        )

    def level_values(self, block: Block) -> list:
        """The levels of one block in order, for tables that have a column for each."""
        found = self.levels.where(F.col("block") == block.name).orderBy("position").select(block.kind).collect()
        return [row[0] for row in found]

    def wide_indicators(self) -> list[Column]:
        """One 0/1 column per indicator slot, named ``block#level``.

        Names that differ only in case would clash in a saved table; each of those gets
        its position in the block as a suffix.
        """
        blocks = {b.name: b for b in self.task.blocks}
        named = []
        for name, first, size in self.layout():
            if name == CONSTANT or name in self.task.value_columns:
                continue
            labels = range(size) if name == VIEWTIME else self.level_values(blocks[name])
            named += [(f"{name}#{level}", name, first + k, k) for k, level in enumerate(labels)]
        alike = Counter(column.lower() for column, *_ in named)
        taken = set(alike)
        cols = []
        for column, name, slot, k in named:
            if alike[column.lower()] > 1:
                column = f"{column}~{k}"
                while column.lower() in taken:
                    column += "~"
                taken.add(column.lower())
            cols.append(F.coalesce((F.col(f"slot_{name}") == F.lit(slot)).cast("int"), F.lit(0)).alias(column))
        return cols

    def level_table(self) -> DataFrame:
        """``(block, level, position)`` with level as text, NULL for the blank level."""
        level = F.coalesce(F.nullif("text", F.lit("")), F.col("number").cast("string"))
        return self.levels.select("block", level.alias("level"), F.col("position").cast("int").alias("position"))


def fit_bins(training: DataFrame) -> tuple[int, int, tuple[float, ...]]:
    """``(least, greatest, inner edges)`` of the training rows' truncated viewing times."""
    lo, hi = training.agg(F.min("viewtime_min"), F.max("viewtime_min")).first()
    if lo is None:
        raise ValueError("there are no training rows")
    return int(lo), int(hi), bin_edges(int(lo), int(hi))


def _numbered(levels: DataFrame) -> DataFrame:
    """Add each level's ``position`` in its block, without gathering a block in one task.

    Levels are sorted over all partitions; a level's position is its place in its
    partition plus the number of the block's levels in earlier ones. Text sorts by code
    point ("10" before "2", the blank level first), numbers by value.
    """
    order = ["block", "text", F.asc_nulls_last("number")]
    checkpoint_folder(levels.sparkSession)
    placed = (
        levels.orderBy(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).checkpoint()
    )
    # one row per block and partition
    parts = placed.groupBy("block", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("block").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("block", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(before, ["block", "part"]).withColumn("position", F.col("before") + F.col("place") - F.col("first"))


def fit_encoding(training: DataFrame, task: Task) -> Encoding:
    """Fit levels and viewing-time bins of ``task`` on its training rows.

    Raises ``ValueError`` when there are no training rows.
    """
    if "viewtime_min" not in training.columns:
        training = prepared_rows(training)
    entries = []
    for block in task.blocks:
        key = block.key()
        entries.append(
            F.struct(
                F.lit(block.name).alias("block"),
                (key if block.kind == TEXT else F.lit(None).cast("string")).alias("text"),
                (key if block.kind == NUMBER else F.lit(None).cast("bigint")).alias("number"),
            )
        )
    pairs = (
        training.select(F.explode(F.array(*entries)).alias("p"), "viewtime_min")
        .groupBy("p.block", "p.text", "p.number")
        .agg(F.min("viewtime_min").alias("lo"), F.max("viewtime_min").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    spark = training.sparkSession
    folder = job_folder(spark, "levels")
    _numbered(pairs).select("block", "text", "number", "position", "lo", "hi", "n").write.partitionBy("block").parquet(folder)
    schema = "text string, number bigint, position bigint, lo bigint, hi bigint, n bigint, block string"
    table = spark.read.schema(schema).parquet(folder)
    found = {
        row["block"]: row
        for row in table.groupBy("block").agg(
            F.count_if(F.col("text").isNotNull() | F.col("number").isNotNull()).alias("width"),
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"),
        ).collect()
    }
    if not found:
        raise ValueError(f"the {task.name} task has no training rows")
    lo, hi = int(min(r["lo"] for r in found.values())), int(max(r["hi"] for r in found.values()))
    return Encoding(
        task=task,
        lo=lo,
        hi=hi,
        edges=bin_edges(lo, hi),
        widths={b.name: int(found[b.name]["width"]) for b in task.blocks},
        training_rows=int(found[task.blocks[0].name]["n"]),
        levels=table.where(F.coalesce(F.col("text"), F.col("number").cast("string")).isNotNull()).select("block", "text", "number", "position"),
    )
