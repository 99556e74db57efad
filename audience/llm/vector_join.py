"""Near-duplicate vectors by spherical-cap filters.

Filter directions form a structured random product code: after a fixed random rotation
a vector is cut in two halves, each half is compared with random codewords, whose number
grows with the table, and every pair of codewords is one direction. Decoding the two
sorted score lists finds all directions whose cap holds the vector without scoring each pair.
Vectors that share a cap meet, and their cosine is verified in double precision. A pair
that shares several caps counts in the first only. Equal vectors are searched once, and
caps with very many vectors are cut into blocks, so links are counted but never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.llm.components import linked_classes
from audience.llm.grouping import key_groups, link_labels, overlaps
from audience.session import checkpoint_folder

COSINE = 0.9
#: Fewest codewords of a half, and the vectors that a cap should hold on average.
LEAST_CODEWORDS = 256
VECTORS_PER_CAP = 512
#: Caps that two vectors at the least cosine should share on average; one in a hundred such pairs or fewer share none.
SHARED_CAPS = 6.5
BLOCK_VECTORS = 1024
#: Tables of caps up to this size, some tens of megabytes, are sent to all executors.
BROADCAST_CAPS = 1 << 20


@cache
def _code(length: int, codewords: int) -> tuple[np.ndarray, np.ndarray]:
    """Two (length x codewords) matrices: rotation and codewords of each half."""
    random = np.random.default_rng(length)
    rotation, _ = np.linalg.qr(random.normal(size=(length, length)))
    halves = []
    for part in np.array_split(rotation, 2, axis=1):
        if part.shape[1] > 1:
            words = random.normal(size=(part.shape[1], codewords))
            words /= np.linalg.norm(words, axis=0)
        else:  # a line has two directions, a point one
            words = np.array([[1.0, -1.0]]) if part.shape[1] else np.zeros((0, 1))
        halves.append(part @ words)
    return halves[0], halves[1]


@cache
def _leading_pairs(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank pairs of two sorted lists among which the ``count`` largest sums must lie."""
    pairs = [(i, j) for i in range(count) for j in range(count // (i + 1))]
    return tuple(np.array(p) for p in zip(*pairs))


def code_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """(codewords, caps per vector) for so many vectors.

    Directions grow with the vectors, so that a cap holds about as many at every size. More
    directions have smaller caps, which two near vectors share less often; the caps per
    vector make up for that.
    """
    normal, codewords = NormalDist(), LEAST_CODEWORDS
    while True:
        caps = 1
        while True:
            height = normal.inv_cdf(1 - caps / codewords**2)
            together = 1 - normal.cdf(height * ((1 - cosine) / (1 + cosine)) ** 0.5)
            if caps * together >= SHARED_CAPS or 2 * caps >= codewords**2:
                break
            caps += 1
        if vectors * caps <= VECTORS_PER_CAP * codewords**2:
            return codewords, caps
        codewords *= 2


def cap_filters(vectors: np.ndarray, codewords: int, expected: int) -> list[np.ndarray]:
    """For each unit vector the sorted numbers of all caps that hold it.

    The caps' height is set so that a random vector lies in ``expected`` of them. Where
    a vector lies in fewer, its own height is lowered to its ``expected``-th best
    direction, so none goes unsearched.
    """
    length = vectors.shape[1]
    height = NormalDist().inv_cdf(1 - expected / codewords**2) * (2 / length) ** 0.5
    first, second = (vectors @ half for half in _code(length, codewords))
    by_first, by_second = np.argsort(-first, axis=1), np.argsort(-second, axis=1)
    first, second = np.take_along_axis(first, by_first, 1), np.take_along_axis(second, by_second, 1)
    i, j = _leading_pairs(expected)
    there = (i < first.shape[1]) & (j < second.shape[1])
    leading, last = first[:, i[there]] + second[:, j[there]], min(expected, int(there.sum())) - 1
    enough = -np.partition(-leading, last, axis=1)[:, last]
    found = []
    for a, b, ia, ib, least in zip(first, second, by_first, by_second, np.minimum(enough, height) - 1e-12):
        a = a[: np.searchsorted(-a, b[0] - least, side="right")]
        counts = np.searchsorted(-b, a - least, side="right")
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found.append(np.sort(np.repeat(ia[: len(a)], counts) * codewords + ib[within]))
    return found


def _unit(vector) -> np.ndarray | None:
    """The vector scaled to length 1 in double precision; None where it has no direction."""
    if vector is None:
        return None
    values = np.array([np.nan if x is None else x for x in vector] if getattr(vector, "dtype", None) == object else vector, dtype=np.float64)
    if not len(values) or not np.isfinite(values).all() or not values.any():
        return None
    values = values / np.abs(values).max()
    return values / np.linalg.norm(values)


def _filtered(frames: Iterator[pd.DataFrame], codewords: int, expected: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        units = [_unit(v) for v in frame["vector"]]
        caps: list = [None] * len(units)
        lengths = np.array([0 if u is None else len(u) for u in units])
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            # vectors of different lengths never meet: the cap's number also holds the length
            for row, own in zip(rows, cap_filters(np.stack([units[r] for r in rows]), codewords, expected)):
                caps[row] = own + int(length) * codewords**2
        yield pd.DataFrame({"id": frame["id"], "copies": frame["copies"], "vector": frame["vector"], "caps": caps})


def _verified(cosine: float):
    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in key_groups(frames, ["cap", "low", "high"]):
            ids, cap = rows["id"], rows["cap"][0]
            units = np.stack([_unit(v) for v in rows["vector"]])
            linked = units @ units.T >= cosine
            linked &= ids[:, None] != ids
            if rows["low"][0] != rows["high"][0]:
                linked &= rows["block"][:, None] != rows["block"]
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)]
            earlier = [c[: np.searchsorted(c, cap)] for c in rows["caps"][some]]
            linked &= overlaps(earlier) == 0
            ids = ids[some]
            found = linked.any(axis=1)
            if found.any():
                yield pd.DataFrame(
                    {"id": ids, "links": linked @ rows["copies"][some].astype(np.int64), "hook": link_labels(linked, ids)}
                )[found]

    return verify


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``(key, n_links, component_id, kept)`` per row of ``vectors``.

    ``n_links`` counts the other rows found with a cosine of at least ``cosine``,
    ``component_id`` is the least key reachable through links, and the row that holds it
    is ``kept``. Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing, as do rows with a null key and vectors of different
    lengths. Rows that repeat a key count as copies of one item. Other columns are not
    read.
    """
    checkpoint_folder(vectors.sparkSession)
    codewords, expected = code_plan(vectors.count(), cosine)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).select(
        "id", "vector", F.xxhash64("vector").alias("same_a"), F.xxhash64(F.lit(1), "vector").alias("same_b")
    )
    distinct = rows.where("id is not null").groupBy("same_a", "same_b").agg(
        F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies")
    )
    items = (
        distinct.select(F.col("first.id").alias("id"), "copies", F.col("first.vector").alias("vector"))
        .mapInPandas(lambda frames: _filtered(frames, codewords, expected), f"id long, copies long, vector {vectors.schema[vector].dataType.simpleString()}, caps array<long>")
        .where("caps is not null")
        .checkpoint()
    )
    # at most one row per direction of the code, however many vectors there are
    shared = (
        items.select(F.explode("caps").alias("cap")).groupBy("cap").agg(F.count("*").alias("n")).where("n > 1")
        .select("cap", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks"))
    )
    if codewords**2 <= BROADCAST_CAPS:
        shared = F.broadcast(shared)
    meetings = (
        items.withColumn("cap", F.explode("caps"))
        .join(shared, "cap")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "cap", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "id", "copies", "block", "vector", "caps",
        )
        .repartition("cap", "low", "high")
        .sortWithinPartitions("cap", "low", "high")
    )
    found = meetings.mapInPandas(_verified(cosine), "id long, links long, hook long").checkpoint()
    resolved = linked_classes(items.select("id", "copies"), found).withColumnRenamed("id", "first_id")
    groups = distinct.select("same_a", "same_b", F.col("first.id").alias("first_id")).join(resolved, "first_id")
    return rows.select("id", F.when(F.col("id").isNotNull(), F.col("same_a")).alias("same_a"), "same_b").join(
        groups, ["same_a", "same_b"], "left"
    ).select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("class_id", "id").alias("component_id"),
        F.coalesce("class_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )
