"""Mixing sources to target weights, in blocks of equal numbers of words.

Every source's documents are laid end to end in an order that a seed decides, and that
line is cut into blocks of equal size. The mix is written in shards of as many blocks each.
Sainte-Lague apportionment gives the blocks of the shards to the sources one by one, always
to the source with the highest quotient of its target and twice its blocks so far plus one,
so each shard, and each run of shards, has whole numbers of blocks close to the weights.
Which blocks of a source these are follows from the seed: they are spread evenly over its
line, and a source that is taken more than once has every block taken that often before
any is taken once more.

Only the sources' sizes and quotas reach the driver.
"""

from __future__ import annotations

import heapq
import itertools
import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.llm.running import running_totals
from audience.session import checkpoint_folder

WEIGHTS = (5, 2, 1)
REPEATS = 3
SHARDS = 64
#: The smallest target makes this many blocks, unless words or MOST_BLOCKS forbid it.
FINENESS = 1000
#: Blocks of one source; their number times quotas fits a 64-bit integer.
MOST_BLOCKS = 1 << 30
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: Sequence[int], weights: Sequence[float], repeats: float) -> list[float]:
    """Each source's share of all words by weight, at most ``repeats`` times its size.

    What a source can't take is shared among the others by weight, until none is above.
    """
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    open_sources = [i for i, weight in enumerate(weights) if weight > 0]
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        above = [i for i in open_sources if left * weights[i] / total > repeats * sizes[i]]
        for i in above or open_sources:
            targets[i] = float(repeats * sizes[i]) if above else left * weights[i] / total
        left -= sum(targets[i] for i in above)
        open_sources = [i for i in open_sources if i not in above] if above else []
    return targets


def apportion(targets: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Seats per target by highest quotients target / (2 * seats so far + 1), none above ``most``.

    Quotients above a bound that can't exceed the seats are counted at once; only the last
    seats, about one per target, are given one by one. Ties go to the earlier target.
    """
    total, bound = sum(targets), 2 * seats - len(targets)
    given = [0] * len(targets)
    if bound > 0 and total > 0:
        given = [min(m, math.floor((t * bound / total + 1) / 2)) for t, m in zip(targets, most)]
    queue = [(-t / (2 * n + 1), i) for i, (t, n, m) in enumerate(zip(targets, given, most)) if t > 0 and n < m]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < most[i]:
            heapq.heappush(queue, (-targets[i] / (2 * given[i] + 1), i))
    return given


@dataclass(frozen=True)
class Source:
    """A source's words, its target, its number of blocks, and the blocks that each shard takes of it."""

    name: str | None
    size: int
    target: float
    blocks: int
    quotas: tuple[int, ...]


def plan_mix(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float] | Sequence[float],
    repeats: int = REPEATS, shards: int = SHARDS,
) -> tuple[int, list[Source]]:
    """The words of a block, and every source's target and quotas.

    ``weights`` names a weight for each source, or is a sequence that goes round the
    sources in code point order, null last. Blocks are small enough for the least target,
    so a source's words in the mix differ from its target by about a thousandth at most.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    if isinstance(weights, Mapping):
        own = [weights.get(name, 0) for name in names]
    else:
        own = [weights[i % len(weights)] for i in range(len(names))]
    targets = source_targets([sizes[name] for name in names], own, repeats)
    least = min((t for t in targets if t > 0), default=0)
    block = max(1, int(least / FINENESS), -(-max(sizes.values(), default=0) // MOST_BLOCKS))
    blocks = [-(-sizes[name] // block) for name in names]
    most = [repeats * n for n in blocks]
    seats = round(sum(targets) / block)
    # more seats never take one away, so a shard's quotas are differences
    totals = [[0] * len(names)] + [apportion(targets, seats * (k + 1) // shards, most) for k in range(shards)]
    quotas = [tuple(totals[k + 1][i] - totals[k][i] for k in range(shards)) for i in range(len(names))]
    return block, [Source(*each) for each in zip(names, (sizes[name] for name in names), targets, blocks, quotas)]


def _on_lines(
    docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], repeats: int, shards: int, seed: int,
    key: str, text: str, source: str,
) -> DataFrame:
    """Every row's id and size, its place ``before`` on its source's line, and the source's plan.

    All ``blocks`` are taken ``passes`` times; of one more pass, ``rest`` are taken.
    """
    spark = docs.sparkSession
    checkpoint_folder(spark)
    rows = docs.select(
        F.col(key).alias("id"),
        F.col(source).alias("source"),
        # null sources make a group of their own
        F.coalesce(F.concat(F.lit(":"), F.col(source).cast("string")), F.lit("")).alias("line"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), key).alias("drawn"),
    ).checkpoint()
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    block, sources = plan_mix(sizes, weights, repeats, shards)
    plan = []
    for s in sources:
        passes, rest = divmod(sum(s.quotas), max(s.blocks, 1))
        start = zlib.crc32(f"{seed}:{s.name}".encode()) % max(s.blocks, 1)
        ends = list(itertools.accumulate(s.quotas))
        plan.append(("" if s.name is None else f":{s.name}", s.size, s.target, block, s.blocks, passes, rest, start, ends))
    table = spark.createDataFrame(
        plan,
        "line string, source_size long, target double, block long, blocks long, passes long, rest long, start long, ends array<long>",
    )
    # the table has a row per source and came from the driver, so it fits a broadcast
    return running_totals(rows, "line", ["drawn", "id", "size"], F.col("size")).drop("total").join(F.broadcast(table), "line")


def _chosen(number: str) -> str:
    """How many of a source's first blocks the last pass takes: they are spread evenly."""
    return f"((({number}) * rest + start) div blocks)"


def _last_pass(position: str) -> str:
    """Words that the last pass takes of a source's line before a position."""
    full = f"({position}) div block"
    return f"({_chosen(full)} * block + ({position}) % block * ({_chosen(full + ' + 1')} - {_chosen(full)}))"


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float] = WEIGHTS, repeats: int = REPEATS,
    shards: int = SHARDS, seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """``(key, size, source_size, target, taken)`` per row of ``docs``.

    ``size`` is the text's number of words, runs without ASCII white space; a null or empty
    text has none. The mix has as many words as all texts together. ``taken`` counts the
    row's words in the mix, repeats included, and never exceeds ``repeats`` times its size.
    Null sources are one source; repeated and null keys are rows of their own; an empty
    table gives no rows. The result depends on the rows and the seed alone.
    """
    rows = _on_lines(docs, weights, repeats, shards, seed, key, text, source)
    last = f"{_last_pass('before + size')} - {_last_pass('before')}"
    taken = F.when(F.col("size") > 0, F.col("passes") * F.col("size") + F.expr(last)).otherwise(0)
    return rows.select(F.col("id").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_passages(
    docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float] = WEIGHTS, repeats: int = REPEATS,
    shards: int = SHARDS, seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """``(key, shard, pass, first_word, words)``: what each shard of the mix holds of each row.

    The passages of a row are parts of blocks, in word numbers from 0. Arguments are those
    of ``mix_sources``, whose ``taken`` is the sum of a row's ``words``.
    """
    rows = _on_lines(docs, weights, repeats, shards, seed, key, text, source).where("size > 0")
    number = F.explode(F.expr("sequence(before div block, (before + size - 1) div block)")).alias("number")
    copies = rows.select("*", number).select("*", F.explode(F.expr("sequence(0, passes)")).alias("pass"))
    taken = copies.where(f"pass < passes or {_chosen('number + 1')} > {_chosen('number')}")
    place = F.when(F.col("pass") < F.col("passes"), F.col("pass") * F.col("blocks") + F.col("number")).otherwise(
        F.expr(f"passes * blocks + {_chosen('number')}")
    )
    first = F.greatest(F.col("number") * F.col("block"), "before")
    end = F.least((F.col("number") + 1) * F.col("block"), F.col("before") + F.col("size"))
    return taken.withColumn("place", place).select(
        F.col("id").alias(key),
        F.size(F.filter("ends", lambda e: e <= F.col("place"))).alias("shard"),
        "pass",
        (first - F.col("before")).alias("first_word"),
        (end - first).alias("words"),
    )
