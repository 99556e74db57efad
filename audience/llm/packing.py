"""Packing documents into fixed-length token sequences by minimum bin slack.

Documents are tokenised once. Their full windows are sequences already; what is left of
each is one piece shorter than a sequence. Only the number of pieces of each length, a
bounded table, decides the packing: the longest piece left is completed by the multiset
of lengths that comes closest to the capacity, found by subset sums over a bitset, and
the pattern is repeated as often as the counts allow. When no multiset comes close, a
piece is cut. Pieces then take their places by their rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from audience.session import checkpoint_folder

SEQUENCE = 2048
END_OF_DOCUMENT = 1
CUT = 128
RANK_CELLS = 64
#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """Token ids of a ``tokenizers`` file, most of them taken from its ranks, which is faster.

    The ranks lie beside the file, under the same name with the ending ``.tiktoken``. They
    know no special tokens, and their splitting fails on very long runs of white space, so
    texts with either go to the file's own tokenizer.
    """

    def __init__(self, path: str):
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranked = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> np.ndarray:
        if not any(token in text for token in self.special):
            try:
                return self.ranked.encode_to_numpy(text)
            except ValueError:  # its regular expressions gave up
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a ``tokenizers`` file, loaded once per process."""
    return Vocabulary(path)


def _cut_checks(data: bytes, cuts: range) -> tuple[list[int], list[int]]:
    """CRC-32 of what lies before and after each cut, given in ids."""
    heads, tails, check, last = [], [], 0, 0
    for cut in cuts:
        check = zlib.crc32(data[4 * last : 4 * cut], check)
        heads.append(check)
        tails.append(zlib.crc32(data[4 * cut :]))
        last = cut
    return heads, tails


def token_pieces(docs: DataFrame, key: str, text: str, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every document's ids cut at multiples of ``sequence``: one row per piece.

    ``heads`` and ``tails`` hold the checksums a shorter piece would have if it were cut
    at each multiple of ``CUT`` ids.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_vocabulary(vocabulary)
        for frame in frames:
            rows = []
            for key_, value in zip(frame["id"], frame["text"]):
                ids = np.append(encoder.ids(value or ""), END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(ids), sequence):
                    part = ids[start : start + sequence]
                    data = part.tobytes()
                    cuts = _cut_checks(data, range(CUT, len(part), CUT)) if len(part) < sequence else ([], [])
                    rows.append((key_, start, len(part), zlib.crc32(data), len(ids), *cuts))
            columns = zip(*rows) if rows else [[]] * 7
            yield pd.DataFrame(dict(zip(["id", "start", "length", "ids_crc32", "doc_tokens", "heads", "tails"], columns)))

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(
        cut, "id long, start long, length long, ids_crc32 long, doc_tokens long, heads array<long>, tails array<long>"
    )


def closest_fill(capacity: int, counts: dict[int, int]) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``capacity``.

    Bit n of ``reached`` says that some multiset of the lengths seen so far sums to n.
    """
    mask, reached, before = (1 << (capacity + 1)) - 1, 1, []
    for length in sorted((n for n, count in counts.items() if count and n <= capacity), reverse=True):
        before.append((length, reached))
        for _ in range(min(counts[length], capacity // length)):
            more = reached | (reached << length & mask)
            if more == reached:
                break
            reached = more
        if reached >> capacity:
            break
    left, taken = reached.bit_length() - 1, {}
    for length, earlier in reversed(before):
        while not earlier >> left & 1:
            left -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class _Stock:
    """Ranges of ranks of pieces that have a given length, whole or after a cut."""

    def __init__(self, counts: dict[int, int]):
        self.whole = {n: [(0, count)] for n, count in counts.items()}
        self.tails: dict[int, list] = defaultdict(list)  # (length before the cut, ranks, cut)
        self.counts = defaultdict(int, counts)
        self.uncut = defaultdict(int, counts)

    def take(self, length: int, number: int, uncut: bool = False) -> list[tuple[int, int, int, int]]:
        """(length before any cut, first rank, end rank, cut) of ``number`` pieces."""
        taken = []
        self.counts[length] -= number
        while number:
            if self.tails[length] and not uncut:
                origin, first, end, cut = self.tails[length].pop()
                rest = self.tails[length]
            else:
                (first, end), origin, cut = self.whole[length].pop(), length, 0
                rest = self.whole[length]
            used = min(number, end - first)
            if used < end - first:
                rest.append((origin, first + used, end, cut) if cut else (first + used, end))
            if not cut:
                self.uncut[length] -= used
            taken.append((origin, first, first + used, cut))
            number -= used
        return taken

    def add_tail(self, origin: int, first: int, end: int, cut: int) -> None:
        self.tails[origin - cut].append((origin, first, end, cut))
        self.counts[origin - cut] += end - first


def plan_sequences(counts: dict[int, int], sequence: int = SEQUENCE) -> tuple[list[tuple], int]:
    """Where pieces go, by length and rank, and the number of sequences.

    Each row says: of the pieces of ``length``, those ranked from ``first`` to before
    ``end`` have the ids from ``part_start`` on, ``part_length`` many, placed ``each`` to
    a sequence, the first of them as item ``item`` counted from sequence ``base``, the
    items of a sequence beginning at ``offset``.
    """
    stock, plan, base = _Stock(counts), [], 0

    def put(ranges: list, part_length: int | None, each: int, offset: int) -> None:
        item = 0
        for origin, first, end, cut in ranges:
            plan.append((origin, first, end, cut, part_length or origin - cut, item, each, base, offset))
            item += end - first

    while longest := max((n for n, count in stock.counts.items() if count), default=0):
        rest = dict(stock.counts)
        rest[longest] -= 1
        pattern = closest_fill(sequence - longest, rest)
        pattern[longest] = pattern.get(longest, 0) + 1
        slack = sequence - sum(n * k for n, k in pattern.items())
        head = slack // CUT * CUT
        cuttable = max((n for n, count in stock.uncut.items() if count and n > head and stock.counts[n] > pattern.get(n, 0)), default=0) if head else 0
        repeats = min(stock.counts[n] // (k + (n == cuttable)) for n, k in pattern.items())
        offset = 0
        if cuttable:
            repeats = min(repeats, stock.uncut[cuttable], stock.counts[cuttable] // (pattern.get(cuttable, 0) + 1))
            cut = stock.take(cuttable, repeats, uncut=True)
            put(cut, head, 1, 0)
            offset = head
        for length, each in pattern.items():
            put(stock.take(length, each * repeats), None, each, offset)
            offset += length * each
        if cuttable:
            for origin, first, end, _ in cut:
                stock.add_tail(origin, first, end, head)
        base += repeats
    return plan, base


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """``(key, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` per piece.

    A document's ids are those of its whole text and an end mark. Each id lies in one
    piece; a piece covers ``length`` ids from ``start`` on and lies at ``offset`` of its
    sequence. ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers. A null
    or empty text has the end mark only. Repeated and null keys are documents of their
    own. ``vocabulary`` is a ``tokenizers`` file that every executor can
    open, with its ranks beside it.
    """
    spark = docs.sparkSession
    checkpoint_folder(spark)
    pieces = token_pieces(docs, key, text, vocabulary, sequence).checkpoint()
    short = pieces.where(F.col("length") < sequence).withColumn("cell", F.pmod(F.xxhash64("id", "ids_crc32"), F.lit(RANK_CELLS)))
    cells = short.groupBy("length", "cell").agg(F.count("*").alias("n"))
    # at most sequence * RANK_CELLS rows
    earlier = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.select("length", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, sequences = plan_sequences(counts, sequence)
    places = spark.createDataFrame(
        plan,
        "length long, first long, end long, part_start long, part_length long, item long, each long, base long, at long",
    )
    ranked = short.join(F.broadcast(before), ["length", "cell"]).withColumn(
        "rank", F.col("before") + F.row_number().over(Window.partitionBy("length", "cell").orderBy("id", "start")) - 1
    )
    item = F.col("item") + F.col("rank") - F.col("first")
    cut = F.when(F.col("part_start") > 0, F.col("part_start")).otherwise(F.col("part_length"))
    placed = (
        ranked.join(F.broadcast(places), "length")
        .where("rank >= first and rank < end")
        .select(
            "id",
            (F.col("start") + F.col("part_start")).alias("start"),
            F.col("part_length").alias("length"),
            F.when(F.col("part_length") == F.col("length"), F.col("ids_crc32"))
            .when(F.col("part_start") > 0, F.try_element_at("tails", (cut / CUT).cast("int")))
            .otherwise(F.try_element_at("heads", (cut / CUT).cast("int"))).alias("ids_crc32"),
            "doc_tokens",
            (F.col("base") + F.floor(item / F.col("each"))).alias("sequence_id"),
            (F.col("at") + item % F.col("each") * F.col("part_length")).alias("offset"),
        )
    )
    full = pieces.where(F.col("length") == sequence).select(
        "id", "start", "length", "ids_crc32", "doc_tokens",
        (F.lit(sequences) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return placed.unionByName(full).withColumnRenamed("id", key)
