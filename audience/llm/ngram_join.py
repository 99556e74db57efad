"""Similarity join of texts on their word n-grams: MinHash bands, then exact sets.

Each text is reduced to MinHash values in bands; texts that agree on a whole band are
candidates. The number of bands and rows follows from the similarity and the recall
wanted. Only band hashes are shuffled for the search. The candidate graph is split into
groups, whose texts meet in blocks of bounded size and are compared on their full n-gram
sets. A group that holds together by chains of loosely alike texts meets band by band
instead, wherever that sends fewer texts than meeting as a whole. Equal texts are compared
once and counted by their number, and links are counted, never listed, so a large group
of copies makes no more rows than it has texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience.llm.components import connected_components, linked_classes
from audience.llm.grouping import key_groups, overlaps
from audience.llm.words import mixed, ngram_hashes, word_hashes
from audience.session import checkpoint_folder

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
HASHES = 256
BLOCK_TEXTS = 1024
BLOCK_WORDS = 1_000_000
MEETING = ["number", "place", "low", "high"]


def band_plan(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """(bands, rows): the longest bands with which at most ``hashes`` values reach ``recall``.

    A pair of the given similarity shares a band with probability
    ``1 - (1 - similarity ** rows) ** bands``; longer bands let fewer other pairs through.
    """
    plan = None
    for rows in range(1, hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= hashes:
            plan = (max(1, bands), rows)
    if plan is None:
        raise ValueError(f"{hashes} hashes can't reach a recall of {recall} at similarity {similarity}")
    return plan


def _signature(grams: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(grams), 1024):
        np.minimum(least, (grams[i : i + 1024, None] * factors + offsets).min(axis=0), out=least)
    return least


def signatures(docs: DataFrame, key: str, text: str, ngram: int, plan: tuple[int, int]) -> DataFrame:
    """``(id, words, same_a, same_b, bands)``: the word count, 128 bits that equal word
    sequences share, and one hash per band. Texts without words have no bands."""
    bands, rows = plan
    random = np.random.default_rng(20)
    factors = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64)
    weights = random.integers(0, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    numbers = np.arange(bands, dtype=np.uint64)

    def signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for value in frame["text"]:
                words = word_hashes(value)
                if not len(words):
                    found.append((0, 0, 0, []))
                    continue
                order = np.arange(1, len(words) + 1, dtype=np.uint64)
                same = [int(mixed(words * factors[0] + order * f).sum().view(np.int64)) for f in (offsets[0], offsets[1])]
                values = _signature(ngram_hashes(words, ngram), factors, offsets).reshape(bands, rows)
                band = mixed(mixed((values * weights).sum(axis=1)) + numbers).view(np.int64)
                found.append((len(words), *same, band))
            words_, a, b, band_ = zip(*found) if found else ((), (), (), ())
            yield pd.DataFrame({"id": frame["id"], "words": words_, "same_a": a, "same_b": b, "bands": band_})

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(
        signed, "id long, words long, same_a long, same_b long, bands array<long>"
    )


def _least_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id that each row and each column of a link matrix reaches through links."""
    none = np.iinfo(np.int64).max
    while True:
        lower_left = np.minimum(left, np.where(linked, right, none).min(axis=1))
        lower_right = np.minimum(right, np.where(linked, lower_left[:, None], none).min(axis=0))
        if np.array_equal(lower_left, left) and np.array_equal(lower_right, right):
            return left, right
        left, right = lower_left, lower_right


def _compared(ngram: int, similarity: float):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in key_groups(frames, MEETING):
            number, low, high = rows["number"][0], rows["low"][0], rows["high"][0]
            first = np.flatnonzero(rows["block"] == low)
            second = first if low == high else np.flatnonzero(rows["block"] == high)
            if not len(first) or not len(second):
                continue
            sets = [np.unique(ngram_hashes(word_hashes(t), ngram)) for t in rows["text"]]
            sizes = np.array([len(s) for s in sets], dtype=np.float64)
            common = overlaps([sets[i] for i in first], None if low == high else [sets[i] for i in second])
            linked = common / np.maximum(sizes[first, None] + sizes[second] - common, 1) >= similarity
            ids, copies = rows["id"], rows["copies"].astype(np.int64)
            linked &= ids[first, None] != ids[second]
            if number > 0:  # texts that share an earlier band have met there
                bands = np.stack(rows["bands"])
                for earlier in range(number):
                    linked &= bands[first, earlier, None] != bands[second, earlier]
            if not linked.any():
                continue
            hooks = _least_linked(linked, ids[first], ids[second])
            sides = [(first, linked, copies[second], hooks[0])]
            if low != high:
                sides.append((second, linked.T, copies[first], hooks[1]))
            for side, links, others, hook in sides:
                found = links.any(axis=1)
                yield pd.DataFrame({"id": ids[side], "links": links @ others, "hook": hook})[found]

    return compare


def _blocks(texts: int) -> Column:
    """Into how many blocks a group of rows with ``words`` is split.

    Up to 8 blocks spread the work of a group; beyond those, blocks are as large as
    memory allows, since every text is sent once per block.
    """
    spread = F.least(F.count("*") * 4 / texts, F.lit(8.0))
    return F.ceil(F.greatest(spread, F.count("*") / texts, F.sum("words") / BLOCK_WORDS)).cast("int")


def _meetings(members: DataFrame, texts: int) -> DataFrame:
    """Where each text meets others: ``(id, copies, number, place, blocks, bands)``.

    ``members`` are candidate texts with the ``component`` they belong to. A component
    meets as a whole (``number`` -1, ``bands`` null), or in each of its shared bands if
    that sends fewer texts.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), _blocks(texts).alias("blocks"))
    split = members.join(sizes.where("blocks > 1").select("component"), "component").select(
        "component", "id", "copies", "words", "bands", F.posexplode("bands").alias("number", "place")
    )
    shared = (
        split.groupBy("component", "number", "place")
        .agg(F.count("*").alias("n"), _blocks(texts).alias("blocks"))
        .where("n > 1")
    )
    by_band = shared.groupBy("component").agg(F.sum(F.col("n") * F.col("blocks")).alias("sent"))
    chosen = sizes.join(by_band, "component", "left").select(
        "component", "blocks", F.coalesce(F.col("sent") < F.col("n") * F.col("blocks"), F.lit(False)).alias("in_bands")
    ).checkpoint()
    whole = members.join(chosen.where("not in_bands"), "component").select(
        "id", "copies", F.lit(-1).alias("number"), F.col("component").alias("place"), "blocks",
        F.lit(None).cast("array<long>").alias("bands"),
    )
    in_bands = split.join(
        shared.join(chosen.where("in_bands").select("component"), "component").drop("n"), ["component", "number", "place"]
    )
    return whole.unionByName(in_bands.select("id", "copies", "number", "place", "blocks", "bands"))


def similar_texts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    ngram: int = NGRAM,
    recall: float = RECALL,
    hashes: int = HASHES,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """``(key, n_links, class_id, kept)`` per row of ``docs``.

    ``n_links`` counts the other rows whose word n-gram sets have a Jaccard similarity of
    at least ``similarity``; ``class_id`` is the least key reachable through links, and
    the row that holds it is ``kept``. A text with fewer than ``ngram`` words, but not
    none, is one n-gram. Null texts and texts without words link with nothing. Keys
    should be unique: rows that repeat a key count as copies of one document, whose
    links are those of all its texts; rows with a null key link with nothing and are
    kept. Other columns of ``docs`` are not read. At most about ``block_texts`` texts are
    compared with as many others at a time.
    """
    checkpoint_folder(docs.sparkSession)
    signed = signatures(docs, key, text, ngram, band_plan(similarity, recall, hashes)).checkpoint()
    real = signed.where("words > 0 and id is not null")
    texts = (
        real.groupBy("same_a", "same_b")
        .agg(F.min(F.struct("id", "words", "bands")).alias("first"), F.count("*").alias("copies"))
        .select("same_a", "same_b", "copies", "first.*")
        .checkpoint()
    )
    banded = texts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = banded.join(shared, "band").where("id <> least").select("id", "least")
    groups = connected_components(candidates, "id", "least")
    members = texts.join(groups, F.col("id") == F.col("node")).select("id", "words", "copies", "bands", "component")
    blocks = (
        docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .join(_meetings(members, block_texts), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id", "copies", "number", "place", "block", "bands", "text",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
        .repartition(*MEETING)
        .sortWithinPartitions(*MEETING)
    )
    found = blocks.mapInPandas(_compared(ngram, similarity), "id long, links long, hook long").checkpoint()
    # one row per different text, then one per document
    resolved = texts.select("same_a", "same_b", "id").join(linked_classes(texts.select("id", "copies"), found), "id")
    alone = signed.where("words = 0 or id is null").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("class_id")
    )
    return (
        real.select("id", "same_a", "same_b").join(resolved.drop("id"), ["same_a", "same_b"]).select("id", "n_links", "class_id")
        .unionByName(alone)
        .select(F.col("id").alias(key), "n_links", "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
    )
