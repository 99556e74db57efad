"""Spreading documents over shards that are equal in bytes, tokens and rows.

Vector bin packing over bounded summaries: equal texts form groups, small groups are
gathered into cells by their hash, and groups larger than a cell are spread over several.
The few thousand cells, each a vector of bytes, tokens and rows, are placed largest
first, each in the shard with which its vector has the highest dot product of residual
capacity. The work of the driver depends on the number of cells, not on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience.session import checkpoint_folder

SHARDS = 8
CELLS = 4096


def place_cells(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each cell, given its loads (one column per dimension).

    After the placement, cells move or change places between the fullest and the
    emptiest shard for as long as that narrows their gap in the first dimension.
    """
    share = loads / np.maximum(loads.sum(axis=0), 1) * shards
    residual = np.ones((shards, loads.shape[1]))
    chosen = np.zeros(len(loads), dtype=np.int64)
    for cell in np.argsort(-share.max(axis=1), kind="stable"):
        chosen[cell] = np.argmax(residual @ share[cell])
        residual[chosen[cell]] -= share[cell]
    size = loads[:, 0]
    totals = np.bincount(chosen, weights=size, minlength=shards)
    for _ in range(64 * shards):
        full, empty = int(np.argmax(totals)), int(np.argmin(totals))
        gap = totals[full] - totals[empty]
        own, others = np.flatnonzero(chosen == full), np.flatnonzero(chosen == empty)
        others = others[np.argsort(size[others], kind="stable")]
        partner_sizes = np.concatenate([[0], size[others]])  # 0: the cell moves without a change
        place = np.clip(np.searchsorted(partner_sizes, size[own] - gap / 2), 0, len(partner_sizes) - 1)
        moved = size[own] - partner_sizes[place]
        left = np.where(moved > 0, np.abs(gap - 2 * moved), gap)
        if not len(left) or left.min() >= gap:
            break
        best = int(np.argmin(left))
        chosen[own[best]] = empty
        if place[best]:
            chosen[others[place[best] - 1]] = full
        totals[full] -= moved[best]
        totals[empty] += moved[best]
    return chosen


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS, cells: int = CELLS) -> DataFrame:
    """``(key, size, text_crc32, tokens, shard, slot)`` per row of ``docs``.

    ``size`` is the text's UTF-8 length plus 1 and ``tokens`` its number of runs without
    white space; a null text counts as empty. Shards are numbered from 0 and their sizes
    are nearly equal; ``slot`` numbers a shard's rows from 0 without gaps. Groups of
    equal texts stay together unless they exceed a cell's share of all rows, bytes or
    tokens. Repeated and null keys are ordinary rows; an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_folder(spark)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("id"),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        F.regexp_count(whole, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.xxhash64(whole).alias("group"),
    ).checkpoint()
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select(F.col("id").alias(key), "size", "text_crc32", "tokens", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # at most 3 * cells groups can exceed a cell's share of one of the three sums
    share = F.greatest(*(F.col(c) / max(total[c], 1) for c in ("size", "tokens", "rows"))) * cells
    large = rows.groupBy("group").agg(*sums).select("group", F.ceil(share).alias("parts")).where("parts > 1").collect()
    first, spread = cells, []
    for row in large:
        spread.append((row["group"], first, int(row["parts"])))
        first += int(row["parts"])
    spread_table = spark.createDataFrame(spread, "group long, first long, parts long")
    celled = rows.join(F.broadcast(spread_table), "group", "left").withColumn(
        "cell", F.coalesce(F.col("first") + F.pmod(F.xxhash64("id"), "parts"), F.pmod("group", F.lit(cells)))
    ).drop("group", "first", "parts")
    found = sorted(celled.groupBy("cell").agg(*sums).collect(), key=lambda r: r["cell"])
    chosen = place_cells(np.array([[r["size"], r["tokens"], r["rows"]] for r in found], dtype=np.float64), shards)
    filled, places = [0] * shards, []
    for row, shard in zip(found, chosen.tolist()):
        places.append((row["cell"], shard, filled[shard]))
        filled[shard] += row["rows"]
    order = Window.partitionBy("cell").orderBy("id", "text_crc32")
    return (
        celled.withColumn("within", F.row_number().over(order) - 1)
        .join(F.broadcast(spark.createDataFrame(places, "cell long, shard int, before long")), "cell")
        .select(F.col("id").alias(key), "size", "text_crc32", "tokens", "shard", (F.col("before") + F.col("within")).alias("slot"))
    )


def write_shards(docs: DataFrame, assigned: DataFrame, folder: str, key: str = "doc_id") -> None:
    """Write the documents as Parquet, one subfolder ``shard=N`` per shard. Keys must be unique."""
    docs.join(assigned.select(key, "shard"), key).write.partitionBy("shard").parquet(folder)
