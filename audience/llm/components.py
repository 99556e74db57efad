"""Connected components of a link graph, as repeated star contractions.

Every round is two grouped minimums and two joins over the edges, so no component is
ever gathered in one task: a hub with a very large number of neighbours is combined map
side, and its join partition can be split by adaptive execution. Edges are written to
the shared checkpoint folder after each round, which keeps plans short and lets a round
survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.session import checkpoint_folder


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node on the least node next to it.

    ``edges`` has columns ``node`` and ``other``. With ``larger_only`` the neighbours
    above the node are re-hung, otherwise those below it (and the node itself).
    """
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    # the second key gives the minimums a shuffle of their own after their aggregation;
    # adaptive execution can split the partition of a hub only between two such shuffles
    apart = F.xxhash64("node").alias("apart")
    joined = edges.select("*", apart).join(least.select("*", apart), ["node", "apart"])
    if larger_only:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; component is its least node.

    Links are undirected; repeated links, links of a node with itself and links with a
    null end change nothing. Nodes that have only such links are absent from the result.
    """
    checkpoint_folder(links.sparkSession)
    edges = (
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .where("a <> b")
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        large = _toward_minimum(both, larger_only=True)
        edges = _toward_minimum(large.select(F.col("a").alias("node"), F.col("b").alias("other")), larger_only=False)
        edges = edges.checkpoint()
    centres = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )


def linked_classes(items: DataFrame, found: DataFrame) -> DataFrame:
    """``(id, n_links, class_id)`` for every row of ``items``.

    ``items`` has one row per group of equal things: ``id``, its least key, and
    ``copies``, their number. ``found`` has rows ``(id, links, hook)``: a part of the
    links an item has, and an id that it reaches through them.
    """
    classes = connected_components(found, "id", "hook").withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(classes, "id")
    return items.groupBy("id").agg(F.sum("copies").alias("copies")).join(links, "id", "left").select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("class_id"),
    )
