"""A Merkle tree over a dataset, with a proof for every row.

Rows are the leaves of one tree per group, in key order; the roots of those trees are the
leaves of the tree above them. Every level hashes runs of neighbouring nodes. A proof needs
the siblings on the whole way up: each node first holds the segment to its parent, and
joining the nodes with themselves doubles the distance that every segment spans, so a tree
of height h needs about log2(h) joins. Leaves take part only in the last one, by runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience.llm.running import running_totals
from audience.session import checkpoint_folder

RUN = 16


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record's fields: ``-`` for null, else the UTF-8 length, a colon and the value."""
    text = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The digest at the end of a proof's path, beginning with ``leaf``."""
    return F.aggregate(path, leaf, lambda own, step: F.when(step.isNull(), own).otherwise(F.sha2(F.concat(step["left"], own, step["right"]), 256)))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level, left to right."""
    siblings = F.transform(path, lambda step: F.coalesce(F.concat(step["left"], step["right"]), F.lit("")))
    return F.sha2(F.array_join(siblings, ""), 256)


def _step(at: Column) -> Column:
    """The siblings of member ``at`` (from 0) of a row's run; null in a complete tree."""
    digests = F.transform("run", lambda node: node["digest"])
    left = F.array_join(F.slice(digests, F.lit(1), at), "")
    right = F.array_join(F.slice(digests, at + 2, F.lit(RUN)), "")
    return F.when(F.col("total") > 1, F.struct(left.alias("left"), right.alias("right")))


def _runs(nodes: DataFrame, *keep: str) -> DataFrame:
    """One row per parent: its own place, the nodes below it in order, and its digest.

    ``total`` is the number of nodes that a tree has on this level. A tree of one node is
    complete, and the node's digest passes up as it is.
    """
    runs = nodes.groupBy("tree", F.expr(f"place div {RUN}").alias("up_place")).agg(
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "digest", *keep))).alias("run")
    )
    joined = F.array_join(F.transform("run", lambda node: node["digest"]), "")
    return runs.withColumn(
        "digest", F.when(F.col("total") == 1, F.element_at("run", 1)["digest"]).otherwise(F.sha2(joined, 256))
    ).checkpoint()


def _parents(runs: DataFrame) -> DataFrame:
    return runs.select("tree", F.col("up_place").alias("place"), F.ceil(F.col("total") / RUN).alias("total"), "digest")


def _height(leaves: int) -> int:
    """The number of levels above so many leaves."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // RUN), height + 1
    return height


def _climb(nodes: DataFrame, level: int, top: int) -> tuple[list[DataFrame], DataFrame]:
    """Links between the nodes of ``level`` and their parents, and so on up to level ``top``;
    and the nodes of that level."""
    links = []
    for below in range(level, top):
        runs = _runs(nodes)
        members = runs.select("*", F.posexplode("run").alias("at", "node"))
        links.append(
            members.select(
                F.lit(below).alias("level"), "tree", "node.place",
                F.lit(below + 1).alias("up_level"), F.col("tree").alias("up_tree"), "up_place", F.array(_step(F.col("at"))).alias("path"),
            )
        )
        nodes = _parents(runs)
    return links, nodes


def _linked_to_root(links: DataFrame, distance: int) -> DataFrame:
    """Links whose segments span ``distance`` levels, or all up to the root, from links of one."""
    spanned = 1
    while spanned < distance:
        # only nodes so far up can be the end of a segment
        onward = links.where(F.col("level") > spanned).select(
            F.col("level").alias("up_level"), F.col("tree").alias("up_tree"), F.col("place").alias("up_place"),
            F.struct("up_level", "up_tree", "up_place", "path").alias("onward"),
        )
        links = links.join(onward, ["up_level", "up_tree", "up_place"], "left").select(
            "level", "tree", "place",
            *[F.coalesce(f"onward.{c}", c).alias(c) for c in ("up_level", "up_tree", "up_place")],
            F.when(F.col("onward").isNull(), F.col("path")).otherwise(F.concat("path", "onward.path")).alias("path"),
        ).checkpoint()
        spanned *= 2
    return links


def merkle_proofs(rows: DataFrame, key: str, group: str, leaf: str) -> DataFrame:
    """All columns of ``rows`` with ``subroot``, ``root`` and ``path``, the proof of ``leaf``.

    Leaves are in order of ``key``, then of their digests; groups in order of their UTF-8
    bytes; nulls come first in both. ``folded(leaf, path)`` gives the root; a step that
    hashes nothing is null. Rows that are equal in all columns are leaves of their own, and
    an empty table gives no rows. Up to 16 rows are held together, so they should carry
    keys and digests rather than texts.
    """
    checkpoint_folder(rows.sparkSession)
    leaves = rows.select(
        F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row"),
    ).checkpoint()
    leaves = running_totals(leaves, "tree", ["key", "digest"], F.lit(1)).withColumnRenamed("before", "place")
    runs = _runs(leaves, "row")
    largest = runs.agg(F.max("total")).first()[0]
    subtop = max(1, _height(largest or 0))
    links, subroots = _climb(_parents(runs), 1, subtop)
    # the trees' roots are the leaves of one more tree
    subroots = running_totals(subroots.select("tree", "place", "digest", F.lit("all").alias("above")), "above", ["tree"], F.lit(1))
    links.append(
        subroots.select(
            F.lit(subtop).alias("level"), "tree", "place", F.lit(subtop + 1).alias("up_level"), F.col("above").alias("up_tree"),
            F.col("before").alias("up_place"), F.expr("array(cast(null as struct<left: string, right: string>))").alias("path"),
        )
    )
    top = subtop + 1 + _height(subroots.count())
    upper, root = _climb(subroots.select(F.col("above").alias("tree"), F.col("before").alias("place"), "total", "digest"), subtop + 1, top)
    links = reduce(DataFrame.unionByName, links + upper)
    found = root.select("digest").first()
    paths = _linked_to_root(links, top - 1).where("level = 1").select("tree", F.col("place").alias("up_place"), F.col("path").alias("rest"))
    subroot = folded(F.col("digest"), F.slice("rest", 1, subtop - 1))
    return (
        runs.join(paths, ["tree", "up_place"])
        .withColumn("subroot", subroot)
        .select("*", F.posexplode("run").alias("at", "node"))
        .select(
            "node.row.*", "subroot", F.lit(found["digest"] if found else None).cast("string").alias("root"),
            F.concat(F.array(_step(F.col("at"))), "rest").alias("path"),
        )
    )
