"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from audience.llm.manifest import folded, merkle_proofs, path_digest, record_digest
from audience.llm.running import running_totals


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes`` and each node's siblings on the way to it."""
    siblings, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for member in run:
                for leaf in below[member]:
                    siblings[leaf] += "".join(nodes[n] for n in run if n != member)
        below = [sum((below[n] for n in run), []) for run in runs]
        nodes = [digest(*(nodes[n] for n in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, None: 17, "é": 1}, {f"s{i}": 1 for i in range(20)}, {"x": 16, "y": 16 * 16 + 1}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i, group, f"{group}{i}", "kept") for group, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, origin string, value string, tree string").repartition(5)
    leaves = table.withColumn("leaf", record_digest(F.col("id"), F.col("value")))
    proofs = merkle_proofs(leaves, "id", "origin", "leaf")
    found = {
        (r["origin"], r["id"]): r
        for r in proofs.select("*", path_digest(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    }
    assert len(found) == len(rows)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    field = lambda text: f"{len(text.encode())}:{text}"
    own = {g: tree([digest(field(str(i)), field(f"{g}{i}")) for i in range(sizes[g])]) for g in groups}
    root, above = tree([own[g][0] for g in groups])
    for g, upper in zip(groups, above):
        for i, siblings in enumerate(own[g][1]):
            r = found[g, i]
            assert (r["subroot"], r["root"], r["again"], r["proof"], r["tree"]) == (own[g][0], root, root, digest(siblings, upper), "kept")


def test_changed_and_odd_rows(spark, odd_documents):
    leaves = odd_documents.unionByName(odd_documents).withColumn("leaf", record_digest(F.col("doc_id"), F.col("text")))
    proofs = merkle_proofs(leaves.select("doc_id", "source", "leaf"), "doc_id", "source", "leaf")
    changed = record_digest(F.col("doc_id"), F.lit("another text"))
    found = proofs.select((folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("own"), (folded(changed, F.col("path")) == F.col("root")).alias("other")).collect()
    assert len(found) == 2 * odd_documents.count() and all(r["own"] and not r["other"] for r in found)
    assert merkle_proofs(leaves.limit(0).select("doc_id", "source", "leaf"), "doc_id", "source", "leaf").count() == 0
    values = [r["leaf"] for r in spark.sql("select null as a, '' as b, 'é' as c").select(record_digest(F.col("a"), F.col("b"), F.col("c")).alias("leaf")).collect()]
    assert values == [digest("-0:2:é")]


def test_running_totals(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 'hot', concat('g', id % 40)) as part", "id % 7 as n").repartition(9)
    found = running_totals(rows, "part", ["id"], F.col("n")).collect()
    sums: dict = {}
    for r in sorted(found, key=lambda r: r["id"]):
        assert r["before"] == sums.get(r["part"], 0)
        sums[r["part"]] = r["before"] + r["n"]
    assert len(found) == 5000 and all(r["total"] == sums[r["part"]] for r in found)
