"""Mixing sources to weights: targets, apportionment and what is taken of each document."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from audience.llm.mixing import apportion, mix_sources, mixed_passages, source_targets


def one_by_one(targets, seats, most):
    """The same apportionment with every seat given singly."""
    given = [0] * len(targets)
    for _ in range(seats):
        able = [i for i, t in enumerate(targets) if t > 0 and given[i] < most[i]]
        if not able:
            break
        given[max(able, key=lambda i: (targets[i] / (2 * given[i] + 1), -i))] += 1
    return given


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 60)), min_size=1, max_size=7), st.integers(0, 150))
def test_apportionment_gives_highest_quotients(sources, seats):
    targets, most = [float(t) for t, _ in sources], [m for _, m in sources]
    # a cap breaks the order of quotients given at once, so both ways are compared by their rule
    found = apportion(targets, seats, most)
    assert sum(found) == sum(one_by_one(targets, seats, most))
    free = [10**6] * len(targets)
    assert apportion(targets, seats, free) == one_by_one(targets, seats, free)


def test_targets_stop_at_the_limit():
    assert source_targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert source_targets([10, 1000, 90], [5, 2, 1], 3) == pytest.approx([30, 800, 270])
    assert source_targets([0, 0], [1, 1], 3) == [0, 0]
    assert source_targets([0, 8], [5, 2], 3) == [0, 8]


def documents(spark):
    """A hot source, small ones, a null one, long and empty texts."""
    rows = []
    for i in range(600):
        source = "hot" if i % 3 else (None, "b", "é", "tiny")[i // 3 % 4]
        words = 0 if i % 50 == 0 else 20_000 if i == 7 else 1 if source == "tiny" else i % 90 + 1
        rows.append((i, "\t ".join(["w w"] * words) if i % 100 else None, source, 5))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_sources_come_near_their_targets(spark):
    docs = documents(spark)
    found = mix_sources(docs).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    assert len(found) == 600
    taken, size, target = Counter(), Counter(), {}
    for r in found:
        taken[source[r["doc_id"]]] += r["taken"]
        size[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert all(r["source_size"] == size[source[r["doc_id"]]] for r in found)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= max(3, 0.005 * target[s]) for s in target)
    assert taken["tiny"] == 3 * size["tiny"]
    # neither row order nor partitioning matters
    again = mix_sources(docs.repartition(7, "text"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found))


def test_passages_make_up_what_is_taken(spark):
    docs = documents(spark)
    taken = {r["doc_id"]: r for r in mix_sources(docs, shards=10).collect()}
    words, times, shards = Counter(), defaultdict(Counter), Counter()
    for r in mixed_passages(docs, shards=10).collect():
        assert 0 <= r["first_word"] and r["words"] > 0 and r["first_word"] + r["words"] <= taken[r["doc_id"]]["size"]
        words[r["doc_id"]] += r["words"]
        times[r["doc_id"]][r["pass"], r["first_word"]] += 1
        shards[r["shard"]] += r["words"]
    assert all(words[i] == r["taken"] for i, r in taken.items())
    assert all(n == 1 for places in times.values() for n in places.values())
    assert set(shards) == set(range(10)) and max(shards.values()) - min(shards.values()) <= 0.02 * max(shards.values())


def test_odd_tables(spark, odd_documents):
    found = mix_sources(odd_documents, weights={"src0": 1.0}).collect()
    assert len(found) == odd_documents.count()
    assert mix_sources(odd_documents.limit(0)).count() == 0
    repeated = odd_documents.select("doc_id", "text", "source").unionByName(odd_documents.selectExpr("cast(null as long) as doc_id", "text", "source"))
    assert mix_sources(repeated).count() == 2 * len(found)
