"""Near-duplicate texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience.llm.components import connected_components
from audience.llm.ngram_join import _meetings, band_plan, similar_texts
from audience.llm.vector_join import cap_filters, code_plan, similar_vectors
from tests.llm.conftest import sentence


def reached(links: dict) -> dict:
    """The least key reachable from each key."""
    least = {k: k for k in links}
    while True:
        lower = {k: min([least[k], *(least[n] for n in links[k])]) for k in links}
        if lower == least:
            return least
        least = lower


def grams(text) -> set:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_texts_match_all_pairs(spark):
    texts = []
    for seed in range(12):
        words = sentence(seed, 90).split()
        texts += [" ".join(words), "  ".join(words).upper()]
        for changed in (1, 2, 3, 8):
            texts.append(" ".join("new" if changed and i % (90 // changed) == 7 else w for i, w in enumerate(words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [grams(t) for t in texts]
    links = {i: {j for j in range(len(texts)) if i != j and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8} for i in range(len(texts))}
    least = reached(links)
    found = {r["doc_id"]: (r["n_links"], r["class_id"], r["kept"]) for r in similar_texts(docs).collect()}
    assert found == {i: (len(links[i]), least[i], least[i] == i) for i in links}


def test_large_groups_in_blocks_match_all_pairs(spark):
    """A tight group meets as a whole, a chain of texts that drift apart band by band."""
    base = sentence(40, 80).split()
    tight = [" ".join("new%d" % n if i == n % 80 else w for i, w in enumerate(base)) for n in range(60)]
    words = sentence(41, 700).split()
    chain = [" ".join(words[n : n + 60]) for n in range(0, 600, 3)]
    texts = tight + chain + chain[:5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [grams(t) for t in texts]
    links = {i: {j for j in range(len(texts)) if i != j and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8} for i in range(len(texts))}
    least = reached(links)
    found = {r["doc_id"]: (r["n_links"], r["class_id"]) for r in similar_texts(docs, block_texts=16).collect()}
    assert found == {i: (len(links[i]), least[i]) for i in links}


def test_a_chain_meets_band_by_band(spark):
    rows = [(i, 10, 1, [i // 2, 1000 + (i + 1) // 2], 0) for i in range(200)]
    rows += [(i, 10, 1, [-1, -2], 500) for i in range(500, 700)]
    members = spark.createDataFrame(rows, "id long, words long, copies long, bands array<long>, component long")
    met = _meetings(members, 16).groupBy("number").agg(F.min("id"), F.max("id"), F.count("*")).collect()
    assert sorted(map(tuple, met)) == [(-1, 500, 699, 200), (0, 0, 199, 200), (1, 1, 198, 198)]


def test_odd_texts(spark, odd_documents):
    found = {r["doc_id"]: (r["n_links"], r["class_id"]) for r in similar_texts(odd_documents).collect()}
    assert found == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7), 8: (1, 8), 9: (1, 8), 10: (0, 10)}
    assert similar_texts(odd_documents.limit(0)).count() == 0


def test_band_plan_reaches_the_recall():
    bands, rows = band_plan(0.8, 0.999, 256)
    assert bands * rows <= 256 and 1 - (1 - 0.8**rows) ** bands >= 0.999
    with pytest.raises(ValueError):
        band_plan(0.1, 0.999, 4)


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 16))
    near = np.repeat(base[:20], 6, axis=0) + random.normal(size=(120, 16)) * 0.12
    rows = np.concatenate([base, near, base[:5]]).astype(np.float32)
    units = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    links = {i: {j for j in np.flatnonzero(close[i]).tolist() if j != i} for i in range(len(rows))}
    least = reached(links)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table).collect()}
    assert found == {i: (len(links[i]), least[i]) for i in links}


@pytest.mark.parametrize("vectors", [1000, 5_000_000, 10**8])
def test_caps_find_most_pairs_at_the_bound(vectors):
    plan = code_plan(vectors, 0.9)
    assert vectors * plan[1] / plan[0] ** 2 <= 512
    random = np.random.default_rng(1)
    x, y = random.normal(size=(2, 1000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.9 * x + (1 - 0.81) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(cap_filters(x, *plan), cap_filters(y, *plan))]) > 0.98


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [1.0, nan], [inf, 1.0], [1.0, None], [1.0, 2.0], [2.0, 4.0], [1.0, 2.0], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors(table).collect()}
    linked = {6: (2, 6, True), 7: (2, 6, False), 8: (2, 6, False)}
    assert found == {i: linked.get(i, (0, i, True)) for i in range(len(vectors))}
    assert similar_vectors(table.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, n) for n in range(200, 400)] + [(9, 9), (None, 3)]
    links = spark.createDataFrame(pairs, "a long, b long")
    found = dict(map(tuple, connected_components(links, "a", "b").collect()))
    assert found == {n: 100 for n in range(100, 161)} | {n: 5 for n in [5, *range(200, 400)]}
