"""Calibrated chances, share intervals, learning from unlabelled rows, boosted trees and top programmes."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience.operators import rows
from audience.plans import confidence, gender_em, top_programmes, viewing
from audience.plans import gender as G


def pooled(points: list[tuple[float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression by pooling neighbours that fall."""
    scores = sorted({s for s, _ in points})
    blocks = []
    for s in scores:
        labels = [label for score, label in points if score == s]
        blocks.append([sum(labels), len(labels), 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array(scores), np.repeat([b[0] / b[1] for b in blocks], [b[2] for b in blocks])


def test_confidence_equals_pooled_heldout_shares(spark, small_folder):
    data, heldout = G.split_gender(spark, small_folder)
    model = G.train(data, G.NAIVE_BAYES).nb
    points = [tuple(r) for r in heldout.select(confidence.score_difference(model, data.encoding), "label").collect()]
    scores, chances = pooled(points)
    found = confidence.calibrated_gender_confidence(spark, small_folder).collect()
    assert Counter((r["record_id"], r["gender"]) for r in found) == Counter(map(tuple, G.naive_bayes_predictions(spark, small_folder).collect()))
    for r in found:
        chance = np.interp(r["score"], scores, chances)
        assert r["confidence"] == pytest.approx(chance if r["gender"] == 2 else 1 - chance, abs=1e-9)


def test_intervals_agree_with_single_draws(spark):
    """Views drawn one by one give nearly the same bounds as groups of equal ones."""
    views = [(1, float(i % 5), i % 4 == 0, (0.3, 0.0, 1.0, 1.0)[i % 4]) for i in range(400)]
    views += [(2, 0.0, False, 1.0), (3, 5.0, True, None), (3, 5.0, False, 1.0)]
    table = spark.createDataFrame(views, "genre1 long, viewtime double, imputed boolean, chance double")
    found = {r["genre1"]: r for r in confidence.share_intervals(table).collect()}
    time, chance = (np.array([v[i] for v in views if v[0] == 1]) for i in (1, 3))
    random = np.random.default_rng(1)
    times = random.poisson(1, (20_000, len(time))) * time
    shares = (times * (random.random(times.shape) < chance)).sum(1) / times.sum(1)
    low, high = np.quantile(shares, [0.025, 0.975])
    r = found[1]
    assert (r["views"], r["filled_views"]) == (400, 100) and r["share"] == pytest.approx((time * chance).sum() / time.sum())
    assert abs(r["low"] - low) < 0.1 * (high - low) and abs(r["high"] - high) < 0.1 * (high - low)
    assert all(found[g][c] is None for g in (2, 3) for c in ("share", "low", "high"))


def test_unlabelled_rows_teach_as_in_numpy(spark, small_folder, scratch):
    run = gender_em.run_gender_em(spark, small_folder, f"{scratch}/em")
    data = G.load_gender(spark, small_folder)
    features = data.encoding.dense_features().alias("f")
    known = data.training_vectors().select("label", features).toPandas()
    missing = data.scoring_vectors().select("record_id", features).toPandas()
    x, y, u = np.stack(known.f), known.label.to_numpy(), np.stack(missing.f)
    weights = np.stack([1 - y, y])

    def fit(rows_, w):
        sums = w @ rows_ + 1
        return np.log((w.sum(1) + 1) / (w.sum() + 2)), np.log(sums / sums.sum(1, keepdims=True))

    def chance(prior, theta):
        s = u @ theta.T + prior
        return 1 / (1 + np.exp(s[:, 0] - s[:, 1]))

    model = fit(x, weights)
    for _ in range(gender_em.ROUNDS):
        p = chance(*model)
        model = fit(np.vstack([x, u]), np.hstack([weights, [1 - p, p]]))
    expected = sorted((i, 2 if p > 0.5 else 1, max(p, 1 - p)) for i, p in zip(missing.record_id, chance(*model)))
    found = sorted(map(tuple, run.predictions.collect()))
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in expected], abs=1e-6)
    assert 0.5 < run.report["training_accuracy"] <= 1
    header = next(open(os.path.join(scratch, "em/predictions", f)).readline() for f in sorted(os.listdir(f"{scratch}/em/predictions")) if f.endswith(".csv"))
    assert header.strip() == "INDEX,GENDER"


def test_top_programmes_within_bounds(spark):
    """Each day has far more programmes than a summary may list."""
    made = spark.range(300_000).selectExpr("cast(id % 3 as int) as day", "cast(floor(40000 / (1 + id % 50000)) as string) as code")
    views = made.selectExpr("concat('2016031', day) as view_date", "if(code = '0', concat('rare', rand(3)), code) as prog_code")
    summaries = top_programmes.daily_summaries(views.checkpoint()).cache()
    assert summaries.groupBy("view_day").count().agg(F.max("count")).first()[0] <= top_programmes.SUMMARY_ROWS
    true = Counter(r[0] for r in views.where("prog_code not like 'rare%' and view_date <> '20160312'").select("prog_code").collect())
    found = top_programmes.top_programmes(summaries, "2016-03-10", "2016-03-11", 30).collect()
    slack = 0.0002 * 200_000
    assert [r["position"] for r in found] == list(range(1, 31))
    assert all(abs(true[r["prog_code"]] - r["views"]) <= slack for r in found)
    left_out = max(n for code, n in true.items() if code not in {r["prog_code"] for r in found})
    assert left_out - min(true[r["prog_code"]] for r in found) <= 2 * slack


def test_top_programmes_exact_on_small_days(spark, small_folder):
    views = viewing.valid_views(spark, small_folder)
    true = Counter(r[0] for r in views.where("view_date between '20160307' and '20160403' and prog_code <> ''").select("prog_code").collect())
    found = top_programmes.top_programmes_in_range(spark, small_folder).collect()
    assert [r["views"] for r in found] == sorted(true.values(), reverse=True)[:20]
    assert all(true[r["prog_code"]] == r["views"] for r in found)
