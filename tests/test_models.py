"""Trainers: Naive Bayes against closed-form SQL, descent against a NumPy brute
force, L-BFGS models by the laws their results must obey."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience.operators.descent import HINGE, LOGISTIC, fit_descent
from audience.operators.metrics import accuracy, error_summary, misclassified
from audience.operators.persist import reusable
from audience.plans import gender as G
from tests.compare import assert_same_rows

NB_CASES = [
    (G.fit_naive_bayes, G.FIT_NAIVE_BAYES_SQL),
    (G.score_training_rows, G.SCORE_TRAINING_ROWS_SQL),
    (G.training_accuracy, G.TRAINING_ACCURACY_SQL),
    (G.gender_confusion_matrix, G.GENDER_CONFUSION_MATRIX_SQL),
    (G.impute_gender_naive_bayes, G.IMPUTE_GENDER_NAIVE_BAYES_SQL),
    (G.fill_gender_in_log, G.FILL_GENDER_IN_LOG_SQL),
    (G.imputation_summary, G.IMPUTATION_SUMMARY_SQL),
    (G.write_gender_predictions, G.WRITE_GENDER_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", NB_CASES, ids=[c[0].__name__ for c in NB_CASES])
def test_naive_bayes_matches_sql_small(spark, small_folder, job, sql):
    assert_same_rows(job(spark, small_folder), small_folder, sql)


@pytest.mark.parametrize("job,sql", NB_CASES, ids=[c[0].__name__ for c in NB_CASES])
def test_naive_bayes_matches_sql_odd(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), odd_folder, sql)


def test_naive_bayes_matches_sql_medium(spark, medium_folder):
    assert_same_rows(G.impute_gender_naive_bayes(spark, medium_folder), medium_folder, G.IMPUTE_GENDER_NAIVE_BAYES_SQL)


# ----- gradient descent ----------------------------------------------------------------


def descent_by_numpy(x: np.ndarray, y: np.ndarray, loss: str, steps: int, reg=0.01, tol=0.001) -> np.ndarray:
    """Plain NumPy version of the full-batch recurrence, for comparison."""
    w = np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        eta = 1.0 / math.sqrt(t)
        m = x @ w
        if loss == LOGISTIC:
            with np.errstate(over="ignore"):
                r = 1.0 / (1.0 + np.exp(-m)) - y
        else:
            z = 2.0 * y - 1.0
            r = np.where(z * m < 1.0, -z, 0.0)
        g = (r[:, None] * x).mean(axis=0)
        new = (1.0 - reg * eta) * w - eta * g
        change = np.linalg.norm(new - w)
        w = new
        if t >= 2 and change < tol * max(np.linalg.norm(w), 1.0):
            break
    return w


def test_numpy_recurrence_one_step():
    x = np.array([[1.0, 2.0, 0.0], [1.0, 1.0, 0.0], [1.0, 0.0, 3.0]])
    y = np.array([0.0, 0.0, 1.0])
    assert np.allclose(descent_by_numpy(x, y, LOGISTIC, 1), [-1 / 6, -1 / 2, 1 / 2])
    assert np.allclose(descent_by_numpy(x, y, HINGE, 1), [-1 / 3, -1, 1])


@pytest.mark.parametrize("loss", [LOGISTIC, HINGE])
def test_descent_matches_numpy(spark, small_folder, loss):
    data = G.load_gender(spark, small_folder)
    enc = data.encoding
    vectors = reusable(data.training_vectors(), checkpoint=True)
    try:
        dense = vectors.select("label", enc.dense_features().alias("f")).collect()
        x = np.array([r["f"] for r in dense])
        y = np.array([r["label"] for r in dense])
        steps = 12
        model = fit_descent(vectors, enc, loss, max_steps=steps, rows=enc.training_rows)
    finally:
        vectors.unpersist()
    expected = descent_by_numpy(x, y, loss, steps)
    assert np.allclose(np.array(model.weights), expected, rtol=1e-9, atol=1e-12)


def test_descent_weights_query_shape(spark, small_folder):
    weights = G.fit_logistic_gd(spark, small_folder).collect()
    width = G.load_gender(spark, small_folder).encoding.width
    assert [r["slot"] for r in weights] == list(range(width))
    assert all(math.isfinite(r["weight"]) for r in weights)


# ----- L-BFGS laws --------------------------------------------------------------------


def test_lbfgs_gender_laws(spark, small_folder):
    data = G.load_gender(spark, small_folder)
    model = G.train(data, G.LBFGS)
    predicted = G.predictions(data, model)
    assert {r["gender"] for r in predicted.collect()} <= {1, 2}
    assert predicted.count() == data.scoring_vectors().count()
    pairs = G.training_pairs(data, model)
    acc = accuracy(pairs, "gender", "predicted").first()["accuracy"]
    majority = pairs.groupBy("gender").count().agg(F.max("count")).first()[0] / pairs.count()
    assert acc >= majority


def test_lbfgs_does_not_depend_on_partitioning(spark, small_folder):
    data = G.load_gender(spark, small_folder)
    first = G.train(data, G.LBFGS)
    shuffled = reusable(data.training_vectors().repartition(3, "record_id"))
    try:
        second = G.train(data, G.LBFGS, vectors=shuffled)
    finally:
        shuffled.unpersist()
    a = {r["record_id"]: r["gender"] for r in G.predictions(data, first).collect()}
    b = {r["record_id"]: r["gender"] for r in G.predictions(data, second).collect()}
    agree = sum(a[k] == b[k] for k in a) / len(a)
    assert agree > 0.99


def test_age_model_laws(spark, small_folder):
    from audience.plans import age as A

    fitted = A.train_age_model(spark, small_folder)
    seen = set(fitted.ages)
    assert seen <= set(range(100))
    predicted = fitted.predictions().collect()
    assert {r["age"] for r in predicted} <= seen
    pairs = fitted.training_pairs()
    rows = pairs.count()
    wrong = misclassified(pairs, "age", "predicted_age")
    correct = pairs.where(F.col("age") == F.col("predicted_age")).count()
    assert wrong.count() + correct == rows
    assert all(r["age"] != r["predicted_age"] for r in wrong.collect())
    commonest = pairs.groupBy("age").count().agg(F.max("count")).first()[0]
    assert correct >= commonest
    summary = error_summary(pairs, "age", "predicted_age").first()
    assert summary["training_rows"] == rows and summary["mse"] >= 0


def test_metric_examples(spark):
    pairs = spark.createDataFrame(
        [(1, 30, 30), (2, 40, 35), (3, 20, 30), (4, 50, 50)], "record_id long, age int, predicted_age int"
    )
    summary = error_summary(pairs, "age", "predicted_age").first()
    assert summary["legacy_score"] == 10.0 and summary["mse"] == 31.25
    assert accuracy(pairs, "age", "predicted_age").first()["accuracy"] == 0.5
    assert sorted(r["record_id"] for r in misclassified(pairs, "age", "predicted_age").collect()) == [2, 3]
    none_wrong = error_summary(pairs.where(F.col("age") == F.col("predicted_age")), "age", "predicted_age").first()
    assert none_wrong["legacy_score"] is None


def test_no_rows_to_fill_gives_empty_results(spark, tmp_path):
    import os

    from audience.sources.tables import table_path
    from tests.test_log_quality import _log, _row

    folder = str(tmp_path / "tables")
    _log(spark, [_row(1, gender=1), _row(2, gender=2, region="7"), _row(3, gender=1, viewtime=12.5)]).write.parquet(
        table_path(folder, "gender_log")
    )
    assert G.impute_gender_naive_bayes(spark, folder).count() == 0
    target = str(tmp_path / "predictions")
    assert G.write_gender_predictions_to(spark, folder, target).count() == 0
    texts = [open(os.path.join(target, n)).read() for n in os.listdir(target) if n.endswith(".csv")]
    assert texts and all(t == "INDEX,GENDER\n" for t in texts)
    filled = G.fill_gender_in_log(spark, folder)
    assert filled.count() == 3 and filled.where("imputed").count() == 0


def test_no_training_rows_is_an_error(spark, tmp_path):
    from audience.sources.tables import table_path
    from tests.test_log_quality import _log, _row

    folder = str(tmp_path / "tables")
    _log(spark, [_row(1, gender=None), _row(2, gender=3)]).write.parquet(table_path(folder, "gender_log"))
    with pytest.raises(ValueError, match="no training rows"):
        G.training_accuracy(spark, folder)


def test_multinomial_fit_reaches_the_best_loss_in_few_passes(spark):
    """Made-up rows whose best fit is known: each region's classes as often as they occur."""
    from audience.operators import rows as R
    from audience.operators.encoding import fit_encoding
    from audience.operators.multinomial import fit_multinomial
    from audience.tasks import AGE_TASK
    from tests.test_log_quality import _log, _row

    counts = {"1": {20: 6, 50: 3, 70: 1}, "2": {20: 2, 50: 5, 70: 5}}
    found = [(region, age) for region, ages in counts.items() for age, n in ages.items() for _ in range(n)]
    training = R.prepared_rows(_log(spark, [_row(i, gender=1, age=age, region=region) for i, (region, age) in enumerate(found)]))
    encoding = fit_encoding(training, AGE_TASK)
    weights = fit_multinomial(encoding.slot_vectors(training, label=True), encoding, (20, 50, 70), max_iter=25)
    table = encoding.slot_vectors(training, label=True).select("label", encoding.dense_features().alias("f")).collect()
    for (region, age), row in zip(sorted(set(found)), sorted({(tuple(r["f"]), r["label"]) for r in table}, key=lambda r: (-r[0][encoding.offset("region")], r[1]))):
        score = np.exp(np.array(row[0]) @ weights)
        assert row[1] == age
        assert score[(20, 50, 70).index(age)] / score.sum() == pytest.approx(counts[region][age] / sum(counts[region].values()), abs=0.01)


def test_multinomial_fit_ends_where_viewing_time_bins_are_empty(spark):
    from audience.operators import rows as R
    from audience.operators.encoding import fit_encoding
    from audience.operators.multinomial import fit_multinomial
    from audience.tasks import AGE_TASK
    from tests.test_log_quality import _log, _row

    training = R.prepared_rows(_log(spark, [_row(i, gender=1, age=20 + 30 * (i % 3 == 0), viewtime=[1.0, 500.0][i % 2]) for i in range(12)]))
    encoding = fit_encoding(training, AGE_TASK)
    weights = fit_multinomial(encoding.slot_vectors(training, label=True), encoding, (20, 50))
    first = encoding.offset("viewtime")
    assert np.isfinite(weights).all()
    assert not weights[first + 1 : first + 23].any() and weights[0, 0] > weights[0, 1]


def test_columns_looked_up_together_score_and_add_up_like_single_ones():
    from audience.operators import multinomial as M
    from audience.operators.encoding import Encoding
    from audience.tasks import AGE_TASK

    widths = {block.name: levels for block, levels in zip(AGE_TASK.blocks, (2, 7, 7, 37, 19, 8, 30, 2000, 5, 52))}
    encoding = Encoding(task=AGE_TASK, lo=0, hi=1, edges=(), widths=widths, training_rows=500, levels=None)
    groups, width, random = M._groups(encoding), encoding.width, np.random.default_rng(3)
    assert len(groups) <= 7 < len(encoding.slot_columns)
    firsts = [(0, 1), *[encoding.layout()[i][1:] for i in range(1, 12)]]
    slots = np.column_stack([random.integers(first, first + levels, 500) for first, levels in firsts])
    slots[::7, 5] = width  # levels that training rows don't have
    weights, values = random.normal(size=(width, 3)), random.normal(size=(500, 3))
    codes = [M._codes(slots, group, width) for group in groups]
    tables = M._tables(weights, groups)
    assert np.allclose(M._scores(codes, tables), np.vstack([weights, np.zeros((1, 3))])[slots].sum(axis=1))
    totals, expected = [np.zeros(table.shape) for table in tables], np.zeros((width + 1, 3))
    for total, own in zip(totals, codes):
        np.add.at(total, own, values)
    np.add.at(expected, slots, values[:, None])
    assert np.allclose(M._by_slot(totals, groups, width), expected[:-1])


def test_rows_of_one_large_partition_are_dealt_out_before_the_checkpoint(spark, monkeypatch):
    from audience.operators import persist

    monkeypatch.setattr(persist, "TASK_ROWS", 10)
    dealt = persist.reusable(spark.range(200, numPartitions=1), checkpoint=True, rows=200)
    try:
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        dealt.unpersist()
    assert len(sizes) == 20 and max(sizes) <= 15 and sum(sizes) == 200


def test_only_rows_without_gender_are_encoded_to_complete_the_log(spark, small_folder, monkeypatch):
    from audience.operators.encoding import Encoding

    data = G.load_gender(spark, small_folder)
    model = G.train(data, G.NAIVE_BAYES)
    encode, encoded = Encoding.encode, []
    monkeypatch.setattr(Encoding, "encode", lambda self, log: encoded.append(log) or encode(self, log))
    G.completed_log(data, model)
    assert encoded and all(log.where("gender IS NOT NULL").isEmpty() for log in encoded)


def _age_encoding():
    from audience.operators.encoding import Encoding
    from audience.tasks import AGE_TASK

    widths = {block.name: levels for block, levels in zip(AGE_TASK.blocks, (2, 7, 7, 36, 19, 8, 30, 180, 5, 51))}
    return Encoding(task=AGE_TASK, lo=0, hi=1, edges=(), widths=widths, training_rows=500, levels=None)


def test_columns_with_few_levels_fill_up_the_groups_of_those_with_many():
    from audience.operators import multinomial as M

    groups = M._groups(_age_encoding())
    assert len(groups) == 5 and sorted(column.place for group in groups for column in group) == list(range(1, 12))


def test_gradients_by_combination_of_levels_equal_those_of_dense_vectors(spark):
    from audience.operators import descent as D
    from audience.operators.encoding import Encoding
    from audience.operators.packed import combination_codes, slot_groups
    from audience.tasks import GENDER_TASK

    widths = {block.name: levels for block, levels in zip(GENDER_TASK.blocks, (7, 7, 36, 19, 8, 30, 2000, 5, 51))}
    encoding = Encoding(task=GENDER_TASK, lo=0, hi=1, edges=(), widths=widths, training_rows=300, levels=None)
    groups, width, random = slot_groups(encoding), encoding.width, np.random.default_rng(5)
    indicators = [part[1:] for part in encoding.layout() if part[0] not in ("const", "age")]
    slots = np.column_stack([np.zeros(300, int), *[random.integers(first, first + levels, 300) for first, levels in indicators]])
    slots[::7, 4] = width  # levels that training rows don't have
    ages, labels = random.integers(0, 99, (300, 1)).astype(float), random.integers(0, 2, 300).astype(float)
    dense = np.zeros((300, width + 1))
    np.put_along_axis(dense, slots, 1.0, axis=1)
    dense = dense[:, :-1]
    dense[:, 1:2] = ages
    models = [((random.normal(size=width) / 50).tolist(), loss) for loss in (LOGISTIC, HINGE)]
    parts = [slice(0, 200), slice(200, 300)]
    blocks = [D.Rows([combination_codes(slots[p], group, width) for group in groups], ages[p], labels[p]) for p in parts]
    found = D.gradient_sums(spark.sparkContext.parallelize(blocks, 3), groups, models)
    for sums, (weights, loss) in zip(found, models):
        assert np.allclose(sums, D.residual(loss, dense @ np.array(weights), labels) @ dense)


def test_packed_rows_of_many_partitions_take_few_tasks(spark):
    from audience.operators.packed import TASK_PARTS, packed

    encoding = _age_encoding()
    slots = [F.lit(encoding.offset(c.removeprefix("slot_"))).alias(c) for c in encoding.slot_columns]
    cores = spark.sparkContext.defaultParallelism
    blocks = packed(spark.range(1000, numPartitions=cores * TASK_PARTS).select(*slots, F.lit(20.0).alias("label")), encoding)
    try:
        assert blocks.getNumPartitions() == cores
        assert blocks.map(lambda block: len(block.labels)).sum() == 1000
    finally:
        blocks.unpersist()


def test_age_model_adds_up_runs_of_rows_with_one_combination_of_levels():
    from audience.operators import multinomial as M

    encoding, random, rows = _age_encoding(), np.random.default_rng(7), 6000
    groups, width = M._groups(encoding), encoding.width
    indicators = [part[1:] for part in encoding.layout() if part[0] != "const"]
    slots = np.column_stack([np.zeros(rows, int), *[random.integers(first, first + levels, rows) for first, levels in indicators]])
    slots[::7, 5] = width  # levels that training rows don't have
    dense = np.zeros((rows, width + 1))
    np.put_along_axis(dense, slots, 1.0, axis=1)
    dense, weights = dense[:, :-1], random.normal(size=(width, 3)).astype(np.float32)
    tables = M._tables(weights, groups)
    blocks = [M.in_order([M._codes(part, group, width) for group in groups], [len(t) for t in tables]) for part in (slots[:5000], slots[5000:])]
    assert len(blocks[0].order) / M.RUN < 5000  # fewer sums than rows, for all groups together
    loss, totals = M.loss_sums(blocks, tables)
    odds = np.exp(dense @ weights)
    assert loss == pytest.approx(np.log(odds.sum(axis=1)).sum(), rel=1e-6)
    assert np.allclose(M._by_slot(totals, groups, width), dense.T @ (odds / odds.sum(axis=1, keepdims=True)), atol=1e-2)


def test_rows_of_a_batch_are_packed_into_one_block(spark):
    from audience.operators.packed import packed

    encoding = _age_encoding()
    slots = [F.lit(encoding.offset(c.removeprefix("slot_"))).alias(c) for c in encoding.slot_columns]
    blocks = packed(spark.range(9000, numPartitions=1).select(*slots, F.lit(20.0).alias("label")), encoding)
    try:
        assert blocks.map(lambda block: len(block.labels)).collect() == [9000]
    finally:
        blocks.unpersist()
