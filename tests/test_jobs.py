"""Values of the complete jobs: written predictions, reports and tables, against NumPy and plain Python."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import numpy as np
import pytest

from audience.operators.descent import HINGE, LOGISTIC
from audience.plans import baseline, features, ingest
from audience.plans import gender as G
from tests.test_models import descent_by_numpy

STEPS = 4


@pytest.fixture
def few_steps(monkeypatch):
    monkeypatch.setattr(G, "DESCENT_STEPS", STEPS)


def arrays(vectors, encoding, *names):
    table = vectors.select(*names, encoding.dense_features().alias("f")).toPandas()
    return [np.stack(table.f), *[table[n].to_numpy() for n in names]]


@pytest.mark.parametrize("trainer,loss", [(G.GRADIENT_DESCENT, LOGISTIC), (G.SVM, HINGE)])
def test_written_descent_jobs_match_numpy(spark, small_folder, scratch, few_steps, trainer, loss):
    run = G.run_gender_imputation(spark, small_folder, f"{scratch}/run", trainer)
    data = G.load_gender(spark, small_folder)
    x, y = arrays(data.training_vectors(), data.encoding, "label")
    weights = descent_by_numpy(x, y, loss, STEPS)
    missing, ids = arrays(data.scoring_vectors(), data.encoding, "record_id")
    assert Counter(map(tuple, run.predictions.collect())) == Counter(zip(ids.tolist(), (1 + (missing @ weights > 0)).tolist()))
    assert run.report["training_accuracy"] == pytest.approx(np.mean((x @ weights > 0) == y))
    assert spark.read.parquet(f"{scratch}/run/report").first()["training_rows"] == len(y)
    files = [f for f in os.listdir(f"{scratch}/run/predictions") if f.endswith(".csv")]
    assert all(open(f"{scratch}/run/predictions/{f}").readline() == "INDEX,GENDER\n" for f in files)


def test_written_lbfgs_job(spark, small_folder, scratch):
    run = G.run_gender_imputation(spark, small_folder, f"{scratch}/run", G.LBFGS)
    data = G.load_gender(spark, small_folder)
    x, y, _ = arrays(data.training_vectors(), data.encoding, "label", "record_id")
    assert run.report["training_accuracy"] >= max(np.mean(y), 1 - np.mean(y))
    missing = data.scoring_vectors().select("record_id").collect()
    found = run.predictions.collect()
    assert Counter(r["record_id"] for r in found) == Counter(r["record_id"] for r in missing) and {r["gender"] for r in found} == {1, 2}


def test_model_comparisons_match_numpy(spark, small_folder, few_steps):
    compared = {r["model"]: r for r in G.compare_gender_models(spark, small_folder).collect()}
    heldout = {r["model"]: r for r in G.holdout_gender_accuracy(spark, small_folder).collect()}
    data = G.load_gender(spark, small_folder)
    x, y = arrays(data.training_vectors(), data.encoding, "label")
    apart, rest = G.split_gender(spark, small_folder)
    fx, fy = arrays(apart.training_vectors(), apart.encoding, "label")
    hx, hy = arrays(rest, apart.encoding, "label")
    for trainer, loss in ((G.GRADIENT_DESCENT, LOGISTIC), (G.SVM, HINGE)):
        own = descent_by_numpy(x, y, loss, STEPS)
        assert compared[trainer]["correct"] == np.sum((x @ own > 0) == y) and compared[trainer]["training_rows"] == len(y)
        fitted = descent_by_numpy(fx, fy, loss, STEPS)
        assert heldout[trainer]["correct"] == np.sum((hx @ fitted > 0) == hy)
        assert (heldout[trainer]["fitting_rows"], heldout[trainer]["heldout_rows"]) == (len(fy), len(hy))
    assert compared.keys() == heldout.keys() == set(G.TRAINERS)


def test_age_feature_table_marks_each_level(spark, small_folder):
    table = features.age_feature_table(spark, small_folder).toPandas()
    log = duckdb.sql(f"SELECT record_id, any_value(region) AS region, any_value(gender) AS gender, any_value(occupation) AS occupation FROM '{small_folder}/age_log.parquet' GROUP BY record_id HAVING count(*) = 1").df()
    both = table.merge(log, on="record_id")
    assert len(both) > 100
    for block in ("region", "gender", "occupation"):
        columns = [c for c in table.columns if c.startswith(f"{block}#")]
        assert (table[columns].sum(axis=1) == 1).all()
        for level in both[block].dropna().astype(str).unique():
            if level:
                assert (both[f"{block}#{level}"] == (both[block].astype(str) == level)).all()


def test_raw_coefficients_give_the_predictions(spark, small_folder):
    table = baseline.fit_raw_multinomial(spark, small_folder).toPandas()
    weights = table.pivot(index="class", columns="slot", values="weight").to_numpy()
    rows = baseline.raw_scoring_vectors(spark, small_folder).toPandas()
    margins = np.stack(rows.features) @ weights.T
    expected = Counter(zip(rows.record_id.tolist(), margins.argmax(axis=1).tolist()))
    assert Counter((r["record_id"], r["predicted"]) for r in baseline.predict_gender_raw(spark, small_folder).collect()) == expected


def test_ragged_lines_are_set_aside(spark, small_folder, scratch):
    named = ingest.write_viewing_log(spark, small_folder, scratch)
    lines = duckdb.sql(f"SELECT source_file, line_no, line FROM '{small_folder}/log_lines.parquet'").fetchall()
    ragged = {(f, n, line, line.count(",") + 1) for f, n, line in lines if line.count(",") != 16}
    assert ragged and {(r["source_file"], r["line_no"], r["line"], r["fields"]) for r in spark.read.parquet(f"{scratch}/ragged").collect()} == ragged
    assert named.count() == len(lines) - len(ragged)
