"""Parity with Spark's own classifiers trained on the same vectors.

Naive Bayes is compared with ``pyspark.ml``'s multinomial Naive Bayes; the two
descent trainers with the classic full-batch ``LogisticRegressionWithSGD`` and
``SVMWithSGD`` (step 1, L2 0.01, no intercept, tolerance 0.001); unpenalised
logistic regression with the classic ``LogisticRegressionWithLBFGS``.
"""

from __future__ import annotations

import warnings

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.mllib.classification import LogisticRegressionWithLBFGS, LogisticRegressionWithSGD, SVMWithSGD
from pyspark.mllib.regression import LabeledPoint

from audience.operators.descent import HINGE, LOGISTIC, fit_descents
from audience.operators.logistic import ml_vectors
from audience.operators.naive_bayes import fit_naive_bayes
from audience.operators.persist import reusable
from audience.plans import gender as G


@pytest.fixture(scope="module")
def prepared(spark, small_folder):
    data = G.load_gender(spark, small_folder)
    vectors = reusable(data.training_vectors(), checkpoint=True)
    dense = vectors.select("label", data.encoding.dense_features().alias("f")).collect()
    points = spark.sparkContext.parallelize([LabeledPoint(r["label"], r["f"]) for r in dense], 4).cache()
    yield data, vectors, dense, points
    points.unpersist()
    vectors.unpersist()


def test_naive_bayes_matches_spark_ml(prepared):
    data, vectors, _, _ = prepared
    ours = fit_naive_bayes(vectors, data.encoding)
    theirs = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(ml_vectors(vectors, data.encoding))
    assert np.allclose(theirs.pi.toArray(), ours.log_prior, rtol=1e-12, atol=1e-12)
    assert np.allclose(theirs.theta.toArray(), np.array(ours.log_likelihood), rtol=1e-12, atol=1e-12)
    scored = theirs.transform(ml_vectors(data.scoring_vectors(), data.encoding, keep=("record_id",)))
    spark_pred = {r["record_id"]: int(r["prediction"]) + 1 for r in scored.collect()}
    our_pred = {r["record_id"]: r["gender"] for r in G.predictions(data, G.GenderModel("nb", data.encoding, nb=ours)).collect()}
    assert our_pred == spark_pred


def test_descent_matches_classic_sgd_trainers(prepared):
    data, vectors, _, points = prepared
    steps = 30
    gd, svm = fit_descents(vectors, data.encoding, [LOGISTIC, HINGE], max_steps=steps, rows=data.encoding.training_rows)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        classic_gd = LogisticRegressionWithSGD.train(points, iterations=steps, step=1.0, regParam=0.01, regType="l2",
                                                     intercept=False, convergenceTol=0.001)
        classic_svm = SVMWithSGD.train(points, iterations=steps, step=1.0, regParam=0.01, regType="l2",
                                       intercept=False, convergenceTol=0.001)
    assert np.allclose(gd.weights, classic_gd.weights.toArray(), rtol=1e-9, atol=1e-11)
    assert np.allclose(svm.weights, classic_svm.weights.toArray(), rtol=1e-9, atol=1e-11)


def test_lbfgs_agrees_with_classic_lbfgs(prepared):
    data, vectors, dense, points = prepared
    ours = G.train(data, G.LBFGS, vectors=vectors)
    classic = LogisticRegressionWithLBFGS.train(points, iterations=500)
    x = np.array([r["f"] for r in dense])
    ours_pred = (x @ np.array(ours.linear.weights) > 0).astype(int)
    classic_pred = np.array([classic.predict(row) for row in x])
    assert (ours_pred == classic_pred).mean() > 0.99
