"""Logistic regression by L-BFGS, through ``pyspark.ml``.

Slot-form rows become sparse ``pyspark.ml`` vectors with a ``OneHotEncoder`` and a
``VectorAssembler``, both JVM stages: each block's local level index carries
nominal metadata with the block's level count, unseen levels get an out-of-range
index, and ``handleInvalid="keep"`` with ``dropLast=True`` turns them into an
all-zero block of unchanged width. The layout therefore equals the dense arrays'.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.operators.encoding import CONSTANT, Encoding


def ml_vectors(vectors: DataFrame, encoding: Encoding, keep: tuple[str, ...] = ("record_id", "label")) -> DataFrame:
    """Slot-form rows as ``features`` vectors, keeping the ``keep`` columns present."""
    index_cols, onehot_cols = [], []
    projections = [F.col(c) for c in keep if c in vectors.columns]
    projections.append(F.lit(1.0).alias("__const"))
    projections += [F.col(c).cast("double").alias(f"__value_{c}") for c in encoding.task.value_columns]
    for name, first, size in encoding.layout():
        if name == CONSTANT or name in encoding.task.value_columns:
            continue
        slot = F.col(f"slot_{name}")
        local = F.coalesce(slot - F.lit(first), F.lit(size)).cast("double")
        meta = {"ml_attr": {"type": "nominal", "num_vals": size}}
        projections.append(local.alias(f"__index_{name}", metadata=meta))
        index_cols.append(f"__index_{name}")
        onehot_cols.append(f"__onehot_{name}")
    projected = vectors.select(*projections)
    assembler_inputs = ["__const"] + [f"__value_{c}" for c in encoding.task.value_columns] + onehot_cols
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols, dropLast=True, handleInvalid="keep"),
            VectorAssembler(inputCols=assembler_inputs, outputCol="features"),
        ]
    )
    assembled = pipeline.fit(projected).transform(projected)
    return assembled.select(*[c for c in keep if c in vectors.columns], "features")


def fit_logistic_lbfgs(
    vectors: DataFrame,
    family: str = "binomial",
    max_iter: int = 500,
    tol: float = 1e-6,
) -> LogisticRegressionModel:
    """Unpenalised logistic regression with no separate intercept, by L-BFGS."""
    estimator = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family=family,
        maxIter=max_iter,
        tol=tol,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=False,
        standardization=True,
    )
    return estimator.fit(vectors)
