"""How far filled-in genders can be trusted.

Naive Bayes scores order rows well but overstate their certainty. Training rows held out
from fitting show how often a score is right: isotonic regression gives the chance of
gender 2 as a non-decreasing function of the score. Shares that rest on filled-in genders
get their error bounds from those chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.functions.genre import genre_levels
from audience.operators import rows
from audience.operators.encoding import Encoding
from audience.operators.naive_bayes import NaiveBayesModel
from audience.plans import gender
from audience.schema import LOG_COLUMNS
from audience.tasks import GENDER_TASK

RESAMPLES = 1_000
BOUNDS = (0.025, 0.975)
_ROWS_AT_ONCE = 1_024


def score_difference(model: NaiveBayesModel, encoding: Encoding) -> Column:
    """The score of gender 2 less that of gender 1, to six decimals."""
    first, second = model.scores(encoding)
    return F.round(second - first, 6)


def fit_chances(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The chance of ``label`` 1 as a function of ``score``; None without rows.

    Rows of equal score are counted first, so the fit sees each score once.
    """
    points = scored.groupBy("score").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("rows"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="rows", predictionCol="chance").fit(points)


def with_chances(scored: DataFrame, chances: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``chance``, that of gender 2; NULL when there was nothing to learn it from."""
    return chances.transform(scored) if chances else scored.withColumn("chance", F.lit(None).cast("double"))


def _heldout_chances(spark: SparkSession, folder: str) -> IsotonicRegressionModel | None:
    data, heldout = gender.split_gender(spark, folder)
    model = gender.train(data, gender.NAIVE_BAYES).nb
    return fit_chances(heldout.select("label", score_difference(model, data.encoding).alias("score")))


def calibrated_gender_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Every filled-in gender with its score and the chance that it is right."""
    chances = _heldout_chances(spark, folder)
    data = gender.load_gender(spark, folder)
    model = gender.train(data, gender.NAIVE_BAYES)
    scored = data.scoring_vectors().select(
        "record_id", model.predicted_gender().alias("gender"), score_difference(model.nb, data.encoding).alias("score")
    )
    confidence = F.when(F.col("gender") == 2, F.col("chance")).otherwise(1 - F.col("chance"))
    return with_chances(scored, chances).select("record_id", "gender", "score", confidence.alias("confidence"))


def _resampled(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Minutes, and those of gender 2, per genre in every resample, for each part of the groups.

    Of n equal views with chance p, a binomial number has gender 2. The times that so many
    views count add up to a Poisson number with their number as its mean.
    """
    for frame in groups:
        for start in range(0, len(frame), _ROWS_AT_ONCE):
            part = frame.iloc[start : start + _ROWS_AT_ONCE]
            # a task that runs again draws the same numbers
            random = np.random.default_rng(pd.util.hash_pandas_object(part, index=False).to_numpy())
            views, viewtime = part["views"].to_numpy()[:, None], part["viewtime"].to_numpy()[:, None]
            second = random.binomial(views, part["chance"].to_numpy()[:, None], (len(part), RESAMPLES))
            second_minutes = random.poisson(second) * viewtime
            minutes = random.poisson(views - second) * viewtime + second_minutes
            for genre, at in part.groupby("genre1", dropna=False).indices.items():
                yield pd.DataFrame({
                    "genre1": [genre], "minutes": [minutes[at].sum(axis=0)], "second_minutes": [second_minutes[at].sum(axis=0)],
                })


def share_intervals(views: DataFrame) -> DataFrame:
    """Gender 2's share of the minutes of each ``genre1``, with 95% bounds.

    ``views`` has ``genre1``, ``viewtime``, ``imputed`` and ``chance``, that of gender 2.
    Views that agree in all of them are drawn together.
    """
    groups = views.groupBy("genre1", "viewtime", "chance").agg(F.count("*").alias("views"), F.count_if("imputed").alias("filled_views"))
    known = F.max(F.col("chance").isNull()) == F.lit(False)
    shares = groups.groupBy("genre1").agg(
        F.sum("views").alias("views"),
        F.sum("filled_views").alias("filled_views"),
        F.when(known & (F.sum(F.col("viewtime") * F.col("views")) != 0),
               F.sum(F.col("viewtime") * F.col("chance") * F.col("views")) / F.sum(F.col("viewtime") * F.col("views"))).alias("share"),
    )
    drawn = groups.where("chance is not null").select("genre1", "viewtime", "chance", "views").mapInPandas(
        _resampled, "genre1 bigint, minutes array<double>, second_minutes array<double>"
    )
    resample = F.posexplode(F.arrays_zip("minutes", "second_minutes")).alias("resample", "drawn")
    resampled = drawn.select("genre1", resample).groupBy("genre1", "resample").agg(
        F.sum("drawn.minutes").alias("minutes"), F.sum("drawn.second_minutes").alias("second_minutes")
    ).where("minutes <> 0")
    low, high = (F.percentile(F.col("second_minutes") / F.col("minutes"), F.lit(q)) for q in BOUNDS)
    bounds = resampled.groupBy("genre1").agg(low.alias("low"), high.alias("high"))
    return shares.join(bounds, "genre1", "left").select(
        "genre1", "views", "filled_views", "share", *[F.when(F.col("share").isNotNull(), F.col(c)).alias(c) for c in ("low", "high")]
    )


def filled_share_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Gender 2's share of viewing minutes per top genre, with error bounds for what was filled in."""
    chances = _heldout_chances(spark, folder)
    data = gender.load_gender(spark, folder)
    model = gender.train(data, gender.NAIVE_BAYES)
    known = rows.labeled_rows(data.log, GENDER_TASK).select(*LOG_COLUMNS).distinct().select(
        "genre", "viewtime", F.lit(False).alias("imputed"), (F.col("gender") - 1).cast("double").alias("chance")
    )
    missing = data.encoding.encode(rows.unlabeled_rows(data.log, GENDER_TASK).select(*LOG_COLUMNS).distinct())
    filled = with_chances(missing.select("genre", "viewtime", score_difference(model.nb, data.encoding).alias("score")), chances).select(
        "genre", "viewtime", F.lit(True).alias("imputed"), "chance"
    )
    views = known.unionByName(filled)
    return share_intervals(views.select(genre_levels("genre")[0].alias("genre1"), "viewtime", "imputed", "chance"))
