"""Profiles of a viewing log: level spellings, label coverage, signal checks, repeats.

Each profile is one grouped aggregation with map-side partial aggregation, so a hot
key (a channel or day holding a large share of rows) is combined inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.functions.dates import compact_date
from audience.functions.rules import known_age, known_gender
from audience.operators.persist import dealt_out
from audience.schema import LOG_COLUMNS, TEXT_CATEGORY_COLUMNS


def level_counts(log: DataFrame, columns=TEXT_CATEGORY_COLUMNS) -> DataFrame:
    """Rows per column and stored value; ' 3', '03', '3', '' and NULL stay apart."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])
    return (
        log.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.level").alias("level"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def label_coverage_by_day(log: DataFrame, target: str = "gender") -> DataFrame:
    """Per real viewing day: rows, and how many have the target (gender or age) known,
    missing or junk."""
    day = compact_date("view_date")
    known = known_gender(target) if target == "gender" else known_age(target)
    return (
        log.select(day.alias("view_day"), F.col(target).alias("t"), known.alias("known"))
        .where(F.col("view_day").isNotNull())
        .groupBy("view_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("known")).alias("known"),
            F.count_if(F.col("t").isNull()).alias("missing"),
            F.count_if(F.col("t").isNotNull() & ~F.col("known")).alias("junk"),
        )
        .withColumn("missing_share", F.col("missing") / F.col("rows"))
    )


def gender_share_by_genre_day(training: DataFrame) -> DataFrame:
    """Share of gender 2 per top genre level and weekday, over prepared training rows."""
    return (
        training.groupBy("genre1", "weekday")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("gender") == 2).alias("gender2_rows"))
        .withColumn("share", F.col("gender2_rows") / F.col("rows"))
        .select(F.col("genre1").cast("bigint"), F.col("weekday").cast("int"), "rows", "gender2_rows", "share")
    )


def age_profile_by_occupation(training: DataFrame) -> DataFrame:
    """Count, mean, least and greatest age per occupation; NULL and '' together as NULL."""
    occupation = F.when(F.col("occupation") != "", F.col("occupation"))
    return training.groupBy(occupation.alias("occupation")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("age").alias("mean_age"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
    )


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """One row per distinct log row (NULL equal to NULL), with its number of copies.

    Most rows differ, so each task holds nearly all it reads until they are combined.
    """
    return dealt_out(log, log.count()).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_record_ids(log: DataFrame) -> DataFrame:
    """Record ids delivered with differing contents: distinct versions and all rows.

    Identical copies are combined first (grouping on every column), so a key
    repeated many times verbatim costs one row per task in the second shuffle.
    """
    return (
        distinct_log_rows(log)
        .groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").alias("total_rows"))
        .where(F.col("distinct_rows") >= 2)
    )
