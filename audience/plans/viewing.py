"""Audience reports over both viewing logs, with missing gender and age filled in.

A view is a valid row of either log. A row delivered several times verbatim is one view;
rows that share a record id but differ anywhere are separate views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience.functions.dates import compact_date
from audience.functions.genre import genre_levels
from audience.operators import rows
from audience.plans import gender
from audience.plans.age import train_age_model
from audience.plans.gender import FILL_GENDER_IN_LOG_SQL
from audience.plans.log_quality import VALID_AGE_ROWS_SQL, VALID_GENDER_ROWS_SQL
from audience.schema import LOG_COLUMNS
from audience.session import job_folder
from audience.sources.tables import age_log, gender_log
from audience.tasks import AGE_TASK, GENDER_TASK

CUBE_COLUMNS = ("region", "gender", "genre1")
AGE_BANDS = 10
QUARTERS_PER_DAY = 96
DAY = 24 * 60


def _gender_views(spark: SparkSession, folder: str) -> DataFrame:
    data = gender.load_gender(spark, folder)
    return gender.completed_log(data, gender.train(data, gender.NAIVE_BAYES)).distinct()


def programme_audience_report(spark: SparkSession, folder: str) -> DataFrame:
    """Views, minutes, minutes of gender 2 and mean age per programme.

    Blank and missing programme codes are one programme, NULL.
    """
    views = _gender_views(spark, folder).unionByName(train_age_model(spark, folder).completed_log().distinct())
    return views.groupBy(F.nullif("prog_code", F.lit("")).alias("prog_code")).agg(
        F.count("*").alias("views"),
        F.count_if("imputed").alias("filled_views"),
        F.sum("viewtime").alias("minutes"),
        F.sum(F.when(F.col("gender") == 2, F.col("viewtime")).otherwise(0.0)).alias("gender2_minutes"),
        F.avg("age").alias("mean_age"),
    )


def cube_of_views(views: DataFrame) -> DataFrame:
    """Views, minutes and minutes per ten-year age band for every subset of region, gender
    and top genre; ``grouped_by`` names the subset.

    A missing region and an empty one are the same region, NULL. Views are added up once,
    by all three columns; the subtotals come from those few rows.
    """
    band = F.greatest(F.lit(0), F.least(F.floor(F.col("age") / 10), F.lit(AGE_BANDS - 1)))
    finest = (
        views.select(F.nullif("region", F.lit("")).alias("region"), "gender", genre_levels("genre")[0].alias("genre1"), "viewtime", band.alias("band"))
        .groupBy(*CUBE_COLUMNS)
        .agg(
            F.count("*").alias("views"),
            F.sum("viewtime").alias("minutes"),
            *[F.sum(F.when(F.col("band") == i, F.col("viewtime")).otherwise(0.0)).alias(f"band_{i}") for i in range(AGE_BANDS)],
        )
    )
    return finest.cube(*CUBE_COLUMNS).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS]).alias("grouped_by"),
        F.sum("views").alias("views"),
        F.sum("minutes").alias("minutes"),
        F.array(*[F.sum(f"band_{i}") for i in range(AGE_BANDS)]).alias("minutes_by_age"),
    ).select("grouped_by", *CUBE_COLUMNS, "views", "minutes", "minutes_by_age")


def audience_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Who watches what: ``cube_of_views`` over both completed logs."""
    return cube_of_views(_gender_views(spark, folder).unionByName(train_age_model(spark, folder).completed_log().distinct()))


def minute_of_day(clock: str) -> Column:
    """Minutes since midnight of a clock time written ``hhmm``; NULL if it is none."""
    time = F.col(clock)
    return F.when(time.between(0, 2359) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100)


def timed_views(views: DataFrame, *keep: str) -> DataFrame:
    """Channel, ``day``, and ``start`` and ``end`` in minutes since that day's midnight, with the ``keep`` columns.

    A view that ends before it starts ends on the next day. Views without a channel or
    with a start or end that is no clock time don't count.
    """
    start, end = F.col("start"), F.col("end")
    return (
        views.where(F.col("channel").isNotNull())
        .select("channel", *keep, compact_date("view_date").alias("day"),
                minute_of_day("channel_start").alias("start"), minute_of_day("channel_end").alias("end"))
        .where(start.isNotNull() & end.isNotNull())
        .withColumn("end", F.when(end < start, end + DAY).otherwise(end))
    )


def minutes_by_quarter_hour(views: DataFrame) -> DataFrame:
    """Minutes watched per day, channel, quarter-hour and gender."""
    start, end = F.col("start"), F.col("end")
    timed = timed_views(views, "gender").where(start != end)
    quarter = F.col("quarter")
    spent = timed.select("*", F.explode(F.sequence(F.floor(start / 15), F.floor((end - 1) / 15))).alias("quarter")).select(
        F.date_add("day", F.floor(quarter / QUARTERS_PER_DAY).cast("int")).alias("view_day"),
        "channel",
        (quarter % QUARTERS_PER_DAY).cast("int").alias("quarter_hour"),
        "gender",
        (F.least(end, quarter * 15 + 15) - F.greatest(start, quarter * 15)).alias("minutes"),
    )
    return spent.groupBy("view_day", "channel", "quarter_hour").agg(
        *[F.sum(F.when(F.col("gender") == g, F.col("minutes")).otherwise(0)).alias(f"gender{g}_minutes") for g in (1, 2)]
    )


def audience_steps(views: DataFrame) -> DataFrame:
    """``(channel, day, start, end, views)``: how many views ran at once, and from which minute to which.

    A sweep over starts and ends: they are summed per minute first, so a day of a channel
    has at most 1,440 rows to run through, however many views it has.
    """
    timed = timed_views(views).where("start <> end")
    days = F.explode(F.sequence(F.lit(0), F.floor((F.col("end") - 1) / DAY).cast("int"))).alias("later")
    parts = timed.select("*", days).select(
        "channel",
        F.date_add("day", F.col("later")).alias("day"),
        F.greatest(F.col("start") - F.col("later") * DAY, F.lit(0)).alias("start"),
        F.least(F.col("end") - F.col("later") * DAY, F.lit(DAY)).alias("end"),
    )
    change = F.explode(F.array(F.struct(F.col("start").alias("minute"), F.lit(1).alias("by")), F.struct(F.col("end").alias("minute"), F.lit(-1).alias("by"))))
    changes = parts.select("channel", "day", change.alias("change")).groupBy("channel", "day", "change.minute").agg(F.sum("change.by").alias("by"))
    order = Window.partitionBy("channel", "day").orderBy("minute")
    return changes.select(
        "channel", "day", F.col("minute").alias("start"), F.lead("minute").over(order).alias("end"), F.sum("by").over(order).alias("views")
    ).where("views > 0")


def peak_minutes(views: DataFrame) -> DataFrame:
    """Per day and channel: the most views at once, the first minute that has them and the number of such minutes."""
    steps = audience_steps(views)
    levels = steps.groupBy(F.col("day").alias("view_day"), "channel", "views").agg(
        F.min("start").alias("first"), F.sum(F.col("end") - F.col("start")).alias("length")
    )
    peak = levels.groupBy("view_day", "channel").agg(F.max(F.struct("views", "first", "length")).alias("peak"))
    first = F.col("peak.first")
    return peak.select(
        "view_day", "channel", F.col("peak.views").alias("peak_views"),
        (F.floor(first / 60) * 100 + first % 60).cast("int").alias("peak_minute"), F.col("peak.length").cast("int").alias("peak_length"),
    )


def minutes_by_broadcast(views: DataFrame) -> DataFrame:
    """Minutes that a channel's views, and those filed under the broadcast, spend within each broadcast.

    Broadcasts are those that views name by programme code, start and end; they began at
    the last such start at or before the view's. The channel's audience, summed up in
    steps, meets them hour by hour, so a broadcast is joined with at most 60 steps for each
    hour it lasts.
    """
    midnight = F.unix_date("day").cast("long") * DAY
    begins, ends = minute_of_day("prog_start"), minute_of_day("prog_end")
    start, end = F.col("start"), F.col("end")
    named = (
        timed_views(views, F.nullif("prog_code", F.lit("")).alias("prog_code"), "prog_start", "prog_end")
        .withColumns({"begins": begins, "ends": ends})
        .where("begins <> ends")
        .withColumn("air", midnight + F.col("begins") - F.when(F.col("begins") > start, DAY).otherwise(0))
        .withColumn("length", F.pmod(F.col("ends") - F.col("begins"), F.lit(DAY)))
    )
    within = F.greatest(F.least(midnight + end, F.col("air") + F.col("length")) - (midnight + start), F.lit(0))
    keys = ["channel", "prog_code", "air", "prog_start", "prog_end"]
    broadcasts = named.groupBy(*keys, "length").agg(F.sum(within).alias("own_minutes"))

    def by_hour(rows: DataFrame, first: Column, last: Column) -> DataFrame:
        """Rows once for each hour they touch, with the part ``since`` to ``until`` in it."""
        hours = rows.select("*", F.explode(F.sequence(F.floor(first / 60), F.floor((last - 1) / 60))).alias("hour"))
        return hours.withColumns({"since": F.greatest(first, F.col("hour") * 60), "until": F.least(last, F.col("hour") * 60 + 60)})

    audience = by_hour(audience_steps(views), midnight + start, midnight + end).select(
        "channel", "hour", F.struct("since", "until", "views").alias("step")
    )
    common = F.least("until", "step.until") - F.greatest("since", "step.since")
    aired = by_hour(broadcasts, F.col("air"), F.col("air") + F.col("length"))
    return (
        aired.join(audience, ["channel", "hour"], "left")
        .groupBy(*keys, "length", "own_minutes")
        .agg(F.coalesce(F.sum(F.when(common > 0, common * F.col("step.views"))), F.lit(0)).alias("minutes"))
        .select(
            "channel", "prog_code", F.date_from_unix_date(F.floor(F.col("air") / DAY).cast("int")).alias("air_day"),
            "prog_start", "prog_end", "minutes", "own_minutes", (F.col("minutes") / F.col("length")).alias("average_audience"),
        )
    )


def valid_views(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of both logs as they are, rows delivered several times verbatim once."""
    logs = [rows.valid_rows(log, task).select(*LOG_COLUMNS).distinct()
            for log, task in ((gender_log(spark, folder), GENDER_TASK), (age_log(spark, folder), AGE_TASK))]
    return logs[0].unionByName(logs[1])


def peak_audience_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The minute of each day in which each channel had most simultaneous views."""
    return peak_minutes(valid_views(spark, folder))


def programme_minutes_watched(spark: SparkSession, folder: str) -> DataFrame:
    """Each broadcast's audience: all minutes watched on its channel while it was on air.

    Both the broadcasts and the channels' audiences come from the views, whose repeats take a
    shuffle of whole rows to remove. That is done once, and the few columns needed are stored.
    """
    views = valid_views(spark, folder).select("view_date", "channel", "channel_start", "channel_end", "prog_code", "prog_start", "prog_end")
    target = job_folder(spark, "distinct-views")
    views.write.parquet(target)
    return minutes_by_broadcast(spark.read.schema(views.schema).parquet(target))


def audience_by_quarter_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes each channel was watched by each gender in every quarter-hour of every day.

    Ages play no part, so missing ones are not filled in.
    """
    aged = rows.valid_rows(age_log(spark, folder), AGE_TASK).select(*LOG_COLUMNS).distinct()
    return minutes_by_quarter_hour(_gender_views(spark, folder).drop("imputed").unionByName(aged))


AUDIENCE_BY_QUARTER_HOUR_SQL = f"""
WITH views AS (
  SELECT view_date, gender, channel, channel_start AS s, channel_end AS e FROM (SELECT DISTINCT * FROM ({FILL_GENDER_IN_LOG_SQL}))
  UNION ALL
  SELECT view_date, gender, channel, channel_start, channel_end FROM (SELECT DISTINCT * FROM ({VALID_AGE_ROWS_SQL}))
),
minutes AS (
  SELECT strptime(view_date, '%Y%m%d') + to_minutes(unnest(range(
           s // 100 * 60 + s % 100, e // 100 * 60 + e % 100 + CASE WHEN e < s THEN 1440 ELSE 0 END))) AS minute,
         channel, gender
  FROM views
  WHERE channel IS NOT NULL AND s BETWEEN 0 AND 2359 AND s % 100 < 60 AND e BETWEEN 0 AND 2359 AND e % 100 < 60
)
SELECT minute::DATE AS view_day, channel, (hour(minute) * 4 + minute(minute) // 15)::INTEGER AS quarter_hour,
       count(*) FILTER (WHERE gender = 1) AS gender1_minutes, count(*) FILTER (WHERE gender = 2) AS gender2_minutes
FROM minutes
GROUP BY ALL
"""

_CLOCKED_VIEWS = f"""
views AS (
  SELECT channel, nullif(prog_code, '') AS prog_code, prog_start, prog_end,
         epoch(strptime(view_date, '%Y%m%d'))::BIGINT // 60 AS midnight,
         channel_start // 100 * 60 + channel_start % 100 AS s,
         channel_end // 100 * 60 + channel_end % 100 + CASE WHEN channel_end < channel_start THEN 1440 ELSE 0 END AS e
  FROM (SELECT DISTINCT * FROM ({VALID_GENDER_ROWS_SQL}) UNION ALL SELECT DISTINCT * FROM ({VALID_AGE_ROWS_SQL}))
  WHERE channel IS NOT NULL AND channel_start BETWEEN 0 AND 2359 AND channel_start % 100 < 60
    AND channel_end BETWEEN 0 AND 2359 AND channel_end % 100 < 60
),
minutes AS (
  SELECT channel, minute, count(*) AS views
  FROM (SELECT channel, midnight + unnest(range(s, e)) AS minute FROM views)
  GROUP BY ALL
)
"""

PEAK_AUDIENCE_MINUTE_SQL = f"""
WITH {_CLOCKED_VIEWS},
days AS (SELECT *, minute // 1440 AS day, max(views) OVER (PARTITION BY channel, minute // 1440) AS peak FROM minutes)
SELECT DATE '1970-01-01' + day::INTEGER AS view_day, channel, peak AS peak_views,
       (min(minute) % 1440 // 60 * 100 + min(minute) % 60)::INTEGER AS peak_minute, count(*)::INTEGER AS peak_length
FROM days
WHERE views = peak
GROUP BY day, channel, peak
"""

PROGRAMME_MINUTES_WATCHED_SQL = f"""
WITH {_CLOCKED_VIEWS},
named AS (
  SELECT *, midnight + ps - CASE WHEN ps > s THEN 1440 ELSE 0 END AS air, (pe - ps + 1440) % 1440 AS length
  FROM (SELECT *, prog_start // 100 * 60 + prog_start % 100 AS ps, prog_end // 100 * 60 + prog_end % 100 AS pe FROM views)
  WHERE ps <> pe AND prog_start BETWEEN 0 AND 2359 AND prog_start % 100 < 60 AND prog_end BETWEEN 0 AND 2359 AND prog_end % 100 < 60
),
broadcasts AS (
  SELECT channel, prog_code, air, length, prog_start, prog_end,
         sum(greatest(least(midnight + e, air + length) - (midnight + s), 0))::BIGINT AS own_minutes
  FROM named
  GROUP BY ALL
)
SELECT b.channel, prog_code, DATE '1970-01-01' + (air // 1440)::INTEGER AS air_day, prog_start, prog_end,
       coalesce(sum(m.views), 0)::BIGINT AS minutes, own_minutes, coalesce(sum(m.views), 0) / length AS average_audience
FROM broadcasts b LEFT JOIN minutes m ON m.channel = b.channel AND m.minute >= air AND m.minute < air + length
GROUP BY b.channel, prog_code, air, length, prog_start, prog_end, own_minutes
"""
