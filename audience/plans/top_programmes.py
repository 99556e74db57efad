"""The most viewed programmes of any span of days, from small daily summaries.

A day's summary lists the programmes with more than one in 5,000 of the day's views, so it
has fewer than 5,000 rows however many views there are, and on a day with up to 5,000 views
it lists every programme. What a summary leaves out is at most 0.02% of its day's views per
programme, so the sum over any days is off by at most 0.02% of all their views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience.functions.dates import compact_date
from audience.plans.viewing import valid_views
from audience.session import job_folder

SUMMARY_ROWS = 5_000
FIRST_DAY, LAST_DAY = "2016-03-07", "2016-04-03"
PROGRAMMES = 20


def daily_summaries(views: DataFrame) -> DataFrame:
    """``(view_day, prog_code, views)``: each day's programmes with a share that counts."""
    named = views.where("prog_code <> ''").groupBy(compact_date("view_date").alias("view_day"), "prog_code").agg(F.count("*").alias("views"))
    totals = named.groupBy("view_day").agg(F.sum("views").alias("all_views"))
    return named.join(totals, "view_day").where(F.col("views") * SUMMARY_ROWS > F.col("all_views")).drop("all_views")


def top_programmes(summaries: DataFrame, first: str, last: str, number: int = PROGRAMMES) -> DataFrame:
    """``(position, prog_code, views)`` of the most viewed programmes from day ``first`` to ``last``."""
    span = summaries.where(F.col("view_day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    top = span.groupBy("prog_code").agg(F.sum("views").alias("views")).orderBy(F.desc("views"), "prog_code").limit(number)
    # only the listed rows are numbered
    return top.select(F.row_number().over(Window.orderBy(F.desc("views"), "prog_code")).alias("position"), "prog_code", "views")


def top_programmes_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily summaries of both logs, then answer the default span from them alone."""
    stored = job_folder(spark, "programme-summaries")
    daily_summaries(valid_views(spark, folder)).hint("rebalance", "view_day").write.partitionBy("view_day").parquet(stored)
    return top_programmes(spark.read.schema("prog_code string, views bigint, view_day date").parquet(stored), FIRST_DAY, LAST_DAY)
