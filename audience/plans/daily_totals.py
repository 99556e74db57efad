"""Viewing totals per day, kept up to date as files arrive.

The store holds, per task and viewing day, the digests of the day's lines and the files
that brought them. Taking in files rewrites only the days they touch: each gets a new
version under the run's own name. The run's totals are written last, as one file, and name
the versions that count from then on, so files are taken in wholly or not at all. Lines and
files are sets, so their order doesn't matter and taking in a file again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.operators import lines as L
from audience.operators.persist import reusable
from audience.plans.ingest import ACCEPTED_LINES_SQL
from audience.session import job_folder
from audience.sources.tables import log_lines

_DAY = ["task", "view_date"]
_TOTALS = "task string, view_date date, views bigint, minutes double, files bigint, last_arrival timestamp, run string"
_LINES = "digest string, viewtime double, run string, task string, view_date date"
_FILES = "task string, view_date date, source_file string, last_arrival timestamp, run string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _current(spark: SparkSession, store: str) -> DataFrame:
    """The latest totals of each day, with the run that wrote them."""
    totals = _stored(spark, f"{store}/totals", _TOTALS)
    values = [c for c in totals.columns if c not in _DAY]
    return totals.groupBy(*_DAY).agg(F.max_by(F.struct(*values), "run").alias("latest")).select(*_DAY, "latest.*")


def read_daily_totals(spark: SparkSession, store: str) -> DataFrame:
    """Totals per task and viewing day over all files taken in so far."""
    return _current(spark, store).drop("run")


def take_in_files(lines: DataFrame, store: str) -> None:
    """Add the accepted ones of ``lines``, all lines of one or more files, to the ``store``.

    One run at a time may write to a store.
    """
    spark = lines.sparkSession
    accepted = reusable(
        L.parsed_lines(lines, "arrived_at").where("status = 'accepted'")
        .select(*_DAY, "source_file", "arrived_at", "viewtime", F.sha2("line", 256).alias("digest")),
        checkpoint=True,
    )
    current = _current(spark, store)
    last = current.agg(F.max("run")).first()[0]
    run = f"{int(last.split('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex}"
    # one row per day that the files touch; joining the store's partition columns with them
    # lets Spark read those days only
    touched = F.broadcast(current.join(accepted.select(*_DAY).distinct(), _DAY).select(*_DAY, "run"))

    def merged(name: str, schema: str, new: DataFrame) -> DataFrame:
        old = _stored(spark, f"{store}/{name}", schema).join(touched, [*_DAY, "run"]).drop("run")
        return new.unionByName(old)

    day_lines = merged("lines", _LINES, accepted.select(*_DAY, "digest", "viewtime")).groupBy(*_DAY, "digest").agg(F.first("viewtime").alias("viewtime"))
    day_files = merged("files", _FILES, accepted.select(*_DAY, "source_file", F.col("arrived_at").alias("last_arrival"))).groupBy(
        *_DAY, "source_file"
    ).agg(F.max("last_arrival").alias("last_arrival"))
    # one task writes a day's lines, unless adaptive execution finds the day too large for one
    day_lines.withColumn("run", F.lit(run)).hint("rebalance", *_DAY).write.partitionBy("run", *_DAY).mode("append").parquet(f"{store}/lines")
    day_files.withColumn("run", F.lit(run)).write.partitionBy("run").mode("append").parquet(f"{store}/files")
    own = F.col("run") == run
    views = _stored(spark, f"{store}/lines", _LINES).where(own).groupBy(*_DAY).agg(F.count("*").alias("views"), F.sum("viewtime").alias("minutes"))
    files = _stored(spark, f"{store}/files", _FILES).where(own).groupBy(*_DAY).agg(
        F.count("*").alias("files"), F.max("last_arrival").alias("last_arrival")
    )
    views.join(files, _DAY).withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{store}/totals")
    accepted.unpersist()


def refresh_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's files taken into a new store in order of arrival, those of a month at a time."""
    store = job_folder(spark, "daily-totals")
    lines = log_lines(spark, folder)
    month = F.trunc("first_arrival", "month")
    arrivals = lines.groupBy("source_file").agg(F.min("arrived_at").alias("first_arrival")).withColumn("month", month)
    for row in arrivals.select("month").distinct().orderBy("month").collect():
        take_in_files(lines.join(arrivals.where(F.col("month") == row["month"]), "source_file", "left_semi"), store)
    return read_daily_totals(spark, store)


REFRESH_DAILY_TOTALS_SQL = f"""
WITH accepted AS (
  SELECT a.task, a.view_date, a.viewtime, l.source_file, l.arrived_at, l.line
  FROM ({ACCEPTED_LINES_SQL}) a JOIN log_lines l USING (source_file, line_no)
)
SELECT *
FROM (SELECT task, view_date, count(*) AS views, sum(viewtime) AS minutes FROM (SELECT DISTINCT task, view_date, line, viewtime FROM accepted) GROUP BY ALL)
JOIN (SELECT task, view_date, count(DISTINCT source_file) AS files, max(arrived_at) AS last_arrival FROM accepted GROUP BY ALL) USING (task, view_date)
"""
