"""A gender log that deliveries keep up to date.

The log lives in a store: every merge writes a new version of it, and the version counts only
once its row in the table ``versions`` is written, the last step. A merge that was cut short
therefore leaves the log as it was. Stored rows keep a missing gender missing; the log with
gender filled in is a table of its own, so no later model trains on filled-in values.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience.operators import lines as L
from audience.operators import rows
from audience.operators.encoding import fit_encoding
from audience.operators.persist import reusable
from audience.plans.gender import FILL_GENDER_IN_LOG_SQL, NAIVE_BAYES, GenderData, train
from audience.plans.ingest import ACCEPTED_LINES_SQL
from audience.plans.log_quality import VALID_GENDER_ROWS_SQL
from audience.schema import LOG_COLUMNS, LOG_SCHEMA
from audience.session import job_folder
from audience.sources.tables import gender_log, log_lines
from audience.tasks import GENDER_TASK

# what tells the newest line of a record; NULL on rows that no line brought
_ARRIVAL_FIELDS = [T.StructField("arrived_at", T.TimestampType()), T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
_STORED = T.StructType(LOG_SCHEMA.fields + _ARRIVAL_FIELDS)
_ARRIVAL = [f.name for f in _ARRIVAL_FIELDS]
_COMPLETED = T.StructType(LOG_SCHEMA.fields + [T.StructField("imputed", T.BooleanType()), T.StructField("delivered", T.BooleanType())])


def _current(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """Number and name of the store's latest complete version; None for an empty store."""
    try:
        row = spark.read.schema("number bigint, name string").parquet(f"{store}/versions").orderBy(F.desc("number")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and (row["number"], row["name"])


def merged_rows(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The ``stored`` rows with every delivered record replaced by its latest line.

    Both have the log's columns and ``arrived_at``, ``source_file`` and ``line_no``. Lines
    stored by earlier merges compete with the new ones, so the order of merges doesn't matter.
    """
    columns = [*LOG_COLUMNS, *_ARRIVAL]
    brought = F.col("source_file").isNotNull()
    latest = (
        stored.where(brought).select(*columns).unionByName(delivered.select(*columns))
        .groupBy("record_id").agg(F.max_by(F.struct(*columns), F.struct(*_ARRIVAL)).alias("row"))
        .select("row.*")
    )
    # a record may have very many stored rows, but only one row per record is looked up
    others = stored.where(~brought).select(*columns).join(latest.select("record_id"), "record_id", "left_anti")
    return others.select(*columns).unionByName(latest)


def merge_lines(lines: DataFrame, store: str, log: DataFrame | None = None) -> None:
    """Merge the accepted gender lines of ``lines`` into the log kept in ``store``.

    An empty store begins with the valid rows of ``log``, verbatim repeats once. Each version
    has its rows (``rows``), the same with gender filled in by Naive Bayes fitted on them
    (``completed``), and what was rejected (``quarantine_rows``, ``quarantine_lines``). One
    merge at a time may write to a store.
    """
    spark = lines.sparkSession
    current = _current(spark, store)
    number = current[0] + 1 if current else 1
    name = f"{number:010d}-{uuid.uuid4().hex}"
    folder = f"{store}/{name}"
    if current:
        stored = spark.read.schema(_STORED).parquet(f"{store}/{current[1]}/rows")
    elif log is not None:
        rows.rejected_rows(log, GENDER_TASK).write.parquet(f"{folder}/quarantine_rows")
        unbrought = [F.lit(None).cast(f.dataType).alias(f.name) for f in _ARRIVAL_FIELDS]
        stored = rows.valid_rows(log, GENDER_TASK).select(*LOG_COLUMNS).distinct().select("*", *unbrought)
    else:
        raise ValueError(f"{store} holds no log yet; give the log to begin with")
    parsed = reusable(L.parsed_lines(lines, "arrived_at"), checkpoint=True)
    try:
        parsed.where("status = 'rejected'").select("source_file", "line_no", "reason", "line").write.parquet(f"{folder}/quarantine_lines")
        delivered = L.as_log_rows(parsed.where("status = 'accepted' and task = 'gender'"))
        merged_rows(stored, delivered).write.parquet(f"{folder}/rows")
    finally:
        parsed.unpersist()
    merged = spark.read.schema(_STORED).parquet(f"{folder}/rows")
    training = rows.prepared_rows(rows.labeled_rows(merged, GENDER_TASK))
    data = GenderData(log=merged, training_rows=training, encoding=fit_encoding(training, GENDER_TASK))
    gender = F.coalesce("gender", train(data, NAIVE_BAYES).predicted_gender()).alias("gender")
    data.valid_vectors().select(
        *[gender if c == "gender" else F.col(c) for c in LOG_COLUMNS],
        F.col("gender").isNull().alias("imputed"),
        F.col("source_file").isNotNull().alias("delivered"),
    ).write.parquet(f"{folder}/completed")
    spark.createDataFrame([(number, name)], "number bigint, name string").coalesce(1).write.mode("append").parquet(f"{store}/versions")


def read_merged_log(spark: SparkSession, store: str) -> DataFrame:
    """The log's latest version with missing gender filled in (``imputed``) and rows that
    lines brought marked ``delivered``."""
    current = _current(spark, store)
    if not current:
        raise ValueError(f"{store} holds no log")
    return spark.read.schema(_COMPLETED).parquet(f"{store}/{current[1]}/completed")


def merge_gender_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The gender log with all delivered lines merged into it, in a new store."""
    store = job_folder(spark, "merged-gender-log")
    merge_lines(log_lines(spark, folder), store, gender_log(spark, folder))
    return read_merged_log(spark, store)


_COLUMNS = ", ".join(LOG_COLUMNS)
_COMPLETED_SQL = FILL_GENDER_IN_LOG_SQL.replace("AS imputed", "AS imputed, b.delivered").replace("WITH base", "WITH gender_log AS (SELECT * FROM merged),\nbase")

MERGE_GENDER_DELIVERIES_SQL = f"""
WITH brought AS (
  SELECT {_COLUMNS.replace("view_date", "strftime(view_date, '%Y%m%d') AS view_date")}, true AS delivered
  FROM (SELECT a.*, l.arrived_at FROM ({ACCEPTED_LINES_SQL}) a JOIN log_lines l USING (source_file, line_no) WHERE a.task = 'gender')
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at DESC, source_file DESC, line_no DESC) = 1
),
merged AS (
  SELECT DISTINCT {_COLUMNS}, false AS delivered FROM ({VALID_GENDER_ROWS_SQL}) WHERE record_id NOT IN (SELECT record_id FROM brought)
  UNION ALL SELECT * FROM brought
)
SELECT * FROM ({_COMPLETED_SQL})
"""
