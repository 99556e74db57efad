"""Jobs over delivered log lines: splitting, validation, typing and delivery reports.

``ingest_log_files_to`` is the complete batch ingestion: every line is parsed
once and written to one Parquet dataset partitioned by status and task, whose
accepted partitions are the typed table split by task and whose rejected
partition is the quarantine (file, line number, reason); a rerun replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.functions.dates import compact_date
from audience.operators import lines as L
from audience.schema import LINE_FIELDS, LINES_SCHEMA
from audience.session import job_folder
from audience.sources.tables import log_lines
from audience.sources.text_files import read_delivered_files


def read_viewing_log(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of exactly 17 fields as the named text fields of the layout."""
    return L.named_text_fields(log_lines(spark, folder))


def write_viewing_log(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write lines of the wrong width to ``target/ragged``; the named fields of the others."""
    lines = log_lines(spark, folder)
    L.ragged_lines(lines).write.mode("overwrite").parquet(f"{target}/ragged")
    return L.named_text_fields(lines)


def split_viewing_log(spark: SparkSession, folder: str) -> DataFrame:
    """Named fields of each line; ragged lines are written to a new run folder."""
    return write_viewing_log(spark, folder, job_folder(spark, "viewing-log-fields"))


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every line except those whose first field is exactly ``INDEX``."""
    return log_lines(spark, folder).where(~L.is_header()).select("source_file", "line_no", "line")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of each 17-field line as a double, NULL where empty or junk."""
    return L.numeric_fields(log_lines(spark, folder))


def ingest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every accepted line."""
    return L.accepted_lines(log_lines(spark, folder))


def ingest_log_files_to(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Parse every line once and write one Parquet dataset partitioned by ``status``
    and ``task``: ``target/status=accepted/task=...`` is the typed table split by
    task, ``target/status=rejected`` the quarantine (file, line number, reason and
    text). A rerun replaces the dataset. Returns the accepted rows read back.
    """
    rows = L.ingestion_rows(log_lines(spark, folder))
    rows.write.mode("overwrite").partitionBy("status", "task").parquet(target)
    return read_accepted(spark, target)


def ingest_delivered_files_to(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Batch ingestion straight from delivered text files under ``landing``
    (``<task>/<yyyyMMdd>_b<NNN>.csv``), written as ``ingest_log_files_to`` writes."""
    rows = L.ingestion_rows(read_delivered_files(spark, landing))
    rows.write.mode("overwrite").partitionBy("status", "task").parquet(target)
    return read_accepted(spark, target)


def _ingested(spark: SparkSession, target: str) -> DataFrame:
    """An ingestion output; its schema is given, as an output without lines has no files."""
    return spark.read.schema(L.ingestion_rows(spark.createDataFrame([], LINES_SCHEMA)).schema).parquet(target)


def read_accepted(spark: SparkSession, target: str) -> DataFrame:
    """The typed table of an ingestion output (partition-pruned to accepted lines)."""
    return _ingested(spark, target).where(F.col("status") == "accepted").select(*L.TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined lines of an ingestion output, with reason."""
    quarantined = _ingested(spark, target).where(F.col("status") == "rejected")
    return quarantined.select("source_file", "line_no", "reason", "line")


def ingest_log_files_written(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingestion into a new folder under the checkpoint folder, read back."""
    return ingest_log_files_to(spark, folder, job_folder(spark, "ingest"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per file and reason."""
    rejected = L.rejected_lines(log_lines(spark, folder))
    return rejected.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines whose viewing date precedes their file's delivery day."""
    split = L.with_fields(log_lines(spark, folder))
    candidates = split.where(L.has_layout_width() & ~L.is_header()).select(
        "source_file",
        "line_no",
        compact_date(L.field(1)).alias("view_date"),
        L.delivery_day().alias("delivery_date"),
    )
    return (
        candidates.where(F.col("view_date") < F.col("delivery_date"))
        .withColumn("days_late", F.datediff("delivery_date", "view_date").cast("int"))
    )


def file_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, data lines, arrival window, span of real viewing dates."""
    split = L.with_fields(log_lines(spark, folder))
    data_line = L.has_layout_width() & ~L.is_header()
    day = F.when(data_line, compact_date(L.field(1)))
    return split.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(data_line).alias("data_lines"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.min(day).alias("min_view_date"),
        F.max(day).alias("max_view_date"),
    )


# ----- DuckDB statements ------------------------------------------------------------

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _dec(x: str) -> str:
    s = _STRIP.format(x=x)
    return f"CASE WHEN regexp_full_match({s}, {_DEC}) THEN TRY_CAST({s} AS DOUBLE) END"


def _int(x: str) -> str:
    s = _STRIP.format(x=x)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def _whole(x: str) -> str:
    s = _STRIP.format(x=x)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def _day(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d')::DATE END"


_SPLIT = "SELECT *, string_split(line, ',') AS f FROM log_lines"

READ_VIEWING_LOG_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"nullif(f[{i + 1}], '') AS {name}" for i, name in enumerate(LINE_FIELDS))
    + f" FROM ({_SPLIT}) WHERE len(f) = 17"
)

DROP_HEADER_ROWS_SQL = (
    "SELECT source_file, line_no, line FROM log_lines WHERE split_part(line, ',', 1) <> 'INDEX'"
)

COERCE_NUMERIC_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"{_dec(f'f[{i + 1}]')} AS {name}" for i, name in enumerate(LINE_FIELDS))
    + f" FROM ({_SPLIT}) WHERE len(f) = 17"
)

_CLASSIFIED = f"""
SELECT *,
  CASE WHEN skipped THEN NULL
       WHEN len(f) <> 17 THEN 'field_count'
       WHEN NOT numbers_ok THEN 'bad_number'
       WHEN view_date IS NULL THEN 'bad_date'
       WHEN NOT (gender_ok AND age_ok) THEN 'bad_target'
  END AS reason
FROM (
  SELECT source_file, line_no, line, f, split_part(source_file, '/', 1) AS task,
         {_STRIP.format(x="line")} = '' OR split_part(line, ',', 1) = 'INDEX' AS skipped,
         coalesce({" AND ".join(f"{_int(f'f[{i}]')} IS NOT NULL" for i in (1, 9, 10, 11, 14, 15, 16))}
                  AND {_dec("f[12]")} IS NOT NULL, false) AS numbers_ok,
         {_int("f[1]")} AS record_id,
         {_day("f[2]")} AS view_date,
         nullif(f[3], '') AS region,
         {_whole("f[4]")}::INTEGER AS gender,
         {_whole("f[5]")}::INTEGER AS age,
         nullif(f[6], '') AS occupation,
         nullif(f[7], '') AS education,
         nullif(f[8], '') AS income,
         {_int("f[9]")} AS channel,
         {_int("f[10]")} AS channel_start,
         {_int("f[11]")} AS channel_end,
         {_dec("f[12]")} AS viewtime,
         nullif(f[13], '') AS prog_code,
         {_int("f[14]")} AS prog_start,
         {_int("f[15]")} AS prog_end,
         {_int("f[16]")} AS genre,
         nullif(f[17], '') AS program_type,
         CASE WHEN f[4] = '' THEN split_part(source_file, '/', 1) = 'gender'
              ELSE coalesce({_whole("f[4]")} BETWEEN 1 AND 2, false) END AS gender_ok,
         CASE WHEN f[5] = '' THEN split_part(source_file, '/', 1) = 'age'
              ELSE coalesce({_whole("f[5]")} BETWEEN 0 AND 99, false) END AS age_ok
  FROM ({_SPLIT}))
"""

INGEST_LOG_FILES_SQL = f"""
SELECT {", ".join(L.TYPED_COLUMNS)} FROM ({_CLASSIFIED}) WHERE NOT skipped AND reason IS NULL
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT source_file, reason, count(*) AS lines FROM ({_CLASSIFIED})
WHERE NOT skipped AND reason IS NOT NULL GROUP BY ALL
"""

LATE_LINES_SQL = f"""
SELECT source_file, line_no, view_date, delivery_date, datediff('day', view_date, delivery_date)::INTEGER AS days_late
FROM (
  SELECT source_file, line_no, {_day("f[2]")} AS view_date,
         {_day("regexp_extract(source_file, '^[^/]*/([0-9]{8})', 1)")} AS delivery_date
  FROM ({_SPLIT}) WHERE len(f) = 17 AND f[1] <> 'INDEX')
WHERE view_date < delivery_date
"""

FILE_ARRIVAL_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE len(f) = 17 AND f[1] <> 'INDEX') AS data_lines,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       min(CASE WHEN len(f) = 17 AND f[1] <> 'INDEX' THEN {_day("f[2]")} END) AS min_view_date,
       max(CASE WHEN len(f) = 17 AND f[1] <> 'INDEX' THEN {_day("f[2]")} END) AS max_view_date
FROM ({_SPLIT}) GROUP BY source_file
"""

ACCEPTED_LINES_SQL = f"SELECT * FROM ({_CLASSIFIED}) WHERE NOT skipped AND reason IS NULL"
