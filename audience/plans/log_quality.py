"""Jobs that select, project and profile the typed viewing logs.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The SQL constants state the same results for DuckDB over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.functions.dates import compact_date, weekday_number
from audience.functions.genre import genre_levels
from audience.functions.numbers import truncate_toward_zero
from audience.operators import profiles, rows
from audience.schema import LOG_COLUMNS
from audience.session import job_folder
from audience.sources.tables import age_log, gender_log
from audience.tasks import AGE_TASK, GENDER_TASK

ALL_COLUMNS = ", ".join(LOG_COLUMNS)

# A real yyyyMMdd day in DuckDB: eight digits that parse as a calendar date.
_DUCKDB_DAY = (
    "CASE WHEN regexp_full_match(view_date, '[0-9]{8}') "
    "THEN try_strptime(view_date, '%Y%m%d')::DATE END"
)

VALID_GENDER_ROWS_SQL = f"""
SELECT * FROM gender_log
WHERE {_DUCKDB_DAY} IS NOT NULL AND viewtime IS NOT NULL AND genre IS NOT NULL
  AND (gender IS NULL OR gender IN (1, 2))
"""

VALID_AGE_ROWS_SQL = f"""
SELECT * FROM age_log
WHERE {_DUCKDB_DAY} IS NOT NULL AND viewtime IS NOT NULL AND genre IS NOT NULL
  AND gender IN (1, 2) AND (age IS NULL OR age BETWEEN 0 AND 99)
"""

LABELED_GENDER_ROWS_SQL = f"SELECT {ALL_COLUMNS} FROM ({VALID_GENDER_ROWS_SQL}) WHERE gender IS NOT NULL"
UNLABELED_GENDER_ROWS_SQL = f"SELECT {ALL_COLUMNS} FROM ({VALID_GENDER_ROWS_SQL}) WHERE gender IS NULL"
LABELED_AGE_ROWS_SQL = f"SELECT {ALL_COLUMNS} FROM ({VALID_AGE_ROWS_SQL}) WHERE age IS NOT NULL"
UNLABELED_AGE_ROWS_SQL = f"SELECT {ALL_COLUMNS} FROM ({VALID_AGE_ROWS_SQL}) WHERE age IS NULL"

DROP_UNUSED_COLUMNS_SQL = """
SELECT record_id, view_date, region, gender, age, occupation, education, income,
       viewtime, genre, program_type
FROM gender_log
"""

PREVIEW_FIRST_ROW_SQL = f"""
SELECT {ALL_COLUMNS} FROM ({LABELED_GENDER_ROWS_SQL})
ORDER BY record_id, viewtime NULLS FIRST
LIMIT 1
"""

REJECT_INVALID_ROWS_SQL = f"""
SELECT record_id, reason FROM (
  SELECT record_id,
         CASE WHEN {_DUCKDB_DAY} IS NULL THEN 'bad_date'
              WHEN viewtime IS NULL THEN 'no_viewtime'
              WHEN genre IS NULL THEN 'no_genre'
              WHEN gender IS NOT NULL AND gender NOT IN (1, 2) THEN 'bad_gender'
         END AS reason
  FROM gender_log)
WHERE reason IS NOT NULL
"""

DISTINCT_LOG_ROWS_SQL = f"""
SELECT {ALL_COLUMNS}, count(*) AS copies FROM gender_log GROUP BY ALL
"""

CONFLICTING_RECORD_IDS_SQL = f"""
SELECT record_id, count(*) AS distinct_rows, sum(copies)::BIGINT AS total_rows
FROM ({DISTINCT_LOG_ROWS_SQL})
GROUP BY record_id
HAVING count(*) >= 2
"""

LEVEL_COUNTS_SQL = """
SELECT column_name, level, count(*) AS rows FROM (
  SELECT 'region' AS column_name, region AS level FROM gender_log
  UNION ALL SELECT 'occupation', occupation FROM gender_log
  UNION ALL SELECT 'education', education FROM gender_log
  UNION ALL SELECT 'income', income FROM gender_log
  UNION ALL SELECT 'program_type', program_type FROM gender_log)
GROUP BY column_name, level
"""

LABEL_COVERAGE_BY_DAY_SQL = f"""
SELECT view_day, count(*) AS rows,
       count(*) FILTER (WHERE gender IN (1, 2)) AS known,
       count(*) FILTER (WHERE gender IS NULL) AS missing,
       count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN (1, 2)) AS junk,
       count(*) FILTER (WHERE gender IS NULL) / count(*) AS missing_share
FROM (SELECT {_DUCKDB_DAY} AS view_day, gender FROM gender_log)
WHERE view_day IS NOT NULL
GROUP BY view_day
"""

AGE_LABEL_COVERAGE_BY_DAY_SQL = f"""
SELECT view_day, count(*) AS rows,
       count(*) FILTER (WHERE age BETWEEN 0 AND 99) AS known,
       count(*) FILTER (WHERE age IS NULL) AS missing,
       count(*) FILTER (WHERE age IS NOT NULL AND age NOT BETWEEN 0 AND 99) AS junk,
       count(*) FILTER (WHERE age IS NULL) / count(*) AS missing_share
FROM (SELECT {_DUCKDB_DAY} AS view_day, age FROM age_log)
WHERE view_day IS NOT NULL
GROUP BY view_day
"""

REJECT_INVALID_AGE_ROWS_SQL = f"""
SELECT record_id, reason FROM (
  SELECT record_id,
         CASE WHEN {_DUCKDB_DAY} IS NULL THEN 'bad_date'
              WHEN viewtime IS NULL THEN 'no_viewtime'
              WHEN genre IS NULL THEN 'no_genre'
              WHEN gender IS NULL OR gender NOT IN (1, 2) THEN 'bad_gender'
              WHEN age IS NOT NULL AND age NOT BETWEEN 0 AND 99 THEN 'bad_age'
         END AS reason
  FROM age_log)
WHERE reason IS NOT NULL
"""

PARSE_VIEW_DATE_SQL = f"""
SELECT record_id, {_DUCKDB_DAY} AS view_day, {_DUCKDB_DAY} IS NOT NULL AS date_ok FROM gender_log
"""

DAY_OF_WEEK_SQL = f"""
SELECT record_id, (isodow({_DUCKDB_DAY}) - 1)::INTEGER AS weekday FROM gender_log
"""

SPLIT_GENRE_SQL = """
SELECT record_id, genre // 100000000 AS genre1, (genre % 100000000) // 100000 AS genre2,
       (genre % 100000) // 100 AS genre3
FROM gender_log
"""

CHANNEL_DURATION_SQL = "SELECT record_id, channel_end - channel_start AS duration FROM gender_log"

TRUNCATE_VIEWTIME_SQL = "SELECT record_id, trunc(viewtime)::BIGINT AS viewtime_min FROM gender_log"

GENDER_SHARE_BY_GENRE_DAY_SQL = f"""
SELECT genre // 100000000 AS genre1, (isodow({_DUCKDB_DAY}) - 1)::INTEGER AS weekday,
       count(*) AS rows, count(*) FILTER (WHERE gender = 2) AS gender2_rows,
       count(*) FILTER (WHERE gender = 2) / count(*) AS share
FROM ({LABELED_GENDER_ROWS_SQL})
GROUP BY ALL
"""

AGE_PROFILE_BY_OCCUPATION_SQL = f"""
SELECT nullif(occupation, '') AS occupation, count(*) AS rows, avg(age) AS mean_age,
       min(age)::INTEGER AS min_age, max(age)::INTEGER AS max_age
FROM ({LABELED_AGE_ROWS_SQL})
GROUP BY ALL
"""


def labeled_gender_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of the gender task: valid rows with gender 1 or 2."""
    return rows.labeled_rows(gender_log(spark, folder), GENDER_TASK).select(*LOG_COLUMNS)


def unlabeled_gender_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to fill in: valid rows with gender missing (junk values never count)."""
    return rows.unlabeled_rows(gender_log(spark, folder), GENDER_TASK).select(*LOG_COLUMNS)


def labeled_age_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of the age task: valid rows with age 0 to 99."""
    return rows.labeled_rows(age_log(spark, folder), AGE_TASK).select(*LOG_COLUMNS)


def unlabeled_age_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to fill in for the age task: valid rows with age missing."""
    return rows.unlabeled_rows(age_log(spark, folder), AGE_TASK).select(*LOG_COLUMNS)


def drop_unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The gender log without the programme and channel fields."""
    return rows.drop_unused_columns(gender_log(spark, folder))


def preview_first_row(spark: SparkSession, folder: str) -> DataFrame:
    """The first gender training row by record_id, for inspection."""
    return rows.preview_first_row(gender_log(spark, folder), GENDER_TASK)


def reject_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Gender-log rows that cannot enter the gender task, with the first rule broken."""
    return rows.rejected_rows(gender_log(spark, folder), GENDER_TASK).select("record_id", "reason")


def write_rejected_rows(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write rejected gender-log rows with all columns and reason to a Parquet quarantine table."""
    rejected = rows.rejected_rows(gender_log(spark, folder), GENDER_TASK)
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows written to a quarantine table in a new run folder; ``(record_id, reason)`` read back."""
    written = write_rejected_rows(spark, folder, job_folder(spark, "gender-quarantine"))
    return written.select("record_id", "reason")


def distinct_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Verbatim re-sent gender-log rows collapsed, with their number of copies."""
    return profiles.distinct_log_rows(gender_log(spark, folder))


def conflicting_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids delivered with differing contents in the gender log."""
    return profiles.conflicting_record_ids(gender_log(spark, folder))


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored spelling of each text category column of the gender log."""
    return profiles.level_counts(gender_log(spark, folder))


def label_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewing day: gender known, missing or junk."""
    return profiles.label_coverage_by_day(gender_log(spark, folder), "gender")


def parse_view_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's compact viewing date as a date, NULL when not a real day."""
    day = compact_date("view_date")
    return gender_log(spark, folder).select("record_id", day.alias("view_day"), day.isNotNull().alias("date_ok"))


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's weekday, Monday 0 to Sunday 6; NULL when the date is not real."""
    return gender_log(spark, folder).select(
        "record_id", weekday_number(compact_date("view_date")).alias("weekday")
    )


def split_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The three levels of each row's packed genre code."""
    g1, g2, g3 = genre_levels("genre")
    return gender_log(spark, folder).select("record_id", g1.alias("genre1"), g2.alias("genre2"), g3.alias("genre3"))


def channel_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Channel end minus start as plain integers, with no wrap at midnight."""
    return gender_log(spark, folder).select(
        "record_id", (F.col("channel_end") - F.col("channel_start")).alias("duration")
    )


def truncate_viewtime(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing time cut to whole minutes toward zero."""
    return gender_log(spark, folder).select("record_id", truncate_toward_zero("viewtime").alias("viewtime_min"))


def gender_share_by_genre_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of gender 2 among known rows per top genre level and weekday."""
    training = rows.prepared_rows(rows.labeled_rows(gender_log(spark, folder), GENDER_TASK))
    return profiles.gender_share_by_genre_day(training)


def age_profile_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, least and greatest known age per occupation level."""
    return profiles.age_profile_by_occupation(rows.labeled_rows(age_log(spark, folder), AGE_TASK))


def age_label_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewing day of the age log: age known (0 to 99), missing or junk."""
    return profiles.label_coverage_by_day(age_log(spark, folder), "age")


def reject_invalid_age_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Age-log rows that cannot enter the age task, with the first rule broken."""
    return rows.rejected_rows(age_log(spark, folder), AGE_TASK).select("record_id", "reason")
