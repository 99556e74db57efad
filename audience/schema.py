"""Fixed layout of a viewing log, as delivered in files and as a typed table."""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of the 17-field comma-separated layout, in file order.
LOG_FIELDS = (
    "INDEX",
    "DATE",
    "REGION",
    "GENDER",
    "AGE",
    "OCCUPATION",
    "EDUCATION",
    "INCOME",
    "CHANNEL",
    "CHANNEL_START",
    "CHANNEL_END",
    "VIEWTIME",
    "PROG_CODE",
    "PROG_START",
    "PROG_END",
    "GENRE",
    "PROGRAM_TYPE",
)

# The same fields under the lower-case names used for split text lines.
LINE_FIELDS = tuple(name.lower() for name in LOG_FIELDS)

# Typed viewing-log columns, in the same order as LOG_FIELDS.
LOG_COLUMNS = (
    "record_id",
    "view_date",
    "region",
    "gender",
    "age",
    "occupation",
    "education",
    "income",
    "channel",
    "channel_start",
    "channel_end",
    "viewtime",
    "prog_code",
    "prog_start",
    "prog_end",
    "genre",
    "program_type",
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("view_date", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("income", T.StringType()),
        T.StructField("channel", T.LongType()),
        T.StructField("channel_start", T.LongType()),
        T.StructField("channel_end", T.LongType()),
        T.StructField("viewtime", T.DoubleType()),
        T.StructField("prog_code", T.StringType()),
        T.StructField("prog_start", T.LongType()),
        T.StructField("prog_end", T.LongType()),
        T.StructField("genre", T.LongType()),
        T.StructField("program_type", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Text category columns whose stored spelling is kept exactly.
TEXT_CATEGORY_COLUMNS = ("region", "occupation", "education", "income", "program_type")

# Columns the feature preparation does not use.
UNUSED_COLUMNS = ("prog_code", "prog_start", "prog_end", "channel", "channel_start", "channel_end")

# Raw numeric fields of the baseline layout, in vector order after the constant.
RAW_FEATURE_COLUMNS = (
    "income",
    "channel",
    "channel_start",
    "channel_end",
    "viewtime",
    "prog_code",
    "prog_start",
    "prog_end",
    "genre",
)

# Number of equal-width viewing-time bins.
VIEWTIME_BINS = 24

# Delivered log files name their task by their folder.
TASKS = ("gender", "age")
