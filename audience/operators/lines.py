"""Delivered log lines: splitting, header removal, validation and typing.

A line is split on every comma; there is no quoting, so ``"`` is an ordinary
character. Lines blank after trimming and header lines (first field exactly
``INDEX``) are skipped. Every other line is accepted when it has exactly 17
fields, its integer and number fields parse, its date is a real ``yyyyMMdd``
day, and its gender and age are allowed for the file's task: gender 1 or 2 and
age 0 to 99, written as integers or with a zero fraction (``1.0``), where the
task's own target may instead be empty (missing). A lone space is junk.

All of this is per-line column arithmetic, so it runs identically in batch and
in Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience.functions.dates import compact_date
from audience.functions.numbers import decimal_number, integer_number, strip_space, whole_number
from audience.schema import LINE_FIELDS, LOG_FIELDS

HEADER_FIRST_FIELD = LOG_FIELDS[0]
FIELD_COUNT = len(LOG_FIELDS)

# Quarantine reasons, in the order they are checked.
REASONS = ("field_count", "bad_number", "bad_date", "bad_target")

INTEGER_FIELDS = ("index", "channel", "channel_start", "channel_end", "prog_start", "prog_end", "genre")
NUMBER_FIELDS = ("viewtime",)


def fields() -> Column:
    """The comma-separated fields of ``line``, empty fields kept."""
    return F.split(F.col("line"), ",", -1)


def field(i: int) -> Column:
    return F.get(F.col("__fields"), i)


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("__fields", fields())


def first_field() -> Column:
    return F.substring_index(F.col("line"), ",", 1)


def is_header() -> Column:
    return first_field() == F.lit(HEADER_FIRST_FIELD)


def is_blank() -> Column:
    return strip_space(F.col("line")) == F.lit("")


def has_layout_width() -> Column:
    return F.size(F.col("__fields")) == F.lit(FIELD_COUNT)


def task_of_file() -> Column:
    """The task a delivered file belongs to: the folder part of its name."""
    return F.substring_index(F.col("source_file"), "/", 1)


def delivery_day() -> Column:
    """The delivery day in a file name such as ``gender/20160104_b000.csv``."""
    return compact_date(F.regexp_extract(F.col("source_file"), r"^[^/]*/([0-9]{8})", 1))


def named_text_fields(lines: DataFrame) -> DataFrame:
    """Lines of exactly 17 fields as named text columns; empty fields become NULL."""
    split = with_fields(lines).where(has_layout_width())
    return split.select(
        "source_file",
        "line_no",
        *[F.nullif(field(i), F.lit("")).alias(name) for i, name in enumerate(LINE_FIELDS)],
    )


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Lines without exactly 17 fields, blank lines included, with their field count."""
    split = with_fields(lines).where(~has_layout_width())
    return split.select("source_file", "line_no", "line", F.size("__fields").alias("fields"))


def numeric_fields(lines: DataFrame) -> DataFrame:
    """Lines of exactly 17 fields with every field as the double it spells, else NULL."""
    split = with_fields(lines).where(has_layout_width())
    return split.select(
        "source_file",
        "line_no",
        *[decimal_number(field(i)).alias(name) for i, name in enumerate(LINE_FIELDS)],
    )


def _target(i: int, own: Column, low: int, high: int) -> tuple[Column, Column]:
    """The parsed target value and whether the raw field is allowed."""
    raw = field(i)
    value = whole_number(raw)
    in_range = value.between(low, high)
    allowed = F.when(raw == F.lit(""), own).otherwise(F.coalesce(in_range, F.lit(False)))
    return value, allowed


def _parse(split: DataFrame, with_status: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    idx = {name: i for i, name in enumerate(LINE_FIELDS)}
    task = task_of_file()
    ints = {name: integer_number(field(idx[name])) for name in INTEGER_FIELDS}
    nums = {name: decimal_number(field(idx[name])) for name in NUMBER_FIELDS}
    day = compact_date(field(idx["date"]))
    gender, gender_ok = _target(idx["gender"], task == F.lit("gender"), 1, 2)
    age, age_ok = _target(idx["age"], task == F.lit("age"), 0, 99)
    numbers_ok = F.lit(True)
    for value in list(ints.values()) + list(nums.values()):
        numbers_ok = numbers_ok & value.isNotNull()
    skipped = is_blank() | is_header()
    reason = (
        F.when(skipped, F.lit(None).cast("string"))
        .when(~has_layout_width(), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(~(gender_ok & age_ok), F.lit("bad_target"))
    )
    typed = [
        task.alias("task"),
        ints["index"].alias("record_id"),
        day.alias("view_date"),
        F.nullif(field(idx["region"]), F.lit("")).alias("region"),
        gender.try_cast("int").alias("gender"),
        age.try_cast("int").alias("age"),
        F.nullif(field(idx["occupation"]), F.lit("")).alias("occupation"),
        F.nullif(field(idx["education"]), F.lit("")).alias("education"),
        F.nullif(field(idx["income"]), F.lit("")).alias("income"),
        ints["channel"].alias("channel"),
        ints["channel_start"].alias("channel_start"),
        ints["channel_end"].alias("channel_end"),
        nums["viewtime"].alias("viewtime"),
        F.nullif(field(idx["prog_code"]), F.lit("")).alias("prog_code"),
        ints["prog_start"].alias("prog_start"),
        ints["prog_end"].alias("prog_end"),
        ints["genre"].alias("genre"),
        F.nullif(field(idx["program_type"]), F.lit("")).alias("program_type"),
    ]
    cols = ["source_file", "line_no", "line", *keep]
    if with_status:
        status = (
            F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
        )
        cols.append(status.alias("status"))
    return split.select(*cols, reason.alias("reason"), *typed)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` (skipped, accepted or rejected), ``reason`` and typed fields."""
    return _parse(with_fields(lines), with_status=True)


def parsed_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines that are not skipped, with ``status`` (accepted or rejected), ``reason``,
    typed fields and the ``keep`` columns.

    Blank and header lines are dropped first with a cheap filter. The parse is then
    evaluated once per line: it runs inside a one-element generator, which a later
    filter on ``status`` cannot be pushed below (a pushed-down filter would parse
    every line a second time).
    """
    kept = with_fields(lines.where(~(is_blank() | is_header())))
    parsed = _parse(kept, with_status=False, keep=keep)
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    row = F.struct(*[F.col(c) for c in parsed.columns], status.alias("status"))
    return parsed.select(F.inline(F.array(row)))


TYPED_COLUMNS = (
    "source_file",
    "line_no",
    "task",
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


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of accepted lines, keyed by ``(source_file, line_no)``."""
    return parsed_lines(lines).where(F.col("status") == "accepted").select(*TYPED_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor accepted, with file, line number and reason."""
    return parsed_lines(lines).where(F.col("status") == "rejected").select("source_file", "line_no", "reason", "line")


def ingestion_rows(lines: DataFrame) -> DataFrame:
    """One row per line that is not skipped, ready to be written partitioned by
    ``status`` and ``task``: typed fields for accepted lines, reason and raw text
    for rejected ones."""
    parsed = parsed_lines(lines)
    rejected = F.col("status") == "rejected"
    return parsed.select(
        *[c for c in TYPED_COLUMNS if c != "task"],
        "reason",
        F.when(rejected, F.col("line")).alias("line"),
        "status",
        "task",
    )


def as_log_rows(accepted: DataFrame) -> DataFrame:
    """Typed lines in the viewing-log layout (view date back to ``yyyyMMdd`` text)."""
    return accepted.withColumn("view_date", F.date_format("view_date", "yyyyMMdd"))
