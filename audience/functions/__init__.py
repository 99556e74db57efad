"""Column expressions shared by the jobs. All are built-in Spark SQL functions."""

from audience.functions.dates import compact_date, weekday_number
from audience.functions.genre import genre_levels
from audience.functions.numbers import (
    decimal_number,
    integer_number,
    strip_space,
    truncate_toward_zero,
)
from audience.functions.rules import (
    age_task_reason,
    gender_task_reason,
)

__all__ = [
    "age_task_reason",
    "compact_date",
    "decimal_number",
    "gender_task_reason",
    "genre_levels",
    "integer_number",
    "strip_space",
    "truncate_toward_zero",
    "weekday_number",
]
