"""Validity rules of the two imputation tasks.

A row enters the gender task when its viewing date is a real ``yyyyMMdd`` day,
viewing time and genre are present, and gender is missing, 1 or 2. The age task
also requires gender 1 or 2 and an age that is missing or 0 to 99. Junk targets
(gender 0 or 3, age 120 or -1) are rejected: they are neither known nor missing.
Category text, however odd, is never a reason to reject a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from audience.functions.dates import compact_date

# Reasons, in the order the rules are checked.
GENDER_TASK_REASONS = ("bad_date", "no_viewtime", "no_genre", "bad_gender")
AGE_TASK_REASONS = ("bad_date", "no_viewtime", "no_genre", "bad_gender", "bad_age")

# Allowed target values.
GENDERS = (1, 2)
MIN_AGE = 0
MAX_AGE = 99


def known_gender(gender: Column | str = "gender") -> Column:
    g = F.col(gender) if isinstance(gender, str) else gender
    return g.isin(*GENDERS)


def known_age(age: Column | str = "age") -> Column:
    a = F.col(age) if isinstance(age, str) else age
    return a.between(MIN_AGE, MAX_AGE)


def gender_task_reason() -> Column:
    """First gender-task rule a row breaks, or NULL for a valid row."""
    return (
        F.when(compact_date("view_date").isNull(), F.lit("bad_date"))
        .when(F.col("viewtime").isNull(), F.lit("no_viewtime"))
        .when(F.col("genre").isNull(), F.lit("no_genre"))
        .when(
            F.col("gender").isNotNull() & ~known_gender("gender"), F.lit("bad_gender")
        )
    )


def age_task_reason() -> Column:
    """First age-task rule a row breaks, or NULL for a valid row."""
    return (
        F.when(compact_date("view_date").isNull(), F.lit("bad_date"))
        .when(F.col("viewtime").isNull(), F.lit("no_viewtime"))
        .when(F.col("genre").isNull(), F.lit("no_genre"))
        .when(~F.coalesce(known_gender("gender"), F.lit(False)), F.lit("bad_gender"))
        .when(F.col("age").isNotNull() & ~known_age("age"), F.lit("bad_age"))
    )
