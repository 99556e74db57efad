"""Viewing dates written as compact ``yyyyMMdd`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def compact_date(text: Column | str) -> Column:
    """Date of text that is exactly eight digits naming a real day, else NULL.

    ``20160230``, ``2016-02-11``, surrounding white space and NULL all give NULL,
    without failing the query.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(COMPACT_DATE_PATTERN), F.try_to_date(text, "yyyyMMdd")
    )


def weekday_number(day: Column | str) -> Column:
    """Weekday of a date, Monday 0 to Sunday 6."""
    day = F.col(day) if isinstance(day, str) else day
    return F.weekday(day)
