"""Numbers written as text, and truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Spark's own cast also takes forms such as "1d",
# "NaN" or hexadecimal, so text is matched against this first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A whole number written as digits with an optional all-zero fraction, like 1.0.
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


# The greatest double below 2**63.
LARGEST = float(2**63 - 2**10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Text with white space removed from both ends."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def decimal_number(text: Column | str) -> Column:
    """The double a text spells in decimal notation after stripping; NULL otherwise."""
    stripped = strip_space(text)
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))


def integer_number(text: Column | str) -> Column:
    """The 64-bit integer a text spells after stripping; NULL if junk or too large."""
    stripped = strip_space(text)
    return F.when(stripped.rlike(INTEGER_PATTERN), stripped.try_cast("bigint"))


def whole_number(text: Column | str) -> Column:
    """An integer written plainly or with a zero fraction (``1.0``); NULL otherwise."""
    stripped = strip_space(text)
    return F.when(
        stripped.rlike(WHOLE_PATTERN),
        F.regexp_extract(stripped, r"^([+-]?[0-9]+)", 1).try_cast("bigint"),
    )


def truncate_toward_zero(value: Column | str) -> Column:
    """A double cut to a whole number toward zero (12.7 gives 12, -12.7 gives -12).

    Values beyond 64 bits become the outermost ones that fit; NaN becomes NULL.
    """
    number = F.nanvl(_col(value).cast("double"), F.lit(None).cast("double"))
    return F.when(number.isNotNull(), F.greatest(F.lit(-LARGEST), F.least(number, F.lit(LARGEST)))).cast("bigint")
