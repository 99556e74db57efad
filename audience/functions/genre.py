"""Packed three-level genre codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisors of the packed genre code: level 1 is g div 1e8, level 2 is
# (g mod 1e8) div 1e5, level 3 is (g mod 1e5) div 100; the last two digits are unused.
LEVEL1_DIVISOR = 100000000
LEVEL2_DIVISOR = 100000
LEVEL3_DIVISOR = 100


def integral_divide(value: Column, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``), as a BIGINT."""
    return F.call_function("div", value, F.lit(divisor))


def genre_levels(genre: Column | str) -> tuple[Column, Column, Column]:
    """The three levels of a packed genre code; all NULL when the code is NULL."""
    g = F.col(genre) if isinstance(genre, str) else genre
    level1 = integral_divide(g, LEVEL1_DIVISOR)
    level2 = integral_divide(g % LEVEL1_DIVISOR, LEVEL2_DIVISOR)
    level3 = integral_divide(g % LEVEL2_DIVISOR, LEVEL3_DIVISOR)
    return level1, level2, level3
