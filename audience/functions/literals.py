"""Arrays of numbers in expressions.

``F.lit(list)`` builds an array from one expression per element. For weights of thousands
of levels, used several times in a query and renewed at every training step, planning would
then cost far more than the work itself.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def double_array(spark: SparkSession, values: Iterable[float]) -> Column:
    """``array<double>`` of ``values`` as one value that a query reads once, however long it is."""
    row = pa.table({"values": pa.array([[float(v) for v in values]], pa.list_(pa.float64()))})
    return spark.createDataFrame(row).scalar()


def long_array(values: Iterable[int]) -> Column:
    """``array<bigint>`` literal of a few ``values``."""
    items = [f"{int(v)}L" for v in values]
    if not items:
        return F.array().cast("array<bigint>")
    return F.expr(f"array({', '.join(items)})")
