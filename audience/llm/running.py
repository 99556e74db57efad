"""Running totals of very large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audience.session import checkpoint_folder


def running_totals(rows: DataFrame, group: str, order: list[str], amount: Column) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over a group's earlier rows, and ``total``, over all its rows.

    Rows are sorted over all partitions; a row's sum is that of its partition so far plus
    those of the group's earlier partitions. ``group`` must not be null. ``rows`` are read
    twice, so they should be stored if they are costly. With an ``order`` that tells rows
    apart, the result doesn't depend on partitioning.
    """
    checkpoint_folder(rows.sparkSession)
    placed = (
        rows.withColumn("amount", amount)
        .orderBy(group, *order)
        .select("*", F.spark_partition_id().alias("sorted_part"), F.monotonically_increasing_id().alias("sorted_place"))
        .checkpoint()
    )
    # one row per group and partition
    parts = placed.groupBy(group, "sorted_part").agg(F.sum("amount").alias("sum"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("sorted_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "sorted_part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier"), F.sum("sum").over(whole).alias("total"))
    within = Window.partitionBy(group, "sorted_part").orderBy("sorted_place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("within", F.coalesce(F.sum("amount").over(within), F.lit(0)))
        .join(parts, [group, "sorted_part"])
        .withColumn("before", F.col("earlier") + F.col("within"))
        .drop("amount", "sorted_part", "sorted_place", "within", "earlier")
    )
