"""Partitioning and materialising DataFrames that much work (or many passes) reads."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.session import checkpoint_folder


#: Rows that a task goes over, where the number of all rows is known.
TASK_ROWS = 250_000


def dealt_out(df: DataFrame, rows: int) -> DataFrame:
    """``df`` of so many ``rows`` in tasks of about ``TASK_ROWS``.

    A compressed log file has millions of rows in a part that Spark reads as one, too many
    for a task that holds them in memory. Copies of a row go to different tasks, so each
    can combine its own before the next shuffle.
    """
    if rows <= TASK_ROWS:
        return df
    place = "__place"
    return df.withColumn(place, F.monotonically_increasing_id()).repartition(-(-rows // TASK_ROWS), place).drop(place)


def reusable(df: DataFrame, checkpoint: bool = False, rows: int | None = None) -> DataFrame:
    """Cache ``df``; with ``checkpoint`` first write it to the shared checkpoint folder.

    A reliable checkpoint cuts the lineage, so a lost executor recomputes its cached
    blocks from the checkpoint files rather than from the source scan and joins. Rows that
    came in fewer partitions than there are cores are then dealt out to all of them, since
    trainers go over them up to hundreds of times. Given the number of ``rows``, they are
    dealt out before the checkpoint, so that no task has to hold much of a large log.
    """
    if checkpoint:
        spark = df.sparkSession
        checkpoint_folder(spark)
        cores = spark.sparkContext.defaultParallelism
        if rows is not None:
            df = df.repartition(max(cores, -(-rows // TASK_ROWS)))
        df = df.checkpoint(eager=True)
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
