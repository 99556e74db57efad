"""How far delivered gender files depart from the rows the gender model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.operators import lines as L
from audience.operators import rows
from audience.operators.encoding import VIEWTIME, bin_number, fit_bins
from audience.plans.features import task_sql_prefix
from audience.plans.ingest import ACCEPTED_LINES_SQL
from audience.sources.tables import gender_log, log_lines
from audience.tasks import FEATURE_BLOCKS, GENDER_TASK


def _block_values(prepared: DataFrame, lo: int, hi: int, edges: tuple[float, ...], *keep: str) -> DataFrame:
    """One row per feature block of each row: its level, or its viewing-time bin, as text."""
    minutes = F.col("viewtime_min")
    entries = [(VIEWTIME, bin_number(minutes, edges), ~minutes.between(lo, hi))]
    entries += [(block.name, block.key(), F.lit(False)) for block in FEATURE_BLOCKS]
    values = F.array(
        *[F.struct(F.lit(n).alias("block"), v.cast("string").alias("value"), o.alias("outside")) for n, v, o in entries]
    )
    return prepared.select(*keep, F.inline(values))


def drift_of(delivered: DataFrame, training: DataFrame) -> DataFrame:
    """Distance between each file's rows and the training rows, per feature block.

    ``distance`` is 0 for equal mixes of values and 1 for disjoint ones: the share of rows
    that would have to change their value. ``unseen_lines`` counts rows whose level is on
    no training row or whose viewing time lies outside the training range. Raises
    ``ValueError`` when there are no training rows.
    """
    lo, hi, edges = fit_bins(training)
    known = _block_values(training, lo, hi, edges).groupBy("block", "value").agg(F.count("*").alias("known"))
    total = known.where(F.col("block") == VIEWTIME).agg(F.sum("known")).first()[0]
    sizes = delivered.groupBy("source_file").agg(F.count("*").alias("lines"))
    found = (
        _block_values(delivered, lo, hi, edges, "source_file")
        .groupBy("source_file", "block", "value")
        .agg(F.count("*").alias("n"), F.count_if("outside").alias("outside"))
        .join(known, ["block", "value"], "left")
        .join(sizes, "source_file")
    )
    unseen = F.when(F.col("block") == VIEWTIME, F.col("outside")).when(F.col("known").isNull(), F.col("n")).otherwise(0)
    # what two mixes have in common is the lesser share of every value
    common = F.least(F.col("n") / F.col("lines"), F.coalesce("known", F.lit(0)) / total)
    return found.groupBy("source_file", "block").agg(
        F.sum("n").alias("lines"), F.sum(unseen).alias("unseen_lines"), F.greatest(F.lit(0.0), 1 - F.sum(common)).alias("distance")
    )


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every delivered gender file from the gender log's training rows, per block."""
    accepted = L.accepted_lines(log_lines(spark, folder)).where(F.col("task") == "gender")
    training = rows.prepared_rows(rows.labeled_rows(gender_log(spark, folder), GENDER_TASK))
    return drift_of(rows.prepared_rows(L.as_log_rows(accepted)), training)


_LINES = f"""
SELECT *, strftime(view_date, '%Y%m%d') AS day FROM ({ACCEPTED_LINES_SQL}) WHERE task = 'gender'
"""

_VALUES = "\n  UNION ALL ".join(
    [
        "SELECT source_file, 'viewtime' AS block, len(list_filter(e.edges, lambda x: x < v))::VARCHAR AS value, "
        "v NOT BETWEEN e.lo AND e.hi AS outside FROM {rows}, edges e"
    ]
    + [f"SELECT source_file, '{b.name}', k_{b.name}::VARCHAR, false FROM {{rows}}" for b in FEATURE_BLOCKS]
)

# The distance as half the summed differences of all shares.
DELIVERY_DRIFT_REPORT_SQL = (
    task_sql_prefix(GENDER_TASK, scoring_sql=f"SELECT * EXCLUDE (view_date, day), day AS view_date FROM ({_LINES})").rstrip()
    + f""",
delivered AS ({_VALUES.format(rows="score")}),
known AS (SELECT block, value, count(*) / (SELECT count(*) FROM train) AS share
          FROM ({_VALUES.format(rows="(SELECT *, NULL AS source_file FROM train)")}) GROUP BY ALL),
files AS (SELECT source_file, count(*) AS lines FROM score GROUP BY ALL),
mixes AS (SELECT d.source_file, block, value, count(*) / any_value(lines) AS share
          FROM delivered d JOIN files f ON f.source_file = d.source_file GROUP BY ALL),
grid AS (SELECT f.source_file, k.block, k.value, k.share FROM files f, known k),
distances AS (
  SELECT coalesce(m.source_file, g.source_file) AS source_file, coalesce(m.block, g.block) AS block,
         sum(abs(coalesce(m.share, 0) - coalesce(g.share, 0))) / 2 AS distance
  FROM mixes m FULL JOIN grid g ON g.source_file = m.source_file AND g.block = m.block AND g.value = m.value
  GROUP BY ALL
)
SELECT d.source_file, d.block, count(*) AS lines,
       count(*) FILTER (WHERE outside OR (d.block <> 'viewtime' AND k.share IS NULL)) AS unseen_lines,
       any_value(x.distance) AS distance
FROM delivered d LEFT JOIN known k ON k.block = d.block AND k.value = d.value
JOIN distances x ON x.source_file = d.source_file AND x.block = d.block
GROUP BY ALL
"""
)
