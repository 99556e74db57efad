"""Jobs that fit and apply the feature encoders of the two tasks.

Each job reads a log from the table folder, fits levels and viewing-time bins on
the task's training rows (one aggregation pass) and returns a lazy DataFrame.

The SQL constants state the same results for DuckDB. They are built by
``task_sql_prefix``, which derives the same training rows, levels, slot offsets,
bin edges and a long ``(row, slot, value)`` form of the vectors in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.operators import rows
from audience.operators.encoding import VIEWTIME, Encoding, bin_number, fit_bins, fit_encoding
from audience.plans.log_quality import VALID_AGE_ROWS_SQL, VALID_GENDER_ROWS_SQL
from audience.schema import VIEWTIME_BINS
from audience.sources.tables import age_log, gender_log
from audience.tasks import AGE_TASK, FEATURE_BLOCKS, GENDER_TASK, TEXT, Task

# Distinct values that a cardinality sketch keeps, as a power of two: counts below it are
# exact, and the error above it is about 1 / sqrt(2 ** SKETCH_SIZE), or 0.8%.
SKETCH_SIZE = 14


# ----- fitting helpers ------------------------------------------------------------


def _gender_training(spark: SparkSession, folder: str) -> DataFrame:
    return rows.prepared_rows(rows.labeled_rows(gender_log(spark, folder), GENDER_TASK))


def _age_training(spark: SparkSession, folder: str) -> DataFrame:
    return rows.prepared_rows(rows.labeled_rows(age_log(spark, folder), AGE_TASK))


def fit_gender_encoding(spark: SparkSession, folder: str) -> Encoding:
    """Levels and bins of the gender task, fitted on the gender log's training rows."""
    return fit_encoding(_gender_training(spark, folder), GENDER_TASK)


def fit_age_encoding(spark: SparkSession, folder: str) -> Encoding:
    """Levels and bins of the age task, fitted on the age log's training rows."""
    return fit_encoding(_age_training(spark, folder), AGE_TASK)


# ----- jobs -------------------------------------------------------------------------


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered level list of every categorical block of the gender task."""
    return fit_gender_encoding(spark, folder).level_table()


def viewtime_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted range and 23 inner edges of the gender task's viewing-time bins."""
    lo, hi, edges = fit_bins(_gender_training(spark, folder))
    return spark.range(1).select(
        F.lit(lo).cast("bigint").alias("lo"),
        F.lit(hi).cast("bigint").alias("hi"),
        F.lit(list(edges)).alias("edges"),
    )


def equal_width_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing-time bin of every valid gender-task row, with bins fitted on training rows."""
    _, _, edges = fit_bins(_gender_training(spark, folder))
    valid = rows.prepared_rows(rows.valid_rows(gender_log(spark, folder), GENDER_TASK))
    return valid.select("record_id", "viewtime_min", bin_number(F.col("viewtime_min"), edges).alias("bin"))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid gender-task row and block: the level's slot in the block, or NULL if unseen."""
    enc = fit_gender_encoding(spark, folder)
    encoded = enc.encode(rows.valid_rows(gender_log(spark, folder), GENDER_TASK))
    entries = [
        F.struct(
            F.lit(b.name).alias("block"),
            (F.col(f"slot_{b.name}") - F.lit(enc.offset(b.name))).cast("int").alias("slot"),
            F.lit(enc.block_width(b.name)).alias("width"),
        )
        for b in FEATURE_BLOCKS
    ]
    return encoded.select("record_id", F.explode(F.array(*entries)).alias("e")).select(
        "record_id", "e.block", "e.slot", "e.width"
    )


def _training_vectors(enc: Encoding, training: DataFrame) -> DataFrame:
    return enc.slot_vectors(training, label=True).select(
        "record_id", "label", enc.dense_features().alias("features")
    )


def _scoring_vectors(enc: Encoding, scoring: DataFrame) -> DataFrame:
    return enc.slot_vectors(scoring, label=False).select("record_id", enc.dense_features().alias("features"))


def gender_training_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled dense vectors (label gender - 1) of the gender task's training rows."""
    training = _gender_training(spark, folder)
    return _training_vectors(fit_encoding(training, GENDER_TASK), training)


def gender_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Dense vectors of gender-task rows with gender missing, encoders fitted on training rows."""
    enc = fit_gender_encoding(spark, folder)
    return _scoring_vectors(enc, rows.unlabeled_rows(gender_log(spark, folder), GENDER_TASK))


def age_training_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled dense vectors (label age) of the age task's training rows."""
    training = _age_training(spark, folder)
    return _training_vectors(fit_encoding(training, AGE_TASK), training)


def age_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Dense vectors of age-task rows with age missing, encoders fitted on training rows."""
    enc = fit_age_encoding(spark, folder)
    return _scoring_vectors(enc, rows.unlabeled_rows(age_log(spark, folder), AGE_TASK))


def _wide_table(enc: Encoding, training: DataFrame, leading: list[str]) -> DataFrame:
    encoded = enc.encode(training)
    return encoded.select(*[F.col(c) for c in leading], *enc.wide_indicators())


def gender_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Wide training table: record_id, gender, age and one ``block#level`` indicator per slot."""
    training = _gender_training(spark, folder)
    enc = fit_encoding(training, GENDER_TASK)
    return _wide_table(enc, training, ["record_id", "gender", "age"])


def age_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Wide training table: record_id, age, a gender block and the ten indicator blocks."""
    training = _age_training(spark, folder)
    enc = fit_encoding(training, AGE_TASK)
    return _wide_table(enc, training, ["record_id", "age"])


def viewtime_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per viewing-time bin, every bin listed with its bounds."""
    training = _gender_training(spark, folder)
    lo, hi, edges = fit_bins(training)
    counts = training.groupBy(bin_number(F.col("viewtime_min"), edges).alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    lowers = [float(lo)] + list(edges)
    uppers = list(edges) + [float(hi)]
    bins = spark.range(VIEWTIME_BINS).select(
        F.col("id").cast("int").alias("bin"),
        F.get(F.lit(lowers), F.col("id").cast("int")).alias("lower"),
        F.get(F.lit(uppers), F.col("id").cast("int")).alias("upper"),
    )
    return (
        bins.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )


def approx_level_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated level count per block, to size vectors before fitting on very large logs.

    One pass computes a theta sketch per block; one sketch per block and task is all
    that is shuffled.
    """
    training = _gender_training(spark, folder)
    # sketches leave out empty text, which here is the blank level
    keys = {b.name: F.concat(F.lit("="), b.key().cast("string")) for b in FEATURE_BLOCKS}
    sketches = training.agg(*[F.theta_sketch_agg(key, SKETCH_SIZE).alias(name) for name, key in keys.items()])
    counts = [F.struct(F.lit(n).alias("block"), F.theta_sketch_estimate(n).alias("approx_levels")) for n in keys]
    counts.append(F.struct(F.lit(VIEWTIME).alias("block"), F.lit(VIEWTIME_BINS).cast("bigint").alias("approx_levels")))
    return sketches.select(F.inline(F.array(*counts)))


# ----- DuckDB statements ------------------------------------------------------------

_DAY = "CASE WHEN regexp_full_match(view_date, '[0-9]{8}') THEN try_strptime(view_date, '%Y%m%d')::DATE END"

_BLOCK_KEYS = {
    "gender": "gender::BIGINT",
    "education": "coalesce(education, '')",
    "weekday": f"(isodow({_DAY}) - 1)::BIGINT",
    "occupation": "coalesce(occupation, '')",
    "income": "coalesce(income, '')",
    "genre1": "genre // 100000000",
    "genre2": "(genre % 100000000) // 100000",
    "genre3": "(genre % 100000) // 100",
    "program_type": "coalesce(program_type, '')",
    "region": "coalesce(region, '')",
}


def task_sql_prefix(task: Task, scoring_sql: str | None = None) -> str:
    """DuckDB CTEs: ``base``, ``train``, ``score``, ``levels``, ``offsets``, ``total``,
    ``edges``, ``tlong`` and ``slong`` (training and scoring vectors in long form).

    ``scoring_sql`` replaces the rows to score (by default the log's valid rows
    with the target missing); it must yield ``record_id`` and the log columns.
    """
    valid = VALID_GENDER_ROWS_SQL if task is GENDER_TASK else VALID_AGE_ROWS_SQL
    label = "(gender - 1)::DOUBLE" if task is GENDER_TASK else "age::DOUBLE"
    blocks = list(task.blocks)
    keys = ",\n       ".join(f"{_BLOCK_KEYS[b.name]} AS k_{b.name}" for b in blocks)
    order = {b.name: i for i, b in enumerate(task.leading_blocks)}
    order[VIEWTIME] = len(task.leading_blocks)
    for i, b in enumerate(FEATURE_BLOCKS, start=len(task.leading_blocks) + 1):
        order[b.name] = i
    distinct = "\n    UNION ALL ".join(
        (
            f"SELECT DISTINCT '{b.name}' AS block, {order[b.name]} AS ord, k_{b.name} AS key, NULL::BIGINT AS num FROM train"
            if b.kind == TEXT
            else f"SELECT DISTINCT '{b.name}' AS block, {order[b.name]} AS ord, k_{b.name}::VARCHAR AS key, k_{b.name} AS num FROM train"
        )
        for b in blocks
    )
    first = 1 + len(task.value_columns)
    if scoring_sql is None:
        score = f"SELECT * FROM base WHERE {task.target} IS NULL"
    else:
        score = (
            f"SELECT *, row_number() OVER () AS rid, NULL::DOUBLE AS label, trunc(viewtime)::BIGINT AS v,\n"
            f"       {keys}\n  FROM ({scoring_sql})"
        )
    value_rows = "".join(
        f"\n  UNION ALL SELECT rid, record_id, {{lab}}, {i}, {c}::DOUBLE FROM {{src}}"
        for i, c in enumerate(task.value_columns, start=1)
    )
    block_rows = "".join(
        f"\n  UNION ALL SELECT t.rid, t.record_id, {{lab}}, o.off + l.pos, 1.0::DOUBLE FROM {{src}} t "
        f"JOIN levels l ON l.block = '{b.name}' AND l.key = t.k_{b.name}{'' if b.kind == TEXT else '::VARCHAR'} "
        f"JOIN offsets o ON o.block = '{b.name}'"
        for b in blocks
    )
    long_form = (
        "SELECT rid, record_id, {lab} AS label, 0 AS slot, 1.0::DOUBLE AS value FROM {src}"
        + value_rows
        + "\n  UNION ALL SELECT t.rid, t.record_id, {lab}, o.off + len(list_filter(e.edges, lambda x: x < t.v)), 1.0::DOUBLE "
        "FROM {src} t, edges e, offsets o WHERE o.block = 'viewtime'"
        + block_rows
    )
    return f"""
WITH base AS (
  SELECT *, row_number() OVER () AS rid, {label} AS label, trunc(viewtime)::BIGINT AS v,
       {keys}
  FROM ({valid})
),
train AS (SELECT * FROM base WHERE {task.target} IS NOT NULL),
score AS ({score}),
levels AS (
  SELECT block, ord, key, num, (row_number() OVER (PARTITION BY block ORDER BY num, key) - 1)::INTEGER AS pos
  FROM (
    {distinct})
),
widths AS (
  SELECT block, ord, count(*) AS width FROM levels GROUP BY block, ord
  UNION ALL SELECT 'viewtime', {order[VIEWTIME]}, {VIEWTIME_BINS}
),
offsets AS (
  SELECT block, width, {first} + coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM widths
),
total AS (SELECT max(off + width)::INTEGER AS width FROM offsets),
rng AS (SELECT min(v) AS lo, max(v) AS hi FROM train),
adj AS (
  SELECT lo, hi,
         CASE WHEN lo = hi THEN lo::DOUBLE - (CASE WHEN lo = 0 THEN 0.001::DOUBLE ELSE 0.001::DOUBLE * abs(lo::DOUBLE) END)
              ELSE lo::DOUBLE END AS lo2,
         CASE WHEN lo = hi THEN hi::DOUBLE + (CASE WHEN lo = 0 THEN 0.001::DOUBLE ELSE 0.001::DOUBLE * abs(lo::DOUBLE) END)
              ELSE hi::DOUBLE END AS hi2
  FROM rng
),
edges AS (SELECT lo, hi, list_transform(range(1, {VIEWTIME_BINS}), lambda k: k * ((hi2 - lo2) / {VIEWTIME_BINS}) + lo2) AS edges FROM adj),
tlong AS (
  {long_form.format(lab="label", src="train")}
),
slong AS (
  {long_form.format(lab="NULL::DOUBLE", src="score")}
)
"""


_GENDER = task_sql_prefix(GENDER_TASK)
_AGE = task_sql_prefix(AGE_TASK)

CATEGORY_LEVELS_SQL = (
    _GENDER
    + """
SELECT block, CASE WHEN num IS NULL THEN nullif(key, '') ELSE key END AS level, pos AS position
FROM levels
"""
)

VIEWTIME_BIN_EDGES_SQL = _GENDER + "SELECT lo, hi, edges FROM edges"

EQUAL_WIDTH_BINS_SQL = (
    _GENDER
    + """
SELECT b.record_id, b.v AS viewtime_min, len(list_filter(e.edges, lambda x: x < b.v))::INTEGER AS bin
FROM base b, edges e
"""
)

ONE_HOT_ENCODE_SQL = (
    _GENDER
    + "\nSELECT * FROM (\n"
    + "\n  UNION ALL ".join(
        f"SELECT b.record_id, '{blk.name}' AS block, l.pos AS slot, w.width::INTEGER AS width "
        f"FROM base b LEFT JOIN levels l ON l.block = '{blk.name}' "
        f"AND l.key = b.k_{blk.name}{'' if blk.kind == TEXT else '::VARCHAR'} "
        f"JOIN widths w ON w.block = '{blk.name}'"
        for blk in FEATURE_BLOCKS
    )
    + ")"
)


def _dense_sql(prefix: str, source: str, labeled: bool) -> str:
    label = ", any_value(label) AS label" if labeled else ""
    out_label = " label," if labeled else ""
    return (
        prefix
        + f"""
SELECT record_id,{out_label}
       list_transform(range(0, (SELECT width FROM total)),
                      lambda i: coalesce(list_filter(es, lambda e: e.s = i)[1].v, 0.0::DOUBLE)) AS features
FROM (SELECT rid, any_value(record_id) AS record_id{label}, list({{'s': slot, 'v': value}}) AS es
      FROM {source} GROUP BY rid)
"""
    )


GENDER_TRAINING_VECTORS_SQL = _dense_sql(_GENDER, "tlong", True)
GENDER_SCORING_VECTORS_SQL = _dense_sql(_GENDER, "slong", False)
AGE_TRAINING_VECTORS_SQL = _dense_sql(_AGE, "tlong", True)
AGE_SCORING_VECTORS_SQL = _dense_sql(_AGE, "slong", False)

VIEWTIME_HISTOGRAM_SQL = (
    _GENDER
    + f"""
SELECT k::INTEGER AS bin,
       CASE WHEN k = 0 THEN e.lo::DOUBLE ELSE e.edges[k] END AS lower,
       CASE WHEN k = {VIEWTIME_BINS - 1} THEN e.hi::DOUBLE ELSE e.edges[k + 1] END AS upper,
       (SELECT count(*) FROM train t WHERE len(list_filter(e.edges, lambda x: x < t.v)) = k) AS rows
FROM range(0, {VIEWTIME_BINS}) r(k), edges e
"""
)

APPROX_LEVEL_CARDINALITY_SQL = (
    _GENDER
    + f"""
SELECT block, count(*) AS approx_levels FROM levels GROUP BY block
UNION ALL SELECT 'viewtime', {VIEWTIME_BINS}
"""
)
