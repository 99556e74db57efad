"""Baselines on raw numeric fields, and the alternative hand-picked layout.

The raw baseline treats ten log fields as plain numbers, unscaled: the constant
1, income, channel, channel_start, channel_end, viewtime, prog_code, prog_start,
prog_end and genre. It fits a three-class multinomial logistic model (labels are
genders 1 and 2 unshifted, class 0 unused), reported by its training accuracy.

The alternative layout picks ten numbers per row: region, occupation, income,
genre three times, channel, channel duration (end minus start, no wrap at
midnight), untruncated viewtime and program_type.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.functions.numbers import decimal_number
from audience.functions.rules import known_gender
from audience.operators.logistic import fit_logistic_lbfgs
from audience.operators.metrics import accuracy
from audience.operators.persist import reusable
from audience.schema import RAW_FEATURE_COLUMNS
from audience.sources.tables import gender_log

RAW_ITERATIONS = 100

# Fields of the alternative layout, in vector order.
SELECTED_FIELDS = (
    "region",
    "occupation",
    "income",
    "genre",
    "genre",
    "genre",
    "channel",
    "duration",
    "viewtime",
    "program_type",
)


def _number(name: str, kind: str) -> Column:
    """A column as a double; text counts when it spells a decimal number."""
    return decimal_number(name) if kind == "string" else F.col(name).cast("double")


def raw_fields(log: DataFrame) -> list[Column]:
    kinds = dict(log.dtypes)
    return [_number(c, kinds[c]).alias(c) for c in RAW_FEATURE_COLUMNS]


def raw_rows(log: DataFrame, labeled: bool) -> DataFrame:
    """Rows with gender known (or missing) and all nine raw fields numeric."""
    target = known_gender("gender") if labeled else F.col("gender").isNull()
    projected = log.where(target).select("record_id", "gender", *raw_fields(log))
    complete = F.lit(True)
    for c in RAW_FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return projected.where(complete)


def _raw_array() -> Column:
    return F.array(F.lit(1.0), *[F.col(c) for c in RAW_FEATURE_COLUMNS])


def raw_vectors(rows: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=["__const", *RAW_FEATURE_COLUMNS], outputCol="features")
    return assembler.transform(rows.withColumn("__const", F.lit(1.0)))


def train_raw_model(log: DataFrame):
    training = raw_rows(log, labeled=True).withColumn("label", F.col("gender").cast("double"))
    vectors = reusable(raw_vectors(training).select("record_id", "label", "features"), checkpoint=True)
    try:
        model = fit_logistic_lbfgs(vectors, family="multinomial", max_iter=RAW_ITERATIONS)
    finally:
        vectors.unpersist()
    return model


# ----- jobs -------------------------------------------------------------------------


def raw_training_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Label (gender unshifted) and ``[1, nine raw fields]`` of rows with gender known."""
    rows = raw_rows(gender_log(spark, folder), labeled=True)
    return rows.select("record_id", F.col("gender").cast("double").alias("label"), _raw_array().alias("features"))


def raw_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``[1, nine raw fields]`` of rows with gender missing."""
    rows = raw_rows(gender_log(spark, folder), labeled=False)
    return rows.select("record_id", _raw_array().alias("features"))


def fit_raw_multinomial(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients per class (0, 1, 2) and slot of the raw three-class model."""
    model = train_raw_model(gender_log(spark, folder))
    matrix = model.coefficientMatrix.toArray().tolist()
    weights = [(label, slot, weight) for label, row in enumerate(matrix) for slot, weight in enumerate(row)]
    return spark.createDataFrame(weights, "class int, slot int, weight double")


def raw_gender_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows and training accuracy of the raw three-class model."""
    log = gender_log(spark, folder)
    model = train_raw_model(log)
    training = raw_vectors(raw_rows(log, labeled=True).withColumn("label", F.col("gender").cast("double")))
    scored = model.transform(training)
    return accuracy(scored, "label", "prediction").select("training_rows", "accuracy")


def predict_gender_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw model's class (0, 1 or 2, unshifted) for rows with gender missing."""
    log = gender_log(spark, folder)
    model = train_raw_model(log)
    scored = model.transform(raw_vectors(raw_rows(log, labeled=False)))
    return scored.select("record_id", F.col("prediction").cast("int").alias("predicted"))


def selected_feature_array(log: DataFrame) -> Column:
    kinds = dict(log.dtypes)
    values = []
    for field in SELECTED_FIELDS:
        if field == "duration":
            values.append((F.col("channel_end") - F.col("channel_start")).cast("double"))
        else:
            values.append(_number(field, kinds[field]))
    return F.array(*values)


def selected_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten hand-picked numbers of every row; junk text gives a NULL element."""
    log = gender_log(spark, folder)
    return log.select("record_id", selected_feature_array(log).alias("features"))


def _complete(features: Column) -> Column:
    return ~F.exists(features, lambda x: x.isNull())


def selected_training_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Label gender - 1 and ``[1, selected features]`` of rows with gender known."""
    log = gender_log(spark, folder)
    feats = selected_feature_array(log)
    return (
        log.where(known_gender("gender"))
        .select("record_id", "gender", feats.alias("f"))
        .where(_complete(F.col("f")))
        .select(
            "record_id",
            (F.col("gender") - 1).cast("double").alias("label"),
            F.concat(F.array(F.lit(1.0)), F.col("f")).alias("features"),
        )
    )


def selected_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``[1, selected features]`` of rows with gender missing."""
    log = gender_log(spark, folder)
    feats = selected_feature_array(log)
    return (
        log.where(F.col("gender").isNull())
        .select("record_id", feats.alias("f"))
        .where(_complete(F.col("f")))
        .select("record_id", F.concat(F.array(F.lit(1.0)), F.col("f")).alias("features"))
    )


# ----- DuckDB statements ------------------------------------------------------------

_NUM = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)


def _duck_number(c: str, text: bool) -> str:
    return _NUM.format(c=c) if text else f"{c}::DOUBLE"


_TEXT = {"region", "occupation", "income", "prog_code", "program_type"}
_RAW = ", ".join(f"{_duck_number(c, c in _TEXT)} AS {c}" for c in RAW_FEATURE_COLUMNS)
_RAW_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in RAW_FEATURE_COLUMNS)
_RAW_LIST = "[1.0::DOUBLE, " + ", ".join(RAW_FEATURE_COLUMNS) + "]"

RAW_TRAINING_VECTORS_SQL = f"""
SELECT record_id, gender::DOUBLE AS label, {_RAW_LIST} AS features
FROM (SELECT record_id, gender, {_RAW} FROM gender_log WHERE gender IN (1, 2))
WHERE {_RAW_NOT_NULL}
"""

RAW_SCORING_VECTORS_SQL = f"""
SELECT record_id, {_RAW_LIST} AS features
FROM (SELECT record_id, gender, {_RAW} FROM gender_log WHERE gender IS NULL)
WHERE {_RAW_NOT_NULL}
"""

_SELECTED = "[" + ", ".join(
    "(channel_end - channel_start)::DOUBLE" if f == "duration" else _duck_number(f, f in _TEXT)
    for f in SELECTED_FIELDS
) + "]"

SELECTED_FEATURES_SQL = f"SELECT record_id, {_SELECTED} AS features FROM gender_log"

SELECTED_TRAINING_VECTORS_SQL = f"""
SELECT record_id, (gender - 1)::DOUBLE AS label, list_concat([1.0::DOUBLE], f) AS features
FROM (SELECT record_id, gender, {_SELECTED} AS f FROM gender_log WHERE gender IN (1, 2))
WHERE NOT list_bool_or(list_transform(f, lambda x: x IS NULL))
"""

SELECTED_SCORING_VECTORS_SQL = f"""
SELECT record_id, list_concat([1.0::DOUBLE], f) AS features
FROM (SELECT record_id, {_SELECTED} AS f FROM gender_log WHERE gender IS NULL)
WHERE NOT list_bool_or(list_transform(f, lambda x: x IS NULL))
"""
