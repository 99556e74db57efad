"""Gender imputation jobs: train on rows whose gender is known, fill in the rest.

Four trainers share one encoding and one set of training vectors:

* ``naive_bayes`` - multinomial Naive Bayes, smoothing 1 (one aggregation);
* ``gradient_descent`` - L2 logistic regression, full-batch gradient descent;
* ``svm`` - L2 linear SVM, full-batch subgradient descent;
* ``lbfgs`` - unpenalised logistic regression by L-BFGS (``pyspark.ml``).

Predictions are projections of the slot-form rows against the fitted parameters,
so scoring the rows to fill in, re-scoring the training rows and completing the
log are all single map-only passes. ``run_gender_imputation`` is the complete
job: quarantine rejected rows, report training accuracy, write the predictions
as CSV headed ``INDEX,GENDER``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.operators import rows
from audience.operators.descent import HINGE, LOGISTIC, LinearModel, fit_descent, fit_descents
from audience.operators.encoding import CONSTANT, Encoding, fit_encoding
from audience.operators.logistic import fit_logistic_lbfgs as fit_lbfgs_model
from audience.operators.logistic import ml_vectors
from audience.operators.metrics import accuracy, confusion_matrix
from audience.operators.naive_bayes import NaiveBayesModel, naive_bayes_of, slot_totals
from audience.operators.naive_bayes import fit_naive_bayes as fit_nb_model
from audience.operators.persist import reusable
from audience.plans.features import task_sql_prefix
from audience.schema import LOG_COLUMNS
from audience.session import job_folder
from audience.sources.predictions import read_predictions, write_predictions
from audience.sources.tables import gender_log
from audience.tasks import GENDER_TASK

NAIVE_BAYES = "naive_bayes"
GRADIENT_DESCENT = "gradient_descent"
SVM = "svm"
LBFGS = "lbfgs"
TRAINERS = (NAIVE_BAYES, GRADIENT_DESCENT, SVM, LBFGS)

# Iteration caps of the trainers.
DESCENT_STEPS = 100
LBFGS_ITERATIONS = 500

# One record in this many is held out when models are compared on unseen rows.
HOLDOUT = 5


@dataclass
class GenderData:
    """The gender log, its training rows and the encoding fitted on them."""

    log: DataFrame
    training_rows: DataFrame
    encoding: Encoding

    def training_vectors(self) -> DataFrame:
        return self.encoding.slot_vectors(self.training_rows, label=True)

    def valid_vectors(self) -> DataFrame:
        """Slot form of every valid row (known or missing gender), with all log columns."""
        return self.encoding.encode(rows.valid_rows(self.log, GENDER_TASK))

    def scoring_vectors(self) -> DataFrame:
        return self.encoding.slot_vectors(rows.unlabeled_rows(self.log, GENDER_TASK), label=False)


def load_gender(spark: SparkSession, folder: str) -> GenderData:
    log = gender_log(spark, folder)
    training = rows.prepared_rows(rows.labeled_rows(log, GENDER_TASK))
    return GenderData(log=log, training_rows=training, encoding=fit_encoding(training, GENDER_TASK))


def _gender(label: Column) -> Column:
    """Label 0/1 back to gender 1/2."""
    return (label + F.lit(1.0)).cast("int")


# ----- training ---------------------------------------------------------------------


@dataclass
class GenderModel:
    """A trained gender classifier: its label prediction over slot-form rows."""

    name: str
    encoding: Encoding
    nb: NaiveBayesModel | None = None
    linear: LinearModel | None = None

    def predicted_label(self) -> Column:
        if self.nb is not None:
            return self.nb.prediction(self.encoding)
        return self.linear.prediction(self.encoding)

    def predicted_gender(self) -> Column:
        return _gender(self.predicted_label())


def train(data: GenderData, trainer: str, vectors: DataFrame | None = None) -> GenderModel:
    """Train ``trainer`` on the training vectors.

    Unless ``vectors`` are given, they are built here; the iterative trainers get
    them checkpointed and cached, while Naive Bayes reads them once and needs
    neither.
    """
    enc = data.encoding
    own = vectors is None and trainer != NAIVE_BAYES
    if vectors is None:
        vectors = data.training_vectors()
    if own:
        vectors = reusable(vectors, checkpoint=True, rows=enc.training_rows)
    try:
        if trainer == NAIVE_BAYES:
            return GenderModel(trainer, enc, nb=fit_nb_model(vectors, enc))
        if trainer == GRADIENT_DESCENT:
            model = fit_descent(vectors, enc, LOGISTIC, max_steps=DESCENT_STEPS, rows=enc.training_rows)
            return GenderModel(trainer, enc, linear=model)
        if trainer == SVM:
            model = fit_descent(vectors, enc, HINGE, max_steps=DESCENT_STEPS, rows=enc.training_rows)
            return GenderModel(trainer, enc, linear=model)
        if trainer == LBFGS:
            fitted = fit_lbfgs_model(ml_vectors(vectors, enc), family="binomial", max_iter=LBFGS_ITERATIONS)
            weights = tuple(float(x) for x in fitted.coefficients.toArray())
            return GenderModel(trainer, enc, linear=LinearModel(LOGISTIC, weights, fitted.summary.totalIterations))
        raise ValueError(f"unknown trainer {trainer!r}; expected one of {TRAINERS}")
    finally:
        if own:
            vectors.unpersist()


def predictions(data: GenderData, model: GenderModel) -> DataFrame:
    """``(record_id, gender)`` for every valid row whose gender is missing."""
    return data.scoring_vectors().select("record_id", model.predicted_gender().alias("gender"))


def training_pairs(data: GenderData, model: GenderModel) -> DataFrame:
    """``(record_id, gender, predicted)`` for every training row."""
    return data.training_vectors().select(
        "record_id", _gender(F.col("label")).alias("gender"), model.predicted_gender().alias("predicted")
    )


def completed_log(data: GenderData, model: GenderModel) -> DataFrame:
    """Every valid row; a missing gender replaced by the prediction and flagged ``imputed``.

    Only rows without a gender are encoded and scored. The prediction is a function of the
    row's own fields, so nothing is joined on record_id, whose values may repeat.
    """
    known = rows.labeled_rows(data.log, GENDER_TASK).select(*LOG_COLUMNS, F.lit(False).alias("imputed"))
    missing = data.encoding.encode(rows.unlabeled_rows(data.log, GENDER_TASK))
    filled = missing.select(
        *[model.predicted_gender().alias(c) if c == "gender" else F.col(c) for c in LOG_COLUMNS],
        F.lit(True).alias("imputed"),
    )
    return known.unionByName(filled)


# ----- jobs -------------------------------------------------------------------------


def fit_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Log priors and log likelihoods per gender and slot."""
    data = load_gender(spark, folder)
    model = train(data, NAIVE_BAYES).nb
    return model.parameters(spark, label_to_class=lambda label: int(label) + 1).withColumnRenamed("class", "gender")


def score_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's stored gender beside the Naive Bayes prediction."""
    data = load_gender(spark, folder)
    return training_pairs(data, train(data, NAIVE_BAYES))


def training_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of training rows the Naive Bayes model classifies correctly."""
    data = load_gender(spark, folder)
    return accuracy(training_pairs(data, train(data, NAIVE_BAYES)), "gender", "predicted")


def gender_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows by stored and predicted gender, all four pairs listed."""
    data = load_gender(spark, folder)
    pairs = training_pairs(data, train(data, NAIVE_BAYES))
    return confusion_matrix(pairs, "gender", "predicted", (1, 2))


def naive_bayes_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Lazy ``(record_id, gender)`` Naive Bayes predictions, with no files written."""
    data = load_gender(spark, folder)
    return predictions(data, train(data, NAIVE_BAYES))


def _impute(spark: SparkSession, folder: str, trainer: str) -> DataFrame:
    target = job_folder(spark, f"impute-gender-{trainer.replace('_', '-')}")
    return run_gender_imputation(spark, folder, target, trainer).predictions


def impute_gender_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Missing gender filled in by multinomial Naive Bayes (the complete job, read back)."""
    return _impute(spark, folder, NAIVE_BAYES)


def impute_gender_gradient_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Missing gender filled in by L2 logistic regression trained by gradient descent."""
    return _impute(spark, folder, GRADIENT_DESCENT)


def impute_gender_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Missing gender filled in by an L2 linear SVM trained by subgradient descent."""
    return _impute(spark, folder, SVM)


def impute_gender_lbfgs(spark: SparkSession, folder: str) -> DataFrame:
    """Missing gender filled in by unpenalised logistic regression fitted by L-BFGS."""
    return _impute(spark, folder, LBFGS)


def _weights(spark: SparkSession, folder: str, trainer: str) -> DataFrame:
    data = load_gender(spark, folder)
    return spark.createDataFrame(list(enumerate(train(data, trainer).linear.weights)), "slot int, weight double")


def fit_logistic_gd(spark: SparkSession, folder: str) -> DataFrame:
    """Final weight per slot of L2 logistic regression by full-batch gradient descent."""
    return _weights(spark, folder, GRADIENT_DESCENT)


def fit_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Final weight per slot of the L2 linear SVM by full-batch subgradient descent."""
    return _weights(spark, folder, SVM)


def fit_logistic_lbfgs(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient per slot of unpenalised logistic regression by L-BFGS."""
    return _weights(spark, folder, LBFGS)


def train_all(data: GenderData, vectors: DataFrame) -> dict[str, GenderModel]:
    """All four models on the same cached vectors; the two descent trainers run in
    lockstep, with one pass per step for both."""
    enc = data.encoding
    logistic, hinge = fit_descents(vectors, enc, [LOGISTIC, HINGE], max_steps=DESCENT_STEPS, rows=enc.training_rows)
    return {
        NAIVE_BAYES: train(data, NAIVE_BAYES, vectors=vectors),
        GRADIENT_DESCENT: GenderModel(GRADIENT_DESCENT, enc, linear=logistic),
        SVM: GenderModel(SVM, enc, linear=hinge),
        LBFGS: train(data, LBFGS, vectors=vectors),
    }


def _correct(vectors: DataFrame, models: dict[str, GenderModel]) -> dict[str, int]:
    """Labelled vectors (``rows``) and how many each model classifies correctly, in one pass."""
    return vectors.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("label") == model.predicted_label()).alias(name) for name, model in models.items()],
    ).first().asDict()


def compare_gender_models(spark: SparkSession, folder: str) -> DataFrame:
    """Training accuracy of the four trainers on the same training rows."""
    data = load_gender(spark, folder)
    vectors = reusable(data.training_vectors(), checkpoint=True, rows=data.encoding.training_rows)
    try:
        counts = _correct(vectors, train_all(data, vectors))
    finally:
        vectors.unpersist()
    results = [(t, counts["rows"], counts[t], counts[t] / counts["rows"]) for t in TRAINERS]
    return spark.createDataFrame(results, "model string, training_rows bigint, correct bigint, accuracy double")


def _held_out() -> Column:
    """Whether a row is kept from fitting: one record in five, with all its copies."""
    return F.col("record_id") % HOLDOUT == 0


def split_gender(spark: SparkSession, folder: str) -> tuple[GenderData, DataFrame]:
    """The gender task fitted without the held-out training rows, and those rows' vectors."""
    log = gender_log(spark, folder)
    training = rows.prepared_rows(rows.labeled_rows(log, GENDER_TASK))
    fitting = training.where(~_held_out())
    data = GenderData(log=log, training_rows=fitting, encoding=fit_encoding(fitting, GENDER_TASK))
    return data, data.encoding.slot_vectors(training.where(_held_out()), label=True)


def holdout_gender_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the four trainers on training rows held out from fitting.

    Levels and viewing-time bins are fitted without the held-out rows too. The accuracy
    is NULL when no row is held out.
    """
    data, heldout = split_gender(spark, folder)
    vectors = reusable(data.training_vectors(), checkpoint=True, rows=data.encoding.training_rows)
    try:
        models = train_all(data, vectors)
    finally:
        vectors.unpersist()
    counts = _correct(heldout, models)
    n = counts["rows"]
    results = [(t, data.encoding.training_rows, n, counts[t], counts[t] / n if n else None) for t in TRAINERS]
    return spark.createDataFrame(
        results, "model string, fitting_rows bigint, heldout_rows bigint, correct bigint, accuracy double"
    )


def gender_feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of Naive Bayes with each feature left out in turn, and with none.

    One pass sums the slots of the fitting rows; every model follows from those sums, and
    one more pass scores the held-out rows with all of them.
    """
    data, heldout = split_gender(spark, folder)
    enc = data.encoding
    totals = slot_totals(data.training_vectors(), enc)
    slots = {"none": range(0)} | {name: range(first, first + size) for name, first, size in enc.layout() if name != CONSTANT}
    models = {
        name: GenderModel(name, enc, nb=naive_bayes_of(totals, left_out=left_out)) for name, left_out in slots.items()
    }
    counts = _correct(heldout, models)
    n = counts["rows"]
    results = [(name, enc.width - len(slots[name]), n, counts[name], counts[name] / n if n else None) for name in slots]
    return spark.createDataFrame(
        results, "left_out string, width int, heldout_rows bigint, correct bigint, accuracy double"
    )


def fill_gender_in_log(spark: SparkSession, folder: str) -> DataFrame:
    """The completed gender log: valid rows, missing gender filled by Naive Bayes.

    Rejected rows are written to a quarantine table and the completed log to
    Parquet, both in a new folder under the checkpoint folder; the completed log
    is read back.
    """
    return fill_gender_in_log_to(spark, folder, job_folder(spark, "filled-gender-log"))


def fill_gender_in_log_to(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write ``target/quarantine`` and ``target/completed``; return the completed log."""
    data = load_gender(spark, folder)
    rows.rejected_rows(data.log, GENDER_TASK).write.mode("overwrite").parquet(f"{target}/quarantine")
    completed_log(data, train(data, NAIVE_BAYES)).write.mode("overwrite").parquet(f"{target}/completed")
    return spark.read.parquet(f"{target}/completed")


def imputation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows rejected, trained on and filled, filled values that are 2, and vector width."""
    data = load_gender(spark, folder)
    model = train(data, NAIVE_BAYES)
    reason = GENDER_TASK.reason()
    predicted = model.predicted_gender()
    encoded = data.encoding.encode(data.log.withColumn("__reason", reason))
    return encoded.agg(
        F.count_if(F.col("__reason").isNotNull()).alias("rejected_rows"),
        F.count_if(F.col("__reason").isNull() & F.col("gender").isNotNull()).alias("training_rows"),
        F.count_if(F.col("__reason").isNull() & F.col("gender").isNull()).alias("filled_rows"),
        F.count_if(F.col("__reason").isNull() & F.col("gender").isNull() & (predicted == 2)).alias("filled_as_2"),
    ).withColumn("width", F.lit(data.encoding.width))


def write_gender_predictions_to(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write Naive Bayes predictions as CSV headed ``INDEX,GENDER`` to ``target``; read them back."""
    data = load_gender(spark, folder)
    write_predictions(predictions(data, train(data, NAIVE_BAYES)), target, "GENDER")
    return read_predictions(spark, target, "GENDER")


def write_gender_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions written to a new folder under the session's checkpoint folder, read back."""
    return write_gender_predictions_to(spark, folder, job_folder(spark, "gender-predictions"))


@dataclass
class ImputationRun:
    """What an imputation run reports and the predictions it wrote, read back."""

    report: dict
    predictions: DataFrame


def run_gender_imputation(spark: SparkSession, folder: str, output: str, trainer: str = NAIVE_BAYES) -> ImputationRun:
    """The complete job: quarantine, train, report accuracy, write predictions.

    Writes ``output/quarantine`` (rejected rows with all columns and reason),
    ``output/report`` (one row: trainer, training rows, accuracy, width) and
    ``output/predictions`` (CSV headed ``INDEX,GENDER``).
    """
    data = load_gender(spark, folder)
    rows.rejected_rows(data.log, GENDER_TASK).write.mode("overwrite").parquet(f"{output}/quarantine")
    vectors = reusable(data.training_vectors(), checkpoint=trainer != NAIVE_BAYES, rows=data.encoding.training_rows)
    try:
        model = train(data, trainer, vectors=vectors)
        fit = accuracy(vectors.select("label", model.predicted_label().alias("p")), "label", "p").first()
    finally:
        vectors.unpersist()
    report = {
        "trainer": trainer,
        "training_rows": int(fit["training_rows"]),
        "training_accuracy": float(fit["accuracy"]),
        "width": data.encoding.width,
    }
    spark.createDataFrame([report], "trainer string, training_rows bigint, training_accuracy double, width int") \
        .write.mode("overwrite").parquet(f"{output}/report")
    write_predictions(predictions(data, model), f"{output}/predictions", "GENDER")
    written = read_predictions(spark, f"{output}/predictions", "GENDER")
    return ImputationRun(
        report=report,
        predictions=written.select(F.col("INDEX").alias("record_id"), F.col("GENDER").alias("gender")),
    )


# ----- DuckDB statements ------------------------------------------------------------

def naive_bayes_sql(prefix: str) -> str:
    """Naive Bayes CTEs over a task prefix: ``nb``, ``tscore``, ``sscore``, ``tpairs``, ``spred``."""
    return prefix.rstrip() + _NB_CTES


_NB_CTES = """,
sums AS (SELECT label, slot, sum(value) AS s FROM tlong GROUP BY label, slot),
classes AS (SELECT * FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) c(label)),
cnt AS (SELECT c.label, (SELECT count(*) FROM train t WHERE t.label = c.label) AS n FROM classes c),
tot AS (SELECT c.label, coalesce((SELECT sum(s) FROM sums x WHERE x.label = c.label), 0) AS total FROM classes c),
grid AS (SELECT c.label, r.i AS slot FROM classes c, range(0, (SELECT width FROM total)) r(i)),
nb AS (
  SELECT g.label, g.slot::INTEGER AS slot,
         ln((cnt.n + 1) / ((SELECT count(*) FROM train) + 2)) AS log_prior,
         ln((coalesce(s.s, 0) + 1) / (tot.total + (SELECT width FROM total))) AS log_likelihood
  FROM grid g JOIN cnt ON cnt.label = g.label JOIN tot ON tot.label = g.label
  LEFT JOIN sums s ON s.label = g.label AND s.slot = g.slot
),
tscore AS (
  SELECT l.rid, any_value(l.record_id) AS record_id, any_value(l.label) AS label,
         sum(CASE WHEN nb.label = 0 THEN l.value * nb.log_likelihood END) + max(CASE WHEN nb.label = 0 THEN nb.log_prior END) AS s0,
         sum(CASE WHEN nb.label = 1 THEN l.value * nb.log_likelihood END) + max(CASE WHEN nb.label = 1 THEN nb.log_prior END) AS s1
  FROM tlong l JOIN nb ON nb.slot = l.slot GROUP BY l.rid
),
sscore AS (
  SELECT l.rid, any_value(l.record_id) AS record_id,
         sum(CASE WHEN nb.label = 0 THEN l.value * nb.log_likelihood END) + max(CASE WHEN nb.label = 0 THEN nb.log_prior END) AS s0,
         sum(CASE WHEN nb.label = 1 THEN l.value * nb.log_likelihood END) + max(CASE WHEN nb.label = 1 THEN nb.log_prior END) AS s1
  FROM slong l JOIN nb ON nb.slot = l.slot GROUP BY l.rid
),
tpairs AS (SELECT rid, record_id, (label + 1)::INTEGER AS gender, CASE WHEN s1 > s0 THEN 2 ELSE 1 END AS predicted FROM tscore),
spred AS (SELECT rid, record_id, CASE WHEN s1 > s0 THEN 2 ELSE 1 END AS gender FROM sscore)
"""

_NB = naive_bayes_sql(task_sql_prefix(GENDER_TASK))

FIT_NAIVE_BAYES_SQL = _NB + "SELECT (label + 1)::INTEGER AS gender, slot, log_prior, log_likelihood FROM nb"

SCORE_TRAINING_ROWS_SQL = _NB + "SELECT record_id, gender, predicted FROM tpairs"

TRAINING_ACCURACY_SQL = (
    _NB
    + """
SELECT count(*) AS training_rows, count(*) FILTER (WHERE gender = predicted) AS correct,
       count(*) FILTER (WHERE gender = predicted) / count(*) AS accuracy
FROM tpairs
"""
)

GENDER_CONFUSION_MATRIX_SQL = (
    _NB
    + """
SELECT g.gender, p.predicted, (SELECT count(*) FROM tpairs t WHERE t.gender = g.gender AND t.predicted = p.predicted) AS rows
FROM (VALUES (1), (2)) g(gender), (VALUES (1), (2)) p(predicted)
"""
)

IMPUTE_GENDER_NAIVE_BAYES_SQL = _NB + "SELECT record_id, gender FROM spred"

WRITE_GENDER_PREDICTIONS_SQL = _NB + 'SELECT record_id AS "INDEX", gender AS "GENDER" FROM spred'

FILL_GENDER_IN_LOG_SQL = (
    _NB
    + f"""
SELECT {", ".join("coalesce(b.gender, p.gender) AS gender" if c == "gender" else "b." + c for c in LOG_COLUMNS)},
       b.gender IS NULL AS imputed
FROM base b LEFT JOIN spred p ON p.rid = b.rid
"""
)

IMPUTATION_SUMMARY_SQL = (
    _NB
    + """
SELECT (SELECT count(*) FROM gender_log) - (SELECT count(*) FROM base) AS rejected_rows,
       (SELECT count(*) FROM train) AS training_rows,
       (SELECT count(*) FROM score) AS filled_rows,
       (SELECT count(*) FROM spred WHERE gender = 2) AS filled_as_2,
       (SELECT width FROM total) AS width
"""
)
