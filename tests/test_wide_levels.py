"""Features with very many levels: weights travel as one value, so planning stays cheap."""

from __future__ import annotations

import time

from audience.operators.descent import LOGISTIC, fit_descent
from audience.operators.persist import reusable
from audience.plans import gender as G
from audience.schema import LOG_SCHEMA

LEVELS = 200_000


def test_two_hundred_thousand_levels(spark, scratch):
    """Every row has a programme type of its own; one row in ten lacks its gender."""
    made = {
        "record_id": "id", "view_date": "'20160301'", "gender": "if(id % 10 = 0, null, 1 + int(id % 3 = 0))", "age": "int(id % 80)",
        "genre": "100000000 * (id % 5)", "viewtime": "double(id % 60)", "program_type": "concat('type ', id)",
        "region": "string(1 + int(id % 3 = 0))",
    }
    columns = [f"cast({made.get(f.name, '1')} as {f.dataType.simpleString()}) as {f.name}" for f in LOG_SCHEMA]
    spark.range(LEVELS).selectExpr(*columns).write.parquet(f"{scratch}/gender_log.parquet")

    started = time.monotonic()
    predicted = {r["record_id"]: r["gender"] for r in G.impute_gender_naive_bayes(spark, scratch).collect()}
    assert len(predicted) == LEVELS // 10
    assert all(gender == 1 + (i % 3 == 0) for i, gender in predicted.items())
    assert time.monotonic() - started < 60

    data = G.load_gender(spark, scratch)
    vectors = reusable(data.training_vectors(), checkpoint=True)
    started = time.monotonic()
    model = fit_descent(vectors, data.encoding, LOGISTIC, max_steps=1)
    assert len(model.weights) == data.encoding.width > 0.9 * LEVELS
    assert time.monotonic() - started < 60
    vectors.unpersist()
