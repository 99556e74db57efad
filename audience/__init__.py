"""Fill in missing viewer gender and age in television viewing logs with Spark.

The package reads viewing logs as DataFrames, validates and types them, derives
weekday, genre, viewing-time and indicator features, trains classifiers on the rows
whose value is known, reports how well they fit and predicts the rows where it is
missing. All row-level work runs as Spark SQL expressions, aggregations and
``pyspark.ml`` stages; only fitted model parameters (level lists, bin edges,
weights) are ever brought to the driver.

Layout:

* ``audience.functions`` - column expressions (dates, numbers, genre codes, rules).
* ``audience.sources`` - reading tables and raw delivered lines, writing results.
* ``audience.operators`` - DataFrame-to-DataFrame steps: row selection, profiles,
  the feature encoder, trainers and metrics.
* ``audience.plans`` - end-to-end jobs that read a folder of tables.
* ``audience.streaming`` - Structured Streaming versions of ingestion and scoring.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
