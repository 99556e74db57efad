"""Command line: ``python -m audience <command> ...``.

Commands:

* ``impute-gender --tables DIR --output DIR [--trainer naive_bayes|gradient_descent|svm|lbfgs]``
* ``impute-age --tables DIR --output DIR``
* ``ingest --tables DIR --output DIR`` (batch ingestion of ``log_lines``)
* ``ingest-files --landing DIR --output DIR`` (batch ingestion of delivered ``task/*.csv`` files)
* ``ingest-stream --source DIR --output DIR [--continuous]`` (Parquet line files arriving in DIR)

Pass Spark settings (master, ``spark.checkpoint.dir``) through ``spark-submit``
or the ``PYSPARK_SUBMIT_ARGS`` environment variable.
"""

from __future__ import annotations

import argparse
import json

from audience.plans import age, gender, ingest
from audience.session import build_session
from audience.streaming import jobs as streaming


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="audience", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    g = commands.add_parser("impute-gender", help="fill in missing gender")
    g.add_argument("--tables", required=True)
    g.add_argument("--output", required=True)
    g.add_argument("--trainer", default=gender.NAIVE_BAYES, choices=gender.TRAINERS)
    a = commands.add_parser("impute-age", help="fill in missing age")
    a.add_argument("--tables", required=True)
    a.add_argument("--output", required=True)
    i = commands.add_parser("ingest", help="validate and type delivered lines")
    i.add_argument("--tables", required=True)
    i.add_argument("--output", required=True)
    d = commands.add_parser("ingest-files", help="validate and type delivered text files")
    d.add_argument("--landing", required=True)
    d.add_argument("--output", required=True)
    s = commands.add_parser("ingest-stream", help="ingest line files as they arrive")
    s.add_argument("--source", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "impute-gender":
        run = gender.run_gender_imputation(spark, args.tables, args.output, args.trainer)
        print(json.dumps(run.report))
    elif args.command == "impute-age":
        print(json.dumps(age.run_age_imputation(spark, args.tables, args.output).report))
    elif args.command == "ingest":
        written = ingest.ingest_log_files_to(spark, args.tables, args.output)
        print(json.dumps({"accepted_rows": written.count()}))
    elif args.command == "ingest-files":
        written = ingest.ingest_delivered_files_to(spark, args.landing, args.output)
        print(json.dumps({"accepted_rows": written.count()}))
    elif args.command == "ingest-stream":
        streaming.start_ingest_stream(spark, args.source, args.output, once=not args.continuous).awaitTermination()


if __name__ == "__main__":
    main()
