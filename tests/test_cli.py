"""The command line runs complete jobs from tables to written files."""

from __future__ import annotations

import json
import os

from audience.__main__ import main


def _csv_text(folder: str) -> list[str]:
    return [open(os.path.join(folder, n), encoding="utf-8").read() for n in sorted(os.listdir(folder)) if n.endswith(".csv")]


def test_impute_gender_writes_predictions_and_quarantine(spark, small_folder, tmp_path, capsys):
    out = str(tmp_path / "gender")
    main(["impute-gender", "--tables", small_folder, "--output", out, "--trainer", "naive_bayes"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["trainer"] == "naive_bayes" and 0.0 <= report["training_accuracy"] <= 1.0
    texts = _csv_text(f"{out}/predictions")
    assert texts and all(t.startswith("INDEX,GENDER\n") for t in texts)
    body = [line for t in texts for line in t.splitlines()[1:]]
    assert body and all(line.split(",")[1] in ("1", "2") for line in body)
    assert spark.read.parquet(f"{out}/quarantine").where("reason IS NULL").count() == 0


def test_ingest_writes_typed_rows_split_by_task(spark, small_folder, tmp_path, capsys):
    out = str(tmp_path / "ingested")
    main(["ingest", "--tables", small_folder, "--output", out])
    accepted = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["accepted_rows"]
    assert accepted > 0
    assert sorted(os.listdir(f"{out}/status=accepted")) == ["task=age", "task=gender"]
    assert os.path.isdir(f"{out}/status=rejected")
