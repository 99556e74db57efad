"""Reading delivered text files and writing prediction files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from audience.sources.text_files import read_delivered_files


def test_delivered_files_round_trip(spark, small_folder, tmp_path):
    table = pq.read_table(os.path.join(small_folder, "log_lines.parquet")).to_pylist()
    by_file: dict[str, list] = {}
    for row in table:
        by_file.setdefault(row["source_file"], []).append((row["line_no"], row["line"]))
    for name, numbered in by_file.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        ordered = [line for _, line in sorted(numbered)]
        path.write_text("\n".join(ordered) + "\n", encoding="utf-8")
    read = read_delivered_files(spark, str(tmp_path))
    got = sorted((r["source_file"], r["line_no"], r["line"]) for r in read.collect())
    expected = sorted((r["source_file"], r["line_no"], r["line"]) for r in table)
    assert got == expected


def test_line_endings_and_empty_files(spark, tmp_path):
    # Files made up for the test: CRLF endings, no final line break, an empty file.
    (tmp_path / "gender").mkdir()
    (tmp_path / "gender" / "20160104_b000.csv").write_bytes(b"INDEX,DATE\r\n1,2\r\n\r\n3,4")
    (tmp_path / "gender" / "20160105_b000.csv").write_bytes(b"")
    rows = read_delivered_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["source_file"], r["line_no"], r["line"]) for r in rows] == [
        ("gender/20160104_b000.csv", 1, "INDEX,DATE"),
        ("gender/20160104_b000.csv", 2, "1,2"),
        ("gender/20160104_b000.csv", 3, ""),
        ("gender/20160104_b000.csv", 4, "3,4"),
    ]
    assert rows[0]["arrived_at"] is not None


def test_line_numbers_are_exact_across_splits(spark, tmp_path):
    # A made-up delivery large enough to be cut into several splits.
    (tmp_path / "age").mkdir()
    texts = [f"{i},{'x' * (i % 50)}" for i in range(60000)]
    (tmp_path / "age" / "20160107_b001.csv").write_text("\n".join(texts) + "\n", encoding="utf-8")
    (tmp_path / "age" / "20160108_b000.csv").write_text("a\nb\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        read = read_delivered_files(spark, str(tmp_path))
        got = {(r["source_file"], r["line_no"]): r["line"] for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 60002
    assert all(got[("age/20160107_b001.csv", i + 1)] == t for i, t in enumerate(texts))
    assert got[("age/20160108_b000.csv", 2)] == "b"


def test_ingesting_files_equals_ingesting_the_table(spark, small_folder, tmp_path):
    from audience.plans import ingest
    from tests.compare import assert_same_rows

    table = pq.read_table(os.path.join(small_folder, "log_lines.parquet")).to_pylist()
    by_file: dict[str, list] = {}
    for row in table:
        by_file.setdefault(row["source_file"], []).append((row["line_no"], row["line"]))
    landing = tmp_path / "landing"
    for name, numbered in by_file.items():
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(line for _, line in sorted(numbered)) + "\n", encoding="utf-8")
    written = ingest.ingest_delivered_files_to(spark, str(landing), str(tmp_path / "out"))
    assert_same_rows(written, small_folder, ingest.INGEST_LOG_FILES_SQL)


def test_line_numbers_survive_a_change_of_parallelism(spark, tmp_path):
    (tmp_path / "gender").mkdir()
    text = "".join(f"line {n}\n" for n in range(1, 120_001))
    (tmp_path / "gender" / "20160104_b000.csv").write_text(text, encoding="utf-8")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "4")
        read = read_delivered_files(spark, str(tmp_path))
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "16")
        assert read.where("line = concat('line ', line_no)").count() == read.count() == 120_000
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        spark.conf.unset("spark.sql.files.openCostInBytes")
