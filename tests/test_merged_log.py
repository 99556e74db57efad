"""Merging delivered lines into the stored gender log."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from audience.plans import merged_log as M
from audience.sources.tables import gender_log, log_lines
from tests.compare import assert_same_rows


def test_merged_log_matches_sql(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        assert assert_same_rows(M.merge_gender_deliveries(spark, folder), folder, M.MERGE_GENDER_DELIVERIES_SQL)


def test_order_and_repeats_of_merges_change_nothing(spark, small_folder, scratch):
    lines, log = log_lines(spark, small_folder), gender_log(spark, small_folder)
    early = F.xxhash64("source_file") % 2 == 0
    found = []
    for name, parts in {"once": [lines], "parts": [lines.where(early), lines.where(~early), lines.where(early)]}.items():
        for part in parts:
            M.merge_lines(part, f"{scratch}/{name}", log)
        found.append(Counter(map(tuple, M.read_merged_log(spark, f"{scratch}/{name}").collect())))
    assert found[0] == found[1]


def test_a_merge_cut_short_leaves_the_log(spark, small_folder, scratch, monkeypatch):
    lines, log = log_lines(spark, small_folder), gender_log(spark, small_folder)
    with pytest.raises(ValueError):
        M.merge_lines(lines, scratch)
    M.merge_lines(lines.limit(0), scratch, log)
    before = M.read_merged_log(spark, scratch)
    assert before.where("delivered").count() == 0

    def lost(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(M, "train", lost)
    with pytest.raises(RuntimeError):
        M.merge_lines(lines, scratch)
    assert Counter(map(tuple, M.read_merged_log(spark, scratch).collect())) == Counter(map(tuple, before.collect()))
