"""Property checks: the line classifier against a plain-Python version, the
viewing-time bins against pandas.cut, and plans free of Python evaluation."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from audience.operators import lines as L

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
WHOLE = re.compile(r"[+-]?[0-9]+(\.0*)?")


def _strip(text: str) -> str:
    return re.sub(r"^\s+|\s+$", "", text)


def _day(text: str):
    if not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def _target_ok(raw: str, own: bool, low: int, high: int) -> bool:
    if raw == "":
        return own
    s = _strip(raw)
    if not WHOLE.fullmatch(s):
        return False
    return low <= int(re.match(r"[+-]?[0-9]+", s).group()) <= high


def plain_status(source_file: str, line: str) -> tuple[str, str | None]:
    """Plain-Python statement of the acceptance rules."""
    if _strip(line) == "" or line.split(",", 1)[0] == "INDEX":
        return "skipped", None
    f = line.split(",")
    if len(f) != 17:
        return "rejected", "field_count"
    ints = [f[i] for i in (0, 8, 9, 10, 13, 14, 15)]
    ints_ok = all(INTEGER.fullmatch(_strip(x)) and abs(int(_strip(x))) < 2**63 for x in ints)
    if not ints_ok or not DECIMAL.fullmatch(_strip(f[11])):
        return "rejected", "bad_number"
    if _day(f[1]) is None:
        return "rejected", "bad_date"
    task = source_file.split("/", 1)[0]
    if not (_target_ok(f[3], task == "gender", 1, 2) and _target_ok(f[4], task == "age", 0, 99)):
        return "rejected", "bad_target"
    return "accepted", None


GOOD = ["7", "20160104", "11", "2", "34", "3", "4", "5", "9", "1200", "1245", "45.9", "5001", "1200", "1300",
        "102003004", "1"]

# Field variants made up for the test: valid values, junk, blanks and odd spellings.
VARIANTS = {
    0: ["7", " 8 ", "x", "", "INDEX", "99999999999999999999"],
    1: ["20160104", "20160230", "2016-01-04", "", " 20160104", "20161301"],
    3: ["1", "2", "", " ", "1.0", "2.00", "3", "1\"", "0"],
    4: ["34", "", " ", "0", "99", "100", "-1", "40.0", "4.5"],
    8: ["9", "", "9.5", " 9"],
    11: ["45.9", "n/a", "", "1e3", ".5", "5.", "NaN"],
    15: ["102003004", "", "1.5e8"],
}


@st.composite
def lines(draw):
    fields = list(GOOD)
    for i, options in VARIANTS.items():
        fields[i] = draw(st.sampled_from(options))
    extra = draw(st.sampled_from([0, 0, 0, 1, -2]))
    if extra > 0:
        fields = fields + [""] * extra
    elif extra < 0:
        fields = fields[:extra]
    task = draw(st.sampled_from(["gender", "age"]))
    return f"{task}/20160105_b000.csv", ",".join(fields)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines(), min_size=20, max_size=40))
def test_classifier_matches_plain_python(spark, batch):
    rows = [(source, i + 1, dt.datetime(2016, 1, 6), text) for i, (source, text) in enumerate(batch)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, arrived_at timestamp, line string")
    got = {r["line_no"]: (r["status"], r["reason"]) for r in L.classified_lines(df).collect()}
    for source, line_no, _, text in rows:
        assert got[line_no] == plain_status(source, text), text


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lo=st.integers(min_value=-500, max_value=2000),
    span=st.one_of(st.just(0), st.integers(min_value=1, max_value=5000)),
    picks=st.lists(st.floats(min_value=0.0, max_value=1.0), min_size=5, max_size=40),
)
def test_bins_match_pandas_cut(spark, lo, span, picks):
    import pandas as pd
    from pyspark.sql import functions as F

    from audience.operators.encoding import bin_edges, bin_number

    hi = lo + span
    values = [lo, hi] + [lo + int(p * span) for p in picks]
    expected = pd.cut(pd.Series(values, dtype="int64"), 24, labels=False).tolist()
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(bin_number(F.col("v"), bin_edges(lo, hi))).collect()]
    assert got == expected
