"""Fill-in-the-middle examples against plain string slicing."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from audience.llm.infill import CHARACTERS, LINES, CharacterIndex, Marks, draws, infill_documents, restored_text
from tests.llm.conftest import sentence


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab\né€😀", max_size=40))
def test_character_index_converts_every_position(text):
    index = CharacterIndex(np.frombuffer(text.encode(), dtype=np.uint8))
    places = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert [int(index.to_bytes(i)) for i in range(len(text) + 1)] == places
    assert [int(index.to_characters(b)) for b in places] == list(range(len(text) + 1))
    assert index.characters == len(text)


def expected(key, text, unit, spm_percent):
    """(units, form, prefix length, middle length, output) by slicing the string."""
    parts = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == LINES else list(text)
    if not text or re.search("<[PSM]>", text):
        return len(parts), "plain", None, None, text
    a, b, _, way = draws(key, 7)
    a, b = sorted(n % (len(parts) + 1) for n in (a, b))
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if way % 100 < spm_percent:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", [LINES, CHARACTERS])
def test_examples_equal_string_slices(spark, unit):
    texts = [None, "", "\n", "\n\n\n", "one line", "two\nlines", "é\n€uro\n😀\nlast", "holds <S> itself", "<P<S", "<\n<P\n<S\n<M\n", "a\r\nb c\n"]
    texts += [sentence(i, 30).replace("river", "\n").replace("stone", "über") for i in range(30)] + [("é\n" + sentence(3, 50)) * 2000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no\nkey", "x", 1), (4, "one line", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, units int")
    made = infill_documents(docs, unit=unit)
    found = made.select("*", restored_text("output", "form").alias("again")).collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    assert len(found) == len(rows)
    for row, (doc_id, text, *_) in zip(sorted(found, key=key), sorted(rows, key=key)):
        assert tuple(row)[1:6] == expected(doc_id, text or "", unit, 50)
        assert row["again"] == (text or "")
    assert infill_documents(docs.limit(0), unit=unit).count() == 0


def test_shares_and_marks(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('a', id, '\nb\nc') as text")
    forms = {r["form"]: r["count"] for r in infill_documents(docs, infill_percent=60, spm_percent=25).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 800) < 100 and abs(forms["spm"] - 300) < 80
    marks = Marks("\x01P", "\x01S", "\x01M")
    made = infill_documents(docs, marks=marks)
    assert made.select(restored_text("output", "form", marks).alias("text")).exceptAll(docs.select("text")).count() == 0
    with pytest.raises(ValueError):
        Marks("<P>", "<P>x", "<M>")
