"""Rows made up for the tests of the language-model jobs."""

from __future__ import annotations

import os

import pytest

WORDS = "river stone lamp green walk early paper cloud seven house quiet table water light north field music bread silver window".split()


def sentence(seed: int, length: int) -> str:
    """Words in an order that depends on the seed."""
    picked = []
    for _ in range(length):
        seed = (seed * 1103515245 + 12345) % (1 << 31)
        picked.append(WORDS[(seed >> 8) % len(WORDS)] + str((seed >> 16) % 7))
    return " ".join(picked)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, very long and repeated texts, with columns whose names are in use elsewhere."""
    long_text = sentence(5, 120_000)
    texts = [None, "", " \n", "word", sentence(1, 80), sentence(1, 80), sentence(1, 80) + " end", sentence(2, 60), long_text, long_text + " x", "é" * 5000]
    rows = [(i, t, None if i == 3 else f"src{i % 2}", "en", i, "x", 1.5, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, id long, row string, words double, size string")


@pytest.fixture(scope="session")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(folder, "byte_bpe_50k.json")
