"""Fill-in-the-middle examples: documents cut in three, the middle moved to the end.

Texts stay UTF-8 bytes. Cuts are chosen in lines or code points and have to be known in
both code points and bytes, so each text gets an index of its multibyte characters alone:
their positions and the bytes they take beyond the first. A binary search in it converts a
position; text without such characters has an empty index and needs only arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, PSM, SPM = "plain", "psm", "spm"
LINES, CHARACTERS = "lines", "characters"


@dataclass(frozen=True)
class Marks:
    """What stands before the prefix, suffix and middle of an example.

    Each begins with a character that it holds only once, so a mark can't arise where a
    text that lacks it meets another mark.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        if len(set(marks)) < 3 or any(not a or a[0] in b[1:] or (a != b and b.startswith(a)) for a in marks for b in marks):
            raise ValueError(f"marks {marks} can't be told apart")


class CharacterIndex:
    """Code-point and byte positions of one UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self.byte_at = np.flatnonzero(data >= 0xC0)
        first = data[self.byte_at]
        self.excess = np.zeros(len(first) + 1, dtype=np.int64)
        np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0), out=self.excess[1:])
        self.character_at = self.byte_at - self.excess[:-1]
        self.characters = len(data) - int(self.excess[-1])

    def to_characters(self, position):
        """The number of characters before byte ``position``, which starts a character."""
        return position - self.excess[np.searchsorted(self.byte_at, position)]

    def to_bytes(self, position):
        """The number of bytes before character ``position``."""
        return position + self.excess[np.searchsorted(self.character_at, position)]


def line_ends(data: np.ndarray) -> np.ndarray:
    """The byte after each line; a last line may lack its line feed."""
    ends = np.flatnonzero(data == 0x0A) + 1
    return ends if not len(data) or data[-1] == 0x0A else np.append(ends, len(data))


def draws(key: object, seed: int) -> tuple[int, ...]:
    """Four unsigned 32-bit numbers that depend on ``seed`` and ``key`` alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def infill_example(
    text: bytes, numbers: tuple[int, ...], unit: str, infill_percent: int, spm_percent: int, marks: Marks
) -> tuple[int, str, int | None, int | None, bytes]:
    """``(units, form, prefix characters, middle characters, output)`` of one text."""
    data = np.frombuffer(text, dtype=np.uint8)
    index = CharacterIndex(data)
    ends = line_ends(data) if unit == LINES else None
    units = index.characters if ends is None else len(ends)
    prefix, suffix, middle = (mark.encode() for mark in (marks.prefix, marks.suffix, marks.middle))
    if not text or numbers[2] % 100 >= infill_percent or any(mark in text for mark in (prefix, suffix, middle)):
        return units, PLAIN, None, None, text
    first, second = sorted(n % (units + 1) for n in numbers[:2])
    if ends is None:
        a, b = int(index.to_bytes(first)), int(index.to_bytes(second))
    else:
        a, b = (int(ends[n - 1]) if n else 0 for n in (first, second))
        first, second = int(index.to_characters(a)), int(index.to_characters(b))
    if numbers[3] % 100 < spm_percent:
        parts = (suffix, text[b:], prefix, text[:a], middle, text[a:b])
    else:
        parts = (prefix, text[:a], suffix, text[b:], middle, text[a:b])
    return units, PSM if parts[0] == prefix else SPM, first, second - first, b"".join(parts)


def infill_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 7,
    unit: str = LINES,
    infill_percent: int = 100,
    spm_percent: int = 50,
    marks: Marks = Marks(),
) -> DataFrame:
    """``(key, units, form, prefix_chars, middle_chars, output)`` per row of ``docs``.

    A text is cut after two numbers of ``unit`` (lines or characters) that its key and
    the seed decide. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text itself, where it is empty, holds a mark or isn't among
    the ``infill_percent`` to be cut; the lengths are null then. A null text counts as
    empty, a null key as an empty one. Rows with equal keys and texts get equal examples,
    an empty table gives none, and other columns of ``docs`` play no part.
    """
    if unit not in (LINES, CHARACTERS):
        raise ValueError(f"unknown unit {unit!r}")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                infill_example(value or b"", draws(k, seed), unit, infill_percent, spm_percent, marks)
                for k, value in zip(batch["draw_key"].to_pylist(), batch["text"].to_pylist())
            ]
            units, forms, prefixes, middles, outputs = zip(*made) if made else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(units, pa.int64()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()),
                 pa.array(middles, pa.int64()), pa.array(outputs, pa.binary())],
                ["id", "units", "form", "prefix_chars", "middle_chars", "output"],
            )

    rows = docs.select(F.col(key).alias("id"), F.col(key).cast("string").alias("draw_key"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    made = rows.mapInArrow(examples, f"id {kind}, units long, form string, prefix_chars long, middle_chars long, output binary")
    return made.select(F.col("id").alias(key), "units", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def restored_text(output: str, form: str, marks: Marks = Marks()) -> Column:
    """The text that an example was made from, by its columns ``output`` and ``form``."""
    example = F.col(output)
    rest = F.substring_index(example, marks.middle, 1)
    middle = F.substring_index(example, marks.middle, -1)

    def split(first: str, second: str) -> tuple[Column, Column]:
        head = F.substring_index(rest, second, 1)
        return F.substr(head, F.lit(len(first) + 1)), F.substring_index(rest, second, -1)

    prefix, suffix = split(marks.prefix, marks.suffix)
    late_suffix, late_prefix = split(marks.suffix, marks.prefix)
    return (
        F.when(F.col(form) == PSM, F.concat(prefix, middle, suffix))
        .when(F.col(form) == SPM, F.concat(late_prefix, middle, late_suffix))
        .otherwise(example)
    )
