"""Words and word n-grams of whole texts as 64-bit hashes.

A word is a run of letters, digits and non-ASCII characters; A to Z count as lower
case. Texts are hashed as bytes with array operations, a bounded slice at a time, so
very long texts need no more memory than their own bytes and hashes.
"""

from __future__ import annotations

from functools import cache

import numpy as np

SLICE = 1 << 19
_MIX = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


@cache
def _byte_classes() -> np.ndarray:
    """Per byte: 0 outside words, else the (lower-cased) byte."""
    table = np.zeros(256, dtype=np.uint64)
    for low, high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = np.arange(low, high)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    base = 0x9E3779B97F4A7C15
    up = np.full(length, base, dtype=np.uint64)
    down = np.full(length, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    for factor in _MIX:
        values = (values ^ (values >> np.uint64(33))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def _slice_hashes(classes: np.ndarray) -> np.ndarray:
    inside = np.empty(len(classes) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.not_equal(classes, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    size = SLICE if len(classes) <= SLICE else 1 << (len(classes) - 1).bit_length()
    up, down = _powers(size)
    sums = np.zeros(len(classes) + 1, dtype=np.uint64)
    np.cumsum(classes * up[: len(classes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the whole text, in order; none for null."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    table, parts, start = _byte_classes(), [], 0
    while start < len(data):
        size = SLICE
        while True:  # a slice ends outside words, so a longer word makes a longer slice
            classes = table[data[start : start + size]]
            if start + size >= len(data):
                end = len(classes)
                break
            gaps = np.flatnonzero(classes == 0)
            if len(gaps):
                end = int(gaps[-1]) + 1
                break
            size *= 2
        parts.append(_slice_hashes(classes[:end]))
        start += end
    return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, dtype=np.uint64), *parts])


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words; a shorter text, if not empty, is one run."""
    length = min(length, len(words))
    if not length:
        return words
    count = len(words) - length + 1
    total = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(0x100000001B3) + words[i : i + count]
    return mixed(total)
