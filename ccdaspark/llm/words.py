"""Words as every operator here counts them: runs of characters other than ASCII white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
WORD = r"[^ \t-\r]+"

# Odd multiplier of the byte and word polynomials, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_array(text: Column) -> Column:
    """The words of `text` in order; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of `text`; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordBatch:
    """Hashes and byte ranges of all words of one Arrow column of texts.

    `hashes[first[i]:first[i + 1]]` are the words of text i; `begin` and `end` are byte positions in
    `data`. Equal words always have equal hashes; different words share one with a chance of 2**-64.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        n = len(texts)
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.data = raw
        if fold_case:
            lower = np.arange(256, dtype=np.uint8)
            lower[65:91] += 32
            raw = lower[raw]
        inside = np.ones(len(raw) + 1, bool)
        inside[:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
        inside[-1] = False
        cut = np.zeros(len(raw) + 1, bool)
        cut[self.bounds] = True
        before = np.concatenate(([False], inside[:-1]))
        self.begin = np.flatnonzero(inside & (~before | cut))
        self.end = np.flatnonzero(before & (~inside | cut))
        self.first = np.searchsorted(self.begin, self.bounds)
        self.hashes = self._hash(raw)

    def _hash(self, raw: np.ndarray) -> np.ndarray:
        """One pass per byte place of the longest words, over the words that reach it."""
        h = np.zeros(len(self.begin), np.uint64)
        left = np.arange(len(h))
        at, place = self.begin.copy(), 0
        length = self.end - self.begin
        while len(left):
            if place >= 64:  # few words are so long
                for i in left:
                    word = raw[self.begin[i]:self.end[i]].astype(np.uint64) + np.uint64(1)
                    h[i] = (word * powers(BASE, len(word))[::-1]).sum(dtype=np.uint64)
                break
            h[left] = h[left] * np.uint64(BASE) + raw[at[left]] + np.uint64(1)
            at[left] += 1
            place += 1
            left = left[length[left] > place]
        return mix64(h + length.astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Hash of every run of `width` consecutive values; empty when there are fewer."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(base) + hashes[i:len(hashes) - width + 1 + i]
    return mix64(total)
