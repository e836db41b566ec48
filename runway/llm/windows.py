"""Group the windows of a sequence into runs that share their lowest gram.

Comparing every window of a corpus with every other is out of reach. Instead,
each window is filed under the lowest hash among the short grams inside it.
Equal windows contain equal grams, so they are always filed together.
Neighbouring windows mostly share their lowest gram, and such a run is one row
instead of many.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 to n - 1 modulo 2 ** 64; kept and extended as longer texts come."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Rolling:
    """Hashes of any part of a sequence of 64-bit symbols, equal for equal parts."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * _powers_of(BASE, n), out=self.sums[1:])
        self.inverse = _powers_of(BASE_INVERSE, n + 1)

    def all_of(self, length: int) -> np.ndarray:
        """The hash of every part of ``length`` symbols, by start."""
        starts = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:starts]) * self.inverse[:starts])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        whole = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(whole + (ends - starts).astype(np.uint64))


class Runs(NamedTuple):
    """Per run: start of its first window, number of windows, hash of the gram
    they share, hash of all that they cover, and how far from ``start`` the gram is."""

    start: np.ndarray
    windows: np.ndarray
    gram: np.ndarray
    content: np.ndarray
    gram_at: np.ndarray


def window_runs(rolling: Rolling, width: int, gram: int) -> Runs:
    """The runs of all windows of ``width`` symbols; a shorter sequence has none."""
    if len(rolling.sums) - 1 < width:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.view(np.uint64), none.view(np.uint64), none)
    grams = rolling.all_of(gram)
    # The place in the low half makes the leftmost of equal grams the lowest.
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    wanted, span = width - gram + 1, 1
    while 2 * span <= wanted:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if wanted > span:
        low = np.minimum(low[:span - wanted], low[wanted - span:])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    windows = np.diff(np.append(start, len(place)))
    gram_at = place[start] - start
    return Runs(start, windows, grams[place[start]], rolling.parts(start, start + windows - 1 + width), gram_at)


def keyed(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, text_hash, text as UTF-8 bytes); the hash tells texts apart whose id repeats."""
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def same_document(left: str, right: str) -> Column:
    return (F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id"))
            & (F.col(f"{left}.text_hash") == F.col(f"{right}.text_hash")))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True at every place from 0 to ``length`` - 1 that lies in one of the spans."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
