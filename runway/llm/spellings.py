"""Group spelling variants: words that one inserted, deleted or replaced letter turns into another.

One edit changes the letter counts of a word by little: the squared distance of
two count vectors is 1 after an insertion or deletion and 2 after a
replacement. The matrix product of two blocks' letter counts gives all squared
distances at once; pairs at most two apart are then compared letter by letter.

Blocks hold words of one length that agree in how many of their letters fall
into each of a few letter classes. Only blocks that one edit can lead between
meet: a word is filed under its own class counts and, for each class, under
those with one letter less. Words an edit apart share exactly one such place.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.components import split_large_groups, whole_groups
from runway.sources.sinks import checkpoint_dir

LETTERS = "[a-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# A word's form is at least this many times as frequent as the word.
FORM_RATIO = 2
# Letters are dealt to this many classes by code point.
CLASSES = 8
# Places above this many words are split over tasks.
PLACE_ROWS = 10_000
# Words of a block compared with another block at once.
ROWS_AT_ONCE = 1_024


def words(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters in the texts, A-Z in lower case.

    Null texts have none. Repeated rows are read as often as they come.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def frequent_words(found: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): distinct words of ``found`` with their number of occurrences."""
    return (found.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _code_points(words: np.ndarray) -> np.ndarray:
    """Words of one length as a table of code points."""
    return words.astype(f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def _letter_counts(points: np.ndarray, letters: np.ndarray) -> np.ndarray:
    places = np.searchsorted(letters, points) + np.arange(len(points))[:, None] * len(letters)
    return np.bincount(places.ravel(), minlength=len(points) * len(letters)).reshape(len(points), -1).astype(np.float32)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each row, whether exactly one edit turns one word into the other."""
    width = short.shape[1]
    if width == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    run = lambda same: np.logical_and.accumulate(same, axis=1).sum(axis=1)
    return run(short == long[:, :width]) + run((short == long[:, 1:])[:, ::-1]) >= width


def _near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two code point tables that are one edit apart; ``right`` has the longer words, if any."""
    letters = np.unique(np.concatenate([left.ravel(), right.ravel()]))
    of_left, of_right = _letter_counts(left, letters), _letter_counts(right, letters)
    squares = (of_right ** 2).sum(axis=1)
    pairs = []
    for low in range(0, len(left), ROWS_AT_ONCE):
        part = of_left[low:low + ROWS_AT_ONCE]
        apart = (part ** 2).sum(axis=1)[:, None] + squares - 2 * (part @ of_right.T)
        a, b = np.nonzero(apart <= 2)
        a += low
        near = _one_edit(left[a], right[b])
        pairs.append((a[near], b[near]))
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _places(counted: DataFrame) -> DataFrame:
    """(word, n, place, less): each word under its class counts, as a hash (``less`` is -1),
    and under those with one letter of class ``less`` left out."""
    weight = np.random.default_rng(1).integers(1 << 62, size=CLASSES) * 2 + 1

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lengths = frame["word"].str.len().to_numpy()
            letters = np.frombuffer("".join(frame["word"]).encode("utf-32-le"), np.uint32) % CLASSES
            own = np.repeat(np.arange(len(frame)), lengths) * CLASSES + letters
            counts = np.bincount(own, minlength=len(frame) * CLASSES).reshape(-1, CLASSES)
            place = counts @ weight
            yield frame.assign(place=place, less=-1)
            for less in range(CLASSES):
                has = counts[:, less] > 0
                yield frame[has].assign(place=place[has] - weight[less], less=less)

    return counted.mapInPandas(file, "word string, n long, place long, less int")


def _pairs_of_place(words: np.ndarray, less: np.ndarray, block: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a place that are one edit apart, in both directions."""
    short, long = np.flatnonzero(less < 0), np.flatnonzero(less >= 0)
    found = []
    for left, right in ((short, short), (short, long), (long, long)):
        if len(left) and len(right):
            a, b = _near_pairs(_code_points(words[left]), _code_points(words[right]))
            a, b = left[a], right[b]
            found += [(a, b), (b, a)] if left is not right else [(a, b)]
    a, b = (np.concatenate([pair[side] for pair in found]) for side in (0, 1))
    # Longer words of equal class counts meet at that place; blocks meet themselves on their own.
    good = (less[a] < 0) | (less[a] != less[b])
    if block is not None:
        good &= block[a] != block[b]
    return a[good], b[good]


def _near_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per place and word with near words there: their number and the most frequent of them.

    The rows of a place come in falling order of n, then by word.
    """
    for frame in whole_groups(frames, "list"):
        words, less, block = (frame[c].to_numpy() for c in ("word", "less", "block"))
        across = (frame["low_block"] != frame["high_block"]).to_numpy()
        lists = frame["list"].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1], [True]]))
        pairs = [(np.zeros(0, np.int64),) * 2]
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low > 1:
                part = slice(low, high)
                a, b = _pairs_of_place(words[part], less[part], block[part] if across[low] else None)
                pairs.append((a + low, b + low))
        a, b = (np.concatenate([pair[side] for pair in pairs]) for side in (0, 1))
        best = np.full(len(frame), len(frame))
        np.minimum.at(best, a, b)
        own = np.flatnonzero(best < len(frame))
        yield pd.DataFrame({"word": words[own], "n_near": np.bincount(a, minlength=len(frame))[own],
                            "form": words[best[own]], "form_n": frame["n"].to_numpy()[best[own]]})


def group_spellings(counted: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the distinct words of (word, n).

    Two words are near if exactly one inserted, deleted or replaced code point
    turns one into the other. ``form`` is the near word of largest n (ties: the
    smallest in code point order) if it has at least ``form_ratio`` times the
    word's n, else null; ``form_n`` is its n. ``root`` follows forms to the
    last. ``n_near`` counts the near words.
    """
    if form_ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    checkpoint_dir(counted.sparkSession)
    counted = counted.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    places = split_large_groups(_places(counted), "place", "word", PLACE_ROWS).withColumn(
        "list", F.xxhash64("place", "low_block", "high_block"))
    near = (places.repartition("list").sortWithinPartitions("list", F.desc("n"), "word")
            .mapInPandas(_near_words, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    is_form = -F.col("best.less") >= form_ratio * F.col("n")
    named = counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    return named.join(_roots(named), "word").select("word", "form", "root", "n", "n_near", "form_n")


def _roots(named: DataFrame) -> DataFrame:
    """(word, root): the end of every chain of forms.

    Each round doubles the steps taken. Counts at least double from form to
    form, so a chain has fewer than 64 and six rounds reach its end.
    """
    roots = named.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root").select(
            "word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
