"""Document quality by regularised quadratic discriminant analysis.

A document becomes a few transformed statistics of its text. Each class of
labelled documents is a normal distribution over them, whose covariance is
shrunk towards the one of all labelled documents. The score is the probability
of the good class, from the difference of the log densities. Both Cholesky
factors are inverted once, so a document costs two small matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of the common covariance in each class's own, and the smallest variance
# added to every statistic.
SHRINKAGE = 0.1
FLOOR = 1e-3

CHARACTER_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?",
    b"!", b"|<>{}[]\\/=_~^`", b"#$%&*@+", b" \t\r\x0b\x0c", b"\n",
)
GROUP_OF_BYTE = np.full(256, len(CHARACTER_GROUPS), np.int64)
for _number, _group in enumerate(CHARACTER_GROUPS):
    GROUP_OF_BYTE[list(_group)] = _number
STATISTICS = len(CHARACTER_GROUPS) + 1 + 6


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of one UTF-8 text; an empty text has defined ones too.

    Shares go through a square root, which spreads small shares; counts
    through a logarithm.
    """
    size = max(len(text), 1)
    shares = np.bincount(GROUP_OF_BYTE[np.frombuffer(text, np.uint8)],
                         minlength=len(CHARACTER_GROUPS) + 1) / size
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    return [*np.sqrt(shares), np.log1p(len(words)), np.log((size + 1) / n),
            np.sqrt(len(set(words)) / n), np.sqrt(1 - len(set(lines)) / len(lines)),
            np.log1p(max(map(len, lines)) / n), np.log1p(max(map(len, words), default=0))]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t or b"") for t in texts]).reshape(-1, STATISTICS)


@dataclass
class Discriminant:
    """Per class (0, 1): log prior minus half the log determinant, mean, and
    the inverse of the covariance's Cholesky factor."""

    constants: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray

    def score(self, table: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of statistics."""
        logs = [c - 0.5 * (((table - m) @ f.T) ** 2).sum(axis=1)
                for c, m, f in zip(self.constants, self.means, self.inverse_factors)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def _moments(docs: DataFrame, labels: DataFrame, label: str) -> np.ndarray:
    """Per class the sums of all products of (1, statistics), over every labelled row."""
    @F.pandas_udf("array<double>")
    def table(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(_table(texts)), dtype=object)

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
        for frame in frames:
            x = np.array(frame["x"].tolist()).reshape(-1, STATISTICS)
            x = np.hstack([np.ones((len(x), 1)), x])
            for c in (0, 1):
                own = x[frame["class"] == c]
                total[c] += own.T @ own
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("class"))
    # Only the statistics are shuffled to meet the labels, not the texts.
    rows = docs.select("doc_id", table(F.col("text").cast("binary")).alias("x")).join(known, "doc_id")
    sums = (rows.select("class", "x").mapInPandas(products, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    moments = np.zeros(2 * (STATISTICS + 1) ** 2)
    for place, value in sums:
        moments[place] = value
    return moments.reshape(2, STATISTICS + 1, STATISTICS + 1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality",
        shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from all rows of ``docs`` (doc_id, text) that ``labels`` marks 0 or 1.

    Rows without a label, with another label or with a null id are left out; a
    document with several labels counts once for each. A class without rows
    gets the distribution of all labelled rows, and with no labels at all every
    score is one half.
    """
    moments = _moments(docs, labels, label)
    both = moments.sum(axis=0)

    def normal(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(m[0, 0], 1.0)
        mean = m[0, 1:] / n
        return mean, m[1:, 1:] / n - np.outer(mean, mean)

    common_mean, common = normal(both)
    floor = FLOOR * np.eye(STATISTICS)
    constants, means, factors = [], [], []
    for own in moments:
        mean, covariance = normal(own) if own[0, 0] else (common_mean, common)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * common + floor)
        prior = (own[0, 0] + 1) / (both[0, 0] + 2)
        constants.append(np.log(prior) - np.log(np.diag(factor)).sum())
        means.append(mean)
        factors.append(np.linalg.inv(factor))
    return Discriminant(np.array(constants), np.array(means), np.array(factors))


def score(docs: DataFrame, model: Discriminant, text: str = "text", column: str = "score") -> DataFrame:
    """Add ``column``, the probability from 0 to 1 that a text is of class 1.

    Only the text counts. A null text is scored as an empty one. All rows and
    other columns stay; a column of that name is replaced.
    """
    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(_table(texts)))

    return docs.withColumn(column, probability(F.col(text).cast("binary")))
