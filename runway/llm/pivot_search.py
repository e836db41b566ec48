"""Exact top-k search by inner product, with a table of distances to pivots.

A few vectors of the table serve as pivots, and the distances of every vector
to all pivots are computed once. By the triangle inequality, two vectors are at
least as far apart as their distances to any one pivot differ. The largest such
difference bounds their distance from below, and so their inner product from
above. Candidates are evaluated in the order of that bound until no bound left
reaches the k-th score found, which makes the result exact.

Queries are a stated set. They are sent to all rows in blocks of bounded size,
so vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.sources.sinks import checkpoint_dir

# The pivots are a bounded sample: the vectors with the lowest hashed ids.
PIVOTS = 48
# Queries sent to the executors at once.
QUERIES_AT_ONCE = 8_192
# Queries whose bounds are computed at once; a batch of rows has up to 10,000.
BOUNDS_AT_ONCE = 32
# Candidates evaluated before the first look at the stopping rule; doubles each time.
FIRST_STEP = 64
# Larger components are cut to this, so that sums of 2,048 products fit 64 bits.
LARGEST = 1 << 26
LOWEST = np.iinfo(np.int64).min


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down, as an array of long.

    Null for a vector that is null or has a null or non-finite component.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    number = lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale)))
    return F.when(finite, F.transform(vector, number))


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot, in double precision."""
    return np.stack([np.sqrt(_squares(vectors - pivot)) for pivot in pivots], axis=1)


class Queries:
    """Queries of one length with their pivot distances, and a score each that at
    least k other rows reach: the k-th best among the pivots."""

    def __init__(self, rows: pd.DataFrame, pivots: pd.DataFrame, k: int):
        self.number, self.ids = rows["number"].to_numpy(), rows["vec_id"].to_numpy()
        self.vectors, self.k = np.stack(rows["vector"]), k
        self.squares = _squares(self.vectors)
        self.to_pivots = np.stack(rows["to_pivots"])
        self.floor = np.full(len(rows), LOWEST)
        if len(pivots) > k:
            scores = self.vectors @ np.stack(pivots["vector"]).T
            scores[self.ids[:, None] == pivots["vec_id"].to_numpy()] = LOWEST
            # A pivot of the same id may take a place, so the next one counts.
            self.floor = np.sort(scores, axis=1)[:, -k]

    def none_yet(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        return [np.zeros(0, np.int64)] * len(self.ids), [np.zeros(0, np.int64)] * len(self.ids)

    def improve(self, scores: list, found: list, ids: np.ndarray, vectors: np.ndarray,
                to_pivots: np.ndarray) -> None:
        """Update each query's best scores and their rows by a batch of candidates."""
        squares = _squares(vectors)
        for low in range(0, len(self.ids), BOUNDS_AT_ONCE):
            part = slice(low, low + BOUNDS_AT_ONCE)
            apart = np.zeros((len(self.ids[part]), len(ids)))
            for own, other in zip(self.to_pivots[part].T, to_pivots.T):
                np.maximum(apart, np.abs(own[:, None] - other), out=apart)
            both = self.squares[part, None] + squares
            # The last term covers the rounding of distances.
            bounds = (both - apart ** 2) / 2 + both * 1e-9 + 1
            for i, bound in enumerate(bounds, low):
                scores[i], found[i] = self._best(i, scores[i], found[i], ids, vectors, bound)

    def _best(self, i: int, scores: np.ndarray, found: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
              bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = lambda: max(self.floor[i], scores[-1] if len(scores) == self.k else LOWEST)
        order = np.flatnonzero((bound >= least()) & (ids != self.ids[i]))
        order = order[np.argsort(-bound[order])]
        at, step = 0, FIRST_STEP
        while at < len(order) and bound[order[at]] >= least():
            some = order[at:at + step]
            at, step = at + step, 2 * step
            score = vectors[some] @ self.vectors[i]
            good = score >= least()
            scores, found = np.append(scores, score[good]), np.append(found, ids[some[good]])
            best = np.lexsort((found, -scores))[:self.k]
            scores, found = scores[best], found[best]
        return scores, found


def _with_distances(vectors: DataFrame, pivots: dict[int, pd.DataFrame]) -> DataFrame:
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, own in frame.groupby(frame["vector"].map(len)):
                near = np.zeros((len(own), 0))
                if length in pivots:
                    near = _distances(np.stack(own["vector"]), np.stack(pivots[length]["vector"]))
                yield own.assign(to_pivots=list(near))

    return vectors.mapInPandas(add, "vec_id long, query boolean, vector array<long>, to_pivots array<double>")


def _search(block: dict[int, Queries]):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = {length: queries.none_yet() for length, queries in block.items()}
        for frame in frames:
            for length, own in frame.groupby(frame["vector"].map(len)):
                if length in block:
                    block[length].improve(*state[length], own["vec_id"].to_numpy(), np.stack(own["vector"]),
                                          np.stack(own["to_pivots"]))
        for length, (scores, found) in state.items():
            times = list(map(len, scores))
            yield pd.DataFrame({"number": np.repeat(block[length].number, times),
                                "query_id": np.repeat(block[length].ids, times),
                                "vec_id": np.concatenate(found), "score": np.concatenate(scores)})

    return search


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows for each query row.

    ``vectors`` has vec_id and ``vector``, an array of long as
    :func:`whole_numbers` makes it. Candidates are all rows but those with the
    query's own id. The score is the inner product; ties go to the smaller
    vec_id. A query with fewer than ``k`` candidates gets them all.

    Null vectors and null ids take no part. Only vectors of equal length have a
    score. Rows that repeat id and vector count once; an id with several
    vectors is ranked for each of them. Other columns are not read.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("query"),
        "vector").dropDuplicates(["vec_id", "vector"])
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vector").limit(pivots).toPandas()
    by_length = dict(list(sample.groupby(sample["vector"].map(len))))
    table = _with_distances(rows, by_length).checkpoint()

    # Each query has a number of its own, and so its place in a block.
    queries = table.where("query").withColumn("number", F.monotonically_increasing_id()).checkpoint()
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    found = None
    for part in queries.randomSplit([1.0] * blocks, seed=1) if blocks else []:
        frame = part.select("number", "vec_id", "vector", "to_pivots").toPandas()
        block = {length: Queries(own, by_length.get(length, sample[:0]), k)
                 for length, own in frame.groupby(frame["vector"].map(len))}
        best = table.mapInPandas(_search(block), "number long, query_id long, vec_id long, score long")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
