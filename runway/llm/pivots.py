"""Near-duplicate vectors through an index of pivot permutations.

A few vectors of the table serve as pivots. Every vector is described by its
nearest pivots, and an inverted list per pivot holds the vectors it describes.
Similar vectors have similar descriptions, so a pair is a candidate if it
shares enough pivots. Candidates are verified by their cosine in double
precision. Links are counted and merged where a list is read; pairs are never
written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.components import Forest, connected_components, split_large_groups, whole_groups
from runway.sources.sinks import checkpoint_dir

MIN_COSINE = 0.93
# One pivot for so many vectors keeps the inverted lists at one length as the
# table grows. Pivots are a bounded sample: the vectors with the lowest hashed ids.
VECTORS_A_PIVOT = 40
PIVOTS = (256, 16_384)
NEAREST = 12
SHARED = 1
# Of pivots as alike as this one is kept, or a dense group would have most of them.
ALIKE_PIVOTS = 0.8
# Inverted lists above this size are split over tasks.
LIST_ROWS = 4_000
# Rows of a list compared with all others at once.
ROWS_AT_ONCE = 512
# Cosines with pivots held at once, and pivots whose members are compared at once.
COSINES_AT_ONCE = 4_000_000
PIVOTS_AT_ONCE = 1_024


def unit(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    table = np.array(vectors, np.float64)
    # Scaling first keeps squares of huge and tiny components finite.
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.sqrt((table ** 2).sum(axis=1, keepdims=True))


def usable(vector: np.ndarray | None) -> bool:
    """Neither null, empty or zero, nor with a null or non-finite component."""
    if vector is None or not len(vector):
        return False
    values = np.asarray(vector, np.float64)
    return bool(np.isfinite(values).all() and values.any())


def apart(vectors: np.ndarray, alike: float = ALIKE_PIVOTS) -> np.ndarray:
    """The unit vectors that are not alike to an earlier one that stays."""
    kept = np.ones(len(vectors), bool)
    for i in range(len(vectors)):
        if kept[i]:
            kept[i + 1:] &= vectors[i + 1:] @ vectors[i] < alike
    return vectors[kept]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Per unit vector the numbers of its ``nearest`` pivots, nearest first, ties by number.

    Works on few vectors at a time, so memory does not grow with the number of pivots.
    """
    most, found = min(nearest, len(pivots)), []
    step = max(1, COSINES_AT_ONCE // len(pivots))
    for i in range(0, len(vectors), step):
        far = -(vectors[i:i + step] @ pivots.T)
        near = np.sort(np.argpartition(far, most - 1, axis=1)[:, :most], axis=1)
        own = np.take_along_axis(far, near, axis=1)
        near = np.take_along_axis(near, np.argsort(own, axis=1, kind="stable"), axis=1)
        # Where more pivots are as near as the last one, the lowest numbers count.
        tied = (far <= own.max(axis=1, keepdims=True)).sum(axis=1) > most
        near[tied] = np.argsort(far[tied], axis=1, kind="stable")[:, :most]
        found.append(near.astype(np.int32))
    return np.concatenate(found)


def _described(vectors: DataFrame, pivots: int, nearest: int) -> DataFrame:
    """Add ``near``: the numbers of the nearest pivots, nearest first."""
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(pivots).select("embedding").toPandas()
    by_length = {n: apart(unit(list(own))) for n, own in sample["embedding"].groupby(sample["embedding"].map(len))}

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            near = pd.Series([[]] * len(batch), index=batch.index, dtype=object)
            for length, own in batch.groupby(batch.map(len)):
                # Vectors of a length without pivots share one list.
                known = by_length.get(length, np.zeros((1, length)))
                near[own.index] = list(nearest_pivots(unit(list(own)), known, nearest))
            yield near

    return vectors.withColumn("near", F.pandas_udf(describe, "array<int>")("embedding"))


def _shares(near: np.ndarray, rows: np.ndarray, others: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each pair of rows: how many pivots they share, and whether one of them is lower than ``below``."""
    used, place = np.unique(near, return_inverse=True)
    place, lower = place.reshape(near.shape), np.searchsorted(used, below)
    times, before = np.zeros((len(rows), len(others)), np.float32), None
    for first, last in ((0, lower), (lower, len(used))):
        for i in range(first, last, PIVOTS_AT_ONCE):
            member = np.zeros((len(near), min(PIVOTS_AT_ONCE, last - i)), np.float32)
            row, column = np.nonzero((place >= i) & (place < i + member.shape[1]))
            member[row, place[row, column] - i] = 1
            times += member[rows] @ member[others].T
        if before is None:
            before = times > 0
    return times, before


def _list_links(min_cosine: float, shared: int):
    """Per vector of an inverted list: vectors it links to, and a root it is linked with."""
    def in_list(group: pd.DataFrame) -> pd.DataFrame:
        vectors, near, n = unit(list(group["embedding"])), np.stack(group["near"]), len(group)
        own, copies = group["block"].to_numpy(), group["copies"].to_numpy()
        across = group["low_block"].iloc[0] != group["high_block"].iloc[0]
        forest, links = Forest(n), np.zeros(n, np.int64)
        for i in range(0, n, ROWS_AT_ONCE):
            part = slice(i, i + ROWS_AT_ONCE)
            close = vectors[part] @ vectors.T >= min_cosine
            if across:
                close &= own[part, None] != own[None, :]
            close[np.arange(close.shape[0]), np.arange(i, i + close.shape[0])] = False
            rows, others = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
            if not len(rows):
                continue
            # A pair that shares a lower pivot is counted in that pivot's list.
            some = np.union1d(rows + i, others)
            times, before = _shares(near[some], np.searchsorted(some, rows + i), np.searchsorted(some, others),
                                    group["pivot"].iloc[0])
            close[np.ix_(rows, others)] &= (times >= shared) & ~before
            links[part] = close @ copies
            a, b = np.nonzero(close)
            forest.link(a + i, b)
        node = group["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": links, "root": node[forest.root]})[links > 0]

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "list"):
            for _, group in frame.groupby("list", sort=False):
                if len(group) > 1:
                    yield in_list(group)

    return links


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, pivots: tuple[int, int] = PIVOTS,
                 nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """Per row of (vec_id, embedding, label): vec_id, ``n_links``, ``component_id``.

    Vectors link if their labels are equal, their lengths too, and their cosine
    is at least ``min_cosine``. ``n_links`` counts the other rows linked
    directly; ``component_id`` is the smallest vec_id reachable. Rows with a
    null label or an unusable vector link with nothing. Equal vectors are
    merged before the search and count as links of each other, repeated ids
    included. A pair is missed if it shares fewer than ``shared`` of its
    ``nearest`` pivots. ``pivots`` are the least and the most pivots to use.
    """
    checkpoint_dir(vectors.sparkSession)

    def flags(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(usable).astype(bool)

    ok = F.pandas_udf(flags, "boolean")
    rows = vectors.select("vec_id", "label", "embedding", (F.col("label").isNotNull() & ok("embedding")).alias("ok"))
    merged = rows.where("ok").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint()
    wanted = min(max(merged.count() // VECTORS_A_PIVOT, pivots[0]), pivots[1])
    postings = _described(merged, wanted, nearest).checkpoint().withColumn("pivot", F.explode("near")).withColumn(
        "list", F.xxhash64("label", "pivot", F.size("embedding")))
    lists = split_large_groups(postings, "list", "node", LIST_ROWS).withColumn(
        "list", F.xxhash64("list", "low_block", "high_block"))
    found = (lists.drop("label").repartition("list").sortWithinPartitions("list")
             .mapInPandas(_list_links(min_cosine, shared), "node long, links long, root long").checkpoint())
    components = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (merged.join(counts, "node", "left").join(components, "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = rows.where("ok").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.where("not ok").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
