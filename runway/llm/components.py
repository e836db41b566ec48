"""Connected components of link tables, and helpers to compare rows within groups.

Links and labels stay distributed. Each round of the component search is two
joins and two map-side-combined aggregations; the number of rounds grows with
the logarithm of the longest chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.sources.sinks import checkpoint_dir


def _point_down(links: DataFrame) -> DataFrame:
    """Distinct links as (src, dst) with src > dst; loops drop out."""
    return links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        F.col("src") > F.col("dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (src, dst).

    The component is its smallest node. Rounds alternate between two moves that
    keep components whole: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are. They end when all that is
    left are stars around the smallest nodes. Links with a null end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    links = _point_down(links).checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = both.join(lowest, "src").where(F.col("dst") > F.col("src")).select(
            F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(lowest, "src")
        links = _point_down(
            small.select("src", F.col("low").alias("dst"))
            .unionByName(small.select(F.col("dst").alias("src"), F.col("low").alias("dst")))).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())


def split_large_groups(rows: DataFrame, key: str, spread: str, most: int) -> DataFrame:
    """Let no task hold more than about ``2 * most`` rows of one group, while
    every two rows of a group still meet.

    A group above ``most`` rows is dealt into blocks by the hash of ``spread``,
    and each pair of blocks becomes a group of its own. Adds ``block`` (the
    row's own), ``low_block`` and ``high_block`` (the pair). Two rows of
    different blocks meet once; rows of one block meet where both are equal.
    """
    large = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most).checkpoint()
    if large.isEmpty():
        return rows.withColumns({c: F.lit(0) for c in ("block", "low_block", "high_block")})
    blocks = F.coalesce(F.ceil(F.col("_rows") / most), F.lit(1)).cast("int")
    return (rows.join(large, key, "left").withColumn("_blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64(spread), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low_block", F.least("block", "_other"))
            .withColumn("high_block", F.greatest("block", "_other"))
            .drop("_rows", "_blocks", "_other"))


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Recut batches that are sorted by ``key`` so that none splits a group."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        values = frame[key].to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut:
            yield frame.iloc[:cut]
        rest = frame.iloc[cut:]
    if rest is not None:
        yield rest


class Forest:
    """Union-find over positions 0 to n-1, on whole arrays of links at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the trees of ``a[i]`` and ``b[i]``; the smaller position becomes the root."""
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (shorter := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = shorter
