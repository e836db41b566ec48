"""A count-min sketch built from partition sketches, as a filter for repeated keys.

Every partition counts the documents of each cell in a table of fixed size.
The tables are merged block by block, and what remains is one bit per cell:
whether two documents or more were counted. A key is estimated as repeated if
all its cells are. Different keys may share cells, so the estimate can be too
high but never too low.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ROW_BITS = 25
MULTIPLIERS = (1, 0xD1342543DE82EF95)
BLOCK_BITS = 16
CELLS = len(MULTIPLIERS) << ROW_BITS


def cells(keys: np.ndarray) -> np.ndarray:
    """Cell numbers of 64-bit keys, one row per hash function."""
    return np.array([((keys * np.uint64(m)) >> np.uint64(64 - ROW_BITS)).astype(np.int64) + (i << ROW_BITS)
                     for i, m in enumerate(MULTIPLIERS)])


def _count(table: np.ndarray, places: np.ndarray) -> None:
    """Add one to each place, up to two."""
    table[places] += table[places] < 2


def repeated_cells(docs: DataFrame, keys: Callable[[pd.DataFrame], Iterator[np.ndarray]]) -> np.ndarray:
    """Bits of the cells that two documents or more have a key in.

    ``keys`` gives the 64-bit keys of each document of a batch. The result is
    packed and has a fixed size of ``CELLS`` / 8 bytes.
    """
    block = 1 << BLOCK_BITS

    def partition_sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(CELLS, np.uint8)
        for frame in frames:
            for own in keys(frame):
                _count(table, cells(own).ravel())
        used = np.flatnonzero(table)
        bounds = np.searchsorted(used, np.arange(0, CELLS + 1, block))
        for number in np.flatnonzero(np.diff(bounds)):
            part = used[bounds[number]:bounds[number + 1]]
            offsets = (part - number * block).astype(np.uint16)
            yield pd.DataFrame({"block": [number], "once": [offsets.tobytes()],
                                "twice": [offsets[table[part] > 1].tobytes()]})

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, table = None, np.zeros(block, np.uint8)
        bits = lambda: pd.DataFrame({"block": [number], "bits": [np.packbits(table > 1).tobytes()]})
        for frame in frames:
            for own, once, twice in zip(frame["block"], frame["once"], frame["twice"]):
                if own != number:
                    if number is not None:
                        yield bits()
                    number, table = own, np.zeros(block, np.uint8)
                _count(table, np.frombuffer(once, np.uint16))
                table[np.frombuffer(twice, np.uint16)] = 2
        if number is not None:
            yield bits()

    blocks = (docs.mapInPandas(partition_sketch, "block int, once binary, twice binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInPandas(merged, "block int, bits binary").collect())
    result = np.zeros(CELLS // 8, np.uint8)
    for number, data in blocks:
        result[number * block // 8:(number + 1) * block // 8] = np.frombuffer(data, np.uint8)
    return result


def maybe_repeated(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the sketch counts it in two documents or more."""
    places = cells(keys)
    return ((bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=0)
