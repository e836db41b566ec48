"""SimHash near-duplicates through segment bit counts.

A fingerprint is cut into 32 segments of two bits, and each segment is
described by how many of its bits are set. The Manhattan distance between two
such count vectors is never above the number of differing bits, so
fingerprints within three bits have vectors within three. Then one half of the
vectors is within one: equal in all of its segments but one at most. Cells of
a grid leave one segment of one half open, and fingerprints that share a cell
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.components import Forest, connected_components, split_large_groups, whole_groups
from runway.sources.sinks import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Groups above this size are split over tasks.
GROUP_ROWS = 20_000
# Hashes whose bits are unpacked at once.
HASHES_AT_ONCE = 1 << 16
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash, as a signed number, of a UTF-8 text's word shingles.

    Words are split at ASCII white space and A-Z lower-cased. A bit is set if
    it is set in over half of the shingle hashes, repeats counted. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[i:i + HASHES_AT_ONCE].view(np.uint8)
        counts += np.unpackbits(some, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text",
                     column: str = "fingerprint") -> DataFrame:
    """Add ``column``, the fingerprint as a long; a null text counts as empty."""
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t or b"", shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(column, of_texts(F.col(text).cast("binary")))


def segment_counts(value: Column) -> Column:
    """Set bits of each two-bit segment, written in place of the segment."""
    shifted = F.shiftrightunsigned(value, 1)
    both = value.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    one = value.bitwiseXOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(one)


def grid_cells(value: Column) -> Column:
    """The 32 cells of a fingerprint: a half's counts with one segment left open."""
    counts = segment_counts(value)

    def cell(segment: int) -> Column:
        half = 0xFFFFFFFF << (32 * (segment // 16))
        mask = half & ~(3 << (2 * segment))
        signed = mask - (1 << 64) if mask >> 63 else mask
        return F.xxhash64(counts.bitwiseAND(F.lit(signed).cast("long")), F.lit(segment))

    return F.array(*map(cell, range(32)))


def _forest_links(max_bits: int):
    """Within each cell, link fingerprints by a forest instead of by all their pairs."""
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "cell"):
            cell, value = frame["cell"].to_numpy(), frame["fingerprint"].to_numpy().view(np.uint64)
            forest, first, step = Forest(len(frame)), np.arange(len(frame)), 1
            while True:
                first = first[first + step < len(cell)]
                first = first[cell[first] == cell[first + step]]
                if not len(first):
                    break
                open_pairs = first[forest.root[first] != forest.root[first + step]]
                bits = np.bitwise_count(value[open_pairs] ^ value[open_pairs + step])
                close = open_pairs[bits <= max_bits]
                if len(close):
                    forest.link(close, close + step)
                step += 1
            node = frame["node"].to_numpy()
            moved = np.flatnonzero(forest.root != np.arange(len(node)))
            yield pd.DataFrame({"src": node[moved], "dst": node[forest.root[moved]]}).drop_duplicates()

    return links


def near_duplicates(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id`` to rows of (doc_id, fingerprint): the smallest
    doc_id reachable through fingerprints at most ``max_bits`` (up to 3) apart.

    Equal fingerprints are first merged into one, so copies are never compared.
    All rows come back, repeated ones included; an id that repeats with another
    text belongs to the group of each of its texts. Null ids never name a
    group, unless all of its ids are null.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds fingerprints at most 3 bits apart")
    checkpoint_dir(prints.sparkSession)
    prints = prints.checkpoint()
    merged = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    cells = merged.select("fingerprint", "node", F.explode(grid_cells(F.col("fingerprint"))).alias("cell"))
    blocks = split_large_groups(cells, "cell", "fingerprint", GROUP_ROWS).select(
        F.xxhash64("cell", "low_block", "high_block").alias("cell"), "fingerprint", "node")
    links = (blocks.repartition("cell").sortWithinPartitions("cell")
             .mapInPandas(_forest_links(max_bits), "src long, dst long"))
    components = connected_components(links)
    named = merged.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint")
