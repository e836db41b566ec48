"""Remove passages of several lines that the corpus has already.

A chunk is a short run of lines, long enough to be worth removing. Rolling
hashes over the line hashes choose where chunks begin: of every two
neighbouring lines, the one whose chunk has the lower hash. The choice depends
on the lines alone, so a copied passage is cut alike whatever stands around it
and however many lines were inserted before it.

Chunks that occur more than once in the corpus are removed but for their first
copy, after their bytes were compared. A match then grows over the lines
beside it that equal those beside the first copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.sketch import maybe_repeated, repeated_cells
from runway.llm.windows import Rolling, covered
from runway.sources.sinks import checkpoint_dir

# What a chunk has at least: lines that are not blank, and characters (about 50
# words) without the white space around lines. Closing brackets, imports or a
# signature are shared by unrelated texts and must stay.
MIN_LINES = 3
MIN_CHARS = 300
CHUNKS = ("doc_id long, text_hash long, first_line int, end_line int, line_before int, line_after int, "
          "hash_before long, hash_after long, key long, bytes binary")


class Chunks(NamedTuple):
    first_line: np.ndarray
    end_line: np.ndarray
    line_before: np.ndarray
    line_after: np.ndarray
    hash_before: np.ndarray
    hash_after: np.ndarray
    key: np.ndarray


def chunks(lines: list[bytes]) -> Chunks:
    """Places and hashes of the chunks of a text, in order.

    ``line_before`` and ``line_after`` bound the match if it grows by a line on
    that side; at the text's ends it cannot.
    """
    if len(lines) < MIN_LINES:
        return Chunks(*[np.zeros(0, np.int64)] * 7)
    sizes = np.fromiter((len(line.strip()) for line in lines), np.int64, len(lines))
    filled = np.flatnonzero(sizes)
    upto = np.concatenate([[0], np.cumsum(sizes[filled])])
    start = np.arange(len(filled))
    stop = np.maximum(start + MIN_LINES, np.searchsorted(upto, upto[:-1] + MIN_CHARS))
    start, stop = start[stop <= len(filled)], stop[stop <= len(filled)]
    if not len(start):
        return Chunks(*[np.zeros(0, np.int64)] * 7)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
    key = Rolling(hashes).parts(filled[start], filled[stop - 1] + 1)
    if len(key) > 1:
        lower = key[:-1] <= key[1:]
        chosen = np.append(lower, False) | np.insert(~lower, 0, False)
        start, stop, key = start[chosen], stop[chosen], key[chosen]
    first, end = filled[start], filled[stop - 1] + 1
    before, after = filled[np.maximum(start - 1, 0)], filled[np.minimum(stop, len(filled) - 1)]
    hashes = hashes.view(np.int64)
    return Chunks(first, end, before, np.maximum(after + 1, end), np.where(before < first, hashes[before], 0),
                  np.where(after >= end, hashes[after], 0), key.view(np.int64))


def _repeated_chunks(docs: DataFrame) -> DataFrame:
    """Chunks that a sketch of the corpus estimates as repeated, with their bytes."""
    def keys(frame: pd.DataFrame) -> Iterator[np.ndarray]:
        for text in frame["text"]:
            own, times = np.unique(chunks(text.split(b"\n")).key.view(np.uint64), return_counts=True)
            yield own
            # Chunks repeated within one document count as repeated too.
            yield own[times > 1]

    bits = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs.select("text"), keys))

    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, row_of, content = [Chunks(*[np.zeros(0, np.int64)] * 7)], [], []
            for row, text in enumerate(frame["text"]):
                lines = text.split(b"\n")
                own = chunks(lines)
                if len(own.key):
                    repeated = maybe_repeated(bits.value, own.key.view(np.uint64))
                    found.append(Chunks(*[column[repeated] for column in own]))
                    ends = zip(found[-1].first_line.tolist(), found[-1].end_line.tolist())
                    content += [b"\n".join(lines[a:b]) for a, b in ends]
                    row_of += [row] * (len(content) - len(row_of))
            ids = frame[["doc_id", "text_hash"]].iloc[row_of].reset_index(drop=True)
            columns = dict(zip(Chunks._fields, map(np.concatenate, zip(*found))))
            yield ids.assign(**columns, bytes=content)

    return docs.mapInPandas(candidates, CHUNKS)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with ``text`` cut, plus
    ``n_lines`` and ``n_removed_lines``.

    The copy with the smallest doc_id, then the first line, stays; null ids
    come last. A chunk that shares a line with the copy that stays is no other
    copy, and only matches with other documents grow. A hash shared by chunks
    with different bytes removes none of them. Every passage that is a line
    longer than a chunk is found; one that is exactly a chunk may be missed. Null texts stay null with no lines. All rows come back; rows that
    repeat id and text are one document and are cut alike. Columns of ``docs``
    with the names of the two counts are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    last = F.lit((1 << 63) - 1)
    doc_id, text_hash = F.coalesce("doc_id", last), F.xxhash64("text")
    texts = docs.where(F.col("text").isNotNull()).select(
        doc_id.alias("doc_id"), text_hash.alias("text_hash"), F.col("text").cast("binary").alias("text"))
    found = _repeated_chunks(texts).checkpoint()
    place = F.struct("doc_id", "text_hash", "first_line", "end_line", "hash_before", "hash_after")
    copies = (found.groupBy("key").agg(F.min(place).alias("kept"), F.max(place).alias("last"),
                                       F.min("bytes").alias("low"), F.max("bytes").alias("high"))
              .where("low = high and kept != last").select("key", "kept"))
    other = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("text_hash") != F.col("kept.text_hash"))
    apart = other | (F.col("first_line") >= F.col("kept.end_line"))

    def grown(side: str, line: str) -> Column:
        same = F.col(f"hash_{side}") == F.col(f"kept.hash_{side}")
        return F.when(other & same, F.col(f"line_{side}")).otherwise(F.col(line)).alias(line)

    span = F.struct(grown("before", "first_line"), grown("after", "end_line"))
    spans = (found.drop("bytes").join(copies, "key").where(apart)
             .groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("_spans"))
             .withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"}))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for some, found_spans in batches:
            rows = []
            for text, own in zip(some, found_spans):
                lines = [] if text is None else text.split("\n")
                n_lines = len(lines)
                if own is not None:
                    first, end = np.array([(s["first_line"], s["end_line"]) for s in own]).T
                    lines = [x for x, gone in zip(lines, covered(n_lines, first, end).tolist()) if not gone]
                rows.append((None if text is None else "\n".join(lines), n_lines, n_lines - len(lines)))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_removed_lines"])

    result = F.pandas_udf(cut, "text string, n_lines long, n_removed_lines long")
    counts = ["n_lines", "n_removed_lines"]
    joined = docs.drop(*counts).join(
        spans, (doc_id == F.col("_doc_id")) & (text_hash == F.col("_text_hash")), "left")
    return joined.withColumn("_cut", result("text", "_spans")).select(
        *[F.col("_cut.text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in counts],
        "_cut.n_lines", "_cut.n_removed_lines")
