"""Find byte strings that occur more than once, by sorting suffixes in buckets.

Suffixes are dealt into buckets by a gram: the lowest-hashed gram of each
400-byte string. A sketch of the corpus drops most suffixes that are alone in
their bucket, and runs of suffixes with equal bytes need no further look. What
is left of a bucket is sorted as in a suffix array. Equal strings have their
gram at the same place, so only the suffixes that start with the gram are
sorted, and what lies before the gram is sorted backwards. The bytes that
neighbours in both orders share tell which strings around the gram are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.components import split_large_groups, whole_groups
from runway.llm.sketch import maybe_repeated, repeated_cells
from runway.llm.windows import Rolling, Runs, covered, keyed, mix, same_document, window_runs
from runway.sources.sinks import checkpoint_dir

WIDTH = 400
GRAM_BYTES = 32
# Buckets above this many different contents are split over tasks.
BUCKET_ROWS = 2_000
# Bytes sorted at once.
BYTES_AT_ONCE = 2_000_000
SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _sorted_groups(parts: list[bytes], buckets: list[int], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the parts of each bucket and compare neighbours.

    Gives, per part, the most first bytes that it shares with another one of its
    bucket (-1 if it is alone), and for every length from 0 to ``longest`` the
    number of its group, the parts that agree in as many first bytes.
    """
    order = np.array(sorted(range(len(parts)), key=lambda i: (buckets[i], parts[i])))
    data = np.frombuffer(b"".join([part.ljust(longest + 1, b"\0") for part in parts]), np.uint8)
    data = data.reshape(len(parts), longest + 1)[order]
    size = np.fromiter(map(len, parts), np.int32, len(parts))[order]
    bucket = np.array(buckets)[order]
    differ = data[1:] != data[:-1]
    differ[:, -1] = True
    shared = np.full(len(parts) + 1, -1, np.int32)
    shared[1:-1] = np.where(bucket[1:] == bucket[:-1],
                            np.minimum(differ.argmax(axis=1), np.minimum(size[1:], size[:-1])), -1)
    first = np.where(shared[:-1, None] < np.arange(longest + 1, dtype=np.int32),
                     np.arange(len(parts), dtype=np.int32)[:, None], np.int32(0))
    back = np.argsort(order)
    return np.maximum(shared[:-1], shared[1:])[back], np.maximum.accumulate(first, axis=0)[back]


def repeated_starts(parts: list[bytes], gram_at: np.ndarray, buckets: np.ndarray,
                    width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Where a string of ``width`` bytes starts that another part of the bucket
    has too, at the same distance from its gram: part numbers and places within them.

    ``gram_at`` is the place of the gram in each part. Strings contain at least
    its first byte.
    """
    cuts, own = gram_at.tolist(), buckets.tolist()
    before, group_before = _sorted_groups([p[:g][::-1] for p, g in zip(parts, cuts)], own, width - 1)
    after, group_after = _sorted_groups([p[g:g + width] for p, g in zip(parts, cuts)], own, width)
    # Strings that reach no further than what is shared on either side.
    n = np.maximum(np.minimum(before, width - 1) + after - width + 1, 0)
    row = np.repeat(np.arange(len(parts)), n)
    ahead = before[row] - (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
    key = (group_before[row, ahead].astype(np.int64) * len(parts) + group_after[row, width - ahead]) * width + ahead
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    repeated = np.zeros(len(key), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return row[repeated], (gram_at[row] - ahead)[repeated]


def _byte_runs(text: bytes, width: int) -> Runs:
    symbols = SYMBOLS[np.frombuffer(text if len(text) >= width else b"", np.uint8)]
    return window_runs(Rolling(symbols), width, GRAM_BYTES)


def _runs(docs: DataFrame, width: int) -> DataFrame:
    """Runs of suffixes with a common lowest gram, their bucket, for the buckets
    that the sketch estimates to have several runs."""
    def grams(frame: pd.DataFrame) -> Iterator[np.ndarray]:
        for text in frame["text"]:
            own, times = np.unique(_byte_runs(text, width).gram, return_counts=True)
            yield own
            # A gram repeated within one document is repeated too.
            yield own[times > 1]

    bits = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs.select("text"), grams))

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"]:
                own = _byte_runs(text, width)
                kept = maybe_repeated(bits.value, own.gram)
                found.append([part[kept] for part in own])
            n = [len(f[0]) for f in found]
            start, windows, gram, content, gram_at = (np.concatenate(part) for part in zip(*found))
            yield pd.DataFrame({
                "doc_id": np.repeat(frame["doc_id"].to_numpy(), n),
                "text_hash": np.repeat(frame["text_hash"].to_numpy(), n),
                "start": start, "size": windows + width - 1, "gram_at": gram_at,
                "bucket": gram.view(np.int64), "content": content.view(np.int64)})

    return docs.mapInPandas(runs, "doc_id long, text_hash long, start int, size int, gram_at int, "
                                  "bucket long, content long")


def _refine(width: int):
    """Repeated spans of contents that occur once, for whole buckets at a time."""
    def pieces(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Cut at bucket ends into pieces of bounded size."""
        first = np.flatnonzero(np.append(True, np.diff(frame["bucket"].to_numpy()) != 0))
        total, begin = np.append(0, np.cumsum(frame["size"].to_numpy())), 0
        for end in [*first[1:], len(frame)]:
            if total[end] - total[begin] >= BYTES_AT_ONCE or end == len(frame):
                yield frame.iloc[begin:end]
                begin = end

    def spans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "bucket"):
            for piece in pieces(frame):
                buckets = np.unique(piece["bucket"], return_inverse=True)[1]
                row, at = repeated_starts(list(piece["bytes"]), piece["gram_at"].to_numpy(), buckets, width)
                # Neighbouring starts make one span.
                new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(row) != 0))[:len(at)])
                last = np.append(new[1:], len(at))[:len(new)] - 1
                own = piece.iloc[row[new]]
                start = own["start"].to_numpy()
                found = pd.DataFrame({"doc_id": own["doc_id"].to_numpy(), "text_hash": own["text_hash"].to_numpy(),
                                      "start": start + at[new], "end": start + at[last] + width})
                yield found[own["places"].to_numpy() == 1]

    return spans


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, text_hash, spans): byte spans (start, end) covered by strings of
    ``width`` bytes that also start anywhere else.

    ``docs`` comes from :func:`runway.llm.windows.keyed` and has no null ids.
    """
    runs = _runs(docs, width).checkpoint()
    place = F.struct("doc_id", "text_hash", "start", "gram_at")
    contents = runs.groupBy("bucket", "content", "size").agg(
        F.count(F.lit(1)).alias("places"), F.min(place).alias("place")).checkpoint()
    copied = contents.where("places > 1").select("bucket", "content")
    whole = runs.join(copied, ["bucket", "content"], "left_semi").select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("size")).alias("end"))

    mixed = contents.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    open_contents = contents.join(mixed, "bucket", "left_semi").select(
        "bucket", "content", "size", "places", "place.*")
    with_bytes = docs.alias("d").join(open_contents.alias("o"), same_document("d", "o")).select(
        "o.*", F.substring("d.text", F.col("start") + 1, F.col("size")).alias("bytes"))
    blocks = split_large_groups(with_bytes, "bucket", "content", BUCKET_ROWS).withColumn(
        "bucket", F.xxhash64("bucket", "low_block", "high_block"))
    columns = ["bucket", "size", "places", "doc_id", "text_hash", "start", "gram_at", "bytes"]
    parts = blocks.select(*columns).repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        _refine(width), "doc_id long, text_hash long, start int, end int")
    return whole.unionByName(parts).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_bytes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``kept`` bytes, ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).

    Texts are compared as UTF-8, so a cut may fall inside a character. Strings
    are judged on the input, overlaps count, and null counts as empty. Repeated
    rows are repeated text.
    """
    checkpoint_dir(docs.sparkSession)
    docs = keyed(docs)
    # A null id can't be joined on in the tasks' tables; any fixed id does.
    spans = repeated_spans(docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1 << 63))), width)

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, own in zip(texts, found):
                kept, removed, n_spans = text, 0, 0
                if own is not None:
                    starts, ends = np.array([(s["start"], s["end"]) for s in own]).T
                    gone = covered(len(text), starts, ends)
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    removed = len(text) - len(kept)
                    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((kept, len(text), removed, n_spans))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    result = F.pandas_udf(cut, "kept binary, n_bytes long, n_removed long, n_spans long")
    spans = spans.withColumn("doc_id", F.nullif("doc_id", F.lit(-1 << 63)))
    joined = docs.alias("d").join(spans.alias("s"), same_document("d", "s"), "left")
    return joined.select("d.doc_id", result("d.text", "s.spans").alias("cut")).select("doc_id", "cut.*")
