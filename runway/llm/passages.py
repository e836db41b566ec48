"""Remove passages that an earlier document already has.

A window is 50 consecutive words. Words covered by a window that also starts in
a document with a smaller id are removed. A first pass sketches how many
documents have each window's lowest gram, which is never less than how many
have the window. The second pass groups exactly, and only, the windows that the
sketch estimates as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.components import split_large_groups, whole_groups
from runway.llm.sketch import maybe_repeated, repeated_cells
from runway.llm.windows import Rolling, Runs, covered, keyed, same_document, window_runs
from runway.sources.sinks import checkpoint_dir

WINDOW_WORDS = 50
GRAM_WORDS = 24
# Grams with more different runs than this are split over tasks.
GROUP_ROWS = 20_000
LAST = (1 << 63) - 1


def _word_hashes(text: bytes) -> Rolling:
    words = text.split()
    return Rolling(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))


def _word_runs(text: bytes, width: int) -> Runs:
    return window_runs(_word_hashes(text), width, min(GRAM_WORDS, width))


def _candidates(docs: DataFrame, width: int) -> DataFrame:
    """Runs of windows that the sketch estimates as repeated."""
    def grams(frame: pd.DataFrame) -> Iterator[np.ndarray]:
        return (_word_runs(text, width).gram for text in frame["text"])

    bits = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs.select("text"), grams))

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"]:
                own = _word_runs(text, width)
                kept = maybe_repeated(bits.value, own.gram)
                found.append([part[kept] for part in own])
            n = [len(f[0]) for f in found]
            start, windows, gram, content, _ = (np.concatenate(part) for part in zip(*found))
            yield pd.DataFrame({
                "doc_id": np.repeat(frame["doc_id"].to_numpy(), n),
                "text_hash": np.repeat(frame["text_hash"].to_numpy(), n),
                "start": start, "n_windows": windows,
                "gram": gram.view(np.int64), "content": content.view(np.int64)})

    return docs.mapInPandas(runs, "doc_id long, text_hash long, start int, n_windows int, gram long, content long")


def _with_windows(docs: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Add the hash of every window to a few runs, from the texts they lie in."""
    place = F.struct("start", "n_windows", "gram", "content")
    wanted = runs.groupBy("doc_id", "text_hash").agg(F.collect_list(place).alias("runs"))

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text_hash, text, own in zip(*(frame[c] for c in frame.columns)):
                windows = _word_hashes(text).all_of(width).view(np.int64)
                rows += [(doc_id, text_hash, r["start"], r["gram"], r["content"],
                          windows[r["start"]:r["start"] + r["n_windows"]]) for r in own]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "start", "gram", "content", "windows"])

    return docs.alias("d").join(wanted.alias("w"), same_document("d", "w")).select(
        "d.doc_id", "d.text_hash", "d.text", "w.runs").mapInPandas(
        hashes, "doc_id long, text_hash long, start int, gram long, content long, windows array<long>")


def _later_windows(width: int):
    """Word spans of the windows that an earlier document of the same gram has."""
    def spans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "gram"):
            sizes = frame["windows"].map(len).to_numpy()
            row = np.repeat(np.arange(len(frame)), sizes)
            at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            window = np.concatenate(frame["windows"].to_list())
            gram, doc_id = frame["gram"].to_numpy()[row], frame["doc_id"].to_numpy()[row]
            order = np.lexsort((doc_id, window, gram))
            new = np.flatnonzero(np.append(True, (np.diff(gram[order]) != 0) | (np.diff(window[order]) != 0)))
            earliest = np.repeat(doc_id[order][new], np.diff(np.append(new, len(order))))
            later = np.sort(order[doc_id[order] > earliest])
            # Neighbouring windows make one span.
            first = np.flatnonzero(np.diff(later, prepend=-2) + np.diff(row[later], prepend=-1) * 2 != 1)
            last = np.append(first[1:], len(later))[:len(first)] - 1
            own, begin = frame.iloc[row[later[first]]], at[later[first]]
            start = own["start"].to_numpy() + begin
            yield pd.DataFrame({"doc_id": own["doc_id"].to_numpy(), "text_hash": own["text_hash"].to_numpy(),
                                "start": start, "end": start + at[later[last]] - begin + width})

    return spans


def repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_hash, spans): word spans (start, end) that an earlier document has.

    ``docs`` comes from :func:`runway.llm.windows.keyed`. Null ids count as the last.
    """
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST)))
    runs = _candidates(docs, width).checkpoint()
    # A run with the same words in an earlier document is repeated as a whole.
    contents = runs.groupBy("gram", "content").agg(F.min("doc_id").alias("first")).checkpoint()
    whole = runs.select("doc_id", "text_hash", "gram", "content", "start",
                        (F.col("start") + F.col("n_windows") - 1 + width).alias("end")).join(
        contents, ["gram", "content"]).where(F.col("doc_id") > F.col("first")).select(
        "doc_id", "text_hash", "start", "end")
    # Windows of different runs can be equal only where several runs share a gram.
    shared = contents.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    open_runs = contents.join(shared, "gram").select("gram", "content", F.col("first").alias("doc_id"))
    # Kept, because it is read twice: for the sizes of the gram groups and for the groups.
    single = _with_windows(docs, runs.join(open_runs, ["gram", "content", "doc_id"]), width).checkpoint()
    blocks = split_large_groups(single, "gram", "content", GROUP_ROWS).withColumn(
        "gram", F.xxhash64("gram", "low_block", "high_block"))
    parts = (blocks.select("doc_id", "text_hash", "start", "gram", "windows")
             .repartition("gram").sortWithinPartitions("gram")
             .mapInPandas(_later_windows(width), "doc_id long, text_hash long, start int, end int"))
    return whole.unionByName(parts).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(LAST)))


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``kept`` text, ``n_words`` and ``n_removed``.

    Words are separated by ASCII white space and compared as they are; kept
    words are joined by one space. Windows are judged on the input, not on what
    is left. Null texts have no words. A row that repeats id and text is no
    earlier document.
    """
    checkpoint_dir(docs.sparkSession)
    docs = keyed(docs)
    spans = repeated_spans(docs, width)

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, own in zip(texts, found):
                words, removed = text.split(), 0
                n_words = len(words)
                if own is not None:
                    starts, ends = np.array([(s["start"], s["end"]) for s in own]).T
                    gone = covered(n_words, starts, ends)
                    removed = int(gone.sum())
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                rows.append((b" ".join(words).decode(), n_words, removed))
            yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    result = F.pandas_udf(cut, "kept string, n_words long, n_removed long")
    joined = docs.alias("d").join(spans.alias("s"), same_document("d", "s"), "left")
    return joined.select("d.doc_id", result("d.text", "s.spans").alias("cut")).select("doc_id", "cut.*")
