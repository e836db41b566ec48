"""Draw the documents that look most like a target text collection.

Texts are described by hashed word runs. Where the target has a bucket of
hashes more often than the corpus, its runs speak for a document; the mean over
a document's runs is its weight. Random noise with the right distribution turns
"the highest scores" into a random draw in proportion to the weights.

Hashes are CRC-32 values of many short spans at once. CRC-32 is linear: every
byte adds a value by XOR that depends only on the byte and its distance from
the span's end. A table has these values, so the hashes of all spans are one
look-up and one segmented XOR. Longer spans are folded block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.sources.sinks import checkpoint_dir

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
# Percentage of the long enough documents that is drawn.
SHARE = 25
SEED = 7

# Distances from the end that the table covers.
BLOCK = 256
SPANS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 100
# Digits, lower-case letters and everything beyond ASCII.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds by its distance from the end, and what the start value
    of CRC-32 has become after a number of bytes."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = (last >> 1) ^ (last & 1) * np.uint32(0xEDB88320)
    one_on = lambda values: last[values & 0xFF] ^ (values >> 8)
    added, start = [last], [np.array([0xFFFFFFFF], np.uint32)]
    for _ in range(BLOCK):
        added.append(one_on(added[-1]))
        start.append(one_on(start[-1]))
    return np.array(added[:BLOCK]), np.concatenate(start)


ADDED, START = _tables()


def _spans_xor(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The XOR of what the bytes of each span add; spans have 1 to ``BLOCK`` bytes."""
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)
    from_end = np.repeat(ends - 1, lengths) - places
    return np.bitwise_xor.reduceat(ADDED.ravel()[from_end << 8 | data[places]], offsets)


def spans_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span ``data[starts[i]:ends[i]]`` of at least one byte."""
    if len(starts) > SPANS_AT_ONCE:
        parts = range(0, len(starts), SPANS_AT_ONCE)
        return np.concatenate([spans_crc32(data, starts[i:i + SPANS_AT_ONCE], ends[i:i + SPANS_AT_ONCE])
                               for i in parts])
    if not len(starts):
        return np.zeros(0, np.uint32)
    first = (ends - starts - 1) % BLOCK + 1
    at = starts + first
    state = START[first] ^ _spans_xor(data, starts, at)
    more = np.flatnonzero(at < ends)
    while len(more):
        # What was read so far acts like four bytes at the head of the next block.
        before = state[more]
        head = np.bitwise_xor.reduce([ADDED[BLOCK - 1 - i][before >> (8 * i) & 0xFF] for i in range(4)])
        state[more] = head ^ _spans_xor(data, at[more], at[more] + BLOCK)
        at[more] += BLOCK
        more = more[at[more] < ends[more]]
    return ~state


def hashed_runs(texts: list[bytes | None], longest: int = LONGEST_RUN,
                buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to ``longest`` words, and the words of each text."""
    data = np.frombuffer(b"".join([(text or b"").lower() + b"\n" for text in texts]), np.uint8)
    inside = WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text or b"") + 1 for text in texts])
    of_text = np.searchsorted(text_ends, starts, side="right")
    # Words joined by one space each.
    inside[ends] = True
    joined = data[inside]
    lengths = ends - starts
    ends = np.cumsum(lengths + 1) - 1
    joined[ends] = 0x20
    starts = ends - lengths
    found, owners = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for more in range(min(longest, len(starts))):
        last = len(starts) - more
        whole = of_text[:last] == of_text[more:]
        found.append(spans_crc32(joined, starts[:last][whole], ends[more:][whole]))
        owners.append(of_text[:last][whole])
    return np.concatenate(found) % buckets, np.concatenate(owners), np.bincount(of_text, minlength=len(texts))


def _batches(texts: pd.Series) -> Iterator[list[bytes | None]]:
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        yield texts.iloc[i:i + TEXTS_AT_ONCE].tolist()


def bucket_counts(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): word runs of all texts by hash bucket, summed within each partition first."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for texts in _batches(frame["text"]):
                total += np.bincount(hashed_runs(texts, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN,
                 buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` and in ``docs``, rounded down.

    Every bucket counts one run more than it has, so none has a share of zero.
    """
    sides = [bucket_counts(side, longest, buckets).withColumn("of_target", F.lit(i))
             for i, side in enumerate((docs, target))]
    # At most two rows a bucket.
    counts = np.zeros((2, buckets))
    for row in sides[0].unionByName(sides[1]).collect():
        counts[row.of_target, row.bucket] = row.n
    s, t = counts
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id alone, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    ``n_features`` counts the text's runs of 1 to ``longest`` words, ``weight``
    is the mean gain of their buckets, rounded down (0 without a word), and
    ``score`` adds the id's noise. Of the documents with ``least_words`` words,
    ``share`` percent with the highest scores are drawn: ``rank`` is 1, 2, ...
    in falling order of score, ties to the smaller doc_id, and null for the
    rest.

    A null text has no words; null ids share one noise and come first among
    ties. Repeated rows count and are drawn one by one. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(docs, target, longest, buckets)

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts in _batches(batch):
                found, owners, n_words = hashed_runs(texts, longest, buckets)
                n = np.bincount(owners, minlength=len(texts))
                total = np.bincount(owners, gains[found], minlength=len(texts)).astype(np.int64)
                rows.append(pd.DataFrame({"n_words": n_words, "n_features": n, "weight": total // np.maximum(n, 1)}))
            yield pd.concat(rows, ignore_index=True)

    weighed = F.pandas_udf(weigh, "n_words long, n_features long, weight long")(F.col("text").cast("binary"))
    scored = docs.select("doc_id", weighed.alias("of_text")).select(
        "doc_id", "of_text.n_features", "of_text.weight", (F.col("of_text.n_words") >= least_words).alias("enough"),
        (F.col("of_text.weight") + noise(F.col("doc_id"), seed)).alias("score")).checkpoint()

    # Scores are whole numbers within about 100,000, however many documents there are,
    # so one task can sum their counts.
    per_score = scored.where("enough").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = per_score.select("score", F.lit(True).alias("enough"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"),
                              F.floor(F.sum("n").over(Window.partitionBy()) * share / 100).alias("drawn"))
    among_equal = F.row_number().over(Window.partitionBy("score", "enough").orderBy("doc_id"))
    place = F.col("above") + F.col("among_equal")
    return (scored.withColumn("among_equal", among_equal).join(places, ["score", "enough"], "left")
            .select("doc_id", "n_features", "weight", "score",
                    F.when(place <= F.col("drawn"), place).cast("long").alias("rank")))
