"""I-Match fingerprints: hashes of a document's mid-frequency terms.

Very common terms say little about a document and very rare ones change with
every edit, so only terms within a band of inverse document frequency count.
The lexicon is dealt at random over a number of subsets, and the distinct terms
left are sorted and hashed once for each subset. Every term is in one subset, so
texts with different terms differ in their fingerprints. An edit that touches a
few terms leaves the subsets without these terms, and their hashes, as they
were. The share of equal hashes tells how alike two texts are.

A subset in which a text has no lexicon term is hashed by the text's other
terms that belong to it, so that short texts and rare vocabulary have
fingerprints too.

Everything runs as built-in column functions; terms are carried as 64-bit
hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Terms in one of 100 documents up to one of ten count. The rarer limit also
# bounds the lexicon: at most 100 times the distinct terms of a mean document.
IDF_BAND = (math.log(10), math.log(100))
# One or two terms of a usual text fall into each subset.
SUBSETS = 64
# Terms are first counted in so many cells, to leave out rare ones early.
CELLS = 1 << 17
SEPARATORS = r"[\s\p{Punct}]+"


def terms(text: Column) -> Column:
    """Distinct lower-cased terms of a text as hashes; null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _cell(term: Column) -> Column:
    return F.pmod(term, F.lit(CELLS)).cast("int")


def _frequent_cells(terms_of: DataFrame, most_idf: float, n: int) -> Column:
    """One flag per cell, in order: whether a term of the cell may be in enough of
    ``n`` texts for an idf of at most ``most_idf``."""
    # Every cell counts once more than its terms, so that no cell is missing.
    every = terms_of.sparkSession.range(CELLS).select(F.col("id").cast("int").alias("cell"))
    counted = (terms_of.select(F.explode("terms").alias("term")).select(_cell(F.col("term")).alias("cell"))
               .unionByName(every).groupBy("cell").agg(F.count(F.lit(1)).alias("rows")))
    flag = (F.log(F.lit(float(n)) / F.col("rows")) <= most_idf).alias("frequent")
    return counted.agg(F.sort_array(F.collect_list(F.struct("cell", flag)))["frequent"]).scalar()


def lexicon(texts: DataFrame, band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """(term): hashes of the terms whose idf over the distinct ``texts`` is in ``band``.

    Copies do not count, or a text with many copies would lose its terms.
    """
    texts = texts.select(terms(F.col("text")).alias("terms"), F.xxhash64("text").alias("_hash"))
    n = max(texts.select("_hash").distinct().count(), 1)
    # Only terms that may be in the band are shuffled to drop copies. A term is in
    # at least as many rows as distinct texts, and its cell counts all these rows.
    frequent = texts.withColumn("_frequent", _frequent_cells(texts, band[1], n)).select(
        "_hash", F.filter("terms", lambda term: F.get("_frequent", _cell(term))).alias("terms"))
    in_docs = (frequent.dropDuplicates(["_hash"]).select(F.explode("terms").alias("term"))
               .groupBy("term").agg(F.count(F.lit(1)).alias("docs")))
    idf = F.log(F.lit(float(n)) / F.col("docs"))
    return in_docs.where(idf.between(*band)).select("term")


def lexicon_array(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> Column:
    """The lexicon of ``docs`` as one array value, for :func:`add_fingerprint`."""
    return F.coalesce(lexicon(docs, band).agg(F.sort_array(F.collect_list("term"))).scalar(),
                      F.array().cast("array<bigint>"))


def add_fingerprint(docs: DataFrame, words: Column, text: str = "text",
                    column: str = "imatch") -> DataFrame:
    """Add ``column``: one hash per lexicon subset as an array of hex strings,
    '' for a subset without a term of the text.

    Equal texts get equal fingerprints; null counts as the empty text. Rows,
    repeated ones included, and other columns stay, but for columns named
    ``column``, ``_terms`` or ``_known``.
    """
    def of_subset(subset: int) -> Column:
        # Terms are hashes, so their low bits deal them at random.
        own = lambda kept: F.filter(kept, lambda term: F.pmod(term, F.lit(SUBSETS)) == subset)
        hashed = lambda kept, other: F.transform(F.array(own(kept)), lambda found: F.when(
            F.size(found) > 0, F.right(F.hex(F.xxhash64(found)), F.lit(8))).otherwise(other))[0]
        return hashed("_known", hashed("_terms", F.lit("")))

    return (docs.withColumn("_terms", F.sort_array(terms(F.col(text))))
            .withColumn("_known", F.array_intersect("_terms", words))
            .withColumn(column, F.array(*map(of_subset, range(SUBSETS))))
            .drop("_terms", "_known"))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms in."""
    used = F.zip_with(left, right, lambda a, b: ((a != "") | (b != "")).cast("int"))
    same = F.zip_with(left, right, lambda a, b: ((a != "") & (a == b)).cast("int"))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda acc, x: acc + x)
    return F.when(left == right, 1.0).otherwise(
        F.coalesce(F.try_divide(total(same).cast("double"), total(used)), F.lit(0.0)))


def with_next(docs: DataFrame, columns: list[str], blocks: int) -> DataFrame:
    """Add ``next_<column>`` from the next document in descending doc_id order;
    after the last comes the first.

    The order is cut into id ranges that end at real ids, so each range is
    one window of bounded size. The first document of a range is also sent to
    the range whose last document it follows. Null ids come last.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    keyed = docs.withColumn("_key", key)
    steps = [(i + 1) / blocks for i in range(blocks - 1)]
    cuts = keyed.select(F.col("_key").cast("double")).approxQuantile("_key", steps, 0.2 / blocks)
    last = keyed.agg(F.max("_key")).first()[0]
    ends = sorted({int(c) for c in cuts if last is not None and int(c) < last})
    # Range ends must be ids that exist; a double may have rounded a large one.
    ends = [r[0] for r in keyed.where(F.col("_key").isin(ends)).select("_key").distinct().collect()]
    ends = sorted(ends) + ([] if last is None else [last])
    bounds = F.array(*[F.lit(e).cast("bigint") for e in ends])
    own = F.size(F.filter(bounds, lambda end: end < F.col("_key")))
    follows = F.when(F.array_contains(bounds, F.col("_key")),
                     F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = (keyed.withColumn("_own", own).withColumn("_guest", F.explode(follows))
              .withColumn("_block", (F.col("_own") + F.col("_guest")) % F.lit(max(len(ends), 1))))
    order = Window.partitionBy("_block").orderBy("_guest", F.desc("_key"), *columns)
    for column in columns:
        spread = spread.withColumn(f"next_{column}", F.lead(column).over(order))
    return spread.where(F.col("_guest") == 0).drop("_key", "_own", "_guest", "_block")
