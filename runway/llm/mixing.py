"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed pseudo-random place on a line: the hash of its id.
A source's budget is met by taking the documents below one threshold on that
line. The threshold comes from a histogram of words per source and hash
bucket; only the bucket that holds the budget's end is looked at again, in
finer buckets. Thresholds nest: a larger budget takes all that a smaller one
takes, and a rerun takes the same documents.

A budget above the source's size is met with whole repeats of every document
plus a threshold for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.sources.sinks import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# Source weights, dealt in turn to the sources in code point order, null last.
WEIGHTS = (1, 2, 3)
# No source is taken more often than this.
MAX_REPEATS = 3
# A threshold table of up to this many sources (a few dozen bytes each) is broadcast.
BROADCAST_SOURCES = 100_000
# Each histogram level splits a bucket by this many further bits of the hash.
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _bucket(doc_id: Column, level: int) -> Column:
    shifted = F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BUCKET_BITS * level)
    return shifted.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, given (source, source_size) rows.

    Sources share the total size by weight. A target stops at ``max_repeats``
    times its source's size, and the excess is shared again by weight until no
    target is above. That ends at one common rate per unit of weight, found by
    walking the sources from the one that reaches its limit first. The windows
    run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * max_repeats
    spare = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = (F.sum("_weight").over(everything)
                   - F.coalesce(F.sum("_weight").over(before), F.lit(0)))
    rated = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
             .withColumn("_full_at", limit / F.col("_weight"))
             .withColumn("_rate", spare / open_weight)
             .withColumn("_place", F.row_number().over(by_limit)))
    # All sources before the first that stays below its limit are at theirs.
    below_limit = F.when(F.col("_full_at") >= F.col("_rate"), F.struct("_place", "_rate"))
    rate = F.min(below_limit).over(everything)["_rate"]
    target = F.least(limit.cast("double"), F.coalesce(rate, F.lit(0.0)) * F.col("_weight"))
    return rated.select("source", "source_size", target.alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repeats and the last hash buckets that get one more."""
    size = F.col("source_size")
    repeats = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("int")
    budgets = targets.withColumn("repeats", repeats).withColumn(
        "_left", F.col("target") - F.col("repeats") * size)
    in_order = Window.partitionBy("source").orderBy("_bucket")

    coarse = (sized.groupBy("source", F.col("_coarse").alias("_bucket"))
              .agg(F.sum("size").alias("_words"))
              .withColumn("_upto", F.sum("_words").over(in_order)))
    same_source = F.col("h.source").eqNullSafe(F.col("b.source"))
    boundary = (coarse.alias("h").join(budgets.alias("b"), same_source)
                .where(F.col("_upto") > F.col("_left"))
                .groupBy("b.source", "b.source_size", "b.target", "b.repeats")
                .agg(F.min(F.struct("_bucket", (F.col("_left") - F.col("_upto") + F.col("_words"))
                                    .alias("_left"))).alias("_edge"))
                .select("source", "source_size", "target", "repeats",
                        F.col("_edge._bucket").alias("_coarse"), F.col("_edge._left").alias("_left")))

    at_edge = F.col("h.source").eqNullSafe(F.col("b.source")) & (F.col("h._coarse") == F.col("b._coarse"))
    fine = (sized.alias("h").join(boundary.alias("b"), at_edge)
            .groupBy("h.source", "_left", F.col("_fine").alias("_bucket"))
            .agg(F.sum("size").alias("_words"))
            .withColumn("_upto", F.sum("_words").over(in_order))
            .where(F.col("_upto") - F.col("_words") / 2 <= F.col("_left"))
            .groupBy("source").agg(F.max("_bucket").alias("last_fine")))
    # A source without any words has no edge: nothing of it is taken.
    edges = boundary.alias("h").join(fine.alias("b"), same_source, "left").select(
        "h.source", F.col("_coarse").alias("last_coarse"), "last_fine")
    return budgets.alias("h").join(edges.alias("b"), same_source, "left").select(
        "h.source", "source_size", "target", "repeats",
        F.coalesce("last_coarse", F.lit(-1)).alias("last_coarse"),
        F.coalesce("last_fine", F.lit(-1)).alias("last_fine"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` has doc_id, text and source; all its rows and columns come back
    with ``size`` (words), ``source_size``, ``target`` (words to take from the
    source) and ``copies`` (0 to ``max_repeats``) added. A column of ``docs``
    with one of these four names is replaced.

    A null text has size 0; a null source is a source of its own; rows with
    equal or null ids share a place on the hash line and are taken together.
    Taken words miss a target by at most half of the finest bucket that holds
    the threshold, which for small sources is half a document.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "source", word_count(F.col("text")).alias("size"),
        _bucket(F.col("doc_id"), 1).alias("_coarse"), _bucket(F.col("doc_id"), 2).alias("_fine"))
    # Words are counted once for the histograms; the table has four numbers a document.
    sized = sized.checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = _thresholds(sized, source_targets(sizes, weights, max_repeats)).checkpoint()

    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)

    added = ["size", "source_size", "target", "copies"]
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c not in added]
    coarse, fine = _bucket(F.col("d.doc_id"), 1), _bucket(F.col("d.doc_id"), 2)
    once_more = (coarse < F.col("c.last_coarse")) | (
        (coarse == F.col("c.last_coarse")) & (fine <= F.col("c.last_fine")))
    return docs.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        *kept, word_count(F.col("d.text")).alias("size"), F.col("c.source_size"), F.col("c.target"),
        # A source at its limit has no budget left, not even for texts without words.
        F.least(F.col("c.repeats") + once_more.cast("int"), F.lit(max_repeats)).alias("copies"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as ``copies`` says."""
    return mixed.where(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy")
