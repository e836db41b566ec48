"""Named queries over a folder with the corpus tables: (spark, data_dir) -> DataFrame.

Each applies one operator, with its production settings, to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm import (credentials, imatch, line_chunks, mixing, passages, pieces, pivot_search, pivots,
                        quality, resampling, simhash, suffixes)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the strong kinds, a digest of the strong
    findings, and all findings as text."""
    found = credentials.find_credentials(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    strong = F.filter("findings", lambda f: f["kind"].isin(*credentials.STRONG_KINDS))
    return found.select("doc_id", *map(count, credentials.STRONG_KINDS),
                        _sha256(listed(strong)).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """I-Match fingerprints of every document and of an edited version whose
    last third comes from the next document, with their likeness."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = imatch.lexicon_array(docs)
    prints = imatch.add_fingerprint(docs, words)
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = imatch.with_next(prints, ["text", "imatch"], blocks)
    n = F.length("text")
    part = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - part), F.substring("next_text", F.lit(1), part))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "imatch", "next_imatch",
                       edited.alias("edited"))
    rows = imatch.add_fingerprint(rows, words, "edited", "edited_imatch")
    return rows.select(
        "doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"),
        F.array_join("imatch", "-").alias("fingerprint"),
        F.array_join("edited_imatch", "-").alias("edited_fingerprint"),
        imatch.likeness(F.col("imatch"), F.col("edited_imatch")).alias("near_edited"),
        imatch.likeness(F.col("imatch"), F.col("next_imatch")).alias("near_next"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's target."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.fit(docs, _table(spark, data_dir, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to piece ids and decoded again, as digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, model), model, text="decoded")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _sha256(F.array_join("ids", ",")).alias("ids_sha256"),
                          _sha256(F.col("decoded")).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    prints = simhash.add_fingerprints(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return simhash.near_duplicates(prints.select("doc_id", "fingerprint")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    kept = passages.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere."""
    kept = suffixes.remove_repeated_bytes(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256"))


def line_chunks_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the multi-line chunks that the corpus has already."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector; the group's smallest id is kept."""
    linked = pivots.link_vectors(_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", pivot_search.whole_numbers(F.col("embedding")).alias("vector"))
    return pivot_search.top_scores(vectors, F.col("vec_id") % 50 == 0)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return resampling.resample(_table(spark, data_dir, "documents").select("doc_id", "text"),
                               _table(spark, data_dir, "benchmark").select("text"))
