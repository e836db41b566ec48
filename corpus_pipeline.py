"""Prepare a document corpus for language-model training, stage by stage.

Documents of low quality go, passages that the corpus repeats are cut, one
document of each near-duplicate group stays, sources are mixed to their target
weights, and what is left is encoded to token ids. Every stage works on all
that the stage before it kept.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm import line_chunks, mixing, pieces, quality, simhash
from runway.sources.sinks import checkpoint_dir, shared_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, as the labels table marks them."""
    model = quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score(docs, model, column="_score").where("_score >= 0.5").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut multi-line passages that the corpus has already; no document goes."""
    cut = line_chunks.remove_repeated_chunks(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id.

    Texts that share an id are judged one by one. A null id stays only if its
    group has no other. Of rows that repeat id and text one stays.
    """
    checkpoint_dir(spark)
    hashes = {"_text_hash": F.xxhash64("text"), "_row_hash": F.xxhash64(*docs.columns)}
    keyed = docs.withColumns(hashes)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *hashes)
    first = (simhash.add_fingerprints(keyed.select("text", place.alias("place")))
             .groupBy("fingerprint").agg(F.min("place").alias("place")).checkpoint())
    # Groups are made of fingerprints, because ids may repeat.
    groups = simhash.near_duplicates(first.select(F.col("fingerprint").alias("doc_id"), "fingerprint"))
    kept = (groups.select("fingerprint", "component_id").join(first, "fingerprint")
            .groupBy("component_id").agg(F.min("place").alias("place")))
    return (keyed.dropDuplicates([*hashes])
            .join(kept.select(*[f"place.{name}" for name in hashes]), [*hashes], "left_semi")
            .select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share; a document may come up to three times."""
    return mixing.take_copies(mixing.mix_sources(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, from the vocabulary in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(docs, model).select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("keep_good", keep_good),
    ("cut_repeated_lines", cut_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written before the next reads it."""
    work = shared_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs


if __name__ == "__main__":
    from runway.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
