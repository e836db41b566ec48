"""The corpus pipeline over small tables made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random
import uuid

import pytest
import sentencepiece

import corpus_pipeline
from runway.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
LABELS = "doc_id long, quality int"
WORDS = "the of and river stone café market light house window tree cloud road seven".split()


def write_corpus(spark, folder, rows, labels) -> str:
    path = os.path.join(folder, f"corpus-{uuid.uuid4().hex}")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return path


def row(doc_id, text, source="web"):
    # ``score`` is an extra column whose name an operator uses itself.
    return doc_id, text, "en", source, None if text is None else len(text), "own"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    good = lambda: " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(120)) + "."
    bad = lambda: "!! ".join(pick.choice(WORDS).upper() for _ in range(120))
    return [good() if i % 2 else bad() for i in range(120)]


def test_pipeline_drops_bad_and_near_copies_and_keeps_the_rest(spark, scratch_dir, texts):
    rows = [row(i, t, "ab"[i % 4 // 2]) for i, t in enumerate(texts)]
    copies = [row(200 + i, texts[i]) for i in range(1, 40, 2)]
    odd = [row(None, texts[1]), row(301, None), row(302, ""), row(303, texts[3], None), rows[5]]
    path = write_corpus(spark, scratch_dir, rows + copies + odd, [(i, i % 2) for i in range(80)])
    docs = spark.read.parquet(f"{path}/documents.parquet")

    good = corpus_pipeline.keep_good(spark, docs, path).checkpoint()
    assert good.columns == docs.columns
    ids = {r.doc_id for r in good.collect()}
    assert ids >= set(range(1, 120, 2)) and not ids & set(range(0, 120, 2))

    single = corpus_pipeline.drop_near_duplicates(spark, good, path)
    left = [r.doc_id for r in single.collect() if r.text]
    assert sorted(left) == [*range(1, 120, 2)] and single.columns == docs.columns

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = corpus_pipeline.run(spark, path).collect()
    assert encoded and {r.doc_id for r in encoded} <= ids
    assert all(r.ids == model.encode(texts[r.doc_id]) for r in encoded if r.doc_id and r.doc_id < 120)


def test_texts_that_share_an_id_are_judged_one_by_one(spark, texts):
    rows = [row(2, texts[1]), row(5, texts[1]), row(5, texts[3])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(2, texts[1]), (5, texts[3])]


def test_a_near_copy_takes_no_other_text_of_its_id_along(spark, texts):
    print_of = lambda text: simhash.fingerprint(text.encode()) % (1 << 64)
    edits = (texts[1].replace(word, "edited", 1) for word in texts[1].split())
    near = next(e for e in edits if 1 <= (print_of(e) ^ print_of(texts[1])).bit_count() <= 3)
    rows = [row(2, texts[1]), row(5, near), row(5, texts[3])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(2, texts[1]), (5, texts[3])]

    # Twice the same load, two versions under one id, and copies without an id.
    rows = 2 * [*rows, row(7, texts[5]), row(7, texts[5], "other"), row(None, texts[7]), row(8, near), row(8, texts[1])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, texts[7]), (2, texts[1]), (5, texts[3]), (7, texts[5])]


def test_an_empty_corpus_stays_empty(spark, scratch_dir):
    assert corpus_pipeline.run(spark, write_corpus(spark, scratch_dir, [], [])).count() == 0
