"""Text operators against brute-force versions, over small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from runway.llm import credentials, imatch, line_chunks, mixing, passages, pieces, quality, simhash, suffixes

SCHEMA = "doc_id long, text string, source string, n_lines string"
WORDS = "the of and river stone café naïve market 7 light—house window tree".split()


def made_up_docs(seed: int = 5) -> list[tuple]:
    """Invented texts with copies, shared passages, odd white space, nulls and repeats."""
    pick = random.Random(seed)
    text = lambda n: "".join(pick.choice(WORDS) + pick.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))
    shared = [text(n) for n in (30, 60, 90)]
    texts = [text(pick.randint(1, 80)) + pick.choice(shared) + text(pick.randint(0, 40)) for _ in range(60)]
    texts += texts[:5] + [texts[6].replace("river", "lake", 1), "", " \n ", "a", "ab " * 400, "x" * 900, None]
    rows = [(i * 7, t, pick.choice(["a", "b", None]), "kept") for i, t in enumerate(texts)]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def unique_docs(docs):
    return docs.dropDuplicates(["doc_id"]).checkpoint()


def test_passages_of_earlier_documents_go(unique_docs):
    width, first, want = 12, {}, {}
    for row in sorted(unique_docs.collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            if first.setdefault(tuple(words[i:i + width]), row.doc_id) < row.doc_id:
                gone.update(range(i, i + width))
        want[row.doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    got = passages.remove_repeated_passages(unique_docs, width).collect()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got} == want
    assert sum(w[2] for w in want.values()) > 0


def test_byte_strings_that_occur_elsewhere_go(docs):
    width, places = 64, {}
    rows = docs.collect()
    texts = [(r.text or "").encode() for r in rows]
    for t in texts:
        for i in range(len(t) - width + 1):
            places[t[i:i + width]] = places.get(t[i:i + width], 0) + 1
    want = []
    for row, t in zip(rows, texts):
        gone = {j for i in range(len(t) - width + 1) if places[t[i:i + width]] > 1 for j in range(i, i + width)}
        spans = sum(1 for j in gone if j - 1 not in gone)
        want.append((row.doc_id, bytes(b for i, b in enumerate(t) if i not in gone), len(t), len(gone), spans))
    got = [(r.doc_id, bytes(r.kept), *r[2:]) for r in suffixes.remove_repeated_bytes(docs, width).collect()]
    assert sorted(got) == sorted(want)


def test_strings_around_a_gram_are_found_up_to_every_edge():
    """Parts made up of few different bytes, zeros among them, so that many agree by chance."""
    pick, width = random.Random(2), 9
    text = lambda n: bytes(pick.choices(b"\0\0\0a", k=n))
    befores, afters = [text(pick.randint(0, 8)) for _ in range(400)], [text(pick.randint(0, 5)) for _ in range(400)]
    parts = [before + b"gram" + after for before, after in zip(befores, afters)]
    gram_at, buckets = np.array([len(b) for b in befores]), np.arange(400) // 40
    strings = {(i, at): (buckets[i], gram_at[i] - at, part[at:at + width])
               for i, part in enumerate(parts) for at in range(min(len(part) - width, gram_at[i]) + 1)}
    times = Counter(strings.values())
    rows, places = suffixes.repeated_starts(parts, gram_at, buckets, width)
    want = [place for place, string in strings.items() if times[string] > 1]
    assert list(zip(rows.tolist(), places.tolist())) == want
    assert 0 < len(want) < len(strings)


def test_comparing_suffixes_costs_no_more_than_finding_them():
    """Suffixes made up in pairs that share a gram and little else."""
    pick, n = random.Random(4), 3_000
    parts = [pick.randbytes(280) + b"%032d" % (i // 2) + pick.randbytes(270) for i in range(n)]
    rows = pd.DataFrame({"bucket": np.arange(n) // 2, "size": 582, "places": 1, "doc_id": np.arange(n),
                         "text_hash": 0, "start": 0, "gram_at": 280, "bytes": parts})

    def seconds(work) -> float:
        begin = time.process_time()
        work()
        return time.process_time() - begin

    find = min(seconds(lambda: [suffixes._byte_runs(part, 400) for part in parts]) for _ in range(3))
    compare = min(seconds(lambda: list(suffixes._refine(400)(iter([rows])))) for _ in range(3))
    assert compare < find


def test_simhash_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    prints = [pick.getrandbits(64) for _ in range(150)]
    for value in prints[:100]:
        for bit in pick.sample(range(64), pick.randint(0, 4)):
            value ^= 1 << bit
        prints.append(value)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_simhash_fingerprint_takes_the_majority_of_shingle_bits():
    words = "One two THREE four É one two three".split()
    shingles = [" ".join(words[i:i + 3]).replace("O", "o").replace("THREE", "three") for i in range(6)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash.fingerprint("\t".join(words).encode()) % (1 << 64) == want
    assert simhash.fingerprint(b" \n") == 0


def test_pieces_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, path), path, text="back").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.back == (row.text or "")


@pytest.mark.parametrize("text", ["a" * 50, " " * 40, "日本 \U0001F600  x▁y", "\x00\n\n", "12 345"])
def test_odd_texts_encode_like_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    assert model.encode([text])[0].tolist() == sentencepiece.SentencePieceProcessor(model_file=path).encode(text)


@pytest.mark.parametrize("part", [" ", "ACGT", "the", "-=", "abcdefghijklmnopqrstuvwxyz", "日本語", "0123456789", "a b", "é"])
def test_very_long_words_encode_like_the_library(part):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    drawn = "".join(random.Random(3).choices(part, k=20_000))
    texts = [drawn, "|" + part * 5_000 + "end", ""]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [ids.tolist() for ids in model.encode(texts)] == [library.encode(t) for t in texts]


def test_mix_meets_targets_and_limits(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 3
    total = sum(len((r.text or "").split()) for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        largest = max(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= largest


def test_targets_above_the_limit_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 10), (None, 80)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b and c stop at three times their size; a and the null source share the rest equally.
    assert got == {"a": 70.0, "b": 30.0, "c": 30.0, None: 70.0}


def test_no_text_comes_more_often_than_its_source(spark):
    sizes = [("a", 100), ("b", 10), ("c", 10), (None, 80)] + [("b", 0)] * 30
    rows = [(i, "word " * n, source) for i, (source, n) in enumerate(sizes)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.copies for r in got if r.source == "b"} == {3}


def test_short_texts_keep_their_likeness_through_an_edit(spark):
    """Texts of 7 to 9 rare words, one of which is replaced."""
    rows = []
    for i in range(200):
        words = [f"word{i}x{j}" if j % 2 else f"term{(i + j * 7) % 40}" for j in range(7 + i % 3)]
        rows.append((i, " ".join(words), " ".join(["changed", *words[1:]])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string").checkpoint()
    words = imatch.lexicon_array(docs)
    both = imatch.add_fingerprint(imatch.add_fingerprint(docs, words), words, "edited", "other")
    near = both.select("imatch", imatch.likeness(both.imatch, both.other).alias("near")).collect()
    assert min(r.near for r in near) > 0.5 and len({tuple(r.imatch) for r in near}) == 200


def test_fingerprints_match_for_equal_texts_only_partly_for_edits(docs):
    words = imatch.lexicon_array(docs)
    prints = imatch.add_fingerprint(docs, words)
    rows = prints.select("text", "imatch").collect()
    seen = {}
    for row in rows:
        assert seen.setdefault(row.text or "", row.imatch) == row.imatch
    likeness = prints.select(imatch.likeness(prints.imatch, prints.imatch).alias("x")).distinct().collect()
    assert [r.x for r in likeness] == [1.0]


def test_short_texts_with_different_terms_get_different_fingerprints(spark):
    texts = [f"common{i % 10} rare{i} seldom{i}" for i in range(100)] + [f"common{i}" for i in range(10)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = F.array(*[F.xxhash64(F.lit(f"common{i}")) for i in range(10)])
    prints = [tuple(r.imatch) for r in imatch.add_fingerprint(docs, words).collect()]
    assert len(set(prints)) == len(texts) and all(map(any, prints))


def test_copies_leave_the_lexicon_as_it_is(spark):
    pick = random.Random(4)
    texts = [" ".join(f"word{w}" for w in pick.sample(range(300), 12)) for _ in range(200)]
    table = lambda some: spark.createDataFrame([(t,) for t in some], "text string")
    lexicon = lambda some: {r.term for r in imatch.lexicon(table(some)).collect()}
    assert lexicon(texts + 100 * texts[:1]) == lexicon(texts) != set()


def shuffled_bytes(node) -> int:
    """Bytes that the exchanges of an executed plan were given."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffled_bytes(node.executedPlan())
    if "QueryStage" in node.nodeName():
        return shuffled_bytes(node.plan())
    own = node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    return own + sum(shuffled_bytes(node.children().apply(i)) for i in range(node.children().size()))


def test_rare_terms_are_not_shuffled_to_drop_copies(spark):
    texts = [" ".join([f"common{i % 20}", *(f"rare{i}x{j}" for j in range(100))]) for i in range(400)]
    found = imatch.lexicon(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert found.count() == 20
    found.collect()
    all_terms = 8 * 101 * len(texts)
    assert 0 < shuffled_bytes(found._jdf.queryExecution().executedPlan()) < all_terms / 3


def test_next_document_runs_in_descending_order_and_wraps(unique_docs):
    rows = imatch.with_next(unique_docs.select("doc_id", unique_docs.doc_id.alias("own")), ["own"], 4).collect()
    ids = sorted((r.doc_id for r in rows), reverse=True)
    assert {r.doc_id: r.next_own for r in rows} == dict(zip(ids, ids[1:] + ids[:1]))


def test_weak_credential_parts_count_only_together():
    # All credentials here are made up for the test.
    value = "Qx7" + "Ab9z" * 6
    assert credentials.credential_spans(f"see {value} here") == []
    together = f"user = alice, {value}"
    assert [together[s:e] for _, s, e in credentials.credential_spans(together)] == ["user = alice", value]
    assert credentials.credential_spans(f"user = alice\n\n{value}") == []
    strong = 'Token: "abcdef", password=abc AKIA' + "A1" * 8
    assert [k for k, _, _ in credentials.credential_spans(strong)] == ["assign", "access"]


def test_credential_parts_are_linked_in_key_value_lines():
    # All credentials here are made up for the test.
    secret = "wJa1/" + "Qx7+Ab9" * 5
    found = lambda text: [(k, text[s:e]) for k, s, e in credentials.credential_spans(text)]
    access = "AKIA" + "A1" * 8
    assert found(f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={secret}\nS3_HOST=store.example") == [
        ("access", access), ("value", secret), ("endpoint", "HOST=store.example")]
    assert found(f"export DB_USER=alice\nexport db_host=db.example\nexport DB_KEY='{secret}'") == [
        ("identifier", "USER=alice"), ("endpoint", "host=db.example"), ("value", secret)]
    assert found(f"aws_access_key_id=example-id\naws_secret_access_key={secret}") == [
        ("identifier", "access_key_id=example-id"), ("value", secret)]
    assert found(f"AWS_SECRET_ACCESS_KEY={secret}") == found("DB_USER=alice\nDB_HOST=db.example") == []


def test_quality_is_learned_from_labels(spark):
    pick = random.Random(2)
    good = lambda: " ".join(pick.choice(WORDS) for _ in range(80)) + "."
    bad = lambda: "!! ".join(pick.choice(WORDS).upper() for _ in range(80))
    rows = [(i, good() if i % 2 else bad(), "s", "x") for i in range(200)] + [(900, None, "s", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    scored = quality.score(docs, quality.fit(docs, labels)).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if 100 <= r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 201
    unknown = quality.score(docs, quality.fit(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r.score for r in unknown] == [0.5]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [
        credentials.find_credentials(empty), line_chunks.remove_repeated_chunks(empty),
        mixing.take_copies(mixing.mix_sources(empty)), passages.remove_repeated_passages(empty),
        suffixes.remove_repeated_bytes(empty), pieces.encode_pieces(empty, path),
        imatch.add_fingerprint(empty, imatch.lexicon_array(empty)), imatch.with_next(empty, ["text"], 4),
        simhash.near_duplicates(simhash.add_fingerprints(empty).select("doc_id", "fingerprint")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
