"""Importance resampling against a plain version that hashes every run by itself."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from runway.llm import queries, resampling
from tests.llm.corpus import documents, write_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None) -> tuple[list[int], int]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(w.encode()) % 10_000 for w in words + pairs], len(words)


def plain_version(docs: list[tuple], target: list[str | None]) -> set[tuple]:
    found = [(doc_id, *runs(text)) for doc_id, text in docs]
    s = Counter(b for _, own, _ in found for b in own)
    t = Counter(b for text in target for b in runs(text)[0])
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, own, n_words in found:
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                     n_words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(able[:25 * len(able) // 100], 1)}
    return {(*r[:4], rank.get(r[0])) for r in rows}


def test_query_equals_the_plain_version(spark, tmp_path):
    rows = documents()
    target = ["the river market 7", "Winter 北京市", None, "", "stone, stone"]
    write_documents(spark, str(tmp_path), rows)
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    got = queries.resampled_documents(spark, str(tmp_path))
    assert got.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    want = plain_version([(r[0], r[1]) for r in rows], target)
    assert {tuple(r) for r in got.collect()} == want
    assert sum(r[4] is not None for r in want) > 15


@pytest.mark.parametrize("at_once", [resampling.SPANS_AT_ONCE, 7])
def test_span_hashes_equal_the_library(monkeypatch, at_once):
    monkeypatch.setattr(resampling, "SPANS_AT_ONCE", at_once)
    pick = random.Random(1)
    data = pick.randbytes(70_000)
    sizes = [1, 2, 3, 4, 5, 255, 256, 257, 511, 512, 513, 60_000, *(pick.randint(1, 900) for _ in range(50))]
    starts = np.array([pick.randint(0, len(data) - n) for n in sizes])
    ends = starts + sizes
    got = resampling.spans_crc32(np.frombuffer(data, np.uint8), starts, ends)
    assert got.tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "one river " * 20
    schema = "doc_id long, text string, score string, rank string"
    docs = spark.createDataFrame([(1, text, "x", "y")] * 3 + [(None, text, "x", "y")] * 5, schema)
    got = resampling.resample(docs, docs)
    assert got.count() == 8
    assert sorted(r.rank for r in got.where("rank is not null").collect()) == [1, 2]
    assert resampling.resample(docs.limit(0), docs.limit(0)).count() == 0
