"""Exact top-k search against a full scan, over small made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from runway.llm import pivot_search, queries


def full_scan(rows: list[tuple], every: int, k: int) -> list[tuple]:
    """The same result by scoring every pair."""
    numbers = {i: [math.floor(float(np.float32(x)) * 256) for x in v] for i, v in rows
               if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for query in (i for i in numbers if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(numbers[query], v)), i) for i, v in numbers.items()
                        if i != query and len(v) == len(numbers[query]))
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def made_up_vectors() -> list[tuple]:
    pick = np.random.default_rng(3)
    table = np.repeat(pick.normal(size=(30, 12)), 10, axis=0) + pick.normal(size=(300, 12)) * 0.2
    table[100:140] = table[100]
    rows = [(i, v.tolist()) for i, v in enumerate(table.astype(np.float32))]
    odd = [(400, None), (450, [math.nan] * 12), (451, [math.inf] + [1.0] * 11), (452, [None] + [1.0] * 11),
           (500, [0.0] * 12), (550, [1.0, 2.0]), (551, [3.0, -1.0]), (600, [])]
    return rows + odd


def test_query_equals_a_full_scan(spark, tmp_path):
    rows = made_up_vectors()
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int").repartition(
        3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.top_inner_products(spark, str(tmp_path))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    want = full_scan(rows, 50, 5)
    assert sorted(map(tuple, got.collect())) == want
    assert [r for r in want if r[0] == 550] == [(550, 1, 551, 128 * 2 * 256 * 2 - 256 * 512 + 256 * 256)]


def test_many_blocks_repeated_rows_and_clashing_names(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "QUERIES_AT_ONCE", 7)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x", 2.0) for r in rows + rows[:60]],
                                  "vec_id long, embedding array<float>, score string, number double")
    vectors = table.withColumn("vector", pivot_search.whole_numbers(table.embedding))
    got = pivot_search.top_scores(vectors, vectors.vec_id % 10 == 0, k=3, pivots=8)
    assert sorted(map(tuple, got.collect())) == full_scan(rows, 10, 3)


def test_bounds_leave_most_rows_unread(spark):
    """In clustered vectors, the search evaluates a small part of the rows."""
    pick = np.random.default_rng(5)
    table = np.repeat(pick.integers(-300, 300, size=(40, 6)), 50, axis=0) + pick.integers(-9, 9, size=(2_000, 6))
    import pandas as pd
    frame = pd.DataFrame({"number": range(2_000), "vec_id": range(2_000), "vector": list(table)})
    pivots = frame.iloc[::40]
    near = pivot_search._distances(table, np.stack(pivots["vector"]))
    search = pivot_search.Queries(frame.assign(to_pivots=list(near)).iloc[:20], pivots, 5)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                read.append(len(key))
            return np.asarray(super().__getitem__(key))

    scores, found = search.none_yet()
    search.improve(scores, found, np.arange(2_000), table.view(Counted), near)
    assert sum(read) < 0.5 * 20 * 2_000
    exact = table @ table[:20].T
    assert all(sorted(np.delete(exact[:, i], i))[-5:] == sorted(scores[i].tolist()) for i in range(20))


def test_an_empty_table_has_no_scores(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert pivot_search.top_scores(empty, empty.vec_id == 0).count() == 0
