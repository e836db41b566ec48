"""Vector links against all pairs, over small made-up vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np

from runway.llm import pivots


def test_links_equal_those_of_all_pairs(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(20, 16))
    table = np.repeat(centres, 6, axis=0) + pick.normal(size=(120, 16)) * 0.12
    table[7] = table[6]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(table)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, table[0].tolist(), None),
           (204, [None] + [1.0] * 15, 1), (205, [], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in pivots.link_vectors(vectors).collect()}
    assert len(got) == 126
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    label = np.arange(120) % 2
    close = (unit @ unit.T >= pivots.MIN_COSINE) & (label[:, None] == label[None, :])
    np.fill_diagonal(close, False)
    assert close.sum() > 100
    found = sum(got[i].n_links for i in range(120))
    assert 0.95 * close.sum() <= found <= close.sum()
    group = np.arange(120)
    for _ in range(120):
        group = np.array([min(group[i], group[close[i]].min(initial=i)) for i in range(120)])
    assert np.mean([got[i].component_id == group[i] for i in range(120)]) >= 0.95
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(200, 206))


def test_a_dense_group_keeps_its_links(spark):
    """A third of the vectors are near copies of one another."""
    pick = np.random.default_rng(6)
    table = pick.normal(size=(1_800, 64))
    table[::3] = table[0] + pick.normal(size=(600, 64)) * 0.24
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(table)],
                                    "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in pivots.link_vectors(vectors).collect()}
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    close = unit @ unit.T >= pivots.MIN_COSINE
    np.fill_diagonal(close, False)
    found = sum(r.n_links for r in got.values())
    assert 0.9 * close.sum() <= found <= close.sum() and 100_000 < close.sum() < 350_000


def test_an_empty_table_has_no_links(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert pivots.link_vectors(empty).count() == 0


def test_nearest_knowntake_little_memory():
    """Ten thousand vectors and as many pivots have cosines of 800 MB together."""
    pick = np.random.default_rng(8)
    vectors, known = pick.integers(-2, 3, size=(10_000, 4)).astype(float), pick.normal(size=(10_000, 4))
    known[5_000:] = known[:5_000]
    tracemalloc.start()
    near = pivots.nearest_pivots(vectors, known, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    for i in range(0, 10_000, 500):
        assert near[i].tolist() == np.argsort(-(vectors[i:i + 1] @ known.T)[0], kind="stable")[:5].tolist()


def test_shared_knowntake_little_memory():
    """A table of 8,000 rows by 16,000 pivots would have 500 MB."""
    near = np.random.default_rng(9).integers(0, 16_000, size=(8_000, 12))
    near[:, 0] = 7_000
    rows, others = np.arange(64), np.arange(8_000)
    tracemalloc.start()
    times, before = pivots._shares(near, rows, others, 7_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    for a, b in ((0, 1), (3, 4_000), (63, 7_999), (5, 77)):
        both = set(near[a]) & set(near[b])
        assert times[a, b] == len(both) and before[a, b] == (min(both) < 7_000)
