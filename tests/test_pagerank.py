"""Airport PageRank against a dense power iteration of the same route graph."""

from __future__ import annotations

import numpy as np

from runway.operators.graph import weighted_pagerank
from runway.queries import network


def dense_pagerank(edges: list[tuple[str, str, float]], damping: float = 0.85) -> dict:
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
        if np.abs(nxt - r).max() < 1e-16:
            break
        r = nxt
    return dict(zip(nodes, r))


def test_small_graph_with_dangling_node_and_cycle(spark):
    # A made-up five-node graph: a weighted cycle, a dangling node E and a self loop.
    rows = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "D", 1), ("D", "E", 5),
            ("C", "C", 1)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in weighted_pagerank(edges).collect()}
    want = dense_pagerank([(s, d, float(w)) for s, d, w in rows])
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_airport_pagerank_matches_dense(spark, small_dir):
    from runway.plans.current import current_flights
    from runway.plans.network import route_edges
    from runway.sources.landed import read_landed_rows
    edges = route_edges(current_flights(read_landed_rows(spark, small_dir))).collect()
    want = dense_pagerank([(r["src"], r["dst"], float(r["weight"])) for r in edges])
    got = {r["airport"]: r["rank"] for r in network.airport_pagerank(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * want[k]
