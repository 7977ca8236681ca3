"""Graph jobs against brute-force answers on small made-up networks and on sf0.01."""

import collections

import numpy as np

from tessera.operators import graph
from tessera.plans import network

from .conftest import sf_dir

# Two components: a directed chain 1->2->3 with a shortcut 1->3 and a back edge 3->1, and the pair 7-8.
EDGES = [(1, 2), (2, 3), (1, 3), (3, 1), (7, 8), (2, 2)]


def test_bfs_hops(spark):
    edges = spark.createDataFrame(EDGES, "src INT, dst INT")
    got = {r.node: r.hops for r in graph.bfs_hops(edges, 2).collect()}
    assert got == {2: 0, 3: 1, 1: 2}


def test_components(spark):
    edges = spark.createDataFrame(EDGES, "src INT, dst INT")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7}


def _pagerank_brute(weights, damping=0.85):
    nodes = sorted({a for a, _, _ in weights} | {b for _, b, _ in weights})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in weights:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        nxt = (1 - damping) / n + damping * (flow + r[out == 0].sum() / n)
        if np.max(np.abs(nxt - r) / nxt) < 1e-15:
            r = nxt
            break
        r = nxt
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_small(spark):
    weights = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0), (4, 1, 1.0), (3, 5, 1.0)]
    df = spark.createDataFrame(weights, "src INT, dst INT, w DOUBLE")
    nodes = spark.createDataFrame([(v,) for v in {1, 2, 3, 4, 5}], "node INT")
    got = {r.node: r.rank for r in graph.pagerank(df, nodes).collect()}
    want = _pagerank_brute(weights)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in want:
        assert abs(got[v] - want[v]) / want[v] < 1e-8


def test_airport_pagerank_matches_brute_force(spark):
    ontime = spark.read.parquet(f"{sf_dir('sf0.001')}/ontime.parquet")
    counts = collections.Counter((r.origin_airport_id, r.dest_airport_id)
                                 for r in ontime.select("origin_airport_id", "dest_airport_id").collect())
    want = _pagerank_brute([(a, b, float(c)) for (a, b), c in counts.items()])
    got = {r.airport_id: r.rank for r in network.airport_pagerank(ontime).collect()}
    assert set(got) == set(want)
    for v in want:
        assert abs(got[v] - want[v]) / want[v] < 1e-8


def test_components_on_a_long_chain(spark):
    # A made-up path 1-2-...-120 listed in shuffled order, plus a separate pair.
    import random
    edges = [(i, i + 1) for i in range(1, 120)] + [(500, 501)]
    random.Random(4).shuffle(edges)
    df = spark.createDataFrame(edges, "src INT, dst INT")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 121)}, 500: 500, 501: 500}
