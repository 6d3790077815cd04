"""The dismissal-network score against a dense linear solve of the same equations."""

import numpy as np
import pytest

from crease.operators import graph
from crease.sources.tables import Tables


def dense_scores(edges, damping=0.85):
    ids = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    ix = {p: i for i, p in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[ix[s], ix[d]] += x
    out = w.sum(1)
    p = np.zeros((n, n))
    p[out > 0] = w[out > 0] / out[out > 0, None]
    p[out == 0] = 1.0 / n
    a = np.eye(n) - damping * p.T
    score = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(ids, score / score.sum()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_solve_the_stationary_equations(spark, folder):
    import os

    t = Tables.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    got = {r.player_id: r.score for r in graph.dismissal_network_rank(t).collect()}
    edges = [(r.src, r.dst, r.w) for r in graph.dismissal_edges(t).collect()]
    expected = dense_scores(edges)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-12
    for player, score in expected.items():
        assert abs(got[player] - score) < 1e-12


def test_small_graph_with_dangling_node_and_cycle(spark):
    # Made-up edges: 1 and 2 dismiss each other (a periodic pair), 3 only points into them,
    # 4 is a bowler who was never dismissed (no out-edges).
    rows = [(1, 2, 3.0), (2, 1, 1.0), (3, 1, 1.0), (3, 4, 2.0), (1, 4, 1.0)]
    edges = spark.createDataFrame(rows, "src long, dst long, w double")
    got = {r.player_id: r.score for r in graph.stationary_scores(edges).collect()}
    expected = dense_scores(rows)
    for player, score in expected.items():
        assert abs(got[player] - score) < 1e-12
