"""Cosine join against comparing all pairs."""

import numpy as np

from tessera.llm import vectors
from tests.llm.test_jaccard import smallest_reachable


def test_matches_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 12)) * np.linspace(3, 0.5, 12)
    rows = [b + draw.normal(size=12) * draw.choice([0, 0.1, 0.3, 0.5]) for b in base for _ in range(6)]
    data = [[float(np.float32(v)) for v in r] for r in rows] + [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [7.0]]
    others = [[3.0, 1.0], [1.0, 2.0], [1.0, 2.0], [1.01, 2.0], [-1.0, -2.0], [1.0] * 5, [1.0] * 4 + [1.1], [2.0] * 5, [0.0] * 5]
    first = len(data)
    data += others
    # Vectors of two and of five parts link among themselves only.
    short = [(1, 2), (1, 3), (2, 3), (5, 6), (5, 7), (6, 7)]
    docs = spark.createDataFrame([(i, v, "x") for i, v in enumerate(data)], "vec_id long, embedding array<float>, component string").repartition(3)
    x = np.array(data[: len(rows)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    np.fill_diagonal(close, False)
    top = smallest_reachable(range(len(data)), [*zip(*map(np.ndarray.tolist, np.nonzero(close))), *((first + a, first + b) for a, b in short)])
    for block in (2048, 16):
        monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
        monkeypatch.setattr(vectors, "LEAF_ROWS", block // 4)
        found = {r.vec_id: r for r in vectors.link_vectors(docs).collect()}
        assert {i: r.component_id for i, r in found.items()} == top
        assert [found[i].n_links for i in range(len(rows))] == close.sum(1).tolist()
        assert all(found[i].n_links == 0 for i in range(len(rows), first))
        assert [found[first + i].n_links for i in range(len(others))] == [0, 2, 2, 2, 0, 2, 2, 2, 0]
    assert vectors.link_vectors(docs.limit(0)).count() == 0
