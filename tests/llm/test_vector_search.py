"""Vector search against all inner products."""

import numpy as np
import pytest

from tarmac.llm import vector_search as vs


@pytest.mark.parametrize("ring, together", [(4096, 16), (7, 1)])
def test_equals_all_products(spark, monkeypatch, ring, together):
    monkeypatch.setattr(vs, "RING", ring)
    monkeypatch.setattr(vs, "QUERIES", ring)
    monkeypatch.setattr(vs, "_PACKS_TOGETHER", together)
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.2, (400, 8))
    x[100:180] = x[100]  # made-up copies: ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None), (420, [1.0, None] * 4), (440, [float("nan")] * 8), (460, [float("inf")] * 8), (480, [1.0, 2.0]), (500, []),
             (None, [0.1] * 8), (520, [1e7] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 as pivot")
    vectors = vs.whole_vectors(df, 64)
    got = {}
    for r in vs.top_products(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [int(np.floor(64 * c)) for c in v] for i, v in rows[:400] + [rows[-1]]}
    want = {}
    for q in [i for i in whole if i % 20 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        want[q] = [(i, -s) for s, i in scores]
    assert got == want
    assert vs.top_products(vectors.limit(0), vectors).count() == 0


def test_most_pairs_of_clustered_vectors_are_never_joined(spark, monkeypatch):
    monkeypatch.setattr(vs, "RING", 20)
    monkeypatch.setattr(vs, "QUERIES", 10)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1, (8, 12))
    x = np.repeat(centres / np.linalg.norm(centres, axis=1)[:, None], 120, axis=0) + rng.normal(0, 0.003, (960, 12))
    whole = np.floor(1000 * x / np.linalg.norm(x, axis=1)[:, None]).astype(int)
    index = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id bigint, v array<bigint>")
    joined = []
    within_reach = vs._rings_within_reach

    def counted(rings, asked, pivots):
        pairs = within_reach(rings, asked, pivots)
        joined.append(pairs.count() / (rings.count() * asked.count()))
        return pairs

    monkeypatch.setattr(vs, "_rings_within_reach", counted)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vs.top_products(index, index.where("vec_id % 20 = 0"), 5, 24).collect()}
    want = {}
    for q in range(0, 960, 20):
        scores = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert got == want
    assert joined[0] < 0.3
