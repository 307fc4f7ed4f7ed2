import numpy as np
import pytest

from sparkforum.llm import vantage_trees
from sparkforum.llm.vantage_trees import near_embeddings, near_vectors
from sparkforum.sources.tables import read_table


def _nearest(vectors, queries, k):
    """Every pair compared, as {query: [(id, score), ...]}."""
    result = {}
    for q, a in queries:
        scored = sorted((-float((np.array(a) * np.array(b)).sum()), i) for i, b in vectors if i != q)
        result[q] = [(i, -s) for s, i in scored[:k]]
    return result


def _found(df):
    result = {}
    for r in df.orderBy("query_id", "rank").collect():
        result.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(result[r["query_id"]])
    return result


def _same(got, want):
    assert {q: [i for i, _ in hits] for q, hits in got.items()} == {q: [i for i, _ in hits] for q, hits in want.items() if hits}
    for q, hits in got.items():
        assert [s for _, s in hits] == pytest.approx([s for _, s in want[q]], rel=1e-12)


def test_factor_one_is_exact_with_clusters_copies_and_any_length(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "SHARD_ROWS", 150)
    monkeypatch.setattr(vantage_trees, "QUERY_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 5))
    points = (centres[rng.integers(8, size=700)] + 0.05 * rng.normal(size=(700, 5))) * rng.uniform(0.1, 9, size=(700, 1))
    points[100:160] = points[100]  # more copies than k, which tie
    vectors = [(i, [float(c) for c in p]) for i, p in enumerate(points)]
    df = spark.createDataFrame([(*v, "x", 1) for v in vectors], "vec_id long, v array<double>, rank string, score int")
    _same(_found(near_vectors(df, df.where("vec_id % 20 = 0"), 10, factor=1)), _nearest(vectors, vectors[::20], 10))


def test_pruning_saves_comparisons_in_clusters():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 6))[rng.integers(40, size=6000)] + 0.01 * rng.normal(size=(6000, 6))
    tree = vantage_trees.grow(np.arange(6000), points)
    compared = [vantage_trees.Found(np.arange(10), points[:10], 5).search(tree, factor) for factor in (1, 3)]
    assert compared[1] <= compared[0] < 6000 * 10 / 2


def test_odd_rows(spark):
    rows = [(20, [1.0, 0.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [0.0, 0.0]), (5, []), (6, [3.0]), (7, [-1.0, 5.0]),
            (None, [9.0, 9.0]), (40, [0.0, 0.0]), (60, [2.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>")
    got = _found(near_vectors(df, df.where("vec_id % 20 = 0"), 3))
    assert got == {20: [(6, 3.0), (60, 2.0), (7, -1.0)], 60: [(7, 8.0), (6, 6.0), (20, 2.0)]}
    assert near_vectors(df.limit(0), df.limit(0), 3).collect() == []
    assert near_vectors(df.where("vec_id = 20"), df.where("vec_id = 20"), 3).collect() == []


def test_recall_on_embeddings(spark, small_dir):
    vectors = [(r[0], r[1]) for r in read_table(spark, small_dir, "embeddings").select("vec_id", "embedding").collect()]
    want, got = _nearest(vectors, [v for v in vectors if v[0] % 20 == 0], 20), _found(near_embeddings(spark, small_dir))
    share = [len({i for i, _ in got[q]} & {i for i, _ in hits}) / len(hits) for q, hits in want.items()]
    assert np.mean(share) >= 0.95
