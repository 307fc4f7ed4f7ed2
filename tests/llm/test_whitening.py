from fractions import Fraction

import numpy as np
import pytest

from sparkforum.llm.whitening import eigenvectors, whiten


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, v array<double>, n string, component int")


def test_whitened_values_match_a_plain_calculation(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1000
    rows = [(i, [float(c) for c in v], "x", 0) for i, v in enumerate(vectors)]
    odd = [(900, None, "x", 0), (901, [1.0, None, 2.0, 3.0, 4.0, 5.0], "x", 0), (902, [float("nan")] * 6, "x", 0), (903, [float("inf")] * 6, "x", 0)]
    got = whiten(_frame(spark, rows + rows[:2] + odd), 4).toPandas()
    x = np.floor(np.vstack([vectors, vectors[:2]]) * 64)
    assert len(got) == 4 * len(x) and set(got["n"]) == {len(x)} and set(got["component"]) == {1, 2, 3, 4}

    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    for c in range(4):
        part = got[got["component"] == c + 1].sort_values(["vec_id"])
        want = white[np.argsort(list(range(300)) + [0, 1], kind="stable"), c]
        sign = np.sign(want[0] * part["whitened"].iloc[0])
        np.testing.assert_allclose(part["whitened"] * sign, want, rtol=1e-9, atol=1e-10)
        np.testing.assert_allclose(part["explained"], values[c] / values.sum(), rtol=1e-10)
    assert got["identity_error"].max() < 1e-9

    sums = [sum(int(c) for c in x[:, j]) for j in range(6)]
    exact = {i: sum((len(x) * int(c) - s) ** 2 for c, s in zip(x[i], sums)) for i in range(300)}
    assert dict(zip(got["vec_id"], got["deviation"])) == exact


def test_fewer_vectors_than_components_empty_and_equal_rows(spark):
    two = whiten(_frame(spark, [(1, [0.0, 1.0, 2.0], "", 0), (2, [1.0, 1.0], "", 0)])).orderBy("vec_id", "component").collect()
    assert [r["component"] for r in two] == [1, 2, 3] * 2
    assert [abs(r["whitened"]) if r["whitened"] is not None else None for r in two] == [pytest.approx(1), None, None] * 2
    same = whiten(_frame(spark, [(1, [5.0, 5.0], "", 0)] * 3)).collect()
    assert len(same) == 6 and {(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in same} == {(3, 0, None, None, None)}
    assert whiten(_frame(spark, [])).collect() == []
    assert whiten(_frame(spark, [(1, [], "", 0), (2, None, "", 0)])).collect() == []


def test_deviation_is_exact_where_it_fits_and_null_beyond(spark):
    rows = whiten(_frame(spark, [(1, [0.0], "", 0), (2, [3e7], "", 0), (3, [1e300], "", 0)])).collect()
    assert {r["vec_id"]: r["deviation"] for r in rows} == {1: (64 * 30_000_000) ** 2, 2: (64 * 30_000_000) ** 2}
    rows = whiten(_frame(spark, [(1, [0.0], "", 0), (2, [3e9], "", 0)])).collect()
    assert {r["deviation"] for r in rows} == {None}


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), np.repeat([5.0, 2.0, 1.0], [10, 20, 10]), 1 + np.arange(40) * 1e-9,
    np.concatenate([10.0 ** -np.arange(20), 3 + np.arange(20) * 1e-7]), np.ones(40)], ids=["spread", "equal", "cluster", "mixed", "one"])
def test_eigenvectors_reach_double_precision(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, x = eigenvectors(a)
    np.testing.assert_allclose(found, np.sort(values)[::-1], atol=1e-13 * values.max())
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-13
    assert np.abs(a @ x - x * found).max() < 1e-13 * values.max()


def test_refinement_is_needed_and_exact_for_known_fractions():
    a = np.array([[2.0, 1.0], [1.0, 2.0]])
    values, x = eigenvectors(a)
    assert values == pytest.approx([3, 1], abs=1e-15) and float(Fraction(x[0, 0] ** 2)) == pytest.approx(0.5, abs=1e-15)
