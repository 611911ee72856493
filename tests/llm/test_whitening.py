"""Whitened components against a full eigenvalue decomposition."""

import numpy as np
import pytest

from kvflow.llm import whitening

SCHEMA = "id long, v array<long>, component string"


def covariance(kind: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    size = {"tiny": 1, "small": 5}.get(kind, 48)
    rows = rng.normal(size=(300, size)) * np.linspace(1, 3, size)
    if kind == "flat":
        rows[:, 10:] = 0
    if kind == "equal":
        rows = np.vstack([np.eye(size), -np.eye(size)])
    if kind == "steep":
        rows = rows * np.logspace(0, -5, size)
    return np.cov(rows.T, bias=True).reshape(size, size)


@pytest.mark.parametrize("kind", ["tiny", "small", "wide", "flat", "equal", "steep"])
def test_slices_hold_all_largest_eigenvalues(kind):
    matrix = covariance(kind)
    pairs = [whitening.slice_eigenpairs(matrix, *s) for s in whitening.spectrum_slices(matrix, 32)]
    values = np.sort(np.concatenate([v for v, _ in pairs]))[::-1][:32]
    exact = np.linalg.eigvalsh(matrix)[::-1]
    rank = int((exact > exact[0] * 1e-12).sum())
    assert len(values) == min(32, rank) and np.abs(values - exact[: len(values)]).max() < 1e-12 * exact[0]
    vectors = np.hstack([v for _, v in pairs])
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max() < 1e-8


def test_eigenvalues_above_counts_them():
    matrix = covariance("wide")
    exact = np.linalg.eigvalsh(matrix)
    for bound in (-1.0, exact[3] + 1e-6, float(exact.mean()), exact[-1] + 1):
        assert whitening.eigenvalues_above(matrix, bound) == (exact > bound).sum()


def test_whiten_equals_decomposition(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v, "clash") for i, v in enumerate(x.tolist())]
    odd = [(900, None, None), (901, [1, None, 3, 4, 5, 6], None), (902, [1], None), (903, [], None)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), "id", "v", components=4).toPandas()
    assert len(found) == 800 and (found["n"] == 200).all() and found["identity_error"].max() < 1e-10
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 200)
    want = np.abs(centred @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    got = found.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    assert np.abs(np.abs(got) - want).max() < 1e-8
    one = found[found["component"] == 1].set_index("vec_id").sort_index()
    assert one["deviation"].tolist() == [sum((200 * a - s) ** 2 for a, s in zip(v, x.sum(axis=0).tolist())) for v in x.tolist()]
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:4] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [2, 3], ""), (2, [2, 3], "")], [(1, [], "")]])
def test_nothing_to_whiten(spark, rows):
    """No vectors, or vectors that are all equal, have no components."""
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA), "id", "v").count() == 0


def test_repeated_rows_and_keys_count_each(spark):
    rows = [(1, [0, 1], ""), (1, [0, 1], ""), (None, [4, 1], ""), (2, [0, 1], "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "id", "v").collect()
    assert len(found) == 4 and {r["component"] for r in found} == {1} and all(abs(r["explained"] - 1) < 1e-12 for r in found)
