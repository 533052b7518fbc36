"""Whitened components against a full eigendecomposition."""

import math

import numpy as np
import pytest

from ratingscope.llm.whitening import filtered_subspace, whiten

SCHEMA = "vec_id long, embedding array<float>, x int"


def whitened(spark, vectors):
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    return whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "embedding").orderBy("vec_id", "component").collect()


def test_components_match_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    given = (rng.standard_normal((300, 40)) * np.linspace(2, 0.2, 40)).astype(np.float32)
    vectors = [v.tolist() for v in given] + [given[0].tolist()] * 150 + [None, [math.nan] * 40, [math.inf] * 40, [None] * 40, [1.0] * 3, []]
    found = whitened(spark, vectors)
    x = np.floor(given.astype(float) * 256)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = centred @ directions / np.sqrt(values)
    got = np.array([r["whitened"] for r in found]).reshape(-1, 4)
    assert len(got) == 450
    signs = np.sign((got[:300] * expected).sum(axis=0))
    np.testing.assert_allclose(got[:300] * signs, expected, atol=1e-9)
    np.testing.assert_allclose(got[300:], np.tile(got[0], (150, 1)))
    np.testing.assert_allclose([r["explained"] for r in found[:4]], values / (centred**2).sum() * 300, rtol=1e-9)
    whole = x.astype(int).astype(object)
    distances = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r["deviation"]) for r in found[:1200:4]] == distances.tolist()
    assert found[0]["n"] == 300 and found[0]["identity_error"] < 1e-9


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    spectrum = np.concatenate([[5.0, 1.002, 1.001, 1.0005], np.linspace(1.0, 0.9, 196)])
    matrix = basis * spectrum @ basis.T
    values, vectors = filtered_subspace(lambda block: matrix @ block, 200, 4)
    np.testing.assert_allclose(values, spectrum[:4], rtol=1e-12)
    np.testing.assert_allclose(np.abs((vectors * basis[:, :4]).sum(axis=0)), 1, atol=1e-12)


@pytest.mark.parametrize("vectors, components", [([[1.0, 2.0]] * 5, 0), ([[0.0, 0.0, 1.0], [1.0, 1.0, 1.0]], 1), ([None], 0), ([], 0)])
def test_few_directions_with_variance(spark, vectors, components):
    found = whitened(spark, vectors)
    assert len(found) == components * len(vectors)
    assert [abs(r["whitened"]) for r in found] == pytest.approx([1.0] * len(found))
