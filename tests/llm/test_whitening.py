"""Whitening against a direct eigendecomposition of small tables."""

from __future__ import annotations

import numpy as np
import pytest

from starlane.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "extra") for i, v in enumerate(vectors)], SCHEMA)


def test_matches_the_eigenvectors_of_the_covariance(spark):
    noise = np.random.default_rng(3)
    vectors = (noise.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.25]).astype("float32")
    vectors = np.vstack([vectors, vectors[:40]])  # repeated vectors count once in the fit
    rows = whitening.whiten_vectors(_table(spark, vectors.tolist()).repartition(5)).collect()
    grid = np.floor(vectors.astype(float) * 256).astype(int)
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 4 * len(vectors)
    for component in range(1, 5):
        mine = sorted((r for r in rows if r["component"] == component), key=lambda r: r["vec_id"])
        expected = (grid - sums / n) @ directions[:, -component] / np.sqrt(variances[-component])
        got = np.array([r["whitened"] for r in mine])
        assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-9)
        assert mine[0]["explained"] == pytest.approx(variances[-component] / variances.sum(), rel=1e-9)
        assert [r["deviation"] for r in mine] == ((grid * n - sums) ** 2).sum(axis=1).tolist()
        assert all(r["n"] == n and r["identity_error"] < 1e-9 for r in mine)


def test_odd_vectors_and_dependent_dimensions(spark):
    vectors = [[1.0, 2.0, 0.0], [2.0, 4.0, 0.0], [4.0, 8.0], None, [1.0, None, 2.0], [float("nan")] * 3,
               [float("inf"), 0.0, 0.0], []]
    rows = whitening.whiten_vectors(_table(spark, vectors)).collect()
    # Short vectors are filled with zeros; all vectors lie on one line, so there is one component.
    assert sorted((r["vec_id"], r["component"]) for r in rows) == [(0, 1), (1, 1), (2, 1), (7, 1)]
    assert sum(r["whitened"] for r in rows) == pytest.approx(0, abs=1e-6)
    assert np.mean([r["whitened"] ** 2 for r in rows]) == pytest.approx(1, abs=1e-6)


def test_tables_without_variance_give_no_rows(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 3):
        assert whitening.whiten_vectors(_table(spark, vectors)).collect() == []


def test_very_large_entries_have_no_exact_deviation(spark):
    rows = whitening.whiten_vectors(_table(spark, [[1e12, 0.0], [0.0, 3.0], [2.0, 1.0]]), components=1).collect()
    assert [r["deviation"] for r in rows] == [None] * 3 and all(np.isfinite(r["whitened"]) for r in rows)
