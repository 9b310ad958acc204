"""Whitening, against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from tradeledger.llm.whitening import eigen, orthogonal_columns, pivoted_cholesky, whiten


def test_decomposition_matches_numpy():
    rng = np.random.default_rng(3)
    for size, rank in ((1, 1), (5, 5), (12, 7), (31, 31)):
        half = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-3, 3, rank)
        matrix = half @ half.T
        factor, order = pivoted_cholesky(matrix)
        assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix[order][:, order])
        columns = orthogonal_columns(factor)
        assert np.allclose(columns.T @ columns, np.diag((columns ** 2).sum(axis=0)))
        values, vectors = eigen(matrix)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9)
        assert np.allclose(vectors * values @ vectors.T, matrix)


def test_whitened_rows_match_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6)) + 1000).tolist()
    rows = [(k, v, "x") for k, v in enumerate(vectors)]
    rows += [(100, vectors[0], "copy"), (101, None, "null"), (102, [None] * 6, "null"), (103, [float("nan")] * 6, "nan"),
             (104, [float("inf")] + [0.0] * 5, "inf"), (105, [1.0], "short"), (106, [], "empty")]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = whiten(data).toPandas()
    assert sorted(found["id"].unique()) == [*range(60), 100]
    assert found.groupby("id").size().eq(4).all() and found["identity_error"].max() < 1e-9

    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    n, sums = len(points), points.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    deviation = ((n * points - sums) ** 2).sum(axis=1)
    for k in range(1, 5):
        part = found[found["component"] == k].sort_values("id").reset_index(drop=True)
        assert part["n"].eq(60).all() and [int(d) for d in part["deviation"][:60]] == deviation.tolist()
        plain = (points - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        got = part["whitened"][:60].to_numpy()
        assert np.allclose(got, plain * np.sign(plain @ got), atol=1e-7)
        assert part["whitened"][60] == pytest.approx(got[0])
        assert part["explained"][0] == pytest.approx(values[-k] / values.sum())


def test_little_to_whiten(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        empty = whiten(spark.createDataFrame(rows, kind))
        assert empty.count() == 0 and empty.columns[:3] == ["id", "component", "n"]
    line = whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 2.0]), (3, [2.0, 4.0])], kind)).collect()
    assert {row["component"] for row in line} == {1} and line[0]["explained"] == pytest.approx(1.0)
    far = whiten(spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 1.0]), (3, [0.0, 0.0])], kind))
    assert far.count() > 0
