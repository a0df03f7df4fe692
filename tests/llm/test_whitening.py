"""Whitening against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from chainrisk.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def _table(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def _check(found, vectors: dict[int, list[float]], components: int) -> None:
    """Compare with the eigenvectors of the covariance of the distinct integer vectors."""
    x = {k: np.floor(64 * np.array(v, np.float32).astype(float)).astype(np.int64) + 1_000_000 for k, v in vectors.items()}
    distinct = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    gaps = (n * distinct - sums) / n
    values, directions = np.linalg.eigh(gaps.T @ gaps / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    assert sorted((r.vec_id, r.component) for r in found) == sorted((k, i + 1) for k in vectors for i in range(components))
    signs = {}
    for row in found:
        gap, i = n * x[row.vec_id] - sums, row.component - 1
        expected = gap @ directions[:, i] / n / np.sqrt(values[i])
        if abs(expected) > 1e-6:
            signs.setdefault(i, np.sign(expected * row.whitened))
        assert abs(row.whitened - signs.get(i, 1) * expected) < 1e-8
        assert (row.n, row.deviation) == (n, int((gap * gap).sum()))
        assert row.explained == pytest.approx(values[i] / (np.trace(gaps.T @ gaps) / n), rel=1e-9)
        assert 0 <= row.identity_error < 1e-9


def test_components_are_those_of_the_covariance(spark, tmp_path):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) * np.geomspace(1, 1e-2, 20) + 5
    vectors = {i: row.tolist() for i, row in enumerate(mixed)}
    vectors |= {1000 + i: vectors[0] for i in range(200)}  # counts once in the fit
    nothing = [(-1, None, "a"), (-2, [], "b"), (-3, [float("nan")] * 20, None), (-4, [None] + [1.0] * 19, "c"), (-5, [float("-inf")] * 20, "")]
    tables = _table(spark, tmp_path, [(k, v, "kept") for k, v in vectors.items()] + nothing)
    _check(whitening.whitened_embeddings(spark, tables).collect(), vectors, 16)


def test_dependent_dimensions_give_fewer_components(spark, tmp_path):
    rng = np.random.default_rng(3)
    base = rng.integers(-50, 50, (40, 3)) / 64
    wide = np.concatenate([base, base[:, :2], np.full((40, 2), 0.5)], axis=1)
    vectors = {i: row.tolist() for i, row in enumerate(wide)}
    tables = _table(spark, tmp_path, [(k, v, None) for k, v in vectors.items()])
    _check(whitening.whitened_embeddings(spark, tables).collect(), vectors, 3)


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_tables_without_variance_give_no_rows(spark, tmp_path, rows):
    assert whitening.whitened_embeddings(spark, _table(spark, tmp_path, rows)).collect() == []


def test_vectors_of_different_lengths_are_an_error(spark, tmp_path):
    tables = _table(spark, tmp_path, [(1, [1.0, 2.0], ""), (2, [1.0], "")])
    with pytest.raises(ValueError, match="from 1 to 2 dimensions"):
        whitening.whitened_embeddings(spark, tables)
