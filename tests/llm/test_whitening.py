"""Whitened embeddings against numpy's own eigenvectors, with odd vectors among them."""

import tempfile

import numpy as np
import pytest

from panelcast.llm import queries, whitening


def frame(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")


def fit(table, components=8):
    return whitening.fit_whitening(table, tempfile.mkdtemp(prefix="panelcast-white-") + "/blocks", components=components)


def test_directions_and_coordinates_equal_the_eigenvectors(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((400, 12)) @ draw.standard_normal((12, 12)) + 1e5
    odd = [None, [], [1.0, None] + [0.0] * 10, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    table = frame(spark, [*x.tolist(), *odd])
    model = fit(table, 5)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    assert model.n == 400 and np.allclose(model.variances, values, rtol=1e-10)
    assert np.allclose(model.explained, values / np.trace(centred.T @ centred / 400), rtol=1e-10)
    assert model.identity_error < 1e-9
    rows = {r.vec_id: r.whitened for r in whitening.whiten(table, model).collect()}
    assert len(rows) == 406 and all(rows[i] is None for i in range(400, 406))
    expected = centred @ (vectors * np.sign((vectors.T * model.directions).sum(axis=1))) / np.sqrt(values)
    assert np.allclose([rows[i] for i in range(400)], expected, atol=1e-8)


def test_few_directions(spark):
    # Three points on a line, one of them twice; the other directions have no variance.
    line = fit(frame(spark, [[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [2.0, 4.0, 6.0], [4.0, 8.0, 12.0]]))
    assert len(line.variances) == 1 and line.explained[0] == pytest.approx(1)
    same = fit(frame(spark, [[1.0, 2.0]] * 3))
    assert len(same.variances) == 0
    assert [r.whitened for r in whitening.whiten(frame(spark, [[1.0, 2.0]]), same).collect()] == [[]]
    assert fit(frame(spark, [])) is None and fit(frame(spark, [None, []])) is None


def test_equal_variances_are_all_found(spark):
    cube = [[float(a), float(b), float(c)] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    model = fit(frame(spark, cube))
    assert np.allclose(model.variances, [1, 1, 1]) and np.allclose(model.directions @ model.directions.T, np.eye(3))


def test_named_query(spark, odd_tables):
    rows = queries.whitened_embeddings(spark, odd_tables).collect()
    table = spark.read.parquet(f"{odd_tables}/embeddings.parquet").collect()
    x = [np.floor(1024 * np.array(r.embedding, float)).astype(int) + 100_000 for r in table if r.embedding is not None and np.isfinite(np.array(r.embedding, float)).all()]
    n, sums = len(x), sum(x)
    assert len(rows) == 8 * n and {r.n for r in rows} == {n}
    assert sorted(r.deviation for r in rows if r.component == 1) == sorted(int(((n * v - sums) ** 2).sum()) for v in x)
    assert max(r.identity_error for r in rows) < 1e-9
