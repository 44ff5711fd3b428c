import numpy as np
import pytest

from tillhouse.llm import queries as Q, whitening
from tillhouse.llm.bidiagonal import principal_directions, squared_values, bidiagonalise


def expected_components(x, count):
    """Covariance eigenvectors of whole numbers, by the dense solver."""
    x = np.array(x, np.int64)
    centred = (len(x) * x - x.sum(axis=0)) / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    return values[:count] / values.sum(), centred @ vectors[:, :count] / np.sqrt(values[:count])


def check(got, ids, x, count):
    explained, w = expected_components(x, count)
    n, total = len(x), np.array(x).sum(axis=0)
    deviation = {i: sum(int(n * a - s) ** 2 for a, s in zip(row, total)) for i, row in zip(ids, x)}
    for c in range(1, count + 1):
        mine = {r.vec_id: r.whitened for r in got if r.component == c}
        assert sorted(mine) == sorted(ids)
        column = np.array([mine[i] for i in ids])
        sign = np.sign(column @ w[:, c - 1])
        assert np.allclose(column * sign, w[:, c - 1], atol=1e-6)
    for r in got:
        assert r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error <= 1e-4
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-6)


def whole(v):
    return [int(np.floor(1024.0 * float(np.float32(x)))) + 100_000 for x in v]


def test_equals_the_dense_solver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_AT_ONCE", 7)
    monkeypatch.setattr(whitening, "FACTORS_AT_ONCE", 2)
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=6) * [9, 5, 3, 2, 1, 0.5]]) for i in range(90)]
    odd = [(100, None), (101, [1.0, None]), (102, [float("nan")] * 6), (103, [float("inf")] * 6)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, n int").repartition(9)
    got = whitening.whiten(vectors, 4).collect()
    check(got, [i for i, _ in rows], [whole(v) for _, v in rows], 4)


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0


@pytest.mark.parametrize("kind", ["plain", "graded", "equal", "rank", "diagonal", "zero rows"])
def test_directions_of_hard_matrices(kind):
    draw = np.random.default_rng(4)
    q, _ = np.linalg.qr(draw.normal(size=(40, 12)))
    p, _ = np.linalg.qr(draw.normal(size=(12, 12)))
    scales = {"plain": np.arange(12, 0, -1.0), "graded": 10.0 ** -np.arange(12), "equal": np.array([5.0] * 6 + [1.0] * 6),
              "rank": np.array([3.0, 2.0, 1.0] + [0.0] * 9), "diagonal": np.arange(12, 0, -1.0), "zero rows": np.arange(12, 0, -1.0)}[kind]
    a = np.diag(scales) if kind == "diagonal" else q @ np.diag(scales) @ p
    if kind == "zero rows":
        a[5:] = 0
    r = np.linalg.qr(a, mode="r")
    true = np.linalg.svd(r, compute_uv=False) ** 2
    diagonal, above, _ = bidiagonalise(r)
    assert np.allclose(squared_values(diagonal, above), true, rtol=1e-9, atol=1e-13 * true[0])
    values, directions = principal_directions(r, 8)
    assert np.allclose(values, true[:len(values)], rtol=1e-9)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-9)
    assert np.allclose(r.T @ (r @ directions), directions * values, atol=1e-9 * true[0])


def test_query_over_whole_table(spark, sf001):
    rows = Q.table(spark, sf001, "embeddings").collect()
    check(Q.whitened_vectors(spark, sf001).collect(), [r.vec_id for r in rows], [whole(r.embedding) for r in rows], 8)
