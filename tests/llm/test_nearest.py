import duckdb
import numpy as np
import pytest

from tillhouse.llm import nearest, queries as Q


def brute_force(queries, rows, k):
    whole = {}
    usable = [(i, [int(np.floor(1024.0 * x)) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    for q, a in [(i, v) for i, v in usable if i in queries]:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
        whole[q] = [(i, -s) for s, i in scores[:k]]
    return whole


@pytest.mark.parametrize("groups_of", [1, 20_000])
def test_odd_vectors(spark, monkeypatch, groups_of):
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", groups_of)
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(size=3)]) for i in range(40)] + [(i, [0.5, 0.25, 0.125]) for i in range(50, 70)]
    rows += [(100, None), (101, [1.0, None, 0.0]), (102, [float("nan"), 1.0, 1.0]), (103, [float("inf")] * 3), (None, [9.0] * 3), (104, [2.0]), (105, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int").repartition(5)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    got = {}
    for r in nearest.top_k(vectors.where("vec_id % 7 = 0"), vectors, 4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert got == brute_force({i for i, _ in rows if i is not None and i % 7 == 0}, rows, 4)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert nearest.top_k(empty, one).count() == nearest.top_k(one, empty).count() == nearest.top_k(one, one).count() == 0


def test_products_stay_exact_beyond_doubles():
    a, b = np.array([[2.0**40, 1.0]]), np.array([[2.0**20, 3.0], [2.0**30, 0.0]])
    assert [int(x) for x in nearest.products(a, b)[0]] == [2**60 + 3, 2**63 - 1]


def test_query_equals_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{sf001}/embeddings.parquet')")
    assert sorted(map(tuple, Q.nearest_vectors(spark, sf001).collect())) == sorted(con.execute(Q.NEAREST_VECTORS_SQL).fetchall())
