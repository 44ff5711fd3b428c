import hashlib

import numpy as np
import pytest

from tillhouse.llm import centroids, queries as Q


def lloyd(rows, k, rounds, seed):
    """Clusters and centroids by plain arithmetic on (id, whole numbers)."""
    first = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), x) for i, x in rows)[:k]
    centres = [list(x) for _, x in first]

    def assign(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        found = [assign(x)[1] for _, x in rows]
        for n in range(len(centres)):
            members = [x for (_, x), c in zip(rows, found) if c == n]
            if members:
                centres[n] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, assign(x)[1], assign(x)[0]) for i, x in rows), centres


def whole(v):
    return [int(np.floor(1024.0 * float(np.float32(x)))) for x in v]


@pytest.mark.parametrize("block", [3, 4096])
def test_equals_plain_arithmetic(spark, monkeypatch, block):
    monkeypatch.setattr(centroids, "BLOCK", block)
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(size=3)]) for i in range(60)] + [(i, [0.5, -0.25, 0.125]) for i in range(70, 90)]
    odd = [(100, None), (101, [1.0, None, 0.0]), (102, [float("nan"), 1.0, 1.0]), (103, [float("inf")] * 3), (None, [9.0] * 3),
           (104, [2.0]), (105, [])]
    repeated = rows + rows[:5]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in repeated + odd], "vec_id long, embedding array<float>, cluster int").repartition(5)
    found, centres = centroids.cluster(vectors, k=5, rounds=4, width=3)
    expected, expected_centres = lloyd([(i, whole(v)) for i, v in repeated], 5, 4, 3)
    assert sorted(map(tuple, found.collect())) == expected
    assert centres.tolist() == expected_centres


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster(empty, width=2)[0].count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert sorted(r.distance for r in centroids.cluster(two, width=2)[0].collect()) == [0, 0]


def test_far_vectors_keep_their_distances(spark):
    rows = [(1, [1e30] * 64), (2, [-1e30] * 64), (3, [0.0] * 64)]
    found, _ = centroids.cluster(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=1, rounds=0)
    assert all(r.distance >= 0 for r in found.collect())


def test_query_over_whole_table(spark, sf001):
    rows = [(r.vec_id, whole(r.embedding)) for r in Q.table(spark, sf001, "embeddings").collect()]
    expected, centres = lloyd(rows, 8, 10, 3)
    by_cluster = {}
    for _, c, d in expected:
        by_cluster[c] = by_cluster.get(c, 0) + d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert sorted(map(tuple, Q.clustered_vectors(spark, sf001).collect())) == [
        (i, c, d, by_cluster[c], sum(by_cluster.values()), digests[c]) for i, c, d in expected]
