"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

1. Tasks sum the vectors for the mean.
2. Tasks reduce their centred rows to a triangular factor by QR, block by block; factors are
   stacked and reduced again, a fixed number at a time, until one is left.
3. Its bidiagonal form gives variances and directions (see ``bidiagonal``).
4. Every vector is projected on them.

Entries count as whole numbers, floor(1024 * x) + 100000, so that sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.bidiagonal import principal_directions
from tillhouse.llm.storage import map_batches, stored
from tillhouse.llm.vectors import usable_vectors, whole_numbers

SCALE, OFFSET = 1024, 100_000
ROWS_AT_ONCE = 4096
FACTORS_AT_ONCE = 32
COMPONENTS = 8


def _blocks(batches, width: int) -> Iterator[tuple[object, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part.column(0), whole_numbers(part.column(1), width, SCALE) + OFFSET


def vector_sums(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """The number of vectors and their exact sum."""
    def sums(batches) -> Iterator:
        import pyarrow as pa

        n, total = 0, np.zeros(width, np.int64)
        for _, x in _blocks(batches, width):
            n, total = n + len(x), total + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array([n] * width), pa.array(total)], names=["place", "n", "total"])

    rows = map_batches(vectors, sums, "place long, n long, total long").groupBy("place").agg(F.sum("n"), F.sum("total")).collect()
    total = np.zeros(width, np.int64)
    for place, _, s in rows:
        total[place] = s
    return rows[0][1] if rows else 0, total


def triangular_factor(vectors: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred rows."""
    width = len(total)

    def emit(r: np.ndarray):
        import pyarrow as pa

        square = np.zeros((width, width))
        square[:len(r)] = r
        return pa.RecordBatch.from_arrays([pa.array([square.tobytes()])], names=["r"])

    def reduce_rows(batches) -> Iterator:
        r = np.zeros((0, width))
        for _, x in _blocks(batches, width):
            r = np.linalg.qr(np.vstack([r, (n * x - total) / n]), mode="r")
        yield emit(r)

    def reduce_factors(batches) -> Iterator:
        r = np.zeros((0, width))
        for batch in batches:
            for other in batch.column(0):
                r = np.linalg.qr(np.vstack([r, np.frombuffer(other.as_py()).reshape(width, width)]), mode="r")
        yield emit(r)

    factors = stored(map_batches(vectors, reduce_rows, "r binary"), "factors")
    left = factors.count()
    while left > 1:
        left = -(-left // FACTORS_AT_ONCE)
        factors = stored(map_batches(factors.repartition(left), reduce_factors, "r binary"), "factors")
        left = 1 if left == 1 else factors.count()
    return np.frombuffer(factors.first()[0]).reshape(width, width)


def squared_deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """The exact sum of (n * x - total)^2 of every row; None beyond the range of a long."""
    away = n * x - total
    if len(away) and float(np.abs(away).max()) ** 2 * x.shape[1] < 2**63:
        return (away**2).sum(axis=1).tolist()
    sums = [sum(int(a) ** 2 for a in row) for row in away]
    return [s if s < 2**63 else None for s in sums]


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every vector and component: ``id_col``, ``component`` (from 1), ``n`` (vectors in all),
    ``deviation`` (squared distance from the mean times n squared, exact), ``whitened``,
    ``explained`` (share of the whole variance) and ``identity_error`` (how far the covariance of
    all whitened components is from the identity).

    Null vectors and vectors with a null or non-finite entry are left out; shorter vectors count as
    ending in zeros. Repeated rows count as often as they occur. Components without variance are left
    out, so equal vectors, a single one or an empty table give no rows. A deviation beyond the
    range of a long is null.
    """
    spark = vectors.sparkSession
    v = usable_vectors(vectors, id_col, vector_col)
    width = v.agg(F.max(F.size("v"))).first()[0] or 0
    schema = f"{id_col} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n, total = vector_sums(v, width) if width else (0, np.zeros(0, np.int64))
    r = triangular_factor(v, n, total) if n else np.zeros((0, 0))
    values, directions = principal_directions(r, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    towards = directions / np.sqrt(values / n)

    def project(batches) -> Iterator:
        import pyarrow as pa

        for ids, x in _blocks(batches, width):
            w = ((n * x - total) / n) @ towards
            yield pa.RecordBatch.from_arrays([ids, pa.array(squared_deviations(x, n, total), pa.int64()),
                                              pa.array(list(w), pa.list_(pa.float64()))], names=["id", "deviation", "w"])

    projected = stored(map_batches(v, project, "id long, deviation long, w array<double>"), "whitened")
    m = range(len(values))
    apart = [F.abs(F.covar_pop(F.col("w")[i], F.col("w")[j]) - float(i == j)) for i in m for j in m if i <= j]
    error = max(projected.agg(*[a.alias(f"c{i}") for i, a in enumerate(apart)]).first())
    explained = F.array(*[F.lit(float(e)) for e in values / (r**2).sum()])
    return (projected.select("id", "deviation", F.posexplode("w").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error")))
