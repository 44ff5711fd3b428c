"""Clustering around centroids with lookup tables instead of arithmetic on vectors.

Vectors are whole numbers, so each dimension holds few different values. They are stored once in
blocks: for every dimension the values that occur, and for every vector their places. Each round
tabulates the squared difference of every occurring value and every centroid; a distance is then a
sum of table entries. Blocks are independent, and a round returns one sum per centroid and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.storage import map_batches, stored
from tillhouse.llm.vectors import usable_vectors, whole_numbers

SCALE = 1024
BLOCK = 4096  # vectors stored together


def _encode(ids: np.ndarray, x: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Ids, number of values by dimension, the values, and the place of every entry among them."""
    found = [np.unique(x[:, d], return_inverse=True) for d in range(x.shape[1])]
    places = np.array([p for _, p in found], np.uint16)  # a block has at most 4096 values a dimension
    return (ids.astype(np.int64).tobytes(), np.array([len(v) for v, _ in found], np.int64).tobytes(),
            np.concatenate([v for v, _ in found]).tobytes(), places.tobytes())


class Block:
    """One stored block, decoded for a round."""

    def __init__(self, ids: bytes, sizes: bytes, values: bytes, places: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.values = np.split(np.frombuffer(values, np.int64), np.cumsum(np.frombuffer(sizes, np.int64))[:-1])
        self.places = np.frombuffer(places, np.uint16).reshape(len(self.values), len(self.ids))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector (ties: the smaller number) and its squared distance."""
        distances = np.zeros((len(self.ids), len(centroids)), np.int64)
        for d, (values, places) in enumerate(zip(self.values, self.places)):
            table = (values[:, None] - centroids[:, d]) ** 2
            distances += table[places]
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """By centroid the number of its vectors and their sum."""
        out = np.zeros((k, 1 + len(self.values)), np.int64)
        out[:, 0] = np.bincount(cluster, minlength=k)
        for d, (values, places) in enumerate(zip(self.values, self.places)):
            np.add.at(out[:, 1 + d], cluster, values[places])
        return out


def _stored_blocks(batches) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield Block(*[batch.column(c)[row].as_py() for c in range(4)])


def first_centroids(vectors: DataFrame, k: int, seed: int, width: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes under ``seed``; fewer if there are fewer."""
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(chance, "v").limit(k).select("v").toArrow().combine_chunks()
    return whole_numbers(rows.column(0).combine_chunks(), width, SCALE)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, width: int = 64, id_col: str = "vec_id",
            vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``id_col``, ``cluster`` and ``distance`` (squared) of every vector, and the final centroids.

    Components count as floor(1024 * x). A round moves every centroid to the floor of its vectors'
    mean; one without vectors stays. Only vectors of ``width`` components, none null or non-finite,
    take part; those without an id do not. Repeated rows count as often as they occur. Without vectors
    the result is empty.
    """
    v = usable_vectors(vectors, id_col, vector_col).where((F.size("v") == width) & F.col("id").isNotNull())
    centroids = first_centroids(v, k, seed, width)
    k = len(centroids)

    def encode(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                block = _encode(part.column(0).to_numpy(), whole_numbers(part.column(1), width, SCALE))
                yield pa.RecordBatch.from_arrays([pa.array([b]) for b in block], names=["ids", "sizes", "v", "places"])

    blocks = stored(map_batches(v, encode, "ids binary, sizes binary, v binary, places binary"), "vector-blocks")

    for _ in range(rounds if k else 0):
        def sums(batches, centroids=centroids) -> Iterator:
            import pyarrow as pa

            total = np.zeros((k, 1 + width), np.int64)
            for block in _stored_blocks(batches):
                total += block.sums(block.nearest(centroids)[0], k)
            places = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], names=["place", "total"])

        total = np.zeros(k * (1 + width), np.int64)
        for place, s in map_batches(blocks, sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
            total[place] = s
        total = total.reshape(k, 1 + width)
        some = total[:, 0] > 0
        centroids = centroids.copy()
        centroids[some] = total[some, 1:] // total[some, :1]

    def assign(batches) -> Iterator:
        import pyarrow as pa

        for block in _stored_blocks(batches):
            nearest, distance = block.nearest(centroids)
            yield pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             names=[id_col, "cluster", "distance"])

    return map_batches(blocks, assign, f"{id_col} long, cluster int, distance long"), centroids
