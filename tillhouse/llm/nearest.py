"""Exact top-k search by inner product, with one uniform threshold in three phases.

1. Every task scores its vectors and sends only its few best scores for each query.
2. The k-th best of these is a safe cutoff: k vectors at least reach it. It goes to all tasks,
   which send the entries that reach it, at most k for each query.
3. The entries that remain are ranked exactly.

Scores are whole numbers: components count as ``floor(1024 * x)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from tillhouse.llm.storage import map_batches, stored

SCALE = 1024
QUERIES_AT_ONCE = 20_000  # queries sent to the tasks together; more are searched group by group
SCORES_AT_ONCE = 1 << 22
FIRST_LIST = 3  # scores that a task sends for each query in the first phase
EXACT = 2.0**53


def whole_vectors(column) -> np.ndarray:
    """A matrix of floor(SCALE * x); shorter vectors end in zeros."""
    import pyarrow.compute as pc

    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, limited to the range of a long."""
    n = min(a.shape[1], b.shape[1])
    a, b = a[:, :n], b[:, :n]
    if n * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < EXACT:
        return a @ b.T
    whole = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(whole, -2**63, 2**63 - 1)


class Queries:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]

    def scored(self, batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores (query by vector) of a few vectors at a time; a query's own id scores least."""
        for batch in batches:
            rows = max(1, SCORES_AT_ONCE // max(1, len(self.ids)))
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                ids = part.column(0).to_numpy()
                scores = products(self.vectors, whole_vectors(part.column(1)))
                scores = scores if scores.dtype == object else scores.astype(np.float64)
                for column in np.flatnonzero(np.isin(ids, self.ids)):
                    scores[np.searchsorted(self.ids, ids[column]), column] = -np.inf
                yield ids, scores


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of the k best vectors for every
    query, all if there are fewer; ties go to the smaller id.

    A vector that carries the query's id is no candidate. Null ids, null vectors and vectors
    with a null or non-finite component take no part; shorter vectors count as ending in
    zeros. Query ids are unique; a repeated candidate row counts as often as it occurs.
    Query groups of a fixed size are broadcast, so memory does not grow with the query set.
    """
    def usable(df: DataFrame) -> DataFrame:
        fits = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
        return df.where(F.col(id_col).isNotNull() & fits).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))

    vectors, queries = usable(vectors), stored(usable(queries).dropDuplicates(["id"]), "queries")
    groups = -(-queries.count() // QUERIES_AT_ONCE) or 1
    found = [_search(queries.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == g), vectors, k) for g in range(groups)]
    return reduce(DataFrame.union, found).withColumnRenamed("id", id_col)


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    context = vectors.sparkSession.sparkContext
    rows = queries.toArrow().combine_chunks().to_batches()
    group = Queries(rows[0].column(0).to_numpy(), whole_vectors(rows[0].column(1))) if rows else Queries(np.zeros(0, np.int64), np.zeros((0, 0)))
    sent = context.broadcast(group)

    def first_scores(batches) -> Iterator:
        import pyarrow as pa

        q, best = sent.value, None
        for _, scores in sent.value.scored(batches):
            best = scores if best is None else np.column_stack([best, scores])
            best = -np.sort(-best, axis=1)[:, :FIRST_LIST]
        if best is not None:
            query, _ = np.nonzero(best > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(q.ids[query]), pa.array(best[best > -np.inf].astype(float))], names=["query_id", "score"])

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    lists = map_batches(vectors, first_scores, "query_id long, score double")
    cutoffs = lists.withColumn("n", F.row_number().over(by_score)).where(F.col("n") == k).select("query_id", "score").toPandas()
    cutoff = np.full(len(group.ids), -np.inf)
    cutoff[np.searchsorted(group.ids, cutoffs["query_id"])] = np.nextafter(cutoffs["score"], -np.inf)  # scores over 2**53 were rounded
    safe = context.broadcast(cutoff)

    def entries(batches) -> Iterator:
        import pyarrow as pa

        q, kept = sent.value, [np.zeros(0, np.int64)] * 3  # query's place, score, id
        for ids, scores in q.scored(batches):
            query, column = np.nonzero((scores >= safe.value[:, None]) & (scores > -np.inf))
            new = [query, np.array([min(int(s), 2**63 - 1) for s in scores[query, column]], np.int64), ids[column]]
            kept = [np.concatenate(x) for x in zip(kept, new)]
            order = np.lexsort([kept[2], ~kept[1], kept[0]])  # ~ turns the order round without overflow
            kept = [x[order] for x in kept]
            place = np.arange(len(order)) - np.searchsorted(kept[0], kept[0])
            kept = [x[place < k] for x in kept]
        yield pa.RecordBatch.from_arrays([pa.array(q.ids[kept[0]]), pa.array(kept[2]), pa.array(kept[1])], names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (map_batches(vectors, entries, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
