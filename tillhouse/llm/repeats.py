"""Repeated windows of long sequences, found on a sample of their suffixes.

A window of ``size`` symbols is repeated when the same symbols start earlier as well. Looking
at every suffix would multiply the corpus, so each window names one anchor inside it, by its
content alone: equal windows name the same place. The suffixes at the anchors are then grouped by
hashes, step by step, and whatever is alone after a step is dropped:

1. the anchor's gram;
2. all that the anchor's windows can reach on both sides. If these symbols occur earlier, each
   of these windows is repeated;
3. for the rest, at the edges of repeats, the single windows.

Spark groups them by a shuffle each. Sequences never lie in one task together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from tillhouse.llm.hashing import mix, powers, slices
from tillhouse.llm.storage import map_batches, stored

AT_ONCE = 1 << 19  # symbols
INVERSE = np.uint64(pow(int(powers(1)[0]), -1, 1 << 64))


@dataclass(frozen=True)
class Sequences:
    """``split`` gives the symbols of a column's texts as hashes, and where each text begins, with
    the end. ``ranks`` orders the possible anchors, the grams of ``gram`` symbols, by content.
    ``render`` makes the result of a text from flags of the symbols that stay. With
    ``within``, an earlier place in the same text counts too."""
    split: Callable
    ranks: Callable[[np.ndarray, int], np.ndarray]
    render: Callable
    size: int
    gram: int
    within: bool


class Ranges:
    """Hashes of any range of symbols, in constant time each."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(mix(symbols.astype(np.uint64)) * powers(len(symbols)), out=self.sums[1:])
        self.inverse = np.multiply.accumulate(np.full(len(symbols) + 1, INVERSE))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] ^ mix((end - start).astype(np.uint64)))


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        values = best(values[:-step], values[step:])
        step *= 2
    return best(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


def anchors(symbols: np.ndarray, begins: np.ndarray, kind: Sequences) -> np.ndarray:
    """Places of the grams that some window within one text names: those of least rank in it."""
    grams = kind.size - kind.gram + 1
    if len(symbols) < kind.size:
        return np.zeros(0, np.int64)
    edges = np.zeros(len(symbols), np.int32)
    np.add.at(edges, begins[begins < len(symbols)], 1)
    edges = np.cumsum(edges)
    ranks = kind.ranks(symbols, kind.gram)
    least = sliding(ranks, grams, np.minimum)
    least[edges[kind.size - 1:] != edges[:len(least)]] = 0  # a window across two texts names none
    around = np.concatenate([np.zeros(grams - 1, np.uint64), least, np.zeros(grams - 1, np.uint64)])
    return np.flatnonzero((sliding(around, grams, np.maximum) == ranks) & (ranks > 0))


def repeated(docs: DataFrame, kind: Sequences, result: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the repeated windows of every text; the columns are ``id`` and those of ``result``.

    Null texts are empty. Ids order the texts; rows with a null id neither lose anything nor
    count as earlier. An id names one text, so rows that repeat an id are exact copies, and
    they don't count as earlier for each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    reach = kind.size - kind.gram

    def grams(batches) -> Iterator:
        import pyarrow as pa

        for part in slices(batches, "text"):
            symbols, begins = kind.split(part.column("text"))
            ids = part.column("id").to_numpy()
            for low in range(0, len(symbols), AT_ONCE):  # overlapping stretches, so that no long text needs much memory
                first = max(0, low - kind.size)
                stretch = symbols[first:low + AT_ONCE + 2 * kind.size]
                inner = np.unique(np.clip(begins - first, 0, len(stretch)))
                at = anchors(stretch, inner, kind) + first
                at = at[(at >= low) & (at < low + AT_ONCE)]
                doc = np.searchsorted(begins, at, "right") - 1
                left, right = np.minimum(at - begins[doc], reach), np.minimum(begins[doc + 1] - at - kind.gram, reach)
                ranges = Ranges(stretch)
                here = at - first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges.hash(here, here + kind.gram).view(np.int64)),
                     pa.array(mix(ranges.hash(here - left, here + kind.gram + right) ^ (left * 4096 + right).astype(np.uint64)).view(np.int64)),
                     pa.array(ids[doc]), pa.array(at - begins[doc])], names=["gram", "context", "id", "at"])

    def windows(batches) -> Iterator:
        import pyarrow as pa

        for part in slices(batches, "text"):
            symbols, begins = kind.split(part.column("text"))
            if not len(symbols):
                continue
            at, doc = _listed(part.column("open"))
            ids, place = part.column("id").to_numpy(), at + begins[doc]
            order = np.argsort(place, kind="stable")
            place, doc, done = place[order], doc[order], -1
            for group in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place // AT_ONCE)) + 1):  # stretches again
                starts = place[group][:, None] - np.arange(reach + 1)
                inside = (starts >= begins[doc[group]][:, None]) & (starts + kind.size <= begins[doc[group] + 1][:, None])
                starts = np.unique(starts[inside])
                starts = starts[starts > done]  # anchors of the stretch before reach some of these windows too
                if not len(starts):
                    continue
                first, done = starts[0], starts[-1]
                ranges, text = Ranges(symbols[first:done + kind.size]), np.searchsorted(begins, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges.hash(starts - first, starts - first + kind.size).view(np.int64)), pa.array(ids[text]),
                     pa.array(starts - begins[text])], names=["window", "id", "at"])

    def cut(batches) -> Iterator:
        import pyarrow as pa

        for part in slices(batches, "text"):
            symbols, begins = kind.split(part.column("text"))
            change = np.zeros(len(symbols) + 1, np.int32)
            for column, before in (("whole", reach), ("starts", 0)):
                at, doc = _listed(part.column(column))
                np.add.at(change, np.maximum(begins[doc], begins[doc] + at - before), 1)
                np.add.at(change, np.minimum(begins[doc + 1], begins[doc] + at + kind.size), -1)
            stays = np.cumsum(change, dtype=np.int32, out=change)[:-1] == 0
            del symbols, change
            columns = kind.render(part.column("text"), stays, begins)
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=["id", *[c.split()[0] for c in result.split(", ")]])

    named = texts.dropna(subset=["id"])
    earlier = lambda *key: Window.partitionBy(*key).orderBy("id", "at")
    again = (F.col("id") != F.col("first.id")) | (F.lit(kind.within) & (F.col("at") != F.col("first.at")))
    group = Window.partitionBy("gram")
    shared = F.max("id").over(group) != F.min("id").over(group)
    found = (map_batches(named, grams, "gram long, context long, id long, at long").repartition("gram")
             .withColumn("first", F.first(F.struct("id", "at")).over(earlier("gram", "context")))
             .withColumn("shared", (F.count("*").over(group) > 1) if kind.within else shared)
             .withColumn("several", F.max("context").over(group) != F.min("context").over(group))
             .where("shared").select("id", "at", again.alias("again"), "several").where("again OR several"))
    places = stored(found.groupBy("id").agg(F.collect_list(F.when(F.col("again"), F.col("at"))).alias("whole"),
                                            F.collect_list(F.when(~F.col("again"), F.col("at"))).alias("open")), "anchors")
    edges = named.join(places.where(F.size("open") > 0).select("id", "open"), "id")
    single = (map_batches(edges, windows, "window long, id long, at long").repartition("window")
              .withColumn("first", F.first(F.struct("id", "at")).over(earlier("window"))).where(again))
    starts = stored(single.groupBy("id").agg(F.collect_list("at").alias("starts")), "starts")
    return map_batches(texts.join(places.select("id", "whole"), "id", "left").join(starts, "id", "left"), cut, f"id long, {result}")


def _listed(column) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row of each."""
    import pyarrow.compute as pc

    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.int64)
    return values, pc.list_parent_indices(column).to_numpy(zero_copy_only=False).astype(np.int64)
