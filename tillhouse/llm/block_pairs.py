"""Pairs of sets of one group that may be similar, found without writing the group's pairs.

A group is divided into blocks by a hash of its members, and each cell compares one block within
itself or with one other. A task holds two blocks at a time, however large the group is.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.hashing import text_bytes
from tillhouse.llm.storage import map_batches

BLOCK = 2000  # members
PAIRS_AT_ONCE = 1 << 18
SHORTEST, LONGEST = 512, 8192  # bits of a sketch; sets of up to some 6,000 features are told apart by them


def partitions_for(sizes: np.ndarray) -> np.ndarray:
    """256 or more, by size: few features then share a partition."""
    return 1 << np.maximum(8, np.ceil(np.log2(np.maximum(sizes, 1))).astype(int) + 2)


def parities(features: np.ndarray, doc: np.ndarray, bits: np.ndarray) -> list[bytes]:
    """For each set, the parity of its features' number in each of its ``bits`` partitions."""
    ends = np.cumsum(bits)
    flags = np.bincount((ends - bits)[doc] + (features & (bits[doc] - 1).astype(np.uint64)).astype(np.int64), minlength=int(bits.sum())) & 1
    packed = np.packbits(flags.astype(np.uint8), bitorder="little").tobytes()
    return [packed[(e - b) // 8:e // 8] for e, b in zip(ends.tolist(), bits.tolist())]


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of features that two sets don't share, from their parities."""
    x, y, bits = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * min(len(a), len(b))
    for longer in (8 * len(a), 8 * len(b)):
        while longer > bits:  # fold the finer partitions into coarser ones
            longer //= 2
            if len(a) > len(b):
                x = x >> longer ^ x & (1 << longer) - 1
            else:
                y = y >> longer ^ y & (1 << longer) - 1
    return (x ^ y).bit_count()


def sketch_bits(sizes: np.ndarray) -> np.ndarray:
    """Enough partitions that unrelated sets differ in more parities than similar ones may."""
    return np.clip(1 << np.ceil(np.log2(np.maximum(1.4 * sizes, 1))).astype(int), SHORTEST, LONGEST)


def most_difference(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Features that two similar sets may not share, by the sum of their sizes."""
    return sizes * (1 - similarity) / (1 + similarity) + 1e-6


def possible_links(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of keys that share a group, lie in different components and may
    have a Jaccard similarity of ``similarity``.

    ``members`` has ``signature`` (the group), ``key``, ``component`` and ``n`` (the set's size),
    ``sketches`` a ``sketch`` for each ``key``. Two sets differ in at least as many features as
    their sketches differ in parities, so no similar pair is lost.
    """
    mixed = (members.groupBy("signature").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                              (F.min("component") < F.max("component")).alias("mixed")).where("mixed").drop("mixed"))
    rows = members.join(mixed, "signature")
    wanted = sketches.join(rows.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    rows = (rows.join(wanted, "key").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell", F.xxhash64("signature", F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("side", F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block"))))  # -1: compared within itself
    rows = rows.select("cell", "side", "key", "component", "n", "sketch").repartition("cell").sortWithinPartitions("cell")

    def compare(batches) -> Iterator:
        import pyarrow as pa

        for cells in whole_cells(batches):
            for a, b in _pairs_in(cells, similarity):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return map_batches(rows, compare, "a long, b long").distinct()


def whole_cells(batches) -> Iterator:
    """The rows again, with no cell divided between two batches."""
    import pyarrow as pa

    held = None
    for batch in itertools.chain(batches, [None]):
        parts = [b for b in (held, batch) if b is not None and len(b)]
        if not parts:
            continue
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        cell = rows.column("cell").to_numpy()
        before = np.flatnonzero(cell != cell[-1])
        cut = len(rows) if batch is None else int(before[-1]) + 1 if len(before) else 0
        held = rows.slice(cut)
        if cut:
            yield rows.slice(0, cut)


def _folded(sketches) -> np.ndarray:
    """All sketches as the parities of ``SHORTEST`` partitions."""
    data, offsets = text_bytes(sketches)
    out, sizes = np.zeros((len(sketches), SHORTEST // 64), np.uint64), np.diff(offsets)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        same = data[offsets[rows][:, None] + np.arange(size)].view(np.uint64)
        out[rows] = np.bitwise_xor.reduce(same.reshape(len(rows), -1, SHORTEST // 64), axis=1)
    return out


def _pairs_in(rows, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    cell, side, key, component, n = (rows.column(c).to_numpy() for c in ("cell", "side", "key", "component", "n"))
    sketch, coarse = rows.column("sketch").to_pylist(), _folded(rows.column("sketch"))
    ends = np.append(np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell))
    place = np.arange(len(cell))
    later = ends[np.searchsorted(ends, place, side="right")] - place - 1  # rows of the cell behind each row
    total = np.cumsum(later)
    part = total // PAIRS_AT_ONCE
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(cell)]
    for low, high in zip(cuts, cuts[1:]):
        count = later[low:high]
        first = np.repeat(place[low:high], count)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
        kept = ((component[first] != component[second]) & ((side[first] < 0) | (side[first] != side[second]))
                & (np.minimum(n[first], n[second]) >= similarity * np.maximum(n[first], n[second])))
        first, second = first[kept], second[kept]
        most = most_difference(n[first] + n[second], similarity)
        kept = np.bitwise_count(coarse[first] ^ coarse[second]).sum(axis=1) <= most
        first, second, most = first[kept], second[kept], most[kept]
        kept = [least_difference(sketch[a], sketch[b]) <= m for a, b, m in zip(first.tolist(), second.tolist(), most.tolist())]
        first, second = first[np.array(kept, bool)], second[np.array(kept, bool)]
        if len(first):
            pairs = np.unique(np.sort(np.stack([key[first], key[second]], axis=1), axis=1), axis=0)
            yield pairs[:, 0].copy(), pairs[:, 1].copy()
