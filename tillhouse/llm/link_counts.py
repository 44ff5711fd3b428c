"""How many sets of its component each set is similar to, without writing the component's pairs.

Similar sets always lie in one component, so each pair is looked at once, whatever else the two
share. A component is divided into blocks by a hash of its members, and each cell compares one
block within itself or with one other, and returns a number for each member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.block_pairs import whole_cells
from tillhouse.llm.hashing import slices
from tillhouse.llm.storage import map_batches

BLOCK, BLOCK_FEATURES = 1000, 1 << 20  # most members of a block, and features of them all
SPREAD, SMALL = 16, 128  # components beyond SMALL members get up to SPREAD blocks, for as many tasks
SELDOM = 12  # a feature in fewer than one of so many sets is cheaper to count pair by pair
COLUMNS = 4096  # features to a matrix


def link_counts(members: DataFrame, texts: DataFrame, feature_sets: Callable) -> DataFrame:
    """``id`` and ``links``, the number of other members with a Jaccard similarity of 3/4 or more,
    for all members of components with two or more.

    ``members`` has ``id``, ``component`` and ``n`` (the set's size), ``texts`` a ``text`` for each
    ``id``, and ``feature_sets`` makes the sets of a column of texts.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n").alias("features")).where("sets > 1")
    spread = F.least(F.lit(SPREAD), F.ceil(F.col("sets") / SMALL))
    blocks = F.least("sets", F.greatest(spread, F.ceil(F.col("sets") / BLOCK), F.ceil(F.col("features") / BLOCK_FEATURES)))
    rows = members.join(sizes.withColumn("blocks", blocks.cast("int")), "component")
    of_two = rows.where("sets = 2").select("id", F.lit(1).cast("long").alias("links"))
    rows = (rows.where("sets > 2").join(texts, "id").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("side", F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block"))))  # -1: compared within itself
    rows = rows.select("cell", "side", "id", "text").repartitionByRange("cell").sortWithinPartitions("cell")

    def count(batches) -> Iterator:
        import pyarrow as pa

        for cells in whole_cells(batches):
            cell, side = cells.column("cell").to_numpy(), cells.column("side").to_numpy()
            cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
            links = np.zeros(len(cell), np.int64)
            for low, high in zip(cuts, cuts[1:]):
                features, doc, before = [], [], 0
                for part in slices([cells.slice(low, high - low)], "text"):
                    f, d = feature_sets(part.column("text"))
                    features.append(f)
                    doc.append(d + before)
                    before += len(part)
                links[low:high] = similar_members(np.concatenate(features), np.concatenate(doc), side[low:high])
            yield pa.RecordBatch.from_arrays([cells.column("id"), pa.array(links)], names=["id", "links"])

    counted = map_batches(rows, count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    return counted.union(of_two)


def similar_members(features: np.ndarray, doc: np.ndarray, side: np.ndarray) -> np.ndarray:
    """For each set, how many others of the cell are similar to it. Sets of one ``side`` are not
    compared with each other, unless it is negative."""
    n = len(side)
    sizes = np.bincount(doc, minlength=n)
    order = np.lexsort((doc, features))
    features, doc = features[order], doc[order]
    starts = np.flatnonzero(np.append(True, features[1:] != features[:-1]))
    held = np.diff(np.append(starts, len(features)))
    column, held = np.repeat(np.arange(len(held)), held), np.repeat(held, held)
    common = np.zeros((n, n), np.int32)

    seldom = (held > 1) & (held * SELDOM <= n)
    c, d = column[seldom], doc[seldom]
    for gap in range(1, n // SELDOM):
        same = np.flatnonzero(c[gap:] == c[:-gap])
        if not len(same):
            break
        np.add.at(common, (d[same], d[same + gap]), 1)
    common += common.T.copy()

    often = (held > 1) & (held * SELDOM > n)
    c, d = np.unique(column[often], return_inverse=True)[1], doc[often]
    for low in range(0, int(c[-1]) + 1 if len(c) else 0, COLUMNS):
        a, b = np.searchsorted(c, [low, low + COLUMNS])
        matrix = np.zeros((n, int(c[b - 1]) + 1 - low), np.float32)
        matrix[d[a:b], c[a:b] - low] = 1
        common += (matrix @ matrix.T).astype(np.int32)

    similar = 4 * common >= 3 * (sizes[:, None] + sizes - common)
    similar &= (side[:, None] < 0) | (side[:, None] != side)
    np.fill_diagonal(similar, False)
    return similar.sum(axis=1)
