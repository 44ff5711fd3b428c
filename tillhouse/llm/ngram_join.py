"""Similarity join on word n-grams with signatures of a partitioned feature domain.

Two documents link when the Jaccard similarity of their n-gram sets is ``SIMILARITY`` or more.
The hashed features are divided into partitions, as many as a set of the size band may have
features. Similar sets differ in a third of the smaller set's size of features at most, so they
agree in all partitions but as many. A set therefore signs with the content of its first
partitions that hold anything, one more than may differ: two similar sets of a band have at
least one such signature in common. Features that many documents share come last in the order
of partitions. They hardly ever make a signature, and nothing is lost, since all sets use the
same order. Sets within reach of the next band sign for it too.

Sets that share a signature are compared with the one of them that shares most. What then still lies in
different components is compared in blocks of a signature's sets. Nearly all pairs are ruled out
there by the parities of their feature counts in a few partitions: two sets differ in at least as
many features as parities. Only pairs that pass are written, and their texts compared. Once the
components are known, the links of each set are counted within its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from tillhouse.llm.block_pairs import least_difference, most_difference, parities, partitions_for, possible_links, sketch_bits
from tillhouse.llm.components import components
from tillhouse.llm.hashing import mix, sequence_hashes, slices, text_bytes, word_hashes
from tillhouse.llm.link_counts import link_counts
from tillhouse.llm.storage import map_batches, stored

WORDS = 5
SIMILARITY = 0.75  # the signatures below are made for it
BAND = 2  # a band's largest size over its smallest
# Features to a partition, by the band's largest size. Sets of the band then fill enough
# partitions: fewer than one in 10**12 does not. In small bands a partition is one feature.
SINGLES, PAIRS = 64, 256
COUNTED_TOGETHER = 1 << 22  # features of a partition; one that is alone among so many is not common
COMMON = 0.001  # share of the documents that makes a feature common


def feature_sets(column) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of every text, sorted within the text, and each text's place in the
    column. With fewer than ``WORDS`` words the whole sequence is the only feature."""
    data, offsets = text_bytes(column)
    hashes, starts, _ = word_hashes(data, offsets, lower=True)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    grams = sequence_hashes(hashes, WORDS)
    inside = doc[:len(grams)] == doc[WORDS - 1:][:len(grams)]
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    whole = [sequence_hashes(hashes[first[d]:first[d + 1]], counts[d])[0] ^ np.uint64(counts[d]) for d in short]
    features = np.concatenate([grams[inside], np.array(whole, np.uint64)])
    doc = np.concatenate([doc[:len(grams)][inside], short])
    order = np.lexsort((features, doc))
    features, doc = features[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (features[1:] != features[:-1]) | (doc[1:] != doc[:-1])
    return features[new], doc[new]


def set_keys(features: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit key of each set; equal sets have equal keys."""
    sizes = np.bincount(doc, minlength=n)
    sums = np.zeros(n, np.uint64)
    if len(doc):
        sums[sizes > 0] = np.add.reduceat(mix(features, 7), (np.cumsum(sizes) - sizes)[sizes > 0])
    return sizes, mix(sums ^ mix(sizes.astype(np.uint64))).view(np.int64)


def signatures(features: np.ndarray, doc: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and the place of the text that each belongs to."""
    if not len(doc):
        return np.zeros(0, np.int64), doc
    sizes = np.bincount(doc)
    frequent = common[np.minimum(np.searchsorted(common, features), len(common) - 1)] == features if len(common) else np.zeros(len(doc), bool)
    own = np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND) + 1e-9).astype(int)  # sizes BAND**b to BAND**(b+1) - 1
    found = []
    for ahead in (0, 1):
        band = own + ahead
        signs = sizes > 0 if not ahead else sizes * 4 >= 3 * BAND**band  # a set in the next band can be similar
        chosen = signs[doc]
        d, f = doc[chosen], features[chosen]
        largest = (BAND ** (band + 1))[d].astype(np.uint64)
        cells = np.where(largest < PAIRS, largest, largest >> np.uint64(1))
        part = np.where(largest < SINGLES, f >> np.uint64(1), ((f >> np.uint64(32)) * cells) >> np.uint64(32))
        part = np.where(frequent[chosen], f >> np.uint64(1) | np.uint64(1 << 63), part)  # common features come last, one by one
        order = np.lexsort((part, d))
        d, f, part = d[order], f[order], part[order]
        new = np.ones(len(d), bool)
        new[1:] = (part[1:] != part[:-1]) | (d[1:] != d[:-1])
        starts = np.flatnonzero(new)
        if not len(starts):
            continue
        d_of = d[starts]
        place = np.arange(len(starts)) - np.searchsorted(d_of, d_of)
        content = mix(np.add.reduceat(mix(f, 11), starts) ^ mix(part[starts] + band[d_of].astype(np.uint64)))
        kept = place <= sizes[d_of] // 3
        found.append((content[kept].view(np.int64), d_of[kept]))
    return tuple(np.concatenate(x) for x in zip(*found))


def linked_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_links: bool = True) -> DataFrame:
    """``id_col``, ``n_features`` (size of its set), ``links`` (all other sets similar to its own) and
    ``component`` (smallest id that links lead to, itself included) for every row. ``links`` is
    left out unless ``count_links``.

    A text without words, null included, has an empty set and is its own component. Rows with
    equal sets are one node of the graph, so copies cost nothing beyond the first pass. Rows
    that repeat an id are judged alike; null ids get a null component unless they link.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def sets(batches) -> Iterator:
        """A row for each text, and one for each feature that is common in this partition."""
        import pyarrow as pa

        seen, rows, waiting = [], 0, []

        def count() -> None:
            values, counts = np.unique(np.concatenate(waiting), return_counts=True)
            seen.append((values[counts > 1], counts[counts > 1]))
            waiting.clear()

        for part in slices(batches, "text"):
            features, doc = feature_sets(part.column("text"))
            sizes, keys = set_keys(features, doc, len(part))
            rows += len(part)
            waiting.append(features)
            if sum(map(len, waiting)) > COUNTED_TOGETHER:
                count()
            fine = parities(features, doc, partitions_for(sizes))
            sketch = parities(features, doc, sketch_bits(sizes))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(keys), pa.array(sizes), pa.array(fine, pa.binary()),
                                              pa.array(sketch, pa.binary()), pa.nulls(len(part), pa.int64())], names=names)
        if waiting:
            count()
        if seen:
            values, place = np.unique(np.concatenate([v for v, _ in seen]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in seen]), len(values)).astype(np.int64)
            often = counts >= COMMON * rows
            values = pa.array(values[often].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(values), pa.int64()), values, pa.array(counts[often]), pa.nulls(len(values), pa.binary()),
                                              pa.nulls(len(values), pa.binary()), pa.array(np.full(len(values), rows))], names=names)

    names = ["id", "key", "n", "parities", "sketch", "rows"]
    first = stored(map_batches(texts, sets, "id long, key long, n long, parities binary, sketch binary, rows long"), "sets")
    rows = first.where("rows IS NULL").select("id", "key", "n")
    nodes = rows.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    # features in a thousandth of all documents: a thousand times the mean size of a set at most
    least = COMMON * rows.count()
    common = first.where("rows IS NOT NULL").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = spark.sparkContext.broadcast(np.sort(common.select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)))

    def sign(batches) -> Iterator:
        import pyarrow as pa

        signed: set[int] = set()  # copies within a partition sign once
        for part in slices(batches, "text"):
            features, doc = feature_sets(part.column("text"))
            _, keys = set_keys(features, doc, len(part))
            fresh = np.zeros(len(part), bool)
            for i, key in enumerate(keys.tolist()):
                fresh[i] = key not in signed
                signed.add(key)
            signature, owner = signatures(features[fresh[doc]], doc[fresh[doc]], frequent.value)
            yield pa.RecordBatch.from_arrays([pa.array(signature), pa.array(keys[owner])], names=["signature", "key"])

    group = Window.partitionBy("signature")
    signed = map_batches(texts, sign, "signature long, key long").repartition("signature")
    shared = signed.withColumn("size", F.count("*").over(group)).withColumn("several", F.min("key").over(group) != F.max("key").over(group))
    # signatures with the same members count as one from here on
    alike = F.xxhash64("size", F.sum(F.col("key").cast("decimal(20,0)")).over(group))
    shared = stored(shared.where("several").select(alike.alias("signature"), "key", "size"), "signatures")
    # the text that others were made from shares more with them than they do with each other
    weight = shared.groupBy("key").agg(F.sum("size").alias("weight"))
    shared = stored(shared.join(weight, "key").withColumn("centre", F.first("key").over(group.orderBy(F.desc("weight"), "key")))
                    .select("signature", "key", "centre").distinct(), "signatures")

    def similar(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Those of the pairs of keys whose sets are similar, as pairs of their nodes' ids, and the texts read for it."""
        a, b = (nodes.select(F.col("key").alias(k), F.col("id").alias(f"{k}_id"), F.col("n").alias(f"{k}_n")) for k in "ab")
        near = pairs.join(a, "a").join(b, "b").where("4 * least(a_n, b_n) >= 3 * greatest(a_n, b_n)").select("a_id", "b_id")
        of = first.where("rows IS NULL").select("id", "n", "parities").dropDuplicates(["id"])
        near = near.join(of.toDF("a_id", "a_n", "a"), "a_id").join(of.toDF("b_id", "b_n", "b"), "b_id").select("a_id", "b_id", "a_n", "b_n", "a", "b")
        near = stored(map_batches(near, can_link, "a_id long, b_id long"), "pairs")
        wanted = near.select(F.col("a_id").alias("id")).union(near.select("b_id")).distinct()
        own = stored(texts.dropna(subset=["id"]).join(wanted, "id", "left_semi").dropDuplicates(["id"]), "texts")
        both = near.join(own.toDF("a_id", "a_text"), "a_id").join(own.toDF("b_id", "b_text"), "b_id")
        return stored(map_batches(both, compare, "a long, b long"), "similar"), own

    def can_link(batches) -> Iterator:
        """Jaccard similarity bounds the features that two sets may not share."""
        import pyarrow as pa

        for part in batches:
            a, b = part.column("a").to_pylist(), part.column("b").to_pylist()
            sizes = part.column("a_n").to_numpy() + part.column("b_n").to_numpy()
            kept = pa.array(np.fromiter(map(least_difference, a, b), np.int64, len(part)) <= most_difference(sizes, SIMILARITY))
            yield pa.RecordBatch.from_arrays([part.column(c).filter(kept) for c in ("a_id", "b_id")], names=["a_id", "b_id"])

    def compare(batches) -> Iterator:
        import pyarrow as pa

        for part in slices(batches, "a_text"):
            (f, d), (g, e) = feature_sets(part.column("a_text")), feature_sets(part.column("b_text"))
            n = len(part)
            sizes = np.bincount(d, minlength=n) + np.bincount(e, minlength=n)
            features, doc = np.concatenate([f, g]), np.concatenate([d, e])
            order = np.lexsort((features, doc))
            features, doc = features[order], doc[order]
            twice = (features[1:] == features[:-1]) & (doc[1:] == doc[:-1])
            common = np.bincount(doc[1:][twice], minlength=n)
            linked = pa.array(100 * common >= 75 * (sizes - common))
            yield pa.RecordBatch.from_arrays([part.column(c).filter(linked) for c in ("a_id", "b_id")], names=["a", "b"])

    tried = stored(shared.where("key != centre").select(F.least("centre", "key").alias("a"), F.greatest("centre", "key").alias("b")).distinct(), "tried")
    links, read = similar(tried)
    found = components(links)
    own = nodes.join(found, nodes["id"] == found["node"], "left").select("key", "n", F.coalesce("component", "id").alias("component"))
    members = stored(shared.select("signature", "key").join(own, "key"), "members")
    rest = possible_links(members, first.where("rows IS NULL").select("key", "sketch"), SIMILARITY)
    more, read_later = similar(rest.join(tried, ["a", "b"], "left_anti"))
    found = components(links.union(more))
    groups = nodes.join(found, nodes["id"] == found["node"], "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    columns = [F.col("id").alias(id_col), F.col("n").alias("n_features"), F.coalesce("component", "id").alias("component")]
    if count_links:
        linked = nodes.join(found, nodes["id"] == found["node"]).select("id", "n", "component")
        degrees = link_counts(linked, read.union(read_later.join(read.select("id"), "id", "left_anti")), feature_sets)
        groups = groups.join(degrees, "id", "left")
        columns.insert(2, F.coalesce("links", F.lit(0)).alias("links"))
    groups = groups.drop("id", "n")
    return rows.join(groups, (rows["key"] == groups["key"]) & (rows["n"] > 0), "left").select(*columns)


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their component; rows with a null id stay."""
    dropped = linked_groups(docs, id_col, text_col, count_links=False).where(F.col(id_col) != F.col("component")).select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")

