"""Token ids on disk, compressed by a static range asymmetric numeral system.

All blocks share one frequency table. A block holds whole documents; its ids are dealt over
``LANES`` interleaved coders that numpy steps together. Every ``SECTION`` steps a checkpoint
keeps the coders' states and the place in the stream, so sections decode independently, and
a checksum guards the ids. Blocks are rows of a Parquet table, sorted by document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillhouse.llm.storage import map_batches, stored
from tillhouse.llm.tokens import encoder

LANES, SECTION = 1024, 256
BLOCK_TOKENS = 1 << 20
LOW, WORD = np.uint64(1 << 31), np.uint64(32)  # states stay in [2**31, 2**63)

BLOCKS = ("part int, block int, doc_ids array<long>, doc_tokens array<long>, words binary, states binary, "
          "places array<long>, ids_crc32 long")


@dataclass
class Table:
    """``shares`` of each id; they add up to 2**bits, and every id that occurs has one at least."""
    shares: np.ndarray
    bits: int

    @classmethod
    def of(cls, counts: np.ndarray) -> Table:
        seen = np.flatnonzero(counts)
        bits = max(12, int(len(seen) * 4).bit_length())
        shares = np.zeros(len(counts), np.int64)
        if len(seen):
            shares[seen] = np.maximum(1, counts[seen] * (1 << bits) // counts.sum())
            rest = (1 << bits) - shares.sum()
            if rest > 0:
                shares[counts.argmax()] += rest
            else:  # take what the rare ids got too much from the largest shares
                for i in np.argsort(-shares):
                    cut = min(-rest, shares[i] - max(1, shares[i] // 2))
                    shares[i] -= cut
                    rest += cut
                    if not rest:
                        break
        return cls(shares.astype(np.uint64), bits)

    def __post_init__(self):
        self.starts = np.concatenate([[0], np.cumsum(self.shares)[:-1]]).astype(np.uint64) if len(self.shares) else self.shares
        self.owners = np.repeat(np.arange(len(self.shares), dtype=np.uint32), self.shares.astype(np.int64))


def encode_block(ids: np.ndarray, table: Table) -> tuple[bytes, bytes, list[int]]:
    """Words, states at the checkpoints, and each checkpoint's place in the words."""
    states, bits = np.full(LANES, LOW, np.uint64), np.uint64(table.bits)
    steps = -(-len(ids) // LANES)
    words, kept = [], []
    for step in reversed(range(steps)):
        now = ids[step * LANES:(step + 1) * LANES]
        x, share = states[:len(now)], table.shares[now]
        full = x >= share << (np.uint64(63) - bits)
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> WORD, x)
        whole = x // share
        states[:len(now)] = (whole << bits) + (x - whole * share) + table.starts[now]
        if step % SECTION == 0:
            kept.append(states.astype("<u8").tobytes())
    words.reverse()
    places = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(int)
    return b"".join(w.tobytes() for w in words), b"".join(reversed(kept)), [int(p) for p in places[:steps:SECTION]]


def decode_section(section: int, n_ids: int, words: np.ndarray, states: np.ndarray, place: int, table: Table) -> np.ndarray:
    """The ids between one checkpoint and the next."""
    first, last = section * SECTION * LANES, min(n_ids, (section + 1) * SECTION * LANES)
    states, bits, mask = states.copy(), np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    out = np.empty(last - first, np.uint32)
    for at in range(0, len(out), LANES):
        x = states[:min(LANES, len(out) - at)]
        slot = x & mask
        now = table.owners[slot]
        out[at:at + len(x)] = now
        x = table.shares[now] * (x >> bits) + slot - table.starts[now]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << WORD | words[place:place + len(low)]
        place += len(low)
        states[:len(x)] = x
    return out


def decode_block(n_ids: int, words: bytes, states: bytes, places: list[int], crc: int, table: Table) -> np.ndarray:
    stream, kept = np.frombuffer(words, "<u4").astype(np.uint64), np.frombuffer(states, "<u8").reshape(-1, LANES)
    parts = [decode_section(k, n_ids, stream, kept[k], place, table) for k, place in enumerate(places)]
    ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    if zlib.crc32(ids.astype("<u4")) != crc:
        raise ValueError("a block's checksum does not match its ids")
    return ids


def id_type(tokenizer: str, end_id: int) -> str:
    """Two bytes an id where the vocabulary allows it, else four."""
    largest = max(end_id, *encoder(tokenizer).library.get_vocab().values())
    return "<u2" if largest < 1 << 16 else "<u4"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, append ``end_id``, and write all ids below ``path`` in ascending
    order of the documents: ``table`` holds the counts of the ids, ``blocks`` the ids.

    A null or empty text is its end id alone. Null ids come first; repeated rows are written
    as often as they occur. The ids are stored once in between: they are counted, sampled for
    the order of the documents and then compressed, each time from that table.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = np.dtype(id_type(tokenizer, end_id))
    end = np.array([end_id], kind).tobytes()

    def encoded(batches) -> Iterator:
        import pyarrow as pa

        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                tokens = [np.frombuffer(t, "<u4").astype(kind).tobytes() + end for t in encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(tokens, pa.binary())], names=["id", "ids"])

    def count(batches) -> Iterator:
        import pyarrow as pa

        total = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            new = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(total))
            new[:len(total)] += total
            total = new
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    tokens = stored(map_batches(texts, encoded, "id long, ids binary"), "token-ids")
    counts = map_batches(tokens.select("ids"), count, "token long, n long")
    counts.groupBy("token").agg(F.sum("n").alias("n")).write.parquet(f"{path}/table")
    table = spark.sparkContext.broadcast(read_table(spark, path))

    def blocks(batches) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64()]
        names = [f.split()[0] for f in BLOCKS.split(", ")]

        def block(docs: list, tokens: list[bytes]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(tokens), kind).astype("<u4")
            row = (part, number, docs, [len(t) // kind.itemsize for t in tokens], *encode_block(ids, table.value), zlib.crc32(ids))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        docs, tokens, size = [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                docs.append(doc)
                tokens.append(ids)
                size += len(ids) // kind.itemsize
                if size >= BLOCK_TOKENS:
                    yield block(docs, tokens)
                    docs, tokens, size, number = [], [], 0, number + 1
        if docs:
            yield block(docs, tokens)

    parts = max(texts.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    map_batches(tokens.repartitionByRange(parts, "id").sortWithinPartitions("id"), blocks, BLOCKS).write.parquet(f"{path}/blocks")


def read_table(spark: SparkSession, path: str) -> Table:
    """The shared frequency table; it has a row for each id of the vocabulary at most."""
    rows = spark.read.parquet(f"{path}/table").toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["token"]] = rows["n"]
    return Table.of(counts)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (as
    little-endian unsigned 32-bit integers) of every document, from the files alone."""
    table = spark.sparkContext.broadcast(read_table(spark, path))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def decode(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for b in batch.to_pylist():
                sizes = np.array(b["doc_tokens"])
                ids = decode_block(int(sizes.sum()), b["words"], b["states"], b["places"], b["ids_crc32"], table.value).astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(ends - sizes + b["before"]), pa.array(sizes),
                     pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    # a row for each block, without its ids: a few bytes for a million tokens
    sizes = blocks.select("part", "block", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    order = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "block", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    return map_batches(blocks.join(before, ["part", "block"]), decode, "doc_id long, start long, n_tokens long, ids binary")
