"""Hierarchical packing of documents into training sequences of several lengths.

Documents are routed to tiers by length. Each tier is packed into windows of its own size, a
power of two; what a window has left is filled from the same and the shorter tiers, and where
no document fits, one is cut to fit exactly. The last tokens of a block go to windows of
falling powers of two, so no sequence needs padding. Step groups then get sequences of every
length in turn, so that training steps carry nearly equal numbers of tokens.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.storage import map_batches
from tillhouse.llm.tokens import encoder

WINDOW, SHORTEST_TIER = 2048, 256
BLOCK_TOKENS = 1 << 22  # packed together; bounds a task's memory
STEP_TOKENS = 1 << 19

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length int, step_id long")


def pack(lengths: list[int], window: int = WINDOW, shortest: int = SHORTEST_TIER) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length), each as long as a power of two."""
    sequences, waiting, present = [], defaultdict(list), 0  # waiting: rests of documents by length; present: bit n for length n
    for doc, n in enumerate(lengths):
        full = n - n % window
        sequences += [[(doc, at, window)] for at in range(0, full, window)]
        if n > full:
            waiting[n - full].append((doc, full))
            present |= 1 << (n - full)

    def take(n: int) -> tuple[int, int]:
        nonlocal present
        found = waiting[n].pop()
        if not waiting[n]:
            present &= ~(1 << n)
        return found

    tier = window
    while present:
        while tier > shortest and present.bit_length() - 1 <= tier // 2:
            tier //= 2
        sequence, room = [], tier
        while room and present:
            if fits := present & ((2 << room) - 1):
                n = fits.bit_length() - 1
                sequence.append((*take(n), n))
            else:  # every rest is too long: cut the shortest
                n = (present & -present).bit_length() - 1
                doc, start = take(n)
                sequence.append((doc, start, room))
                waiting[n - room].append((doc, start + room))
                present |= 1 << (n - room)
                n = room
            room -= n
        sequences += [sequence] if not room else split_by_powers(sequence, tier - room)
    return sequences


def split_by_powers(pieces: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    """Cut a run of pieces into sequences of falling powers of two."""
    out, queue = [], pieces[::-1]
    for size in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        out.append([])
        while size:
            doc, start, n = queue.pop()
            part = min(n, size)
            out[-1].append((doc, start, part))
            size -= part
            if n > part:
                queue.append((doc, start + part, n - part))
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document, append ``end_id`` and pack all ids; one row for each piece, with
    its ids as little-endian unsigned 32-bit integers, its place in the document and in its
    sequence, the sequence's length and its step group.

    Blocks of a partition are packed on their own, so nothing is shuffled. Sequence and step
    ids hold the partition's number. A null or empty text is its end id alone; repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    end = struct.pack("<I", end_id)

    def run(batches) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encode = encoder(tokenizer).encode
        next_sequence = next_step = TaskContext.get().partitionId() << 33

        def packed(ids: list, tokens: list[bytes]) -> pa.RecordBatch:
            nonlocal next_sequence, next_step
            sequences = pack([len(t) // 4 for t in tokens])
            sizes = [sum(n for _, _, n in s) for s in sequences]
            steps = max(1, round(sum(sizes) / STEP_TOKENS))
            step_of = {s: next_step + i % steps for i, s in enumerate(sorted(range(len(sizes)), key=lambda s: -sizes[s]))}
            rows = []
            for s, sequence in enumerate(sequences):
                offset = 0
                for doc, start, n in sequence:
                    rows.append((ids[doc], start, n, tokens[doc][4 * start:4 * (start + n)], len(tokens[doc]) // 4,
                                 next_sequence + s, offset, sizes[s], step_of[s]))
                    offset += n
            next_sequence += len(sequences)
            next_step += steps
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        fields = [f.split() for f in PIECES.split(", ")]
        names = [name for name, _ in fields]
        types = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind] for _, kind in fields]
        ids, tokens, size = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids += part.column(0).to_pylist()
                new = [t + end for t in encode(part.column(1).to_pylist())]
                tokens += new
                size += sum(map(len, new)) // 4
                if size >= BLOCK_TOKENS:
                    yield packed(ids, tokens)
                    ids, tokens, size = [], [], 0
        if ids:
            yield packed(ids, tokens)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, run, PIECES)
