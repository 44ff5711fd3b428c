"""SentencePiece encoding by a max-plus parallel scan, and decoding.

A text's encoding is its best-scoring division into vocabulary pieces. Long texts are divided
into chunks. A piece may reach from one chunk into the next, so each chunk yields a matrix: the
best score for every number of characters that the chunk before has taken of it, and every
number that it takes of the next. Matrices combine associatively (a sum where numbers multiply,
a maximum where they add). With the best crossings known, each chunk is traced on its own.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.storage import map_batches, stored

BLANK = "▁"
WORD_START = re.compile(f"(?<=[^{BLANK}]){BLANK}")
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
LONGEST_WORD = 400  # characters; the library adds scores as 32-bit floats, which is exact up to here
CHUNK = 1 << 16  # characters
KNOWN_WORDS = 500_000
UNKNOWN = 10.0  # an unknown character scores so much less than the worst piece


def best_score_search(path: str):
    """The library with the pieces of ``path``, set to search for the best score in texts as they are."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    rules = model.normalizer_spec
    rules.name, rules.precompiled_charsmap = "identity", b""
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


class Pieces:
    """The pieces of a model file with their scores. Characters without a piece become bytes."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        n, lib = self.library.get_piece_size(), self.library
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(n)]
        self.ids = {lib.id_to_piece(i): i for i in range(n) if not special[i]}
        self.scores = {p: lib.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(lib.id_to_piece(i)[1:-1], 16): i for i in range(n) if lib.is_byte(i)}
        self.longest = max(map(len, self.ids))
        self.unknown = min(self.scores.values()) - UNKNOWN
        # every beginning of a piece: a search stops where none goes on
        self.begun = {p[:n]: -np.inf for p in self.ids for n in range(2, len(p))} | self.scores
        # if no piece holds a blank behind another character, words are encoded one by one
        self.by_word = not any(BLANK in p.lstrip(BLANK) for p in self.ids)
        self.known: dict[str, bytes] = {}
        self.best = best_score_search(path)

    def forward(self, text: str, start: int) -> tuple[list[float], list[int]]:
        """Best score of reaching each place from ``start``, and where its last piece begins."""
        best, back = [-np.inf] * (len(text) + 1), [-1] * (len(text) + 1)
        best[start] = 0.0
        for i in range(start, len(text)):
            if (score := best[i]) == -np.inf:
                continue
            for j in range(i + 1, min(len(text), i + self.longest) + 1):
                value = self.begun.get(text[i:j])
                if value is None:
                    if j > i + 1:
                        break
                    value = self.unknown
                if score + value > best[j]:
                    best[j], back[j] = score + value, i
        return best, back

    def trace(self, text: str, start: int, end: int) -> list[int]:
        _, back = self.forward(text, start)
        found = []
        while end > start:
            piece = text[back[end]:end]
            found.append([self.ids[piece]] if piece in self.ids else [self.bytes.get(b, self.library.unk_id()) for b in piece.encode()])
            end = back[end]
        return [i for ids in reversed(found) for i in ids]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of parts that stand for themselves, as little-endian unsigned 32-bit integers."""
        cut = [WORD.findall(t) if self.by_word else [t] if t else [] for t in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set().union(*cut)
        short = [w for w in new if len(w) <= LONGEST_WORD]
        self.known.update((w, np.array(ids, "<u4").tobytes()) for w, ids in zip(short, self.best.encode(short, num_threads=1)))
        self.known.update((w, np.array(self.trace(w, 0, len(w)), "<u4").tobytes()) for w in new.difference(short))
        return [b"".join([self.known[w] for w in words]) for words in cut]

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Scores by characters taken before (rows) and of the next chunk (columns); ``text`` holds
        ``size`` characters of the chunk and as many of the next as a piece can reach. Whole words
        in the middle add the same to every score and are left out."""
        cuts = [m.start() for m in WORD_START.finditer(text, self.longest, size)] if self.by_word else []
        if cuts:
            text, size = text[:cuts[0]] + text[cuts[-1]:], size - (cuts[-1] - cuts[0])
        out = np.full((self.longest, self.longest), -np.inf)
        for taken in range(min(self.longest, size + 1)):
            best, _ = self.forward(text, taken)
            reached = best[size:size + self.longest]
            out[taken, :len(reached)] = reached
        return out


@functools.cache
def pieces(path: str) -> Pieces:
    """One model a Python process, so that tasks share the known words."""
    return Pieces(path)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product of two transfer matrices."""
    return (a[:, :, None] + b[None]).max(axis=1)


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``id_col``, ``chunk`` (from 0) and ``ids`` (little-endian unsigned 32-bit integers) of every
    chunk of every text; the ids of a text are those of its chunks in order.

    Null and empty texts have one chunk without ids. An id names one text; rows that repeat it
    each get all of its chunks. Texts are taken as
    they are, blanks as ``▁`` and one more in front, like models without normalisation.
    """
    raw = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.when(raw != "", F.concat(F.lit(BLANK), F.translate(raw, " ", BLANK))).otherwise("").alias("text"))
    reach = pieces(model).longest - 1
    result = "id long, chunk int, ids binary"

    def whole(batches) -> Iterator:
        import pyarrow as pa

        p = pieces(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = p.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([0] * len(ids), pa.int32()), pa.array(ids, pa.binary())], names=["id", "chunk", "ids"])

    def matrices(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [pieces(model).matrix(t, n).tobytes() for t, n in zip(batch.column("text").to_pylist(), batch.column("size").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("chunk"), pa.array(found, pa.binary())], names=["id", "chunk", "matrix"])

    def crossings(batches) -> Iterator:
        """For each text the characters that each chunk takes of the next, from its matrices: a few
        kilobytes for a chunk of text."""
        import pyarrow as pa

        for batch in batches:
            for text in batch.to_pylist():
                steps = [np.frombuffer(m["matrix"]).reshape(reach + 1, -1) for m in sorted(text["matrices"], key=lambda m: m["chunk"])]
                prefix = [steps[0][:1]]
                for step in steps[1:]:
                    prefix.append(combine(prefix[-1], step))
                taken = [0]
                for before, step in zip(prefix[-2::-1], steps[:0:-1]):
                    taken.append(int((before[0] + step[:, taken[-1]]).argmax()))
                taken = [0, *reversed(taken)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([text["id"]] * len(steps)), pa.array(range(len(steps)), pa.int32()), pa.array(taken[:-1], pa.int32()), pa.array(taken[1:], pa.int32())],
                    names=["id", "chunk", "first", "last"])

    def traced(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            ids = pieces(model).encode([r["text"][r["first"]:r["size"] + r["last"]] for r in batch.to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("chunk"), pa.array(ids, pa.binary())], names=["id", "chunk", "ids"])

    long = F.length("text") > chunk
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))
    parts = (rows.where(long & F.col("id").isNotNull()).dropDuplicates(["id"]).select("id", "text", F.explode(starts).alias("chunk"))
             .select("id", "chunk", F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + reach)).alias("text"),
                     F.least(F.lit(chunk), F.length("text") - F.col("chunk") * chunk).alias("size")))
    parts = stored(parts, "chunks")
    scores = map_batches(parts, matrices, "id long, chunk int, matrix binary")
    scores = scores.groupBy("id").agg(F.collect_list(F.struct("chunk", "matrix")).alias("matrices"))
    taken = stored(map_batches(scores, crossings, "id long, chunk int, first int, last int"), "crossings")
    copies = rows.where(long & F.col("id").isNotNull()).groupBy("id").agg(F.count("*").cast("int").alias("copies"))
    once = map_batches(parts.join(taken, ["id", "chunk"]), traced, result)
    each = once.join(copies, "id").select("id", "chunk", "ids", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
    found = map_batches(rows.where(~long | F.col("id").isNull()), whole, result).union(each)
    return found.withColumnRenamed("id", id_col)


@functools.cache
def spellings(model: str) -> list[bytes]:
    """The bytes that each id stands for."""
    p = pieces(model)
    byte_of = {i: bytes([b]) for b, i in p.bytes.items()}
    return [byte_of.get(i) or p.library.id_to_piece(i).encode() for i in range(p.library.get_piece_size())]


def decode(ids: bytes, model: str, first: bool = True) -> str:
    """The text of a whole encoding, or of one chunk, which is the ``first`` of its text or not."""
    text = b"".join(map(spellings(model).__getitem__, np.frombuffer(ids, "<u4").tolist()))
    return text.decode(errors="replace").replace(BLANK, " ")[1 if first else 0:]


def decode_all(encodings: DataFrame, model: str, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``encode`` with ``text``: the whole text beside its chunk 0, null beside the others."""
    def texts(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [decode(i, model, c == 0) for i, c in zip(batch.column("ids").to_pylist(), batch.column("chunk").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=["id", "chunk", "ids", "text"])

    result = "id long, chunk int, ids binary, text string"
    rows = encodings.select(F.col(id_col).alias("id"), "chunk", "ids")
    divided = stored(rows.where("chunk > 0").select("id").distinct(), "divided")  # of known size: the other rows need no shuffle
    long = rows.join(divided, "id", "left_semi")
    whole = (map_batches(long.dropDuplicates(["id", "chunk"]), texts, result).groupBy("id")
             .agg(F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("parts")).select("id", F.array_join("parts.text", "").alias("text")))
    long = long.join(whole, "id").select("id", "chunk", "ids", F.when(F.col("chunk") == 0, F.col("text")).alias("text"))
    return map_batches(rows.join(divided, "id", "left_anti"), texts, result).union(long).withColumnRenamed("id", id_col)
