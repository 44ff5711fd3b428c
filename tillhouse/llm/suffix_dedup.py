"""Removal of passages that an earlier document holds, found by hashes of sampled suffixes.

Suffixes are not sorted. Those at places that their content chooses are grouped by the hash of
their first ``GRAM`` bytes, then by what surrounds them, up to whole windows of ``WINDOW`` bytes
(see ``repeats``)."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.hashing import mix, text_bytes
from tillhouse.llm.repeats import Ranges, Sequences, repeated

WINDOW, GRAM = 50, 26


def places_in(stays: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where each text begins among the bytes that stay, with the end."""
    return np.cumsum([0, *[np.count_nonzero(stays[a:b]) for a, b in zip(begins, begins[1:])]])


def gram_ranks(symbols: np.ndarray, gram: int) -> np.ndarray:
    start = np.arange(len(symbols) - gram + 1)
    return mix(Ranges(symbols).hash(start, start + gram), 3) | np.uint64(1)


def runs(stays: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal removed runs within a text: text, first symbol and the one behind, in the text."""
    gone = ~stays
    head, tail = gone.copy(), gone.copy()
    head[1:] &= stays[:-1]
    tail[:-1] &= stays[1:]
    edge = begins[1:-1][(begins[1:-1] > 0) & (begins[1:-1] < len(gone))]
    head[edge] = gone[edge]
    tail[edge - 1] = gone[edge - 1]
    first, last = np.flatnonzero(head), np.flatnonzero(tail) + 1
    doc = np.searchsorted(begins, first, "right") - 1
    return doc, first - begins[doc], last - begins[doc]


def render_bytes(column, stays: np.ndarray, begins: np.ndarray) -> list:
    import pyarrow as pa

    data, _ = text_bytes(column)
    doc, first, last = runs(stays, begins)
    counts = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(column)))]).astype(np.int32)
    kept = places_in(stays, begins)
    spans = pa.ListArray.from_arrays(pa.array(counts), pa.StructArray.from_arrays([pa.array(first), pa.array(last)], ["start", "end"]))
    whole = data[stays].tobytes()
    return [pa.array(np.diff(begins)), spans, pa.array([whole[a:b] for a, b in zip(kept, kept[1:])], pa.binary())]


def render_text(column, stays: np.ndarray, begins: np.ndarray) -> list:
    """The characters of which every byte stays."""
    import pyarrow as pa

    data, _ = text_bytes(column)
    behind, gone = (data[1:] & 0xC0) == 0x80, ~stays  # bytes that belong to the character before them
    for _ in range(3):
        gone[:-1] |= gone[1:] & behind
    for _ in range(3):
        gone[1:] |= gone[:-1] & behind
    kept, whole = places_in(~gone, begins), data[~gone].tobytes()
    return [pa.array([whole[a:b].decode() for a, b in zip(kept, kept[1:])], pa.string())]


BYTES = Sequences(text_bytes, gram_ranks, render_bytes, WINDOW, GRAM, within=False)
TEXTS = replace(BYTES, render=render_text)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, the removed ``spans`` of bytes and the ``kept`` bytes of every row: gone
    is each byte covered by ``WINDOW`` bytes that also start in a document with a smaller id.
    Windows are judged on the input, and spans may cut through a character."""
    found = repeated(docs, BYTES, "n_bytes long, spans array<struct<start:long,end:long>>, kept binary", id_col, text_col)
    return found.withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut from their texts, and with them the characters that
    they share a byte with. Null texts stay null, and a text of which nothing is left stays as an
    empty one. An id must name one text: of rows that share an id, all get the text kept of one."""
    kept = repeated(docs.where(F.col(id_col).isNotNull()), TEXTS, "kept string", id_col, text_col).dropDuplicates(["id"])
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.join(kept, rows["row"][id_col] == kept["id"], "left")
    text = F.when(F.col("row")[text_col].isNotNull(), F.coalesce("kept", F.col("row")[text_col]))
    return found.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
