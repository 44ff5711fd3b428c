"""Removal of repeated passages of words, found by hashes at places that their content chooses.

Neighbouring words are named in pairs, twice, as recompression does. Whether two pair depends on
their own names alone, so equal passages get the same names inside, wherever they stand. The
names only choose the places; repeats are found there by the words around them (``repeats``)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.hashing import mix, text_bytes, word_hashes
from tillhouse.llm.repeats import Sequences, repeated

WINDOW, GRAM = 20, 6
ROUNDS = 2


def word_symbols(column) -> tuple[np.ndarray, np.ndarray]:
    hashes, starts, _ = word_hashes(*(data := text_bytes(column)))
    return hashes, np.searchsorted(starts, data[1])


def name_ranks(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Rank of each place by the name that recompression gives to what starts there: names of
    more rounds come first. A name of round r covers 2**r words; runs of one word are named by
    their neighbours in the run like other pairs. ``gram`` words decide the name."""
    n = len(symbols) - gram + 1
    names, level = mix(symbols, 17), np.zeros(len(symbols), np.uint64)
    for step in range(ROUNDS):
        left, right = names[:-(1 << step)], names[1 << step:]
        same_level = (level[:-(1 << step)] == step) & (level[1 << step:] == step)
        pair = same_level & ((left == right) | ((left >> np.uint64(63 - step) & np.uint64(1)) < (right >> np.uint64(63 - step) & np.uint64(1))))
        named = mix(left ^ mix(right, 19 + step))
        names = names.copy()
        names[:len(pair)][pair] = named[pair]
        level = level.copy()
        level[:len(pair)][pair] = step + 1
    return ((np.uint64(ROUNDS) - level[:n]) << np.uint64(60)) | (names[:n] >> np.uint64(4)) | np.uint64(1)


def render_words(column, stays: np.ndarray, begins: np.ndarray) -> list:
    import pyarrow as pa

    data, offsets = text_bytes(column)
    _, first, last = word_hashes(data, offsets)
    whole = data.tobytes()
    kept = [b" ".join([whole[first[i]:last[i]] for i in (np.flatnonzero(stays[a:b]) + a).tolist()]) for a, b in zip(begins, begins[1:])]
    removed = np.concatenate([[0], np.cumsum(~stays)])[begins]
    return [pa.array(np.diff(begins)), pa.array(np.diff(removed)), pa.array(kept, pa.binary())]


WORDS = Sequences(word_symbols, name_ranks, render_words, WINDOW, GRAM, within=True)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and the ``kept`` words of every row, joined by blanks: gone
    is each word covered by ``WINDOW`` words that also start earlier, in a document with a
    smaller id or before in the same one. Windows are judged on the input."""
    return repeated(docs, WORDS, "n_words long, n_removed long, kept binary", id_col, text_col).withColumnRenamed("id", id_col)
