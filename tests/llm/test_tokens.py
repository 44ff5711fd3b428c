"""Encoding, counting and packing tokens."""

import random
import struct
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm.packing import pack, pack_documents
from tillhouse.llm.storage import shared_folder
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokens import Encoder, tokenizer_path

TEXTS = [None, "", " ", "one two  three\n\n four", "a <|endoftext|> b", "é é 中文 😀", "x" * 5000, "word and word again " * 3000,
         "word and word again " * 3000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_word_equals_the_library(name):
    e = Encoder(tokenizer_path(name))
    draw = random.Random(5)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", " \n", "\xa0", " ", "'s", "12", "!", ",", ".", " b.", " é,", " ª.", "<|endoftext|>", "\x1c", "́", "\x00"]
    texts = [t or "" for t in TEXTS] + ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(2000)]
    texts += [f"a b{c}{mark} d" for c in "\u09df\u095e\ufb2a\u0130" for mark in ",."]  # letters that normalise to a letter and a mark
    whole = [np.array(x.ids, "<u4").tobytes() for x in e.library.encode_batch(texts, add_special_tokens=False)]
    assert e.encode(texts) == whole


def test_pack_places_every_token_once_without_padding():
    draw = random.Random(3)
    for lengths in [[], [1], [2048], [3000, 1], [draw.choice([1, 5, 300, 900, 2047, 5000]) for _ in range(400)]]:
        seen = defaultdict(list)
        for sequence in pack(lengths):
            size = sum(n for _, _, n in sequence)
            assert 0 < size <= 2048 and size & (size - 1) == 0
            for doc, start, n in sequence:
                seen[doc].append((start, n))
        for doc, n in enumerate(lengths):
            at = 0
            for start, part in sorted(seen[doc]):
                assert start == at
                at += part
            assert at == n


def test_packed_ids_give_back_the_documents(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(3)
    pieces = pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    e = Encoder(tokenizer_path("byte_bpe_50k.json"))
    for i, t, _ in rows:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == e.encode([t])[0] + struct.pack("<I", 1)
        assert {p.doc_tokens for p in own} == {sum(p.length for p in own)}
    for s in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == p.sequence_length
    assert pack_documents(docs.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_counts_come_from_the_cache_and_only_misses_are_added(spark):
    path, cache = tokenizer_path("byte_bpe_50k.json"), shared_folder(spark, "test-cache")
    e = Encoder(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string")
    want = sorted((i, len((t or "").encode()), len(e.encode([t])[0]) // 4) for i, t in enumerate(TEXTS))
    assert sorted(map(tuple, count_tokens(docs.where("doc_id < 4"), path, cache).collect())) == want[:4]
    assert spark.read.parquet(cache).count() == 3  # null and empty are one text
    assert sorted(map(tuple, count_tokens(docs, path, cache).collect())) == want
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    spark.read.parquet(cache).write.mode("append").parquet(shared_folder(spark, "copy"))
    assert count_tokens(docs.where(F.lit(False)), path, cache).count() == 0
