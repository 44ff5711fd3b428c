import zlib

import numpy as np
import pytest

from tillhouse.llm import queries as Q, token_files as T
from tillhouse.llm.storage import shared_folder
from tillhouse.llm.tokens import Encoder, tokenizer_path


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (1023, 1), (1025, 5), (300_000, 3000), (600_000, 49_000)])
def test_blocks_round_trip(n, kinds):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), kinds).astype(np.uint32)
    table = T.Table.of(np.bincount(ids, minlength=kinds + 1))
    assert not n or table.shares.sum() == 1 << table.bits
    words, states, places = T.encode_block(ids, table)
    assert (T.decode_block(n, words, states, places, zlib.crc32(ids), table) == ids).all()
    if n > 1000:
        with pytest.raises(ValueError):
            T.decode_block(n, words, states, places, 1, table)
        last = len(places) - 1  # a section needs nothing of those before it
        stream, kept = np.frombuffer(words, "<u4").astype(np.uint64), np.frombuffer(states, "<u8").reshape(-1, T.LANES)
        assert (T.decode_section(last, n, stream, kept[last], places[last], table) == ids[last * T.SECTION * T.LANES:]).all()


def test_shares_of_many_rare_ids_add_up():
    counts = np.ones(50_000, np.int64)
    counts[7] = 10**9
    table = T.Table.of(counts)
    assert table.shares.sum() == 1 << table.bits and table.shares.min() == 1


@pytest.mark.parametrize("kind", ["<u2", "<u4"])
def test_files_give_back_every_document_in_order(spark, monkeypatch, kind):
    assert T.id_type(tokenizer_path("word_bpe_49k.json"), 1) == "<u2" and T.id_type(tokenizer_path("word_bpe_49k.json"), 1 << 16) == "<u4"
    monkeypatch.setattr(T, "id_type", lambda *_: kind)
    rows = [(5, "b b", 1), (3, None, 1), (9, "", 1), (7, "long words " * 40_000, 1), (3, "again", 1), (-1, "É <|endoftext|>", 1), (None, "x", 1)]
    path = shared_folder(spark, "test-files")
    T.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4), path, tokenizer_path("word_bpe_49k.json"))
    got = T.read_tokens(spark, path).orderBy("start").collect()
    e = Encoder(tokenizer_path("word_bpe_49k.json"))
    want = [(i, e.encode([t])[0] + b"\1\0\0\0") for i, t, _ in rows]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=str) == sorted(want, key=str)
    assert [r.doc_id for r in got] == [None, -1, 3, 3, 5, 7, 9]
    at = 0
    for r in got:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens


def test_empty_table(spark):
    path = shared_folder(spark, "test-files")
    T.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_path("word_bpe_49k.json"))
    assert T.read_tokens(spark, path).count() == 0


def test_query_equals_the_library(spark, sf001):
    from tokenizers import Tokenizer

    library, at, expected = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), 0, []
    for r in Q.table(spark, sf001, "documents").orderBy("doc_id").collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((r.doc_id, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert sorted(tuple(r)[:4] for r in Q.token_files_round_trip(spark, sf001).collect()) == expected
