"""Repeated passages of bytes and of words against brute force."""

import hashlib
import random
import re

import pytest

from tillhouse.llm import queries as Q, repeats, substring_dedup, suffix_dedup


def expected(sequences, size, within):
    """Flags of what stays of each (id, symbols)."""
    first, out = {}, {}
    for i, s in sorted(sequences, key=lambda x: x[0]):
        for at in range(len(s) - size + 1):
            first.setdefault(s[at:at + size], (i, at))
    for i, s in sequences:
        stays = [True] * len(s)
        for at in range(len(s) - size + 1):
            a = first[s[at:at + size]]
            if a < (i, at) and (within or a[0] < i):
                stays[at:at + size] = [False] * size
        out[i] = stays
    return out


def byte_result(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    stays = expected(texts, 50, False)
    out = []
    for i, b in texts:
        flags = stays[i]
        spans = sum(not f and (k == 0 or flags[k - 1]) for k, f in enumerate(flags))
        out.append((i, len(b), flags.count(False), spans, hashlib.sha256(bytes(c for c, f in zip(b, flags) if f)).hexdigest()))
    return sorted(out)


def word_result(rows):
    texts = [(i, tuple(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t in rows]
    stays = expected(texts, 20, True)
    kept = {i: " ".join(w for w, f in zip(s, stays[i]) if f) for i, s in texts}
    return sorted((i, len(s), stays[i].count(False), hashlib.sha256(kept[i].encode()).hexdigest()) for i, s in texts)


def corpus(seed):
    """Made-up texts that share passages of many lengths, with runs of one character and of one word."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdé中", k=draw.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (5, 9, 12, 19, 20, 21, 22, 30, 45, 100)]
    texts = [None, "", " ", "x" * 49, "x" * 50, "x" * 51, "x" * 300, "a " * 19, "a " * 20, "a " * 90, "ab " * 60, passages[-1], passages[-1]]
    for _ in range(150):
        parts = [draw.choice(passages) if draw.random() < 0.4 else " ".join(word() for _ in range(draw.randint(1, 30))) for _ in range(draw.randint(1, 9))]
        texts.append(draw.choice([" ", "\n", "\t "]).join(parts)[draw.randint(0, 30):])
    draw.shuffle(texts)
    return [(7 * i - 100, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("at_once", [300, 1 << 21])
def test_repeats_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeats, "AT_ONCE", at_once)
    rows = corpus(at_once)
    spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, at int").repartition(3).createOrReplaceTempView("made_up")
    monkeypatch.setattr(Q, "table", lambda *_: spark.table("made_up"))
    assert sorted(map(tuple, Q.repeated_bytes(spark, "").collect())) == byte_result(rows)
    assert sorted(map(tuple, Q.repeated_words(spark, "").collect())) == word_result(rows)


def test_queries_on_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, Q.repeated_bytes(spark, sf001).collect())) == byte_result(rows)
    assert sorted(map(tuple, Q.repeated_words(spark, sf001).collect())) == word_result(rows)


def test_texts_without_repeats_keep_their_rows(spark):
    long = "é" * 60
    rows = [(None, long, "n"), (1, long, "a"), (2, "b" + long, "b"), (3, None, "c"), (4, long, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = suffix_dedup.without_repeats(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, long, "n"), (1, long, "a"), (2, "b", "b"), (3, None, "c"), (4, "", "d")], key=str)
    # the last two bytes of the first character begin a repeat; a replacement character is text like any other
    split = spark.createDataFrame([(1, "中" * 30), (2, "�席" + "中" * 20)], "doc_id long, text string")
    assert [r.text for r in suffix_dedup.without_repeats(split).orderBy("doc_id").collect()] == ["中" * 30, "�"]
    for module in (suffix_dedup, substring_dedup):
        assert module.remove_repeats(docs.limit(0)).count() == 0


def test_cut_texts_keep_their_other_columns(spark):
    passage = "x" + "0123456789" * 6
    docs = spark.createDataFrame([(1, passage, "a", 7), (2, passage + " é", "b", 8), (3, None, "c", 9), (None, passage, "d", 0)],
                                 "doc_id long, text string, _id string, id int")
    got = sorted(map(tuple, suffix_dedup.without_repeats(docs).collect()), key=lambda r: r[2])
    assert got == [(1, passage, "a", 7), (2, " é", "b", 8), (3, None, "c", 9), (None, passage, "d", 0)]
