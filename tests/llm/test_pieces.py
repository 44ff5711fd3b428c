"""Best-scoring pieces against the library's own search over the same vocabulary."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as pb

from tillhouse.llm import queries as Q
from tillhouse.llm.pieces import Pieces, decode, decode_all, encode
from tillhouse.llm.tokens import tokenizer_path

MODEL = tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    model = pb.ModelProto()
    model.ParseFromString(open(MODEL, "rb").read())
    model.trainer_spec.model_type = 1  # search for the best score instead of merging
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def made_up(draw, n):
    return " ".join("".join(draw.choices("etaoinshrdluETé", k=draw.randint(1, 12))) for _ in range(n))


def test_words_get_the_best_score(library):
    draw, p = random.Random(2), Pieces(MODEL)
    for _ in range(300):
        text = made_up(draw, 3)
        ids = np.frombuffer(p.encode(["▁" + text.replace(" ", "▁")])[0], "<u4").tolist()
        score = lambda ids: sum(library.get_score(i) for i in ids)
        assert score(ids) == score(library.encode(text)) and len(ids) <= len(library.encode(text)) + 2


def test_library_and_own_search_agree_on_words():
    """The scan's matrices come from the own search, so both must find the same best scores."""
    draw, p = random.Random(4), Pieces(MODEL)
    assert all(s == int(s) for s in p.scores.values())  # sums of whole numbers are exact
    words = ["▁" + "".join(draw.choices("etaoinshrdlu,.é😀中\t", k=draw.choice([1, 5, 12, 390]))) for _ in range(300)]
    for word, ids in zip(words, p.encode(words)):
        best, _ = p.forward(word, 0)
        ids, n_bytes = np.frombuffer(ids, "<u4").tolist(), set(p.bytes.values())
        unknown = sum(c not in p.ids for c in word if len(c.encode()) > 1 or c == "\t")
        if not unknown:
            assert not n_bytes.intersection(ids) and sum(p.library.get_score(i) for i in ids) == best[-1]
        assert ids and p.library.unk_id() not in ids


def test_chunks_equal_whole_texts_and_decode(spark):
    draw = random.Random(3)
    texts = [None, "", " ", "  two  blanks ", "tab\tand 😀 中文\n", "a" * 700, "".join(draw.choices("etaoinshr", k=900)), made_up(draw, 150)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, chunk int")
    p = Pieces(MODEL)
    score = lambda b: sum(p.library.get_score(i) for i in np.frombuffer(b, "<u4").tolist())
    got = {size: {} for size in (100, 1 << 16)}
    for size, by_doc in got.items():
        for r in encode(docs, MODEL, chunk=size).orderBy("doc_id", "chunk").collect():
            by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + bytes(r.ids)
        assert [decode(by_doc[i], MODEL) for i in range(len(texts))] == [t or "" for t in texts]
    assert all(score(got[100][i]) == score(got[1 << 16][i]) for i in range(len(texts)))
    assert encode(docs.limit(0), MODEL).count() == 0


def test_repeated_rows_are_alike_at_every_length(spark):
    docs = spark.createDataFrame([(1, "short"), (1, "short"), (2, "long " * 50), (2, "long " * 50), (3, "once " * 50)], "doc_id long, text string")
    got = [(r.doc_id, r.chunk) for r in encode(docs, MODEL, chunk=100).collect()]
    assert sorted(got) == [(1, 0), (1, 0), *[(2, c) for c in (0, 0, 1, 1, 2, 2)], *[(3, c) for c in range(3)]]


def test_tables_decode_to_their_texts(spark, sf001):
    rows = [(1, "short"), (1, "short"), (2, "é😀 long " * 150), (2, "é😀 long " * 150), (3, None), (None, "no id"), (None, "another")]
    encodings = encode(spark.createDataFrame(rows, "doc_id long, text string"), MODEL, chunk=100)
    got = [(r.doc_id, r.text) for r in decode_all(encodings, MODEL).where("chunk = 0").collect()]
    assert sorted(got, key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    want = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs}
    assert {r.doc_id: r.text_sha256 for r in Q.piece_encodings(spark, sf001).where("chunk = 0").collect()} == want
