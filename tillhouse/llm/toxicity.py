"""Toxicity by a chain of linear classifiers.

The categories are predicted in order. Each model sees the words of a text and the
probabilities of the categories before it; in training those probabilities are out of fold,
so that later models learn from predictions as good as they will get, not from memorised ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.storage import map_batches

TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
STEMS = (4, 5, 6, 7)
SAMPLE_ROWS = 10_000  # labelled documents to train on; they are drawn by a hash of their ids
VOCABULARY = 128  # words kept for each category, by the strength of their association with it
LEAST_DOCUMENTS = 5  # that hold a word
FOLDS = 5
RIDGE = 1.0


def words_of(text: str | None) -> set[str]:
    """The words of a text and their stems: an insult is one in every inflection."""
    words = set(TOKEN.findall(text.lower())) if text else set()
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


@dataclass
class Chain:
    """``weights[k]``: of the words, then of the k probabilities before, then the constant.
    ``cutoffs[k]``: the probability from which a text counts as being of the category."""
    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]
    cutoffs: list[float]

    def matrix(self, texts: list[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words)), np.float32)
        for i, text in enumerate(texts):
            x[i, [self.words[w] for w in self.words.keys() & words_of(text)]] = 1
        return x

    def predict(self, texts: list[str | None]) -> np.ndarray:
        x = self.matrix(texts)
        for w in self.weights:
            x = np.column_stack([x, probability(x, w)])
        return x[:, len(self.words):]


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton's method. Labels of one class alone give
    that class's rate, smoothed, whatever the words."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def best_cutoff(p: np.ndarray, y: np.ndarray) -> float:
    """The probability that divides the classes with the best F1 score; over 1 without positives."""
    order = np.argsort(-p, kind="stable")
    p, hits = p[order], np.cumsum(y[order])
    last = np.flatnonzero(np.append(p[1:] != p[:-1], True)) if len(p) else []
    if not len(last) or not hits[-1]:
        return 1.1
    best = last[np.argmax(hits[last] / (last + 1 + hits[-1]))]
    return float(p[best] + p[min(best + 1, len(p) - 1)]) / 2


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> tuple[list[np.ndarray], list[float]]:
    """Weights and cutoffs; the cutoffs are chosen on the out-of-fold probabilities."""
    weights, cutoffs = [], []
    for y in labels.T:
        weights.append(fit_linear(x, y))
        out_of_fold = np.zeros(len(x))
        for k in range(FOLDS):
            if (held := folds == k).any() and not held.all():
                out_of_fold[held] = probability(x[held], fit_linear(x[~held], y[~held]))
        cutoffs.append(best_cutoff(out_of_fold, y))
        x = np.column_stack([x, out_of_fold])
    return weights, cutoffs


def train(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Fit the chain on at most ``sample_rows`` labelled documents. Words are counted and chosen
    in Spark; the driver gets the chosen words of the sample only. Rows with a null label or
    without a document don't count. With no labelled document every probability is 0."""
    known = labels.select(F.col(id_col).cast("long").alias("_id"), *[F.col(c).cast("int").alias(f"_y{k}") for k, c in enumerate(categories)])
    sample = known.dropna().dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    ys = [f"_y{k}" for k in range(len(categories))]

    def tokens(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            words = [sorted(words_of(t)) for t in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(words, pa.list_(pa.string()))],
                                             names=["_id", *ys, "words"])

    texts = (docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
             .join(F.broadcast(sample), "_id").select("_id", *ys, "_text"))
    rows = map_batches(texts, tokens, f"_id long, {', '.join(y + ' int' for y in ys)}, words array<string>").persist()
    targets = rows.select("_id", *ys).dropDuplicates(["_id"]).orderBy("_id").toPandas()
    if not len(targets):
        rows.unpersist()
        return Chain(categories, {}, [np.r_[np.zeros(k), -30.0] for k in range(len(categories))], [1.1] * len(categories))
    rates = targets[ys].mean()
    counts = (rows.select(*ys, F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in ys]).where(F.col("n") >= LEAST_DOCUMENTS))
    chosen = set()
    for y in ys:  # distance of the word's positives from the expected number, in standard deviations
        surprise = F.abs(F.col(y) - F.col("n") * float(rates[y])) / F.sqrt("n")
        chosen |= {r.word for r in counts.orderBy(surprise.desc(), "word").limit(VOCABULARY).collect()}
    chain = Chain(categories, {w: i for i, w in enumerate(sorted(chosen))}, [], [])
    picked = rows.select("_id", F.array_intersect("words", F.array(*map(F.lit, chain.words))).alias("words")) if chosen else None
    x = np.zeros((len(targets), len(chain.words)), np.float32)
    place = {i: n for n, i in enumerate(targets["_id"])}
    for r in picked.collect() if picked else []:
        x[place[r["_id"]], [chain.words[w] for w in r["words"]]] = 1
    rows.unpersist()
    chain.weights, chain.cutoffs = fit_chain(x, targets[ys].to_numpy(np.float64), np.arange(len(targets)) % FOLDS)
    return chain


def score(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the probability of each category, as ``p_<category>``, for every row. A null
    or empty text has no words and gets the probability that this implies."""
    model = docs.sparkSession.sparkContext.broadcast(chain)
    names = [id_col, *[f"p_{c}" for c in chain.categories]]

    def run(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                p = model.value.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c, pa.float64()) for c in p.T]], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("_text"))
    return map_batches(rows, run, f"`{id_col}` long, " + ", ".join(f"`{n}` double" for n in names[1:]))


def without_toxic(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose last category's probability stays below its cutoff."""
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                p = model.value.predict(part.column(text_col).to_pylist())[:, -1]
                yield part.filter(pa.array(p < model.value.cutoffs[-1]))

    return map_batches(docs, run, docs.schema)
