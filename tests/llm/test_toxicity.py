"""The classifier chain on made-up texts and on held-out labelled documents."""

import numpy as np
from pyspark.sql import functions as F

from tillhouse.llm import toxicity as T


def test_odd_rows_get_probabilities(spark):
    # invented texts: "bad" marks the toxic ones
    docs = spark.createDataFrame([(i, "this is bad" if i % 3 == 0 else "this is fine", 0.5) for i in range(60)]
                                 + [(100, None, 1.0), (101, "", 1.0), (None, "bad", 1.0), (102, "bad " * 50_000, 1.0)],
                                 "doc_id long, text string, p_toxic double")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(50)] + [(51, None), (999, 1), (None, 1)], "doc_id long, toxic int")
    chain = T.train(docs, labels, ["toxic"])
    got = {r.doc_id: r.p_toxic for r in T.score(docs, chain).collect()}
    assert len(got) == 64 and got[102] > 0.5 and got[None] > 0.5 and got[57] > 0.5 and got[58] < 0.5 and got[100] == got[101]
    assert T.score(docs.limit(0), chain).count() == 0


def test_no_labels_flag_nothing(spark):
    docs = spark.createDataFrame([(1, "bad")], "doc_id long, text string")
    chain = T.train(docs, spark.createDataFrame([], "doc_id long, a int, b int"), ["a", "b"])
    assert all(p < 1e-9 for p in T.score(docs, chain).first()[1:])


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    chain = T.train(docs, labels.where("doc_id % 4 > 0"), ["low_quality", "toxic"])
    held = T.score(docs, chain).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    flagged = held.p_toxic >= chain.cutoffs[1]
    assert flagged[held.toxic == 1].mean() > 0.9 and flagged[held.toxic == 0].mean() < 0.01
    assert ((held.p_low_quality > 0.5) == held.low_quality).mean() > 0.9


def test_later_models_use_earlier_probabilities():
    draw = np.random.default_rng(0)
    x = draw.integers(0, 2, (600, 3)).astype(float)
    first = x[:, 0]
    weights, _ = T.fit_chain(x, np.column_stack([first, first]), np.arange(600) % T.FOLDS)
    assert len(weights[1]) == len(weights[0]) + 1 and weights[1][3] > 0.5
