"""Each corpus operator over its whole table, reduced to digests that are easy to compare.

Every function takes the session and the folder that holds the tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillhouse.llm import (centroids, exact_dedup, nearest, ngram_join, packing, pieces, substring_dedup, suffix_dedup, token_counts,
                           token_files, toxicity, url_filter, whitening)
from tillhouse.llm.storage import shared_folder, stored
from tillhouse.llm.tokens import tokenizer_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the equal document that stays, and the size of its group."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY n DESC, doc_id) = doc_id AS kept,
       sha256(bare) AS text_sha256
FROM d
"""


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in its training sequence of at most 2048 tokens."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length", "step_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens. The digest cache
    starts empty; name a lasting path in ``token_counts.count_tokens`` to keep it."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                       shared_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Chain:
    """A chain over what the labels tell: first whether a text is of low quality, then whether it is toxic."""
    labels = table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return toxicity.train(docs, labels, ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the chain's probabilities and whether it is held to be toxic."""
    docs = table(spark, folder, "documents")
    chain = toxicity_model(spark, docs, folder)
    return toxicity.score(docs, chain).withColumn("toxic", F.col("p_toxic") >= chain.cutoffs[-1])


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to compressed files and describe what is read back."""
    path = shared_folder(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)


NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS BIGINT) AS score
  FROM v q, v c WHERE q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM s QUALIFY rank <= 10
"""


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the size of its set of five-word shingles and its group of similar documents."""
    groups = ngram_join.linked_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.col("n_features").alias("n_shingles"), F.col("component").alias("component_id"), "links")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document what passages of 50 bytes and more of earlier documents leave of it."""
    found = suffix_dedup.remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """For every document what earlier passages of 20 words and more leave of it."""
    found = substring_dedup.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksums of the pieces of every chunk of every document, and beside its first
    chunk the digest of the document as decoded from them."""
    model = tokenizer_path("piece_bpe_32k.model")
    found = pieces.decode_all(stored(pieces.encode(table(spark, folder, "documents"), model), "pieces"), model)
    return found.select("doc_id", "chunk", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
                        F.sha2("text", 256).alias("text_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every vector."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, its squared distance from the centroid, the sums of those distances
    over the cluster and over all vectors, and a digest of the centroid."""
    found, centres = centroids.cluster(table(spark, folder, "embeddings"))
    found = stored(found, "clusters")
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centres.tolist())], "cluster int, centroid string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance")).scalar()
    by_cluster = sums.join(digests, "cluster").select("cluster", "cluster_inertia", total.alias("inertia"),
                                                      F.sha2("centroid", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(by_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                                 "centroid_sha256")


def judged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by a rule or by how its characters follow each other."""
    return url_filter.judge(table(spark, folder, "pages"))
