"""Token counts from a digest cache: each distinct text is encoded once, ever.

The cache is a Parquet table of (tokenizer digest, text digest, token count). A run joins its
documents to it, encodes only the distinct texts that it lacks, and appends their counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.storage import map_batches
from tillhouse.llm.tokens import encoder

CACHE = "tokenizer string, digest binary, n_tokens long"


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row; ``cache`` is the cache's path, made
    when it is missing and grown by this call.

    Null counts as empty. Copies are reduced to one row before the shuffle, and the way back
    to the rows is a plain join on digests, which Spark splits where a text has very many
    copies. Two runs that append the same text at once leave it twice in the cache, which
    does no harm.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def encoded(batches) -> Iterator:
        import pyarrow as pa

        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                counts = [len(t) // 4 for t in encode(part.column("_text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(part)), part.column("digest"), pa.array(counts, pa.int64())],
                    names=["tokenizer", "digest", "n_tokens"])

    def known() -> DataFrame:
        table = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return table.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    missing = rows.select("digest", "_text").join(known(), "digest", "left_anti").dropDuplicates(["digest"])
    map_batches(missing, encoded, CACHE).write.mode("append").parquet(cache)
    return (rows.select("_id", "digest", F.octet_length("_text").cast("long").alias("n_bytes"))
            .join(known(), "digest").select(F.col("_id").alias(id_col), "n_bytes", "n_tokens"))
