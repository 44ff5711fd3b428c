"""Exact deduplication: group by a 128-bit content hash, compare bytes inside the groups.

White space does not count: texts are equal when they are identical after deleting every
``[\\x20\\x09-\\x0D]``. Of equal texts the row with the most characters stays, then the one
with the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tillhouse.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
IDS = 2 * 10**19  # more than the 2**64 values of an id
LOWEST_ID = -(2**63)


def _number(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(20,0)")


def _rank(length: Column, doc_id: Column) -> Column:
    """Length first, then the smaller id, as one number: Spark keeps the largest number of a
    group in a hash aggregate, while a struct would make it sort whole texts."""
    place = F.coalesce(doc_id.cast("decimal(20,0)") - _number(LOWEST_ID), _number(IDS - 1))
    return (length.cast("decimal(10,0)") * _number(IDS) + _number(IDS - 1) - place).cast("decimal(38,0)")


def _id_of(rank: Column) -> Column:
    place = _number(IDS - 1) - rank % _number(IDS)
    return F.when(place < _number(IDS - 1), place + _number(LOWEST_ID)).cast("long")


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``keep_id`` (the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.

    The grouping key holds the hash and the text itself, so texts whose hashes collide stay
    apart. Copies meet in the map tasks first: a text with a billion copies reaches its
    reducer as one row a task. The way back to the rows carries digests and no text, in a
    plain join that Spark splits where a group is large.

    A null text counts as empty. Rows that repeat an id are judged alike; a null id ranks
    behind all others. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.translate(text, WHITE_SPACE, "").alias("_bare"),
                       F.length(text).alias("_length"))
    rows = rows.withColumn("_hash", hash_of(F.col("_bare")))
    groups = (rows.groupBy("_hash", "_bare")
              .agg(F.count("*").alias("group_size"), F.max(_rank(F.col("_length"), F.col("_id"))).alias("_best"))
              .select("_hash", F.sha2("_bare", 256).alias("text_sha256"), "group_size", _id_of(F.col("_best")).alias("keep_id")))
    return (rows.select("_id", "_hash", F.sha2("_bare", 256).alias("text_sha256"))
            .join(groups, ["_hash", "text_sha256"])
            .select(F.col("_id").alias(id_col), "keep_id", "group_size",
                    F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Where several rows share the id and
    the text that stay, one with the most characters does."""
    copies = (exact_groups(docs, id_col, text_col).where("group_size > 1").groupBy(F.col(id_col).alias("_copy"))
              .agg(F.min("kept").alias("_stays"), F.count("*").alias("_rows")).where("NOT _stays OR _rows > 1"))
    copies = stored(copies, "copies")
    same = docs[id_col].eqNullSafe(copies["_copy"])
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    repeated = docs.join(copies.where("_stays"), same, "left_semi")
    one = (repeated.groupBy(F.col(id_col).alias("_id"), F.translate(text, WHITE_SPACE, "").alias("_bare"))
           .agg(F.max_by(F.struct(*docs.columns), F.length(text)).alias("_row")).select("_row.*"))
    return docs.join(copies, same, "left_anti").union(one)
