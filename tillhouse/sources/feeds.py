"""Raw feed tables and their batch files.

A raw feed holds the rows of delivered CSV batches as nullable strings plus ``src_file``
(``<feed>_<yyyyMMddTHHmmss>.csv``) and ``arrived_at``. A file may be delivered more than
once; it applies at its first delivery, and files apply in arrival order
``(first arrived_at, src_file)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import batch_id, batch_time, feed_name

RAW_FEEDS = ("pos_lines", "customer_feed", "product_feed", "store_feed", "employee_feed", "promo_feed",
             "rate_payloads")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def arrival_order(first_arrived: Column | str = "first_arrived_at", src_file: Column | str = "src_file") -> Column:
    """Sortable arrival key of a batch file."""
    fa = F.col(first_arrived) if isinstance(first_arrived, str) else first_arrived
    sf = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.struct(fa.alias("arrived_at"), sf.alias("src_file"))


def file_index(feed: DataFrame) -> DataFrame:
    """One row per batch file: feed, batch id and instant, first arrival, deliveries, rows."""
    return (feed.groupBy("src_file")
            .agg(F.min("arrived_at").alias("first_arrived_at"),
                 F.count_distinct("arrived_at").alias("deliveries"),
                 F.count(F.lit(1)).alias("row_count"))
            .select(feed_name(F.col("src_file")).alias("feed"), "src_file",
                    batch_id(F.col("src_file")).alias("loaded_batch"),
                    batch_time(F.col("src_file")).alias("batch_load_ts"),
                    "first_arrived_at", "deliveries", "row_count"))


def first_delivery(feed: DataFrame) -> DataFrame:
    """Rows of each file's first delivery only: a file name delivered again adds nothing."""
    first = feed.groupBy("src_file").agg(F.min("arrived_at").alias("_first"))
    return (feed.join(F.broadcast(first), "src_file")  # one row per file
            .filter(F.col("arrived_at") == F.col("_first"))
            .drop("_first"))


def batch_ids(feeds: Sequence[DataFrame]) -> DataFrame:
    """Every delivered batch file of every feed with its batch id and delivery count."""
    out = None
    for f in feeds:
        idx = file_index(f.select("src_file", "arrived_at"))
        out = idx if out is None else out.unionByName(idx)
    return out


def newest_batch(feed: DataFrame) -> DataFrame:
    """Rows of the file whose stamp is greatest (string order of the stamp is time order)."""
    stamp = F.regexp_extract(F.col("src_file"), r"_(\d{8}T\d{6})[^_]*$", 1)
    newest = feed.select(stamp.alias("_stamp")).agg(F.max("_stamp").alias("_stamp"))
    return feed.join(newest, stamp == newest["_stamp"], "left_semi")


def landed_after(feed: DataFrame, mark: Column) -> DataFrame:
    """Rows whose landing time ``arrived_at`` is strictly after ``mark``; pushed to the scan."""
    return feed.filter(F.col("arrived_at") > mark)
