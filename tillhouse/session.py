"""Session settings the warehouse relies on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# The advisory size bounds what a task sorts after a shuffle, the size of input splits what it sends.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
FINER = 5
FEED_BYTES = 2 << 20  # stored bytes of the largest feed for each partition; shuffled, they are about five times larger


def configure(spark: SparkSession, feed_bytes: int = 0) -> SparkSession:
    """Apply the runtime settings every job assumes (UTC session zone, AQE with skew joins, tasks of even size).
    ``feed_bytes`` is the stored size of the largest feed: the partitions grow in number with it, not in size."""
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    # Spark begins with more partitions than configured and joins the small ones, so large tables get more tasks.
    start = max(FINER * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-feed_bytes // FEED_BYTES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(start))
    return spark


def find_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = find_checkpoint_dir(spark)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's written tables."""
    return f"{checkpoint_dir(spark)}/tillhouse/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back: later readers
    take only the columns they need, and a lost executor recomputes from the table. ``options`` are
    those of the Parquet writer."""
    path = scratch_dir(df.sparkSession, f"layers/{name}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
