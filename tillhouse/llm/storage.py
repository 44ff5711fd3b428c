"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path for new files below ``spark.checkpoint.dir``. Without that setting (local runs
    and tests) a temporary folder takes its place for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back. This cuts the lineage: an
    executor lost later costs no more than a new read, and the shuffle files behind the table
    go as soon as it is written."""
    spark, path = df.sparkSession, shared_folder(df.sparkSession, name)
    before = spark.conf.get(FILE_CLEANUP)
    spark.conf.set(FILE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FILE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}  # by application; executors fetch the file when they start


def map_batches(df: DataFrame, function: Callable[[Iterator], Iterator], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for functions of this package: the first call of a Spark application sends
    the package to the executors, which may not have it installed."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).resolve().parents[1]
        folder = _SHIPPED[context.applicationId] = tempfile.TemporaryDirectory()
        archive = f"{folder.name}/{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as z:
            for source in package.rglob("*.py"):
                z.write(source, source.relative_to(package.parent))
        context.addPyFile(archive)
    return df.mapInArrow(function, schema)
