"""Feed files that the warehouse writes for its own later loads: daily weather and new places.

A feed file is a headed CSV under ``raw/<feed>/YYYY/MM/DD/HH/`` of its batch time. Both writers may run
again over the same input: a file written twice holds the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.enrich import daily_weather, translate_locations
from tillhouse.plans.dimensions import new_locations
from tillhouse.plans.warehouse import warehouse
from tillhouse.session import scratch_dir, stored
from tillhouse.sources.batches import csv_batch_scan, raw_csv_sink
from tillhouse.sources.feeds import read_table
from tillhouse.spec import Col, TableSpec

WEATHER = {"weather_date": "date", "city": "string", "country": "string", "latitude": "double", "longitude": "double",
           "temperature_avg": "decimal(38,2)", "precipitation": "decimal(38,2)", "rain": "decimal(38,2)", "showers": "decimal(38,2)",
           "snowfall": "decimal(38,2)"}
PLACES = ("raw_city", "raw_cntry", "translated_city", "translated_country")


def read_files(spark: SparkSession, root: str, feed: str, columns) -> DataFrame:
    """All files of a feed as strings with ``src_file`` and ``batch``; empty text reads as NULL."""
    spec = TableSpec(name=feed, feed=feed, columns=tuple(Col(c) for c in columns))
    rows = csv_batch_scan(spark, f"{root}/raw/{feed}", spec, line_breaks=True)
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns], "src_file", "batch")


def write_weather(payloads: DataFrame, root: str) -> None:
    """One file per hour in which replies were fetched, with the latest usable reply of each place and day."""
    hour = F.date_trunc("hour", "fetched_at")
    rows = daily_weather(payloads).withColumn("src_file", F.concat(F.lit("weather_"), F.date_format(hour, "yyyyMMdd'T'HHmmss"), F.lit(".csv")))
    named = rows.withColumnsRenamed({"tmp_avg": "temperature_avg", "prcp": "precipitation"})
    keys = ["src_file", "weather_date", "latitude", "longitude"]
    latest = latest_per_key(named, keys, ["fetched_at"], payload=[c for c in WEATHER if c not in keys])
    raw_csv_sink(latest.select("src_file", *[F.col(c).cast("string").alias(c) for c in WEATHER]), "weather", root, list(WEATHER)).collect()


def weather_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fetched weather as feed files and read them back."""
    root = scratch_dir(spark, "weather_feed_files")
    write_weather(read_table(spark, folder, "weather_payloads"), root)
    return read_files(spark, root, "weather", WEATHER).select(*[F.col(c).cast(t).alias(c) for c, t in WEATHER.items()], "batch")


def write_new_places(pairs: DataFrame, dictionary: DataFrame, root: str) -> None:
    """Write the places that ``pairs`` (``src_file``, ``_order``, ``city``, ``country``) bring and no file holds
    yet, translated, into one file per batch file that brings them first. Loads of customers and of
    stores call it in turn: the files are their common memory of places already seen."""
    fresh = new_locations(pairs)
    try:
        known = read_files(pairs.sparkSession, root, "locations", PLACES)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known is not None:
        seen = known.select(F.col("raw_city").alias("city"), F.col("raw_cntry").alias("country"), F.col("src_file").alias("in_file"))
        same = F.coalesce(fresh["city"], F.lit("")).eqNullSafe(F.coalesce(seen["city"], F.lit(""))) \
            & F.coalesce(fresh["country"], F.lit("")).eqNullSafe(F.coalesce(seen["country"], F.lit("")))
        fresh = fresh.join(seen, same, "left_anti")
        # A file that gains places is written anew as a whole.
        again = seen.select(F.col("in_file").alias("src_file"), "city", "country").join(fresh.select("src_file").distinct(), "src_file", "left_semi")
        fresh = stored(fresh.unionByName(again), "new-places")
    translated = translate_locations(fresh.select("city", "country").distinct(), dictionary)
    rows = fresh.join(translated, fresh["city"].eqNullSafe(translated["raw_city"]) & fresh["country"].eqNullSafe(translated["raw_country"]))
    columns = [F.col(c).alias(n) for c, n in zip(("city", "country", "tr_city", "tr_country"), PLACES)]
    raw_csv_sink(rows.select("src_file", *columns), "locations", root, PLACES).collect()


def location_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the places that customer and store files bring as feed files and read them back."""
    wh, root = warehouse(spark, folder), scratch_dir(spark, "location_feed_files")
    write_new_places(wh.location_pairs, wh.table("place_names"), root)
    return read_files(spark, root, "locations", PLACES).select(*PLACES, "batch")
