"""Enrichment feeds reshaped on Spark: exchange rates, daily weather, store places and
place-name translation. Web-service replies arrive as tables of JSON text; every reply is
parsed with ``from_json`` and reduced with higher-order functions inside its own row, so
none of these steps shuffles except the lookups' joins and the distinct place pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE_REPLY = "struct<base:string,date:string,rates:map<string,string>>"
_NUM = "decimal(38,18)"
WEATHER_REPLY = ("struct<hourly:struct<time:array<string>,temperature_2m:array<{n}>,rain:array<{n}>,"
                 "showers:array<{n}>,snowfall:array<{n}>>>").format(n=_NUM)


def currency_rates(payloads: DataFrame) -> DataFrame:
    """One row per entry of each reply's ``rates``; rate to base = 1 / quoted, 6 places.

    The division is exact decimal arithmetic on the number's text, rounded half away from
    zero; a zero or non-numeric quote gives NULL.
    """
    p = payloads.select("src_file", F.from_json("reply", RATE_REPLY).alias("p"))
    rows = p.select("src_file", F.col("p.base").alias("base"), F.explode("p.rates").alias("crncy_cd", "_q"))
    q = F.col("_q").try_cast(_NUM)
    rate = F.round(F.try_divide(F.lit(1).cast("decimal(1,0)"), F.when(q != 0, q)), 6).cast("decimal(38,6)")
    return rows.select("src_file", "crncy_cd", F.col("_q").try_cast("double").alias("quoted"),
                       rate.alias("rate_to_base"), "base")


def currency_enrich(rates: DataFrame, names: DataFrame) -> DataFrame:
    """Usable rates with the currency's name and symbol (NULL without an entry), the
    base, and the rate printed with exactly six decimals."""
    lookup = names.select(F.col("currency_code").alias("crncy_cd"), F.col("name").alias("crncy_name"),
                          F.col("symbol").alias("crncy_sbl"))
    return (rates.filter(F.col("rate_to_base").isNotNull())
            .join(lookup, "crncy_cd", "left")
            .select("src_file", "crncy_cd", "crncy_name", "crncy_sbl",
                    F.col("rate_to_base").cast("decimal(38,6)").cast("string").alias("crncy_rt_usd"),
                    F.col("base").alias("crncy_base")))


def _array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast(_NUM), lambda acc, x: (acc + x).cast(_NUM))


def _mean2(arr: Column) -> Column:
    n = F.size(arr)
    return F.when(n > 0, F.round(_array_sum(arr) / n.cast("decimal(10,0)"), 2)).cast("decimal(38,2)")


def _sum2(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.round(_array_sum(arr), 2)).cast("decimal(38,2)")


def daily_weather(payloads: DataFrame) -> DataFrame:
    """One row per reply with an ``hourly`` object and no NULL hour: mean temperature;
    sums of rain, showers and snowfall; precipitation equals rain. Exact decimals, 2 places,
    half away from zero; an empty array gives NULL."""
    h = F.col("_r.hourly")
    arrays = [h["temperature_2m"], h["rain"], h["showers"], h["snowfall"]]
    no_null_hour = F.lit(True)
    for a in arrays:
        no_null_hour = no_null_hour & ~F.coalesce(F.exists(a, lambda x: x.isNull()), F.lit(False))
    parsed = payloads.withColumn("_r", F.from_json("reply", WEATHER_REPLY))
    return (parsed.filter(h.isNotNull() & no_null_hour)
            .select(F.try_to_date("weather_date", "yyyy-MM-dd").alias("weather_date"),
                    "latitude", "longitude", "city", "country",
                    _mean2(h["temperature_2m"]).alias("tmp_avg"),
                    _sum2(h["rain"]).alias("prcp"),
                    _sum2(h["rain"]).alias("rain"),
                    _sum2(h["showers"]).alias("showers"),
                    _sum2(h["snowfall"]).alias("snowfall"),
                    "fetched_at"))


def store_places(stores: DataFrame, places: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per store row, its (city, country): known pairs as they are; stores with both values
    'Unknown' take the reverse-geocoded place at equal coordinates (city, else town, else
    'Unknown'); half-known stores and unmatched coordinates give nothing."""
    known = (stores.filter((F.col("str_city") != "Unknown") & (F.col("str_cntry") != "Unknown"))
             .select(*extra, F.col("str_city").alias("city"), F.col("str_cntry").alias("country")))
    unknown = stores.filter((F.col("str_city") == "Unknown") & (F.col("str_cntry") == "Unknown"))
    geo = places.select(F.col("lat").cast("decimal(38,9)").alias("_lat"),
                        F.col("lon").cast("decimal(38,9)").alias("_lon"),
                        F.coalesce("city", "town", F.lit("Unknown")).alias("city"),
                        F.coalesce("country", F.lit("Unknown")).alias("country"))
    resolved = (unknown.join(geo, (unknown["str_lat"] == geo["_lat"]) & (unknown["str_lon"] == geo["_lon"]))
                .select(*extra, "city", "country"))
    return known.unionByName(resolved)


def store_locations(stores: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct union of the stores' (city, country) pairs."""
    return store_places(stores, places).distinct()


def translate_locations(pairs: DataFrame, dictionary: DataFrame, city: str = "city",
                        country: str = "country") -> DataFrame:
    """E5: English city and country by exact dictionary match, each value separately.

    NULL, empty, 'Unknown' or untranslated values give 'Unknown'.
    """
    d_city = dictionary.select(F.col("original").alias("_oc"), F.col("translated").alias("_tc"))
    d_cntry = dictionary.select(F.col("original").alias("_on"), F.col("translated").alias("_tn"))

    def usable(c: Column) -> Column:
        return c.isNotNull() & (c != "") & (c != "Unknown")

    out = (pairs.join(d_city, pairs[city] == d_city["_oc"], "left")
           .join(d_cntry, pairs[country] == d_cntry["_on"], "left"))
    return out.select(
        F.col(city).alias("raw_city"), F.col(country).alias("raw_country"),
        F.when(usable(F.col(city)), F.coalesce("_tc", F.lit("Unknown"))).otherwise(F.lit("Unknown")).alias("tr_city"),
        F.when(usable(F.col(country)), F.coalesce("_tn", F.lit("Unknown"))).otherwise(F.lit("Unknown")).alias("tr_country"),
    )
