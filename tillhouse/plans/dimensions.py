"""Dimension loads over every delivered batch file of a feed.

A load applies each file in arrival order, rejecting whole files that fail their landing
checks, cleansing the rest and keeping one row per key and file. The history merge of all
applied files is then one per-key fold (see ``tillhouse.operators.scd``), so the final
dimension equals applying the files one by one, with one shuffle instead of one job per
file. The incremental jobs in ``tillhouse.plans.jobs`` reuse the same pieces per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import catalog as C
from tillhouse.functions.dates import batch_time
from tillhouse.operators import quality as Q
from tillhouse.operators.cleanse import cleanse, store_size
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.enrich import currency_enrich, currency_rates, daily_weather, store_places, translate_locations
from tillhouse.operators.scd import (ACTIVE, CREATED, END, START, UPDATED, explode_versions, first_load_time, scd1_fold, scd2_fold,
                                     surrogate_key)
from tillhouse.functions.text import trim_all
from tillhouse.sources.feeds import arrival_order, first_delivery
from tillhouse.spec import TableSpec


# ---------------------------------------------------------------- file gates

def prepared_file_gate(spec: TableSpec, required: Sequence[str] | None = None, tolerances: dict[str, float] | None = None,
                       extra: Sequence[Q.Check] = ()) -> Callable[[DataFrame], DataFrame]:
    """:func:`file_gate` as a function of the feed, for files that arrive one by one."""
    checks = Q.landing_checks(spec, required=required, tolerances=tolerances, row_count=True) + list(extra)
    return Q.prepared_gate(checks, ["src_file"], first_arrived_at=F.min("arrived_at"))


def file_gate(feed: DataFrame, spec: TableSpec, required: Sequence[str] | None = None,
              tolerances: dict[str, float] | None = None, extra: Sequence[Q.Check] = ()) -> DataFrame:
    """Per batch file: failed landing checks, whether the file may load, and its first arrival."""
    return prepared_file_gate(spec, required, tolerances, extra)(feed)


def prepared_customer_gate() -> Callable[[DataFrame], DataFrame]:
    return prepared_file_gate(C.CUSTOMERS, tolerances=C.INVALID_PERCENT_LIMITS)


def customer_file_gate(feed: DataFrame) -> DataFrame:
    return prepared_customer_gate()(feed)


def promotion_inverted(start: str = "dscnt_start_date", end: str = "dscnt_end_date") -> Column:
    """A promotion whose trimmed start and end both parse as dates and start after it ends."""
    s = F.try_to_date(trim_all(F.col(start)), "yyyy-MM-dd")
    e = F.try_to_date(trim_all(F.col(end)), "yyyy-MM-dd")
    return F.coalesce(s > e, F.lit(False))


def discount_file_gate(feed: DataFrame) -> DataFrame:
    base = file_gate(feed, C.DISCOUNTS, extra=[Q.check_failed_rows_check("start_after_end", promotion_inverted())])
    # Promotions have no key column: after removing identical rows, a file must not repeat
    # a natural key (start, category, sub-category).
    distinct_rows = cleanse(feed, C.DISCOUNTS).select("src_file", *C.DISCOUNTS.names).distinct()
    repeats = Q.check_unique(distinct_rows, C.DISCOUNTS.natural_key, by=["src_file"])
    failed = (F.col("failed_checks") + F.when(F.col("_rep") > 0, 1).otherwise(0)).cast("bigint")
    return (base.join(repeats.select("src_file", F.col("value").alias("_rep")), "src_file", "left")
            .select("src_file", failed.alias("failed_checks"), (failed == 0).alias("passed"), "first_arrived_at"))


GATES = {
    "customer_feed": customer_file_gate,
    "product_feed": lambda f: file_gate(f, C.PRODUCTS),
    "store_feed": lambda f: file_gate(f, C.STORES),
    "employee_feed": lambda f: file_gate(f, C.EMPLOYEES),
    "promo_feed": discount_file_gate,
}


# ---------------------------------------------------------------- applied files

def applied_files(gate: DataFrame) -> DataFrame:
    """Files that pass their gate, with arrival order, batch time and first-load marker."""
    files = (gate.filter("passed").select("src_file", "first_arrived_at")
             .withColumn("_order", arrival_order())
             .withColumn("batch_load_ts", batch_time(F.col("src_file"))))
    first = files.agg(F.min("_order").alias("m")).scalar()
    return files.withColumn("_first", F.col("_order") == first)


def applied_rows(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the first delivery of each applied file, with the file's arrival columns."""
    return feed.join(files, "src_file").filter(F.col("arrived_at") == F.col("first_arrived_at"))


def one_per_key(cleansed: DataFrame, spec: TableSpec) -> DataFrame:
    """Cleansed rows reduced to one per key and file: the greatest row wins (NULLs lowest). In a
    feed without a key column, equal rows of a file count once."""
    keys = spec.natural_key
    payload = [c for c in spec.names if c not in keys] + ["_order", "_first", "batch_load_ts"]
    if not spec.keys:
        return cleansed.select("src_file", *keys, *payload).distinct()
    return latest_per_key(cleansed, ["src_file", *keys], [], payload=payload)


@dataclass
class HistoryLoad:
    """A dimension load's parts: final rows, the per-key fold, the applied files and rows."""
    dimension: DataFrame
    folded: DataFrame
    files: DataFrame
    events: DataFrame
    spec: TableSpec


def scd2_load(events: DataFrame, files: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None,
              derived: dict[str, Column] | None = None, initial: DataFrame | None = None) -> HistoryLoad:
    keys = list(spec.natural_key)
    attrs = spec.attributes
    ev = events.withColumn("_t", first_load_time(F.col("batch_load_ts"), F.col("_first")))
    folded = scd2_fold(ev, keys, attrs, spec.tracked, initial=initial)
    versions = explode_versions(folded, keys, attrs)
    if derived:
        versions = versions.withColumns(derived)
    versions = versions.withColumn(spec.surrogate, surrogate_key(spec.name, [*keys, START]))
    cols = list(columns) if columns else spec.dimension_columns
    dim = versions.select(spec.surrogate, *cols, START, END, ACTIVE, CREATED, UPDATED, "src_file", "_late")
    return HistoryLoad(dim, folded, files, ev, spec)


def feed_history(feed: DataFrame, spec: TableSpec, gate: DataFrame, columns: Sequence[str] | None = None,
                 derived: dict[str, Column] | None = None) -> HistoryLoad:
    files = applied_files(gate)
    return scd2_load(one_per_key(cleanse(applied_rows(feed, files), spec), spec), files, spec, columns, derived)


def load_customers(feed: DataFrame) -> HistoryLoad:
    return feed_history(feed, C.CUSTOMERS, customer_file_gate(feed))


def load_products(feed: DataFrame) -> HistoryLoad:
    return feed_history(feed, C.PRODUCTS, GATES["product_feed"](feed))


STORE_COLUMNS = ("str_id", "str_cntry", "str_city", "str_name", "str_emply_num", "str_zip_cd", "str_sz",
                 "str_lat", "str_lon")


def load_stores(feed: DataFrame) -> HistoryLoad:
    return feed_history(feed, C.STORES, GATES["store_feed"](feed), columns=STORE_COLUMNS,
                        derived={"str_sz": store_size(F.col("str_emply_num"))})


def load_discounts(feed: DataFrame) -> HistoryLoad:
    return feed_history(feed, C.DISCOUNTS, discount_file_gate(feed))


def load_employees(feed: DataFrame) -> HistoryLoad:
    files = applied_files(GATES["employee_feed"](feed))
    return scd1_load(one_per_key(cleanse(applied_rows(feed, files), C.EMPLOYEES), C.EMPLOYEES), files, C.EMPLOYEES)


def scd1_load(events: DataFrame, files: DataFrame, spec: TableSpec) -> HistoryLoad:
    keys = list(spec.natural_key)
    attrs = spec.attributes
    latest = scd1_fold(events, keys, attrs)
    dim = latest.select(surrogate_key(spec.name, keys).alias(spec.surrogate), *keys, *attrs, CREATED, UPDATED)
    return HistoryLoad(dim, latest, files, events, spec)


# ---------------------------------------------------------------- currency

def currency_feed(payloads: DataFrame, names: DataFrame) -> DataFrame:
    """Feed rows of every reply: usable rates with names, symbols and base."""
    return currency_enrich(currency_rates(payloads), names)


def load_currency(payloads: DataFrame, names: DataFrame) -> HistoryLoad:
    """Each reply is one batch file; its feed rows are cleansed and merged as SCD2 per code."""
    spec = C.CURRENCY
    replies = first_delivery(payloads)
    feed = currency_feed(replies, names).join(replies.select("src_file", "arrived_at"), "src_file")
    gate = file_gate(feed, spec)
    files = applied_files(gate)
    rows = cleanse(feed.join(files, "src_file"), spec)
    return scd2_load(one_per_key(rows, spec), files, spec)


# ---------------------------------------------------------------- weather

def weather_rows(payloads: DataFrame) -> DataFrame:
    """Daily weather rows in the weather dimension's columns, before the per-key choice."""
    daily = daily_weather(payloads)
    spec = C.WEATHER

    def coord(c: str) -> Column:
        return F.col(c).cast("string").cast("decimal(38,9)")

    renamed = daily.select(
        F.col("weather_date").alias("wthr_date"), F.col("city").alias("wthr_city"),
        F.col("country").alias("wthr_cntry"), coord("latitude").alias("wthr_lat"), coord("longitude").alias("wthr_lon"),
        F.col("tmp_avg").cast("decimal(38,9)").alias("wthr_tmp_avg"),
        F.col("prcp").cast("decimal(38,9)").alias("wthr_prcp"),
        F.col("rain").cast("decimal(38,9)").alias("wthr_rain"),
        F.col("showers").cast("decimal(38,9)").alias("wthr_shwrs"),
        F.col("snowfall").cast("decimal(38,9)").alias("wthr_snwf"),
        "fetched_at")
    places = TableSpec(name="weather_places", feed="weather", columns=(spec.col("wthr_city"), spec.col("wthr_cntry")))
    return cleanse(renamed, places)


def load_weather(payloads: DataFrame) -> HistoryLoad:
    """SCD1 weather per (day, latitude, longitude): the reply fetched last wins; days whose
    mean temperature lies outside the declared range fail the gate and are left out."""
    spec = C.WEATHER
    lo, hi = C.TEMPERATURE_RANGE
    rows = weather_rows(payloads)
    rows = rows.filter(F.col("wthr_tmp_avg").isNull() | F.col("wthr_tmp_avg").between(lo, hi))
    keys = list(spec.natural_key)
    attrs = [c for c in spec.names if c not in keys]
    latest = latest_per_key(rows, keys, ["fetched_at"], payload=attrs)
    dim = latest.select(surrogate_key(spec.name, keys).alias(spec.surrogate), *spec.names)
    return HistoryLoad(dim, latest, rows, rows, spec)


# ---------------------------------------------------------------- locations

def customer_place_rows(customers: HistoryLoad, feed: DataFrame) -> DataFrame:
    """(src_file, order, city, country) of every cleansed row of every applied customer file."""
    rows = cleanse(applied_rows(feed, customers.files), C.CUSTOMERS)
    return rows.select("src_file", "_order", F.col("cstmr_city").alias("city"), F.col("cstmr_cntry").alias("country"))


def store_place_rows(stores: HistoryLoad, feed: DataFrame, places: DataFrame) -> DataFrame:
    rows = cleanse(applied_rows(feed, stores.files), C.STORES)
    return store_places(rows, places, extra=("src_file", "_order"))


def location_pairs(customers: HistoryLoad, customer_feed: DataFrame, stores: HistoryLoad,
                   store_feed: DataFrame, places: DataFrame) -> DataFrame:
    return (customer_place_rows(customers, customer_feed)
            .unionByName(store_place_rows(stores, store_feed, places)))


def new_locations(pairs: DataFrame) -> DataFrame:
    """Each place pair listed for the first applied customer or store file that brings it."""
    first = pairs.groupBy("city", "country").agg(F.min("_order").alias("_o"))
    return first.select(F.col("_o.src_file").alias("src_file"), "city", "country")


def load_locations(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    spec = C.LOCATIONS
    distinct_pairs = pairs.select("city", "country").distinct()
    tr = translate_locations(distinct_pairs, dictionary)
    return tr.select(
        surrogate_key(spec.name, ["raw_city", "raw_country"]).alias(spec.surrogate),
        F.col("raw_city").alias("lct_raw_city"), F.col("raw_country").alias("lct_raw_cntry"),
        F.col("tr_city").alias("lct_tr_city"), F.col("tr_country").alias("lct_tr_cntry"))


__all__ = [
    "file_gate", "customer_file_gate", "discount_file_gate", "promotion_inverted", "applied_files",
    "load_customers", "load_products", "load_stores", "load_discounts", "load_employees", "load_currency",
    "load_weather", "load_locations", "location_pairs", "new_locations", "currency_feed", "HistoryLoad",
]
