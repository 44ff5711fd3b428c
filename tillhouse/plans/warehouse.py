"""The warehouse over a folder of raw feed tables: dimensions, validated point-of-sale
lines, the upserted fact and the fact lines the marts read.

Everything is a lazy DataFrame plan; nothing is collected except the first applied file of
each dimension (a scalar subquery). The point-of-sale path moves whole lines once, by
invoice: deduplication, invoice sums and all joins with the dimension versions valid at sale
time happen there. Accepted lines move once more by ``trn_id`` to pick, in a single aggregate,
the kept fact row, the latest-arriving line and the first file of every line.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import catalog as C
from tillhouse.functions.dates import batch_time, whole_seconds
from tillhouse.operators.cleanse import cast_transactions
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.fact import MEASURES, fact_keys, fact_measures, fact_upsert, trn_id, with_arrival
from tillhouse.operators.joins import (as_of_join, asked_days, discount_match, lookup_join, point_in_time_join,
                                       point_in_time_join_within)
from tillhouse.operators.marts import calendar_fields
from tillhouse.operators.scd import END, START
from tillhouse.operators.validate import (FLAGS, OUT, accepted_rows, check_variant, expected_line_total, imputed_type,
                                          is_sale_invoice, rejected_rows, within)
from tillhouse.plans import dimensions as D
from tillhouse.session import configure, find_checkpoint_dir, stored
from tillhouse.sources.feeds import arrival_order, read_table

LINE_ID = ["src_file", "trn_invc_id", "trn_line"]
TRN_COLUMNS = C.TRANSACTIONS.names


def transaction_file_gate(pos: DataFrame) -> DataFrame:
    """Per point-of-sale file: failed landing checks, whether it may load, and its first arrival."""
    return D.file_gate(pos, C.TRANSACTIONS, required=C.TRANSACTIONS_LANDING_REQUIRED)


def cast_pos(pos: DataFrame) -> DataFrame:
    """P5 plus the batch instant of each row's file."""
    return cast_transactions(pos, C.TRANSACTIONS).withColumn("batch_load_ts", batch_time(F.col("src_file")))


def dedup_lines(casted: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: greatest trn_date (NULL lowest), latest batch, greatest values."""
    payload = [c for c in casted.columns if c not in keys]
    return latest_per_key(casted, keys, ["trn_date", "batch_load_ts"], payload=payload)


def clean_transactions(pos: DataFrame, columns: Sequence[str] = TRN_COLUMNS) -> DataFrame:
    """All rows, no gate: one typed row per (invoice, line) across every file. Few lines repeat, so they
    are brought together first instead of being sorted and compared within each input split too.

    Lines of equal date and batch are compared value by value in declared order, so those behind the last
    of the wanted ``columns`` cannot change the result: they are neither read nor moved."""
    keys = ["trn_invc_id", "trn_line"]
    last = max(TRN_COLUMNS.index(c) for c in [*keys, *columns] if c != "trn_date")
    compared = [c for i, c in enumerate(TRN_COLUMNS) if i <= last or c == "trn_date"]
    casted = cast_pos(pos.select(*compared, "src_file")).drop("src_file")
    return dedup_lines(casted.repartition(*keys), keys).select(*columns, "batch_load_ts")


class Warehouse:
    """Plans of every layer over ``base_dir/<table>.parquet``.

    With ``materialize`` (the default) each dimension, the typed lines, the validated lines and
    the fact are written as Parquet into the session's shared checkpoint folder the first time a
    query needs them, as a warehouse stores its layers: later queries read the columns they need
    instead of recomputing, and a lost executor only recomputes from the stored layer.
    """

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = True, pos: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.materialize = materialize
        self._pos = pos
        self.loaded_sales = None  # where the sales job has loaded this folder's files, once it ran

    def table(self, name: str) -> DataFrame:
        if name == "pos_lines" and self._pos is not None:
            return self._pos
        return read_table(self.spark, self.base_dir, name)

    DIMENSIONS = ("customers", "products", "stores", "employees", "discounts", "currency", "weather",
                  "location_pairs", "locations")

    def for_pos(self, pos: DataFrame) -> "Warehouse":
        """A view that validates other point-of-sale rows (one arriving file) against this
        warehouse's dimensions, reusing them when already built."""
        view = Warehouse(self.spark, self.base_dir, self.materialize, pos=pos)
        for name in self.DIMENSIONS:
            setattr(view, name, getattr(self, name))
        return view

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        return stored(df, name, compression="zstd") if self.materialize and find_checkpoint_dir(self.spark) else df

    def _stored_load(self, h: D.HistoryLoad) -> D.HistoryLoad:
        h.dimension = self._stored(h.dimension, h.spec.name)
        return h

    # ------------------------------------------------------------ dimensions
    @cached_property
    def customers(self) -> D.HistoryLoad:
        return self._stored_load(D.load_customers(self.table("customer_feed")))

    @cached_property
    def products(self) -> D.HistoryLoad:
        return self._stored_load(D.load_products(self.table("product_feed")))

    @cached_property
    def stores(self) -> D.HistoryLoad:
        return self._stored_load(D.load_stores(self.table("store_feed")))

    @cached_property
    def employees(self) -> D.HistoryLoad:
        return self._stored_load(D.load_employees(self.table("employee_feed")))

    @cached_property
    def discounts(self) -> D.HistoryLoad:
        return self._stored_load(D.load_discounts(self.table("promo_feed")))

    @cached_property
    def currency(self) -> D.HistoryLoad:
        return self._stored_load(D.load_currency(self.table("rate_payloads"), self.table("currency_names")))

    @cached_property
    def weather(self) -> D.HistoryLoad:
        return self._stored_load(D.load_weather(self.table("weather_payloads")))

    @cached_property
    def location_pairs(self) -> DataFrame:
        return D.location_pairs(self.customers, self.table("customer_feed"), self.stores, self.table("store_feed"),
                                self.table("geo_places"))

    @cached_property
    def locations(self) -> DataFrame:
        return self._stored(D.load_locations(self.location_pairs, self.table("place_names")), "locations")

    # ------------------------------------------------------------ point-of-sale lines
    @cached_property
    def pos_gate(self) -> DataFrame:
        return self._stored(transaction_file_gate(self.table("pos_lines")), "file-gate")

    def gated(self, *columns: str) -> DataFrame:
        """Typed ``columns`` of every line in the files that may load."""
        files = self.pos_gate.filter("passed").select("src_file")
        rows = self.table("pos_lines").join(F.broadcast(files), "src_file", "left_semi").select(*columns)
        return cast_transactions(rows, C.TRANSACTIONS)

    @cached_property
    def lines(self) -> DataFrame:
        """The lines of gated files, stored for readers that need no dimension."""
        return self._stored(self.typed_lines, "lines")

    @cached_property
    def typed_lines(self) -> DataFrame:
        """Lines of gated files, cast and deduplicated within their file, with the file's
        arrival order, the expected line total E and the invoice sum S of the file."""
        files = self.pos_gate.filter("passed").select("src_file", arrival_order().alias("_order"))
        # One shuffle by invoice serves the per-file dedup, the invoice sums and the customer versions.
        casted = cast_pos(self.table("pos_lines").select(*TRN_COLUMNS, "src_file")).repartition("trn_invc_id")
        # Keys begin with the invoice, so that one sort serves all of them.
        invoice = ["trn_invc_id", "src_file"]
        deduped = dedup_lines(casted.join(F.broadcast(files), "src_file"), [*invoice, "trn_line"])
        e = expected_line_total(F.col("trn_unit_prc"), F.col("trn_dscnt"), F.col("trn_qty"), F.col("trn_invc_id"))
        with_e = deduped.withColumn("_e", e).withColumn("_line_total", F.coalesce(F.col("trn_line_ttl"), F.col("_e")))
        s = F.sum("_line_total").over(Window.partitionBy(*invoice)).cast(OUT)
        return with_e.withColumn("_s", s)

    @cached_property
    def sale_days(self) -> DataFrame:
        """The distinct currencies and discounts of every sale day, a small table from one reading of the lines."""
        day = F.to_date(whole_seconds(F.col("trn_date"))).cast("timestamp").alias("trn_date")
        return self._stored(self.gated("trn_crncy", "trn_dscnt", "trn_date").select("trn_crncy", "trn_dscnt", day).distinct(),
                            "sale-days")

    def build_dimensions(self) -> None:
        """Build (and store) the independent dimensions concurrently: each is a chain of
        small jobs, so running them side by side keeps the executors busy."""
        waves = [("customers", "products", "stores", "employees", "discounts", "currency", "weather"), ("locations",)]
        for wave in waves:
            todo = [n for n in wave if n not in self.__dict__]
            if len(todo) > 1:
                with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                    list(pool.map(lambda n: getattr(self, n), todo))
            for n in todo:
                getattr(self, n)

    @cached_property
    def resolved(self) -> DataFrame:
        """Lines with the customer, product, store and currency versions at sale time, the
        employee, and the chosen promotion (all left joins)."""
        if self.materialize:
            self.build_dimensions()
        at = F.col("trn_date")
        x = point_in_time_join_within(self.typed_lines, self.customers.dimension, "trn_invc_id", ("trn_cstmr_id", "cstmr_id"),
                                      "trn_date", ["cstmr_id", "cstmr_surr_key", "cstmr_city", "cstmr_cntry"], "c_",
                                      asked=self.gated("trn_invc_id", "trn_cstmr_id", "trn_date"))
        # The catalogue, stores and staff are small beside the sales: they go to the lines.
        x = point_in_time_join(x, F.broadcast(self.products.dimension), [("trn_prd_id", "prd_id")], at,
                               ["prd_surr_key", "prd_ctgry", "prd_sub_ctgry", "prd_sizes", "prd_color", "prd_cost"], "p_")
        x = point_in_time_join(x, F.broadcast(self.stores.dimension), [("trn_str_id", "str_id")], at,
                               ["str_id", "str_surr_key", "str_name", "str_sz", "str_city", "str_cntry", "str_lat",
                                "str_lon"], "s_")
        x = as_of_join(x, self.currency.dimension, ("trn_crncy", "crncy_cd"), "trn_date",
                       ["crncy_surr_key", "crncy_rt_usd", "crncy_sbl"], "r_",
                       days=asked_days(self.sale_days, "trn_crncy", "trn_date"))
        x = lookup_join(x, F.broadcast(self.employees.dimension), [("trn_emply_id", "emply_id")], ["emply_surr_key"], "e_")
        return discount_match(x, self.discounts.dimension, "trn_dscnt", "trn_date", "p_prd_ctgry", "p_prd_sub_ctgry",
                              ["dscnt_surr_key", "dscnt_start_date", "dscnt_value", "dscnt_desc", "dscnt_ctgry",
                               "dscnt_sub_ctgry"], days=asked_days(self.sale_days, "trn_dscnt", "trn_date"))

    @cached_property
    def flagged(self) -> DataFrame:
        """Resolved lines with the nine flags and imputed values."""
        invc = F.col("trn_invc_id")
        typ = imputed_type(F.col("trn_type"), invc)
        flags = {
            "is_valid_cstmr_id": F.col("c_cstmr_surr_key").isNotNull(),
            "is_valid_prd_id": F.col("p_prd_surr_key").isNotNull(),
            "is_valid_dscnt_id": F.col("d_dscnt_surr_key").isNotNull(),
            "is_valid_line_ttl": within(F.col("_line_total"), F.col("_e")),
            "is_valid_str_id": F.col("s_str_surr_key").isNotNull(),
            "is_valid_emply_id": F.col("e_emply_surr_key").isNotNull(),
            "is_valid_crncy": F.col("r_crncy_surr_key").isNotNull(),
            "is_valid_trn_type": F.coalesce((typ == F.lit("Sale")) == is_sale_invoice(invc), F.lit(False)),
            "is_valid_invc_ttl": within(F.coalesce(F.col("trn_invc_ttl"), F.col("_s")), F.col("_s")),
        }
        imputed = {
            "trn_line_ttl": F.col("_line_total"),
            "trn_type": typ,
            "trn_crncy_sbl": F.coalesce(F.col("trn_crncy_sbl"), F.col("r_crncy_sbl"), F.lit("Unknown")),
            "trn_sku": F.coalesce(F.col("trn_sku"), F.lit("Unknown")),
            "trn_pymnt_mthd": F.coalesce(F.col("trn_pymnt_mthd"), F.lit("Unknown")),
            "trn_invc_ttl": F.coalesce(F.col("trn_invc_ttl"), F.col("_s")),
            "trn_sz": check_variant(F.col("trn_sz"), F.col("p_prd_sizes")),
            "trn_cl": check_variant(F.col("trn_cl"), F.col("p_prd_color")),
        }
        judged = self.resolved.withColumns(flags).withColumns(imputed)
        used_up = ["_e", "_s", "_line_total", "p_prd_sizes", "p_prd_color", *[f"{p}_{END}" for p in "cpsr"]]
        return self._stored(judged.drop(*used_up), "validated")

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_rows(self.flagged)

    @cached_property
    def rejected(self) -> DataFrame:
        return rejected_rows(self.flagged)

    @cached_property
    def measured(self) -> DataFrame:
        """Accepted lines with fact keys and the nine USD measures."""
        return measured_lines(self.accepted)

    # ------------------------------------------------------------ per trn_id
    @cached_property
    def per_trn_id(self) -> DataFrame:
        """The sales fact: one row per trn_id (see ``fact_upsert``)."""
        return self._stored(fact_upsert(incoming_fact_rows(self.measured)), "fact")

    @cached_property
    def weather_for_sales(self) -> DataFrame:
        return with_weather(self.per_trn_id, self.weather.dimension)

    @cached_property
    def location_roles(self) -> DataFrame:
        return with_locations(self.per_trn_id, self.locations)

    @cached_property
    def fact_lines(self) -> DataFrame:
        """Kept fact rows that found weather and both locations, with calendar fields."""
        return reported_lines(self.per_trn_id, self.weather.dimension, self.locations)

    @cached_property
    def store_days(self) -> DataFrame:
        a = self.accepted.filter(F.col("s_str_lat").isNotNull() & F.col("s_str_lon").isNotNull())
        return a.select(F.to_date("trn_date").alias("weather_date"), F.col("s_str_lat").alias("latitude"),
                        F.col("s_str_lon").alias("longitude"), F.col("s_str_city").alias("city"),
                        F.col("s_str_cntry").alias("country")).distinct()


# ---------------------------------------------------------------- fact rows

# What a fact row keeps of its line: business values, the dimension versions at the sale and the
# attributes that reports group by. Measures follow as ``m_`` columns.
FACT_COLUMNS = (
    "trn_id", "trn_date", "trn_month", "_order", "src_file", "trn_hr", "trn_dt_key", "trn_type", "trn_sz", "trn_cl",
    "trn_pymnt_mthd", "trn_cstmr_id", "trn_prd_id", "c_cstmr_id", "c_" + START, "c_cstmr_surr_key", "p_prd_surr_key",
    "p_prd_ctgry", "p_prd_sub_ctgry", "s_str_id", "s_" + START, "s_str_surr_key", "s_str_name", "s_str_sz",
    "s_str_cntry", "e_emply_surr_key", "d_dscnt_surr_key", "d_dscnt_desc", "r_crncy_surr_key", "r_crncy_rt_usd")
# The place and day by which weather and locations are found; those of the latest-arriving line count.
PLACE_COLUMNS = ("trn_date", "c_cstmr_city", "c_cstmr_cntry", "s_str_city", "s_str_cntry", "s_str_lat", "s_str_lon")


def measured_lines(accepted: DataFrame) -> DataFrame:
    """Accepted lines with fact keys and the nine USD measures."""
    a = accepted.withColumn("trn_id", trn_id(F.col("trn_invc_id"), F.col("trn_line")))
    a = a.withColumns(fact_keys(F.col("trn_date"))).withColumn("trn_month", F.date_format("trn_date", "yyyy-MM"))
    m = fact_measures(F.col("trn_unit_prc"), F.col("r_crncy_rt_usd"), F.col("trn_dscnt"), F.col("trn_qty"),
                      F.col("p_prd_cost"), F.col("trn_line_ttl"))
    return a.withColumns({f"m_{k}": v for k, v in m.items()})


def incoming_fact_rows(measured: DataFrame) -> DataFrame:
    """Measured lines as rows that the fact merges. Versions of a line are brought together before
    the columns that repeat others are added."""
    rows = with_arrival(measured.repartition("trn_id"), PLACE_COLUMNS)
    arrival = [c for c in rows.columns if c.startswith("l_") or c.startswith("created_")]
    return rows.select(*FACT_COLUMNS, *[f"m_{m}" for m in MEASURES], *arrival)


def with_weather(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Fact rows with the day's weather at the store; rows without it are left out."""
    w = weather.select("wthr_surr_key", "wthr_date", "wthr_lat", "wthr_lon", "wthr_tmp_avg", "wthr_prcp")
    cond = ((F.to_date(fact["l_trn_date"]) == w["wthr_date"]) & (fact["l_s_str_lat"] == w["wthr_lat"])
            & (fact["l_s_str_lon"] == w["wthr_lon"]))
    return fact.join(w, cond, "inner")


def with_locations(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Fact rows with the translated places of customer and store; rows lacking one are left out."""
    lc = locations.select(F.col("lct_raw_city").alias("_cc"), F.col("lct_raw_cntry").alias("_cn"),
                          F.col("lct_surr_key").alias("cstmr_lct_key"),
                          F.col("lct_tr_city").alias("cstmr_tr_city"), F.col("lct_tr_cntry").alias("cstmr_tr_cntry"))
    ls = locations.select(F.col("lct_raw_city").alias("_sc"), F.col("lct_raw_cntry").alias("_sn"),
                          F.col("lct_surr_key").alias("str_lct_key"),
                          F.col("lct_tr_city").alias("str_tr_city"), F.col("lct_tr_cntry").alias("str_tr_cntry"))
    out = fact.join(lc, (fact["l_c_cstmr_city"] == lc["_cc"]) & (fact["l_c_cstmr_cntry"] == lc["_cn"]), "inner")
    out = out.join(ls, (out["l_s_str_city"] == ls["_sc"]) & (out["l_s_str_cntry"] == ls["_sn"]), "inner")
    return out.drop("_cc", "_cn", "_sc", "_sn")


def reported_lines(fact: DataFrame, weather: DataFrame, locations: DataFrame) -> DataFrame:
    """The fact rows that reports count: with weather and both places, and with calendar fields."""
    day = F.to_date("trn_date")
    found = with_locations(with_weather(fact, weather), locations)
    return found.withColumn("date", day).withColumns(calendar_fields(day))


_CACHE: dict[tuple, Warehouse] = {}


def _state(spark: SparkSession, base_dir: str) -> tuple:
    """Names, sizes and times of the feed files of a folder; they change when files arrive."""
    path = spark._jvm.org.apache.hadoop.fs.Path(base_dir)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    tables = list(fs.listStatus(path))
    files = [f for t in tables for f in (fs.listStatus(t.getPath()) if t.isDirectory() else [t])]
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files))


def warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """The warehouse of a folder, shared by the queries of one session until its files change.
    Batch times are UTC, so the session's time zone is set to it."""
    state = _state(spark, base_dir)
    configure(spark, feed_bytes=sum(size for path, size, _ in state if "/pos_lines.parquet" in path))
    key = (id(spark), base_dir, state)
    if key not in _CACHE:
        _CACHE[key] = Warehouse(spark, base_dir)
    return _CACHE[key]


def forget_warehouses() -> None:
    """Drop the shared warehouses so that the next query rebuilds every layer."""
    _CACHE.clear()


__all__ = ["Warehouse", "warehouse", "clean_transactions", "transaction_file_gate", "cast_pos", "LINE_ID",
           "MEASURES", "FLAGS"]
