"""Named queries over a folder of raw feed tables.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds ``<table>.parquet``
for every raw feed, and returns a DataFrame with the documented columns. They are thin
projections over :class:`tillhouse.plans.warehouse.Warehouse` so that queries share one
definition of every layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import catalog as C
from tillhouse.functions.dates import OPEN_END, SINCE_ALWAYS, batch_time, sunday_week, ts_literal, year_boundaries
from tillhouse.functions.text import trim_all
from tillhouse.operators import marts as M
from tillhouse.operators import quality as Q
from tillhouse.operators.cleanse import cleanse, store_size
from tillhouse.operators.dedup import dedup_keyless, latest_per_key
from tillhouse.operators.enrich import currency_rates as _currency_rates
from tillhouse.operators.enrich import daily_weather as _daily_weather
from tillhouse.operators.enrich import store_locations as _store_locations
from tillhouse.operators.enrich import translate_locations as _translate_locations
from tillhouse.operators.scd import ACTIVE, END, START, current_versions, fold_log, versions_as_of
from tillhouse.operators.validate import FLAGS
from tillhouse.plans import dimensions as D
from tillhouse.plans.warehouse import LINE_ID, TRN_COLUMNS, Warehouse, warehouse
from tillhouse.plans.warehouse import clean_transactions as _clean_transactions
from tillhouse.plans.warehouse import transaction_file_gate as _transaction_file_gate
from tillhouse.sources import feeds as S

CUSTOMER_COLUMNS = C.CUSTOMERS.names
VALIDITY = [START, END, ACTIVE]
AS_OF = dt.date(2024, 1, 1)


def _wh(spark: SparkSession, base_dir: str) -> Warehouse:
    return warehouse(spark, base_dir)


# ---------------------------------------------------------------- clean layer (no gate)

def _clean_latest(spark: SparkSession, base_dir: str, spec, columns: list[str], derived=None) -> DataFrame:
    feed = S.read_table(spark, base_dir, spec.feed)
    rows = cleanse(feed, spec).withColumn("batch_load_ts", batch_time(F.col("src_file")))
    if derived:
        rows = rows.withColumns(derived)
    payload = [c for c in columns if c not in spec.natural_key] + ["batch_load_ts"]
    best = latest_per_key(rows, list(spec.natural_key), ["batch_load_ts"], payload=payload)
    return best.select(*columns, "batch_load_ts")


def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_latest(spark, base_dir, C.CUSTOMERS, CUSTOMER_COLUMNS)


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["prd_id", "prd_ctgry", "prd_sub_ctgry", "prd_desc_en", "prd_desc_zh", "prd_color", "prd_sizes", "prd_cost"]
    full = _clean_latest(spark, base_dir, C.PRODUCTS, C.PRODUCTS.names)
    return full.select(*cols, "batch_load_ts")


def clean_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_latest(spark, base_dir, C.STORES, list(D.STORE_COLUMNS),
                         derived={"str_sz": store_size(F.col("str_emply_num"))})


def clean_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_latest(spark, base_dir, C.EMPLOYEES, C.EMPLOYEES.names)


def clean_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = S.read_table(spark, base_dir, C.DISCOUNTS.feed)
    return dedup_keyless(cleanse(feed, C.DISCOUNTS), C.DISCOUNTS.names)


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_transactions(_wh(spark, base_dir).table("pos_lines"))


# ---------------------------------------------------------------- enrichment feeds

def currency_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _currency_rates(S.read_table(spark, base_dir, "rate_payloads").dropDuplicates(["src_file"]))


def currency_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.currency_feed(S.read_table(spark, base_dir, "rate_payloads").dropDuplicates(["src_file"]),
                           S.read_table(spark, base_dir, "currency_names"))


def daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily_weather(S.read_table(spark, base_dir, "weather_payloads")).drop("fetched_at")


def store_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _store_locations(clean_stores(spark, base_dir), S.read_table(spark, base_dir, "geo_places"))


def translate_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    customers = clean_customers(spark, base_dir).select(F.col("cstmr_city").alias("city"),
                                                        F.col("cstmr_cntry").alias("country"))
    pairs = customers.unionByName(store_locations(spark, base_dir)).distinct()
    return _translate_locations(pairs, S.read_table(spark, base_dir, "place_names"))


def new_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.new_locations(_wh(spark, base_dir).location_pairs)


# ---------------------------------------------------------------- dimensions

def _dimension(h: D.HistoryLoad, columns: list[str]) -> DataFrame:
    return h.dimension.select(h.spec.surrogate, *columns, *VALIDITY)


def load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dimension(_wh(spark, base_dir).customers, CUSTOMER_COLUMNS)


def load_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dimension(_wh(spark, base_dir).products, C.PRODUCTS.names)


def load_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dimension(_wh(spark, base_dir).stores, list(D.STORE_COLUMNS))


def load_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dimension(_wh(spark, base_dir).discounts, C.DISCOUNTS.names)


def load_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dimension(_wh(spark, base_dir).currency, C.CURRENCY.names)


def load_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).employees.dimension.select(C.EMPLOYEES.surrogate, *C.EMPLOYEES.dimension_columns)


def load_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).weather.dimension


def load_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).locations


def scd2_initial_load(spark: SparkSession, base_dir: str) -> DataFrame:
    h = _wh(spark, base_dir).customers
    first = h.events.filter("_first")
    return first.select(*CUSTOMER_COLUMNS, ts_literal(SINCE_ALWAYS).alias(START), ts_literal(OPEN_END).alias(END),
                        F.lit("1").alias(ACTIVE))


def scd2_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    h = _wh(spark, base_dir).customers
    log = fold_log(h.folded, ["cstmr_id"])
    first = h.files.filter("_first").select("src_file")
    changed = log.filter(F.col("outcome") != "skip").join(first, "src_file", "left_anti")
    return changed.select("src_file", "cstmr_id", "is_new")


def scd2_late_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions whose start is the batch time of a row that arrived late (its key already
    had a later version), with the file that inserted the version."""
    h = _wh(spark, base_dir).customers
    late = (fold_log(h.folded, ["cstmr_id"]).filter("late")
            .select("cstmr_id", F.col("batch_time").alias(START)).distinct())
    return h.dimension.join(late, ["cstmr_id", START], "left_semi").select("cstmr_id", START, END, ACTIVE, "src_file")


def current_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_versions(_wh(spark, base_dir).customers.dimension).select(*CUSTOMER_COLUMNS, *VALIDITY)


def customers_as_of(spark: SparkSession, base_dir: str, instant: dt.datetime = dt.datetime(2023, 6, 30, 12)) -> DataFrame:
    d = _wh(spark, base_dir).customers.dimension
    return versions_as_of(d, ts_literal(instant)).select(*CUSTOMER_COLUMNS, *VALIDITY)


def _history_dimensions(wh: Warehouse) -> list[tuple[str, DataFrame, list[str]]]:
    return [("customers", wh.customers.dimension, ["cstmr_id"]),
            ("products", wh.products.dimension, ["prd_id"]),
            ("stores", wh.stores.dimension, ["str_id"]),
            ("discounts", wh.discounts.dimension, list(C.DISCOUNTS.natural_key)),
            ("currency", wh.currency.dimension, ["crncy_cd"])]


def _natural_key(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def scd2_interval_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    open_end = ts_literal(OPEN_END)
    for name, dim, keys in _history_dimensions(_wh(spark, base_dir)):
        w = Window.partitionBy(*keys).orderBy(START)
        v = dim.select(_natural_key(keys).alias("natural_key"), *keys, START, END, ACTIVE).withColumn(
            "_prev_end", F.lag(END).over(w))
        per_version = v.select(
            "natural_key",
            F.array_compact(F.array(
                F.when(F.col("_prev_end") >= F.col(START), F.lit("overlap")),
                F.when(F.col(START) > F.col(END), F.lit("inverted")),
                F.when((F.col(ACTIVE) == "1") != (F.col(END) == open_end), F.lit("flag")),
            )).alias("p"))
        problems = per_version.select("natural_key", F.explode("p").alias("problem"))
        active = (dim.groupBy(_natural_key(keys).alias("natural_key"))
                  .agg(F.count_if(F.col(ACTIVE) == "1").alias("_n"))
                  .filter("_n != 1").select("natural_key", F.lit("active").alias("problem")))
        rows = problems.unionByName(active).distinct().select(F.lit(name).alias("dimension"), "natural_key", "problem")
        out = rows if out is None else out.unionByName(rows)
    return out


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    parts = []
    for name, dim, keys in _history_dimensions(wh):
        surr = [c for c in dim.columns if c.endswith("_surr_key")][0]
        parts.append(dim.select(F.lit(name).alias("dimension"), _natural_key(keys).alias("natural_key"),
                                F.col(START).alias("effective_start_date"), F.col(surr).alias("surr_key")))
    for name, dim, keys, surr in [("employees", wh.employees.dimension, ["emply_id"], "emply_surr_key"),
                                  ("weather", wh.weather.dimension, list(C.WEATHER.natural_key), "wthr_surr_key"),
                                  ("locations", wh.locations, list(C.LOCATIONS.natural_key), "lct_surr_key")]:
        parts.append(dim.select(F.lit(name).alias("dimension"), _natural_key(keys).alias("natural_key"),
                                F.lit(None).cast("timestamp").alias("effective_start_date"), F.col(surr).alias("surr_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- point-of-sale validation

def _line_cols(df: DataFrame) -> DataFrame:
    return df.select("src_file", *TRN_COLUMNS)


def validate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).flagged.select(*LINE_ID, *FLAGS)


def impute_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_cols(_wh(spark, base_dir).flagged)


def accepted_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_cols(_wh(spark, base_dir).accepted)


def quarantine_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).rejected.select("src_file", *TRN_COLUMNS, *FLAGS)


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    q = _wh(spark, base_dir).rejected
    return q.agg(F.count(F.lit(1)).cast("bigint").alias("invalid_rows")).withColumn("alert", F.col("invalid_rows") > 0)


def quarantine_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point-of-sale file: lines checked, lines rejected, and how many fail each of the
    nine validity flags (a line can fail several)."""
    f = _wh(spark, base_dir).flagged
    return f.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(~F.expr(" AND ".join(FLAGS))).cast("bigint").alias("rejected"),
        *[F.count_if(~F.col(c)).cast("bigint").alias(c.replace("is_valid_", "failed_")) for c in FLAGS])


def check_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).flagged.select(*LINE_ID, "trn_sz", "trn_cl")


def discount_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _wh(spark, base_dir).flagged.filter(F.col("d_dscnt_surr_key").isNotNull())
    return f.select(*LINE_ID, F.col("d_dscnt_start_date").alias("dscnt_start_date"),
                    F.col("d_dscnt_ctgry").alias("dscnt_ctgry"), F.col("d_dscnt_sub_ctgry").alias("dscnt_sub_ctgry"),
                    F.col("d_dscnt_value").alias("dscnt_value"))


def point_in_time_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _wh(spark, base_dir).flagged
    return r.select(*LINE_ID, F.col("c_cstmr_id").alias("cstmr_id"), F.col("c_" + START).alias(START))


def fact_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _wh(spark, base_dir).measured
    from tillhouse.operators.fact import MEASURES
    return m.select("src_file", "trn_id", "trn_hr", "trn_dt_key", *[F.col("m_" + k).alias(k) for k in MEASURES])


def fact_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    k = _wh(spark, base_dir).per_trn_id
    return k.select("trn_id", "trn_date", F.col("m_trn_sale_qty").alias("trn_sale_qty"), "src_file", "created_src_file")


def store_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).store_days


def weather_for_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir).weather_for_sales
    return w.select("trn_id", "wthr_date", "wthr_tmp_avg", "wthr_prcp")


def location_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _wh(spark, base_dir).location_roles
    return r.select("trn_id", "cstmr_tr_city", "cstmr_tr_cntry", "str_tr_city", "str_tr_cntry")


def resolve_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact row of each kept line: natural ids swapped for the nine surrogate keys."""
    wh = _wh(spark, base_dir)
    f = wh.fact_lines
    from tillhouse.operators.fact import MEASURES
    return f.select(
        "trn_id", "trn_hr", "trn_dt_key", F.col("wthr_surr_key").alias("trn_wthr_key"),
        F.col("c_cstmr_surr_key").alias("trn_cstmr_key"), F.col("p_prd_surr_key").alias("trn_prd_key"),
        F.col("s_str_surr_key").alias("trn_str_key"), F.col("e_emply_surr_key").alias("trn_emply_key"),
        F.col("d_dscnt_surr_key").alias("trn_dscnt_key"), F.col("r_crncy_surr_key").alias("trn_crncy_key"),
        F.col("cstmr_lct_key").alias("trn_cstmr_lct_key"), F.col("str_lct_key").alias("trn_str_lct_key"),
        *[F.col("m_" + k).alias(k) for k in MEASURES],
        "trn_sz", "trn_cl", "trn_type", "trn_pymnt_mthd")


# ---------------------------------------------------------------- marts

def retail_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _wh(spark, base_dir).fact_lines
    return f.select(
        "trn_id", F.col("m_trn_ext_sale_dol").alias("trn_ext_sale_dol"),
        F.col("m_trn_ext_grs_prft_dol").alias("trn_ext_grs_prft_dol"),
        F.col("m_trn_ext_dscnt_dol").alias("trn_ext_dscnt_dol"), F.col("m_trn_ext_cost_dol").alias("trn_ext_cost_dol"),
        M.invoice_of(F.col("trn_id")).alias("trn_invoice_id"), F.col("m_trn_sale_qty").alias("trn_sale_qty"),
        "trn_type", F.col("s_str_name").alias("str_name"), F.col("s_str_sz").alias("str_sz"),
        F.col("str_tr_cntry").alias("lct_tr_cntry"), F.col("p_prd_ctgry").alias("prd_ctgry"),
        F.col("p_prd_sub_ctgry").alias("prd_sub_ctgry"), F.col("d_dscnt_desc").alias("dscnt_desc"),
        M.temperature_band(F.col("wthr_tmp_avg")).alias("temperature_bin"),
        M.precipitation_band(F.col("wthr_prcp")).alias("prcp_bucket"),
        F.col("wthr_tmp_avg").alias("temp_avg"), F.col("wthr_prcp").alias("prcp"),
        "date", "week", "month", "month_name", "year")


def sales_by_weather_band(spark: SparkSession, base_dir: str) -> DataFrame:
    o = retail_overview(spark, base_dir)
    keys = ["lct_tr_cntry", "temperature_bin", "prcp_bucket", "year", "month"]
    return o.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(M.signed(F.col("trn_ext_sale_dol"), F.col("trn_type"))).cast("decimal(38,9)").alias("net_sales"),
        F.sum(M.signed(F.col("trn_sale_qty"), F.col("trn_type"))).cast("bigint").alias("quantity"))


def monthly_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _wh(spark, base_dir).fact_lines
    m = M.monthly_store_sales(f, ["s_str_id", "s_" + START], "s_str_name", "date", "m_trn_ext_sale_dol", "trn_type")
    return m.select(F.col("s_str_id").alias("str_id"), F.col("s_" + START).alias(START), "str_name", "year", "month",
                    "store_sales")


def peer_average(spark: SparkSession, base_dir: str) -> DataFrame:
    p = M.peer_average(monthly_store_sales(spark, base_dir))
    return p.select("str_id", START, "year", "month", "avg_other_store_sales")


def sales_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    p = M.peer_average(monthly_store_sales(spark, base_dir))
    return p.select("str_name", "month", "year", "store_sales", "avg_other_store_sales").orderBy("year", "month")


def customer_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _wh(spark, base_dir).fact_lines
    version = ["c_cstmr_id", "c_" + START]
    stats = M.version_order_stats(f, version, M.invoice_of(F.col("trn_id")), "date")
    return (f.select("trn_id", *version).join(stats, version, "left")
            .select("trn_id", F.col("c_cstmr_id").alias("cstmr_id"), F.col("c_" + START).alias(START), "invoices",
                    "last_order_date"))


def retail_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    f = wh.fact_lines
    sale = M.signed(F.col("m_trn_ext_sale_dol"), F.col("trn_type")).cast("decimal(38,9)")
    profit = M.signed(F.col("m_trn_ext_grs_prft_dol"), F.col("trn_type")).cast("decimal(38,9)")
    with_lines = f.select(
        F.col("s_str_surr_key").alias("str_surr_key"), F.col("s_str_id").alias("str_id"),
        F.col("s_" + START).alias(START), F.col("s_str_name").alias("str_name"), F.col("s_str_cntry").alias("str_cntry"),
        F.col("c_cstmr_id").alias("str_cstmr"), "date", "week", "month", "month_name", "year",
        M.invoice_of(F.col("trn_id")).alias("order_id"), F.col("trn_type").alias("order_type"),
        sale.alias("sale"), profit.alias("profit"))
    used = f.select(F.col("s_str_id").alias("str_id"), F.col("s_" + START).alias(START)).distinct()
    empty = wh.stores.dimension.join(used, ["str_id", START], "left_anti").select(
        "str_surr_key", "str_id", START, "str_name", "str_cntry", F.lit("Unknown").alias("str_cstmr"),
        F.lit(dt.date(1900, 1, 1)).alias("date"), F.lit(-1).cast("bigint").alias("week"),
        F.lit(-1).cast("bigint").alias("month"), F.lit("Unknown").alias("month_name"),
        F.lit(-1).cast("bigint").alias("year"), F.lit("Unknown").alias("order_id"),
        F.lit("Unknown").alias("order_type"), F.lit(0).cast("decimal(38,9)").alias("sale"),
        F.lit(0).cast("decimal(38,9)").alias("profit"))
    return with_lines.unionByName(empty)


def _located_current_customers(wh: Warehouse) -> DataFrame:
    cur = current_versions(wh.customers.dimension)
    loc = wh.locations.select(F.col("lct_raw_city").alias("cstmr_city"), F.col("lct_raw_cntry").alias("cstmr_cntry"),
                              F.col("lct_tr_city").alias("city"), F.col("lct_tr_cntry").alias("country"))
    return cur.join(loc, ["cstmr_city", "cstmr_cntry"], "inner")


def customer_profiling(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    c = _located_current_customers(_wh(spark, base_dir))
    age = year_boundaries(F.col("cstmr_brthdy"), F.lit(as_of))
    start = F.col(START)
    keys = ["gender", "age_group", "city", "country", "year", "quarter", "month", "week"]
    grouped = c.select(
        F.col("cstmr_gender").alias("gender"), M.age_band(age).alias("age_group"), "city", "country",
        F.year(start).cast("bigint").alias("year"), F.quarter(start).cast("bigint").alias("quarter"),
        F.month(start).cast("bigint").alias("month"), sunday_week(start).alias("week"),
    ).groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("total_customers"))
    return grouped.select("total_customers", *keys).orderBy(*keys, "total_customers")


def customer_segmentation(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    wh = _wh(spark, base_dir)
    cust = _located_current_customers(wh).select("cstmr_surr_key", "cstmr_id", START, "cstmr_gender", "city", "country")
    f = wh.fact_lines
    lines = f.join(cust.select(F.col("cstmr_id").alias("c_cstmr_id"), F.col(START).alias("c_" + START)),
                   ["c_cstmr_id", "c_" + START], "left_semi")
    stats = M.version_order_stats(lines, ["c_cstmr_id"], M.invoice_of(F.col("trn_id")), "date") \
        .withColumnRenamed("c_cstmr_id", "cstmr_id")
    seg = cust.join(stats, "cstmr_id", "left").withColumn(
        "segment", M.segment(F.col("invoices"), F.col("last_order_date"), F.lit(as_of)))
    head = ["cstmr_surr_key", "cstmr_id", "cstmr_gender", "city", "country", "segment"]
    sale_usd = F.col("m_trn_ext_sale_dol")
    sale = (sale_usd.cast("decimal(20,2)") * F.col("r_crncy_rt_usd").cast("decimal(12,6)")).cast("decimal(38,9)")
    with_lines = lines.select(
        F.col("c_cstmr_id").alias("cstmr_id"), "week", "month", "year", sale.alias("sale"),
        sale_usd.cast("decimal(38,9)").alias("sale_usd"), M.invoice_of(F.col("trn_id")).alias("invoice_id"),
    ).join(seg.select(*head), "cstmr_id", "inner")
    without = seg.filter(F.col("invoices").isNull()).select(
        *head, F.lit(-1).cast("bigint").alias("week"), F.lit(-1).cast("bigint").alias("month"),
        F.lit(-1).cast("bigint").alias("year"), F.lit(0).cast("decimal(38,9)").alias("sale"),
        F.lit(0).cast("decimal(38,9)").alias("sale_usd"), F.lit("Unknown").alias("invoice_id"))
    cols = [*head, "week", "month", "year", "sale", "sale_usd", "invoice_id"]
    return with_lines.select(*cols).unionByName(without.select(*cols))


def approx_distinct_customers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per store and month; 1% standard error keeps estimates well within 5%."""
    f = _wh(spark, base_dir).fact_lines
    return (f.groupBy(F.col("s_str_id").alias("str_id"), F.col("year"), F.col("month"))
            .agg(F.approx_count_distinct("trn_cstmr_id", rsd).cast("double").alias("customers_est")))


def approx_invoice_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of invoice values per store and month from mergeable
    quantile sketches (rank error 1/accuracy of the group size)."""
    f = _wh(spark, base_dir).fact_lines
    value = M.signed(F.col("m_trn_ext_sale_dol"), F.col("trn_type"))
    invoices = f.groupBy(M.invoice_of(F.col("trn_id")).alias("invoice")).agg(
        F.sum(value).alias("value"),
        F.min_by(F.struct(F.col("s_str_id").alias("str_id"), F.col("date")), F.struct("trn_date", "trn_id")).alias("first"))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    return (invoices.groupBy(F.col("first.str_id").alias("str_id"), F.year("first.date").cast("bigint").alias("year"),
                             F.month("first.date").cast("bigint").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("str_id", "year", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# ---------------------------------------------------------------- batches and checks

def batch_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.batch_ids([S.read_table(spark, base_dir, t) for t in S.RAW_FEEDS])


def latest_customer_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.newest_batch(S.read_table(spark, base_dir, "customer_feed"))


def incremental_pos_slice(spark: SparkSession, base_dir: str, mark: dt.datetime = dt.datetime(2023, 12, 1)) -> DataFrame:
    return S.landed_after(S.read_table(spark, base_dir, "pos_lines"), ts_literal(mark))


def transaction_file_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _transaction_file_gate(S.read_table(spark, base_dir, "pos_lines")).drop("first_arrived_at")


def customer_file_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.customer_file_gate(S.read_table(spark, base_dir, "customer_feed")).drop("first_arrived_at")


def _per_file(df: DataFrame, checks: list[Q.Check]) -> DataFrame:
    r = Q.evaluate(df, checks, by=["src_file"])
    return r.select("src_file", "column", F.col("value").cast("bigint").alias("value"), "passed")


# Reference SQL (DuckDB dialect) over the raw feed tables, used by the tests to check the
# per-file landing checks independently of Spark.
CHECK_MISSING_SQL = """
SELECT src_file, col AS "column", CAST(SUM(CASE WHEN v IS NULL OR v = '' THEN 1 ELSE 0 END) AS BIGINT) AS value,
       SUM(CASE WHEN v IS NULL OR v = '' THEN 1 ELSE 0 END) = 0 AS passed
FROM (SELECT src_file, 'cstmr_id' AS col, cstmr_id AS v FROM customer_feed
      UNION ALL SELECT src_file, 'cstmr_tel', cstmr_tel FROM customer_feed)
GROUP BY src_file, col
"""

CHECK_ALLOWED_VALUES_SQL = """
SELECT src_file, 'cstmr_gender' AS "column",
       CAST(SUM(CASE WHEN cstmr_gender IS NOT NULL AND cstmr_gender <> ''
                      AND cstmr_gender NOT IN ('F', 'M', 'O', 'U', 'D') THEN 1 ELSE 0 END) AS BIGINT) AS value,
       SUM(CASE WHEN cstmr_gender IS NOT NULL AND cstmr_gender <> ''
                 AND cstmr_gender NOT IN ('F', 'M', 'O', 'U', 'D') THEN 1 ELSE 0 END) = 0 AS passed
FROM customer_feed GROUP BY src_file
"""

CHECK_PATTERN_SQL = """
SELECT src_file, 'cstmr_brthdy' AS "column",
       CAST(SUM(CASE WHEN cstmr_brthdy IS NOT NULL AND cstmr_brthdy <> '' AND NOT regexp_full_match(
           cstmr_brthdy, '\\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\\d|3[01])') THEN 1 ELSE 0 END) AS BIGINT) AS value,
       SUM(CASE WHEN cstmr_brthdy IS NOT NULL AND cstmr_brthdy <> '' AND NOT regexp_full_match(
           cstmr_brthdy, '\\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\\d|3[01])') THEN 1 ELSE 0 END) = 0 AS passed
FROM customer_feed GROUP BY src_file
"""

CHECK_FORMAT_SQL = """
WITH v AS (
  SELECT src_file, 'trn_unit_prc' AS col, trn_unit_prc AS v, '\\d+(\\.\\d+)?' AS p FROM pos_lines
  UNION ALL SELECT src_file, 'trn_qty', trn_qty, '\\d+' FROM pos_lines
  UNION ALL SELECT src_file, 'trn_line_ttl', trn_line_ttl, '-?\\d+(\\.\\d+)?' FROM pos_lines
  UNION ALL SELECT src_file, 'trn_invc_ttl', trn_invc_ttl, '-?\\d+(\\.\\d+)?' FROM pos_lines)
SELECT src_file, col AS "column",
       CAST(SUM(CASE WHEN v IS NOT NULL AND v <> '' AND NOT regexp_full_match(v, p) THEN 1 ELSE 0 END) AS BIGINT) AS value,
       SUM(CASE WHEN v IS NOT NULL AND v <> '' AND NOT regexp_full_match(v, p) THEN 1 ELSE 0 END) = 0 AS passed
FROM v GROUP BY src_file, col
"""

CHECK_ROW_COUNT_SQL = """
SELECT t AS "table", src_file, CAST(COUNT(*) AS BIGINT) AS value, COUNT(*) > 0 AS passed FROM (
  SELECT 'pos_lines' AS t, src_file FROM pos_lines UNION ALL SELECT 'customer_feed', src_file FROM customer_feed
  UNION ALL SELECT 'product_feed', src_file FROM product_feed UNION ALL SELECT 'store_feed', src_file FROM store_feed
  UNION ALL SELECT 'employee_feed', src_file FROM employee_feed UNION ALL SELECT 'promo_feed', src_file FROM promo_feed
  UNION ALL SELECT 'rate_payloads', src_file FROM rate_payloads)
GROUP BY t, src_file
"""

CHECK_FAILED_ROWS_SQL = """
SELECT dscnt_start_date, dscnt_end_date, dscnt_value, dscnt_desc, dscnt_ctgry, dscnt_sub_ctgry, src_file
FROM promo_feed
WHERE try_strptime(trim(dscnt_start_date), '%Y-%m-%d') > try_strptime(trim(dscnt_end_date), '%Y-%m-%d')
"""


def check_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = S.read_table(spark, base_dir, "customer_feed")
    return _per_file(feed, [Q.check_missing_check(c) for c in C.CUSTOMERS.required])


def check_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = S.read_table(spark, base_dir, "customer_feed")
    return _per_file(feed, [Q.check_pattern_check("cstmr_brthdy", C.CUSTOMERS.col("cstmr_brthdy").pattern)])


def check_allowed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = S.read_table(spark, base_dir, "customer_feed")
    return _per_file(feed, [Q.check_allowed_check("cstmr_gender", C.CUSTOMERS.col("cstmr_gender").allowed)])


def check_format(spark: SparkSession, base_dir: str) -> DataFrame:
    pos = S.read_table(spark, base_dir, "pos_lines")
    cols = ["trn_unit_prc", "trn_qty", "trn_line_ttl", "trn_invc_ttl"]
    return _per_file(pos, [Q.check_format_check(c, C.TRANSACTIONS.col(c).format) for c in cols])


def check_invalid_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = S.read_table(spark, base_dir, "customer_feed")
    checks = [Q.check_invalid_percent_check(c, C.CUSTOMERS.col(c).pattern, lim)
              for c, lim in C.INVALID_PERCENT_LIMITS.items()]
    r = Q.evaluate(feed, checks, by=["src_file"])
    return r.select("src_file", "column", F.col("value").alias("percent"), "passed")


def check_range(spark: SparkSession, base_dir: str) -> DataFrame:
    lo, hi = C.TEMPERATURE_RANGE
    d = _daily_weather(S.read_table(spark, base_dir, "weather_payloads"))
    agg = d.agg(F.min("tmp_avg").alias("min_value"), F.max("tmp_avg").alias("max_value"))
    ok = F.coalesce((F.col("min_value") >= lo) & (F.col("max_value") <= hi), F.lit(True))
    return agg.select(F.col("min_value").cast("decimal(38,2)"), F.col("max_value").cast("decimal(38,2)"),
                      ok.alias("passed"))


def check_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for t in S.RAW_FEEDS:
        r = (S.read_table(spark, base_dir, t).groupBy("src_file").agg(F.count(F.lit(1)).cast("bigint").alias("value"))
             .select(F.lit(t).alias("table"), "src_file", "value", (F.col("value") > 0).alias("passed")))
        out = r if out is None else out.unionByName(r)
    return out


def check_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = [Q.check_schema(S.read_table(spark, base_dir, s.feed), s)
            for s in (C.TRANSACTIONS, C.CUSTOMERS, C.PRODUCTS, C.STORES, C.EMPLOYEES, C.DISCOUNTS)]
    return spark.createDataFrame(rows, "table string, expected bigint, actual bigint, passed boolean")


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    pos = S.read_table(spark, base_dir, "pos_lines")
    casted = cleanse(pos.select("src_file", "trn_invc_id", "trn_line"), C.TRANSACTIONS, apply_defaults=False)
    return Q.check_unique(casted, ["trn_invc_id", "trn_line"], by=["src_file"])


def check_failed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    promo = S.read_table(spark, base_dir, "promo_feed")
    return promo.filter(D.promotion_inverted()).select(*C.DISCOUNTS.names, "src_file")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared check of every table at its three layers, one aggregate per table:
    landing (raw strings: missing, patterns, named formats, allowed values, tolerated
    invalid percentages), clean (row count, required values, uniqueness of the key) and
    star (row count, required values, uniqueness of key and version start)."""
    wh = _wh(spark, base_dir)
    parts = []

    def add(table: str, layer: str, report: DataFrame) -> None:
        parts.append(report.select(F.lit(table).alias("table"), F.lit(layer).alias("layer"), "check", "column",
                                   "value", "passed"))

    for spec in (C.TRANSACTIONS, C.CUSTOMERS, C.PRODUCTS, C.STORES, C.EMPLOYEES, C.DISCOUNTS):
        feed = S.read_table(spark, base_dir, spec.feed)
        tol = C.INVALID_PERCENT_LIMITS if spec is C.CUSTOMERS else None
        req = C.TRANSACTIONS_LANDING_REQUIRED if spec is C.TRANSACTIONS else None
        add(spec.name, "landing", Q.evaluate(feed, Q.landing_checks(spec, required=req, tolerances=tol, row_count=True)))
    cleans = {"transactions": (C.TRANSACTIONS, wh.lines, LINE_ID),
              "customers": (C.CUSTOMERS, clean_customers(spark, base_dir), ["cstmr_id"]),
              "products": (C.PRODUCTS, _clean_latest(spark, base_dir, C.PRODUCTS, C.PRODUCTS.names), ["prd_id"]),
              "stores": (C.STORES, clean_stores(spark, base_dir), ["str_id"]),
              "employees": (C.EMPLOYEES, clean_employees(spark, base_dir), ["emply_id"]),
              "discounts": (C.DISCOUNTS, clean_discounts(spark, base_dir), C.DISCOUNTS.names)}
    for table, (spec, df, keys) in cleans.items():
        add(table, "clean", Q.evaluate(df, Q.typed_layer_checks(spec, df.columns)))
        add(table, "clean", Q.unique_report(df, keys))
    stars = [(wh.customers, ["cstmr_id", START]), (wh.products, ["prd_id", START]), (wh.stores, ["str_id", START]),
             (wh.discounts, [*C.DISCOUNTS.natural_key, START]), (wh.currency, ["crncy_cd", START]),
             (wh.employees, ["emply_id"]), (wh.weather, list(C.WEATHER.natural_key))]
    ranges = {"wthr_tmp_avg": C.TEMPERATURE_RANGE}
    for h, keys in stars:
        add(h.spec.name, "star", Q.evaluate(h.dimension, Q.typed_layer_checks(h.spec, h.dimension.columns, ranges)))
        add(h.spec.name, "star", Q.unique_report(h.dimension, keys))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs that write


def build_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date dimension: every day of the years in which point-of-sale lines have a date."""
    day = F.to_date(F.try_to_timestamp(trim_all(F.col("trn_date")), F.lit("yyyy-MM-dd HH:mm:ss")))
    span = S.read_table(spark, base_dir, "pos_lines").agg(F.min(day).alias("first"), F.max(day).alias("last")).dropna()
    until = F.date_sub(F.add_months(F.trunc("last", "year"), 12), 1)
    return M.date_dimension(span.select(F.explode(F.sequence(F.trunc("first", "year"), until)).alias("full_date")))
