"""Dashboard marts over the star schema: bands, calendar fields, store and customer reports.

Marts group by surrogate versions: a customer whose version changed loses the orders of
earlier versions, and a store changed mid-month is its own peer in that month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_boundaries

OUT = "decimal(38,9)"


# ---------------------------------------------------------------- calendar

def calendar_fields(day: Column) -> dict[str, Column]:
    """Date-dimension fields of a day: ISO week, month, English month name, year."""
    return {
        "week": F.weekofyear(day).cast("bigint"),
        "month": F.month(day).cast("bigint"),
        "month_name": F.date_format(day, "MMMM"),
        "year": F.year(day).cast("bigint"),
    }


def date_dimension(days: DataFrame) -> DataFrame:
    """One row per ``full_date`` of ``days``; ``date_key`` is its yyyyMMdd as a number."""
    f = calendar_fields(F.col("full_date"))
    return days.select(
        F.date_format("full_date", "yyyyMMdd").cast("bigint").alias("date_key"), "full_date",
        f["week"].alias("week_in_year"), f["month"].alias("calendar_month"),
        f["month_name"].alias("calendar_month_name"), f["year"].alias("calendar_year"))


# ---------------------------------------------------------------- bands

def temperature_band(t: Column) -> Column:
    """Under 20, up to 25, up to 30, else (NULL included) over 30 degrees."""
    return (F.when(t < 20, F.lit("<20°C")).when(t <= 25, F.lit("20-25°C"))
            .when(t <= 30, F.lit("25-30°C")).otherwise(F.lit(">30°C")))


def precipitation_band(p: Column) -> Column:
    """Exactly 0, up to 5, up to 10, up to 20, else (NULL included) over 20."""
    return (F.when(p == 0, F.lit("0")).when(p <= 5, F.lit("0-5")).when(p <= 10, F.lit("5-10"))
            .when(p <= 20, F.lit("10-20")).otherwise(F.lit(">20")))


def age_band(age: Column) -> Column:
    return (F.when(age < 18, F.lit("<18")).when(age <= 24, F.lit("18-24")).when(age <= 34, F.lit("25-34"))
            .when(age <= 44, F.lit("35-44")).when(age <= 54, F.lit("45-54")).when(age <= 64, F.lit("55-64"))
            .otherwise(F.lit("65+")))


def segment(invoices: Column, last_order: Column, as_of: Column) -> Column:
    """Order-history segment; a customer without lines has NULL ``invoices``."""
    return (F.when(invoices.isNull() | (invoices == 0), F.lit("No Order"))
            .when(month_boundaries(last_order, as_of) > 12, F.lit("Sleeper"))
            .when(invoices == 1, F.lit("New Buyer"))
            .when(invoices.between(2, 4), F.lit("Returning 1"))
            .when(invoices.between(5, 10), F.lit("Returning 2"))
            .when(invoices > 10, F.lit("Top Buyer"))
            .otherwise(F.lit("Other")))


def signed(amount: Column, trn_type: Column) -> Column:
    """A sale adds; any other type subtracts."""
    return F.when(trn_type == "Sale", amount).otherwise(-amount)


def invoice_of(trn_id: Column) -> Column:
    """The invoice id: the fact key before its first '_'."""
    return F.substring_index(trn_id, "_", 1)


# ---------------------------------------------------------------- store reports

def monthly_store_sales(lines: DataFrame, store_key: list[str], name: str, day: str, amount: str,
                        trn_type: str) -> DataFrame:
    """A2: net sales per store version, year and month; NULL amounts count as 0."""
    value = F.coalesce(signed(F.col(amount), F.col(trn_type)), F.lit(0))
    return (lines.groupBy(*store_key, F.year(day).cast("bigint").alias("year"),
                          F.month(day).cast("bigint").alias("month"))
            .agg(F.first(name).alias("str_name"), F.sum(value).cast(OUT).alias("store_sales")))


def peer_average(monthly: DataFrame, value: str = "store_sales", period: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """A3: leave-one-out mean of the other rows in the same period, 2 places half away
    from zero; NULL for a lone row. A window over the (small) monthly table replaces a
    join back to the group totals."""
    w = Window.partitionBy(*period)
    total = F.sum(value).over(w)
    n = F.count(F.lit(1)).over(w)
    avg = F.round(F.try_divide(total - F.col(value), (n - 1).cast("decimal(20,0)")), 2)
    return monthly.withColumn("avg_other_store_sales", F.when(n > 1, avg).cast("decimal(38,2)"))


def version_order_stats(lines: DataFrame, version: list[str], invoice: Column, day: str) -> DataFrame:
    """Per customer version, distinct invoice count and last order day.

    Distinct counts run as two partial-aggregated groupBys (version and invoice, then
    version), so a very active customer is pre-reduced in every map task."""
    per_invoice = lines.groupBy(*version, invoice.alias("_inv")).agg(F.max(day).alias("_last"))
    return per_invoice.groupBy(*version).agg(F.count(F.lit(1)).cast("bigint").alias("invoices"),
                                             F.max("_last").alias("last_order_date"))
