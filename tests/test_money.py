"""Exact money arithmetic, conformed lines across files, and the date dimension."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillhouse import catalog as C
from tillhouse.operators.cleanse import cleanse
from tillhouse.operators.fact import fact_measures
from tillhouse.operators.validate import expected_line_total
from tillhouse.plans import queries as Q
from tillhouse.plans.warehouse import warehouse

MONEY = "p decimal(38,9), r decimal(38,9), d decimal(38,9), q bigint, c decimal(38,9)"


@pytest.mark.parametrize("p, r, d, q, c", [("19.99", "1.086957", "0.25", 3, "6.50"), ("1.005", "1", "0", 1000, "0.333"),
                                           ("12.345", "0.913377", "0.33335", 7, "1.1"), ("3.5", "1.5", "0.1", 1_000_000, "2"),
                                           ("1.0000005", "1", "0.1234567", 1_000_000, "0.000000001"),
                                           ("0.333333333", "0.913377", "0.123456789", 9_999_999, "0.333333333")])
def test_products_are_exact(spark, p, r, d, q, c):
    row = spark.createDataFrame([(D(p), D(r), D(d), q, D(c))], MONEY)
    total = expected_line_total(F.col("p"), F.col("d"), F.col("q"), F.lit("INV-1"))
    got = row.select(total.alias("t"), *[v.alias(k) for k, v in fact_measures(*map(F.col, "prdqc"), total).items()]).first()
    p, r, d, c = map(D, (p, r, d, c))
    cents = lambda x: x.quantize(D("0.01"), "ROUND_HALF_UP")
    assert got.t == (p * (1 - d) * q).quantize(D("1e-9"), "ROUND_HALF_UP") and got.trn_reg_unit_prc == round(p * r, 9)
    assert got.trn_ext_sale_dol == cents(p * r * (1 - d) * q) and got.trn_ext_dscnt_dol == cents(p * r * d * q)
    assert got.trn_ext_grs_prft_dol == cents(p * r * (1 - d) * q - c * q)
    assert abs(got.trn_line_ttl - p * (1 - d) * q * r) <= D("1e-9")


def test_values_beyond_the_widths_give_null(spark):
    row = spark.createDataFrame([(D("1e12"), D(1), D(0), 10**15, D(1))], MONEY)
    assert row.select(expected_line_total(F.col("p"), F.col("d"), F.col("q"), F.lit("INV-1"))).first()[0] is None


def test_staff_counts_are_not_negative(spark):
    rows = spark.createDataFrame([("-5",), ("7",), ("many",)], "str_emply_num string")
    assert [r[0] for r in cleanse(rows, C.STORES).collect()] == [None, 7, None]


def test_dates_cover_whole_years(spark, sf001):
    dates = Q.build_dates(spark, sf001)
    assert dates.count() == dates.select("date_key").distinct().count() == 730
    assert tuple(dates.orderBy("date_key").first()) == (20220101, dt.date(2022, 1, 1), 52, 1, "January", 2022)


def test_new_files_renew_the_shared_warehouse(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/store_feed.parquet")
    feed.limit(1).write.parquet(f"{tmp_path}/store_feed.parquet")
    first = warehouse(spark, str(tmp_path))
    assert warehouse(spark, str(tmp_path)) is first
    feed.limit(2).write.mode("append").parquet(f"{tmp_path}/store_feed.parquet")
    assert warehouse(spark, str(tmp_path)) is not first
