import datetime as dt
from decimal import Decimal

from tillhouse import catalog as C
from tillhouse.operators.cleanse import cleanse
from tillhouse.operators.dedup import latest_per_key


def _one(spark, spec, **values):
    cols = spec.names
    row = tuple(values.get(c) for c in cols)
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in cols))
    return cleanse(df, spec).first().asDict()


def test_customer_cleansing_cases(spark):
    r = _one(spark, C.CUSTOMERS, cstmr_id=" c1 ", cstmr_city="  new york ", cstmr_name="  ", cstmr_eml="nope",
             cstmr_brthdy="30/01/1990", cstmr_gender="f", cstmr_tel="555 1234")
    assert r["cstmr_id"] == "c1"
    assert r["cstmr_city"] == "New York"
    assert r["cstmr_name"] == "Unknown"
    assert r["cstmr_eml"] == "unknown@unknown.com"
    assert r["cstmr_brthdy"] == dt.date(1900, 1, 1)
    assert r["cstmr_gender"] == "F"
    assert r["cstmr_job_title"] == "Unknown"
    # Passes the date pattern but is not a calendar day: NULL, not the default.
    assert _one(spark, C.CUSTOMERS, cstmr_brthdy="2023-02-30")["cstmr_brthdy"] is None


def test_product_and_store_cleansing_cases(spark):
    p = _one(spark, C.PRODUCTS, prd_id="P1", prd_sizes="s|m", prd_cost="12,50", prd_ctgry="APPAREL")
    assert (p["prd_sizes"], p["prd_cost"], p["prd_ctgry"]) == ("S|M", None, "Apparel")
    assert _one(spark, C.PRODUCTS, prd_id="P1", prd_cost=" ")["prd_cost"] == Decimal("0E-9")
    s = _one(spark, C.STORES, str_id="S1", str_emply_num="many", str_lat="1.5", str_zip_cd=" 123 ")
    assert (s["str_emply_num"], s["str_lat"], s["str_zip_cd"]) == (None, Decimal("1.500000000"), "123")
    assert _one(spark, C.STORES, str_id="S1", str_emply_num="")["str_emply_num"] == 0


def test_currency_pattern_is_tested_before_upper_casing(spark):
    r = _one(spark, C.CURRENCY, crncy_cd="eur", crncy_base="eur", crncy_rt_usd="1.5")
    assert (r["crncy_cd"], r["crncy_base"]) == ("EUR", "USD")


def test_latest_per_key_prefers_order_then_greatest_values_nulls_lowest(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, None), ("k", 2, "b"), ("j", None, "z"), ("j", None, None)],
                               "k string, t int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"], payload=["t", "v"]).collect())
    assert got == [("j", None, "z"), ("k", 2, "b")]
