"""Validation outcomes of single-line invoices against a tiny warehouse."""

import tempfile
from decimal import Decimal

import pytest

from tillhouse.plans import queries as Q
from tillhouse.plans.warehouse import forget_warehouses
from tests.retail_fixture import write_retail

CASES = {
    "INV-1": {},
    "RET-1": {},
    "INV-2": {"trn_sz": "XL"},
    "INV-3": {"trn_line_ttl": "16.10"},
    "INV-4": {"trn_line_ttl": "16.11"},
    "INV-5": {"trn_cstmr_id": "C9"},
    "INV-6": {"trn_type": "Return"},
    "INV-7": {"trn_invc_ttl": "99"},
}


@pytest.fixture(scope="module")
def folder(spark):
    d = tempfile.mkdtemp(prefix="tillhouse-retail-")
    write_retail(spark, d, CASES)
    forget_warehouses()
    return d


def test_flags_and_split(spark, folder):
    flags = {r["trn_invc_id"]: r for r in Q.validate_transactions(spark, folder).collect()}
    accepted = {r["trn_invc_id"]: r for r in Q.accepted_transactions(spark, folder).collect()}
    rejected = {r["trn_invc_id"] for r in Q.quarantine_transactions(spark, folder).collect()}
    assert set(accepted) == {"INV-1", "RET-1", "INV-2", "INV-3"}
    assert rejected == {"INV-4", "INV-5", "INV-6", "INV-7"}
    assert accepted["INV-1"]["trn_type"] == "Sale" and accepted["INV-1"]["trn_line_ttl"] == Decimal("16.000000000")
    assert accepted["INV-1"]["trn_invc_ttl"] == Decimal("16.000000000")
    assert accepted["RET-1"]["trn_type"] == "Return" and accepted["RET-1"]["trn_line_ttl"] == Decimal("-16.000000000")
    assert accepted["INV-2"]["trn_sz"] == "Unknown" and accepted["INV-1"]["trn_sz"] == "S"
    assert accepted["INV-1"]["trn_crncy_sbl"] == "$" and accepted["INV-1"]["trn_sku"] == "Unknown"
    assert not flags["INV-4"]["is_valid_line_ttl"]
    assert not flags["INV-5"]["is_valid_cstmr_id"]
    assert not flags["INV-6"]["is_valid_trn_type"]
    assert not flags["INV-7"]["is_valid_invc_ttl"]
    assert all(v is not None for r in flags.values() for v in r.asDict().values())


def test_specific_promotion_beats_wildcard(spark, folder):
    m = {r["trn_invc_id"]: r for r in Q.discount_matches(spark, folder).collect()}
    assert m["INV-1"]["dscnt_ctgry"] == "Apparel" and m["INV-1"]["dscnt_value"] == Decimal("0.200000000")


def test_marts_over_the_tiny_warehouse(spark, folder):
    o = {r["trn_id"]: r for r in Q.retail_overview(spark, folder).collect()}
    assert set(o) == {"INV-1_1", "RET-1_1", "INV-2_1", "INV-3_1"}
    r = o["INV-1_1"]
    assert (r["temperature_bin"], r["prcp_bucket"], r["temp_avg"], r["prcp"]) == (
        "<20°C", "0-5", Decimal("11.330000000"), Decimal("1.750000000"))
    assert (r["lct_tr_cntry"], r["str_sz"], r["trn_invoice_id"], r["dscnt_desc"]) == (
        "Mirathal Land", "Medium", "INV-1", "Shirts")
    assert r["trn_ext_sale_dol"] == Decimal("16.000000000") and r["trn_ext_grs_prft_dol"] == Decimal("3.000000000")
    sales = Q.monthly_store_sales(spark, folder).collect()
    assert len(sales) == 1 and sales[0]["store_sales"] == Decimal("32.000000000")
    seg = Q.customer_segmentation(spark, folder).collect()
    assert {r["segment"] for r in seg} == {"Returning 1"}


def test_quarantine_reasons_count_each_flag(spark, folder):
    rows = Q.quarantine_reasons(spark, folder).collect()
    total = {k: sum(r[k] for r in rows) for k in ("lines", "rejected", "failed_line_ttl", "failed_cstmr_id",
                                                  "failed_trn_type", "failed_invc_ttl", "failed_prd_id")}
    assert total == {"lines": 8, "rejected": 4, "failed_line_ttl": 1, "failed_cstmr_id": 1, "failed_trn_type": 1,
                     "failed_invc_ttl": 1, "failed_prd_id": 0}
