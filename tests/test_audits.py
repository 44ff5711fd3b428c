"""Audit queries over the raw feeds and over a tiny made-up warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, functions as F
from retail_fixture import write_retail

from tillhouse import catalog as C
from tillhouse.operators.quality import offending_values
from tillhouse.plans import audits, dimensions as D
from tillhouse.plans.warehouse import transaction_file_gate
from tillhouse.sources.feeds import read_table


def test_every_rejected_file_is_explained(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    gates = {**D.GATES, "pos_lines": transaction_file_gate, "promo_feed": lambda f: D.file_gate(f, C.DISCOUNTS, extra=[
        D.Q.check_failed_rows_check("start_after_end", D.promotion_inverted())])}
    failing = reduce(DataFrame.union, [gate(read_table(spark, folder, t)).where("NOT passed").select(F.lit(t), "src_file") for t, gate in gates.items()])
    got = audits.rejected_file_values(spark, folder).select("table", "src_file").distinct()
    assert set(map(tuple, got.collect())) == set(map(tuple, failing.collect()))


def test_tolerated_values_are_listed_only_where_they_fail_the_file(spark):
    """Customer rows made up for the test."""
    good = dict.fromkeys(C.CUSTOMERS.names, "x") | {"cstmr_id": "C1", "cstmr_tel": "555 1234", "cstmr_eml": "a@x.test", "cstmr_gender": "F",
                                                    "cstmr_brthdy": "1990-01-30"}
    rows = [("few", good)] * 9 + [("few", good | {"cstmr_eml": "nobody"})] + [("many", good | {"cstmr_eml": "nobody"})] * 2
    rows += [("few", good | {"cstmr_gender": "Q"})] * 2 + [("few", good | {"cstmr_id": ""})]
    feed = spark.createDataFrame([(f, *r.values()) for f, r in rows], ", ".join(f"{c} string" for c in ("src_file", *good)))
    got = offending_values(feed, C.CUSTOMERS, tolerances=C.INVALID_PERCENT_LIMITS)
    assert sorted(map(tuple, got.collect()), key=str) == [("few", "cstmr_gender", "invalid", "Q", 2), ("few", "cstmr_id", "missing", None, 1),
                                                          ("many", "cstmr_eml", "invalid", "nobody", 2)]


def test_unknown_ids_and_creating_files(spark, tmp_path):
    folder = str(tmp_path)
    write_retail(spark, folder, {"INV-1": {}, "INV-2": {"trn_cstmr_id": "C9", "trn_crncy": "zzz"}, "INV-3": {"trn_cstmr_id": "C9"},
                                 "INV-4": {"trn_date": "1899-01-01 10:00:00"}})
    got = {(r.kind, r.id): (r.lines, r.known_otherwise) for r in audits.unknown_master_data(spark, folder).collect()}
    assert got[("customer", "C9")] == (2, False) and got[("currency", "ZZZ")] == (1, False)
    assert got[("customer", "C1")] == (1, True)
    files = {r.dimension: (r.created_file, r.updated_file) for r in audits.dimension_audit(spark, folder).collect()}
    assert set(files) == {"customers", "products", "stores", "discounts", "currency", "employees"}
    assert files["customers"] == ("customers_20240101T010000.csv",) * 2
