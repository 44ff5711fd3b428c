"""Physical plans of the heavy queries: no Python UDFs, no Cartesian products or nested
loop joins, and filters and column pruning pushed into the Parquet scans."""

import re
from pathlib import Path

import pytest

from tillhouse import session
from tillhouse.plans import queries as Q
from tillhouse.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["retail_overview", "customer_segmentation", "sales_evolution", "retail_stores",
                                  "validate_transactions", "fact_upsert", "approx_invoice_quantiles"])
def test_no_python_or_cartesian_in_marts(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_lineage_of_validated_lines_has_no_nested_loops(spark, sf001):
    wh = Warehouse(spark, sf001, materialize=False)
    plan = _plan(wh.flagged)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_lines_stay_with_their_invoice_beside_large_dimensions(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")  # as if no dimension were small
    try:
        plan = _plan(Warehouse(spark, sf001).resolved)
    finally:
        spark.conf.unset(limit)
    assert set(re.findall(r"SortMergeJoin \[(\w+)#", plan)) <= {"_key", "trn_cstmr_id", "trn_invc_id"}


def test_one_sort_of_lines_serves_dedup_and_customer_versions(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")  # as if no dimension were small
    try:
        plan = _plan(Warehouse(spark, sf001).resolved)
    finally:
        spark.conf.unset(limit)
    assert "SortMergeJoin [trn_invc_id#" in plan
    assert not re.search(r"Sort \[trn_invc_id#\d+ ASC NULLS FIRST\]", plan)


def test_lines_are_dealt_to_more_tasks_than_small_tables_need(spark, sf001):
    plan = _plan(Q.clean_transactions(spark, sf001))
    assert int(re.search(r"hashpartitioning\(trn_invc_id#\d+, trn_line#\d+L?, (\d+)\)", plan)[1]) > int(
        spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("query", [Q.clean_transactions, Q.validate_transactions])
def test_partitions_grow_in_number_with_the_feed(spark, sf001, monkeypatch, query):
    monkeypatch.setattr(session, "FEED_BYTES", 1000)
    size = Path(sf001, "pos_lines.parquet").stat().st_size
    query(spark, sf001)
    assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= size / 1000


def test_invoice_lines_are_not_sorted_before_they_meet(spark, sf001):
    plan = Q.clean_transactions(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1


def test_incremental_slice_pushes_its_filter_to_the_scan(spark, sf001):
    plan = _plan(Q.incremental_pos_slice(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(arrived_at", plan)


def test_one_exchange_serves_dedup_and_invoice_sums(spark, sf001):
    wh = Warehouse(spark, sf001, materialize=False)
    plan = wh.lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1
