"""Plan checks: jobs stay inside the JVM (no Python UDF), and schemas are enforced."""

import pytest
from pyspark.sql import functions as F

from tests.builders import item, table
from tests.conftest import data_root
from tradeledger.operators import ordered
from tradeledger.plans import customs, dashboard, finance, quality, stock
from tradeledger.sources import SchemaMismatch, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


@pytest.mark.parametrize("job", [
    stock.stock_ledger, stock.stock_movements, stock.apply_stock_deltas, customs.fifo_allocations,
    customs.gap_aging_report, dashboard.dual_track_report, finance.unpaid_invoices,
     quality.check_links,
    quality.data_quality_audit])
def test_no_python_in_plan(spark, job):
    plan = job(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = stock.check_delivery_orders(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<name:string,sales_order:string,is_provisional:boolean>" in plan


@pytest.mark.parametrize("job, pushed", [
    (finance.unpaid_invoices, "In(status"), (finance.ap_invoice_summary, "In(status"),
    (finance.cash_flow_report, "In(status"), (dashboard.shipment_modes, "In(status"),
    (customs.gap_aging_report, "EqualTo(status,Resolved)"), (customs.expiring_gaps, "LessThan(deadline"),
    (quality.duplicate_supplementary, "EqualTo(is_supplementary,true)")])
def test_filters_reach_the_scan(spark, monkeypatch, job, pushed):
    # Without the stored table in between, the whole plan can be seen.
    monkeypatch.setattr(ordered, "stage", lambda df, name: df)
    plan = job(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scans and all(pushed in line for line in scans), scans


def test_schema_mismatch_fails(spark, scratch):
    bad = table(spark, "stock_item", [item("A")]).withColumn("stock_physical", F.col("sku"))
    bad.write.parquet(f"{scratch}/stock_item.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "stock_item")
