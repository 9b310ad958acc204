"""Planning, profit, statuses, statements and role views, worked by hand on small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import D, event, item, note, table, write_tables
from tests.conftest import data_root
from tradeledger.operators.access import RESTRICTED_COLUMNS
from tradeledger.operators.catalog import known_items, known_values
from tradeledger.plans import dashboard, finance, planning, roles, stock
from tradeledger.sources import read_table

JUNE = dt.date(2025, 6, 1)


def lines(*rows):
    return [{"idx": k + 1, "item": sku, "quantity": D(quantity), "received_qty": D(received)}
            for k, (sku, quantity, received) in enumerate(rows)]


def document(name, rows=(), **more):
    return {"name": name, "docstatus": 1, "customer": "Ann", "supplier": "Bob", "modified": dt.datetime(2025, 1, 1),
            "lines": [tuple(row.values())[:3] + (None, None) for row in lines(*rows)], **more}


def purchase(name, rows, **more):
    return document(name, **more) | {"lines": [(r["idx"], r["item"], r["quantity"], None, None, r["received_qty"])
                                               for r in lines(*rows)]}


@pytest.fixture
def business(spark, scratch):
    """S1 is half delivered, S2 whole, S3 only lent, S4 cancelled; A costs 10 and later 12."""
    return write_tables(spark, scratch + "/in", {
        "stock_item": [item("A", 100, 90, 10, 8, supplier="Bob"), item("B", 5, 5, 1, 1)],
        "quotation": [document("Q1", status="Sent", valid_until=JUNE), document("Q2", status="Sent"),
                      document("Q3", status="Sent", valid_until=JUNE, docstatus=2),
                      document("Q4", status="Sent", valid_until=dt.date(2025, 12, 31))],
        "sales_order": [document("S1", [("A", 10, 0), ("B", 1, 0)]), document("S1", [("A", 10, 0), ("B", 1, 0)]),
                        document("S2", [("A", 2, 0)], status="Processing"), document("S3", [("A", 4, 0)], status="Confirmed"),
                        document("S4", [("A", 50, 0)], status="Confirmed", docstatus=2)],
        "purchase_order": [purchase("P1", [("A", 7, 2), ("B", 1, 3)], status="Ordered"),
                           purchase("P2", [("A", 3, 3), ("B", None, None)], status="Shipped"),
                           purchase("P3", [], status="Shipped"), purchase("P4", [("A", 9, 0)], status="Draft")],
        "invoice": [
            {"name": name, "type": "AR", "docstatus": 1, "status": status, "related_order": order, "entity": "Ann",
             "currency": currency, "total_amount": D(amount), "invoice_date": day, "payment_date": paid}
            for name, status, order, currency, amount, day, paid in (
                ("I1", "Unpaid", "S1", "USD", 2, JUNE, None), ("I2", "Paid", "S1", "THB", 30, JUNE, dt.date(2025, 5, 1)),
                ("I3", "Partial", "S1", "EUR", 9, JUNE, None), ("I4", "Unpaid", "S2", "THB", 5, dt.date(2025, 12, 1), None),
                ("I5", "Paid", None, "THB", 8, dt.date(2023, 3, 1), dt.date(2025, 8, 9)))],
        "customs_gap": [{"name": name, "product": sku, "gap_qty": D(gap), "resolved_qty": D(done), "status": status}
                        for name, sku, gap, done, status in (
                            ("G1", "A", 9, 2, None), ("G1", "A", 9, 2, None), ("G2", "A", 5, 5, "Resolved"),
                            ("G3", "X", 1, None, "Pending"))],
        "delivery_note": [note("N1", [("A", 3), ("A", 1)], sales_order="S1"), note("N2", [("A", 2)], sales_order="S2"),
                          note("N3", [("A", 4)], lending=True, sales_order="S3"), note("N4", [("B", 9)], sales_order="S1"),
                          note("N5", [("A", 6)], sales_order="S1")],
        "delivery_event": [
            event(1, "N1", "submit", 1), event(2, "N2", "submit", 60 * 24 * 300), event(3, "N3", "submit", 3),
            event(4, "N4", "submit", 4), event(5, "N5", "submit", 5), event(6, "N5", "cancel", 6)],
        "cost_adjustment": [{"adjustment_id": 1, "item": "A", "adjusted_ts": dt.datetime(2025, 4, 1),
                             "cost_landed_delta": D(2)}]})


def test_difference_of_the_tracks_is_explained(spark, business, scratch):
    found = {row["sku"]: tuple(row)[1:] for row in
             planning.dual_track_reconciliation(spark, business, scratch + "/out").collect()}
    assert found == {"A": (90, 84, 6, 7, 4, 3), "B": (5, 5, 0, 0, 0, 0)}
    assert [row["name"] for row in spark.read.parquet(scratch + "/out/unplaced_gaps").collect()] == ["G3"]
    posted = {tuple(row) for row in stock.delivery_posting(spark, business, scratch + "/posted").collect()}
    assert posted == {(sku, row[0], row[1]) for sku, row in found.items()}
    again = planning.dual_track_reconciliation(spark, business, scratch + "/again", verdicts=scratch + "/posted/verdicts")
    assert {row["sku"]: tuple(row)[1:] for row in again.collect()} == found


def test_replenishment(spark, business):
    found = {row["sku"]: tuple(row)[1:] for row in planning.replenishment_plan(spark, business).collect()}
    # S1 waits for 6 A and 1 B, S3 got its 4 A on loan; N2 left in the last 60 days.
    assert found == {"A": ("Bob", 90, 5, 6, 2, 0), "B": (None, 5, 0, 1, 0, 0)}


def test_profit_counts_invoices_and_notes_once(spark, business):
    found = {row["name"]: tuple(row)[1:] for row in planning.sales_order_profit(spark, business).collect()}
    assert found == {"S1": ("Ann", 3, 100, 1, 40, 60), "S2": ("Ann", 1, 5, 0, 24, -19), "S3": ("Ann", 0, 0, 0, 0, 0),
                     "S4": ("Ann", 0, 0, 0, 0, 0)}


def test_statuses_are_brought_up_to_date_once(spark, business, scratch):
    found = {row["name"]: tuple(row)[2:] for row in
             planning.document_status_refresh(spark, business, scratch + "/out").collect()}
    assert found == {"Q1": ("Sent", "Expired"), "S1": (None, "Processing"), "S2": ("Processing", "Completed"),
                     "S3": ("Confirmed", "Completed"), "P2": ("Shipped", "Received"), "I1": ("Unpaid", "Overdue"),
                     "I3": ("Partial", "Overdue")}
    for name in ("stock_item", "delivery_note", "delivery_event"):
        read_table(spark, business, name).write.parquet(f"{scratch}/out/{name}.parquet")
    assert read_table(spark, scratch + "/out", "quotation").count() == 4
    assert planning.document_status_refresh(spark, scratch + "/out", scratch + "/next").count() == 0


def test_statements(spark, business, scratch):
    rows = {row["month"]: tuple(row)[3:] for row in finance.party_balances(spark, business, scratch + "/out").collect()}
    assert len(rows) == 24 and rows[dt.date(2024, 1, 1)] == (8, 0, 0, 8)
    assert rows[JUNE] == (8, 100, 30, 78) and rows[dt.date(2025, 8, 1)] == (78, 0, 8, 70)
    assert rows[dt.date(2025, 12, 1)] == (70, 5, 0, 75)
    lost = spark.read.parquet(scratch + "/out/unplaced_invoices").collect()
    assert [(row["name"], row["reason"]) for row in lost] == [("I3", "no_rate")]


def test_roles_get_only_what_they_may_read(spark, scratch):
    folder = f"{data_root()}/odd"
    found = {(row["role"], row["document_type"]): row for row in roles.role_data_sets(spark, folder, scratch).collect()}
    assert len(found) == 29 and [kind for role, kind in found if role == "Procurement"] == ["customs_gap"]
    whole = read_table(spark, folder, "stock_item").distinct()
    for role, hidden in (("Admin", set()), ("Sales", set(RESTRICTED_COLUMNS["stock_item"]))):
        written = spark.read.parquet(f"{scratch}/{role}/stock_item.parquet")
        assert set(whole.columns) - set(written.columns) == hidden
        row = found[role, "stock_item"]
        assert (row["row_count"], row["column_count"]) == (whole.count(), len(written.columns)) == (written.count(), row[3])
    kinds = spark.read.parquet(f"{scratch}/Warehouse/supplier.parquet").select("party_type").distinct().collect()
    assert [row[0] for row in kinds] == ["Supplier"] and ("Warehouse", "customer") not in found


def test_dashboards_by_role(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    found = {(row["role"], row["card"]): tuple(row)[2:] for row in roles.role_dashboards(spark, folder, scratch).collect()}
    assert len(found) == 11 + 11 + 7 + 5 + 4
    for row in dashboard.dashboard_refresh(spark, folder).collect():
        assert found["Admin", row["card"]][:2] == (row["count"], row["severity"])
    assert found["Sales", "banner"] == (0, "ok", None) and found["Sales", "todo"][0] == 0
    assert found["Procurement", "banner"][0] == found["Admin", "gap_expiry"][0]
    for role in ("Finance", "Procurement", "Warehouse"):
        assert found[role, "todo"][0] == sum(row["count"] for row in dashboard.todo_counts(spark, folder, role).collect())
    summary = dashboard.inventory_summary(spark, folder).first()
    assert found["Finance", "inventory"][2] == summary["phys_val"]
    assert found["Warehouse", "inventory"][2] == summary["phys_qty"]
    flow = finance.cash_flow_summary(spark, folder).first()
    assert found["Admin", "cash_flow"][2] == flow["net_requirement"]


def test_items_that_differ_only_in_where_a_null_is_are_ambiguous(spark):
    def priced(amount, rate):
        return [{"idx": 1, "foreign_amount": D(amount), "exchange_rate": D(rate)}]

    rows = table(spark, "stock_item", [
        item("A", 5, None), item("A", None, 5), item("B", 1), item("B", 1), item(""), item(None),
        item("C", price_history=priced(5, None)), item("C", price_history=priced(None, 5)), item("D", price_history=[])])
    assert {row["sku"] for row in known_values(rows, "item_name").collect()} == {"B", "D"} == {
        row["sku"] for row in known_items(rows).collect()}


def test_filters_of_tasks_reach_the_scans(spark):
    plan = dashboard.todo_counts(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    for pushed in ("EqualTo(type,AP)", "EqualTo(is_provisional,true)", "EqualTo(is_supplementary,true)"):
        assert any(pushed in line for line in scans), scans
