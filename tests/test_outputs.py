"""What jobs write: tables that the next job can read, and a reason for every refused document."""

import datetime as dt

import pytest

from tests.builders import D, event, item, note, write_tables
from tests.conftest import data_root
from tradeledger.operators.access import role_view
from tradeledger.operators.finance import unpaid_invoices
from tradeledger.plans import customs, finance, quality, stock
from tradeledger.sources import read_table


@pytest.mark.parametrize("job, table", [
    
    (stock.nightly_item_snapshot, "stock_item"), (stock.delivery_note_intake, "delivery_note"),
    
    (customs.customs_gap_intake, "customs_gap"),
    (finance.invoice_intake, "invoice")])
def test_written_documents_can_be_read_as_input(spark, scratch, job, table):
    job(spark, f"{data_root()}/sf0.001", out=f"{scratch}/out")
    assert read_table(spark, f"{scratch}/out", table).count() > 0


def order(name, customer="Ann", quote=None, **line) -> dict:
    line = {"idx": 1, "item": "A", "quantity": D(2), "unit_price": D(3)} | line
    return {"name": name, "customer": customer, "status": "Confirmed", "quote": quote, "docstatus": 0,
            "modified": dt.datetime(2025, 1, 1), "lines": [line]}


def test_audit_reports_a_broken_link_once(spark):
    found = quality.data_quality_audit(spark, f"{data_root()}/sf0.001")
    links = found.where("table_name = 'delivery_note' AND field IN ('customer', 'sales_order') AND value IS NOT NULL")
    assert links.groupBy("name", "field").count().where("count > 1").count() == 0
    assert found.where("rule IN ('unknown_customer', 'unknown_sales_order')").count() == 0


def test_first_event_below_zero(spark, scratch):
    folder = write_tables(spark, scratch, {
        "stock_item": [item("A", 5, 5), item("B", 5, 1), item("C", 2, 2)],
        "delivery_note": [note("N1", [("A", 3), ("B", 2)]), note("N2", [("A", 2), ("A", 2)]),
                          note("N3", [("A", 9), ("C", 2)]), note("N4", [("C", 1)], lending=True)],
        "delivery_event": [event(1, "N1", "submit", 1), event(2, "N2", "submit", 2), event(2, "N2", "submit", 2),
                           event(3, "N3", "submit", 3), event(4, "N4", "submit", 4)]})
    got = {r.sku: (r.event_id, r.note, r.stock_physical, r.stock_declared, r.physical_negative, r.declared_negative)
           for r in stock.stock_negative_exposure(spark, folder).collect()}
    assert got == {"A": (2, "N2", -2, -2, True, True), "B": (1, "N1", 3, -1, False, True),
                   "C": (4, "N4", -1, 0, True, False)}


def test_fulfilment_counts_what_really_left(spark, scratch):
    folder = write_tables(spark, scratch, {
        "stock_item": [item("A", 10, 10), item("B", 10, 10)],
        "sales_order": [order("S1"), order("S1"), order("S2"), order("S3", item=None)],
        "delivery_note": [note("N1", [("A", 1), ("B", 4)], sales_order="S1"), note("N2", [("A", 1)], sales_order="S2"),
                          note("N3", [("A", 50)], sales_order="S2"), note("N4", [("A", 1)], sales_order="none")],
        "delivery_event": [event(1, "N1", "submit", 1), event(2, "N2", "submit", 2), event(3, "N2", "cancel", 3),
                           event(4, "N3", "submit", 4), event(5, "N4", "submit", 5)]})
    got = {(r.sales_order, r.item): (r.customer, r.ordered_qty, r.delivered_qty, r.open_qty)
           for r in stock.sales_order_fulfilment(spark, folder).collect()}
    assert got == {("S1", "A"): ("Ann", 2, 1, 1), ("S1", "B"): ("Ann", 0, 4, -4), ("S2", "A"): ("Ann", 2, 0, 2)}


def test_unpaid_invoices_without_a_date_come_last(spark):
    rows = [("I3", None), ("I1", None), ("I9", dt.date(2025, 1, 1)), ("I2", dt.date(2025, 1, 2)),
            ("I0", dt.date(2025, 1, 2))]
    invoices = spark.createDataFrame(
        [(n, "AP", None, "Bob", "Unpaid", d, D(1), "THB", None) for n, d in rows],
        "name string, type string, entity_type string, entity string, status string, invoice_date date, "
        "total_amount decimal(18,6), currency string, related_order_type string")
    got = {r.name: r["rank"] for r in unpaid_invoices(invoices).collect()}
    assert got == {"I9": 1, "I0": 2, "I2": 3, "I1": 4, "I3": 5}


@pytest.mark.parametrize("role, seen", [("Sales", {"Ann"}), ("Warehouse", {"Bob"}), ("Finance", {"Ann", "Bob"})])
def test_roles_see_their_own_type_of_party(spark, role, seen):
    parties = spark.createDataFrame([("Ann", "Customer"), ("Bob", "Supplier")], "name string, party_type string")
    assert {r.name for r in role_view(parties, "party", role).collect()} == seen
