"""Golden and boundary cases of the business rules, on small tables built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import D, event, item, note, table
from tradeledger.functions import code3, plain_signed
from tradeledger.operators import customs, dashboard, documents, quality, stock
from tradeledger.operators.access import NoGrant, role_view
from tradeledger.operators.catalog import known_items
from tradeledger.settings import AS_OF, AS_OF_TS, Settings

AS_OF_D = AS_OF


def priced_doc(name, lines, **kw):
    row = {"name": name, "customer": "C", "status": "Draft", "docstatus": 0,
           "modified": dt.datetime(2025, 1, 1),
           "lines": None if lines is None else [
               {"idx": i + 1, "item": "I", "quantity": D(q), "unit_price": D(p), "amount": None}
               for i, (q, p) in enumerate(lines)]}
    row.update(kw)
    return row


def test_line_totals(spark):
    q = table(spark, "quotation", [priced_doc("Q1", [(10, 100), (5, 200)]),
                                   priced_doc("Q2", [(None, 100), (2, 3)]),
                                   priced_doc("Q3", None), priced_doc("Q4", [])])
    got = {r["name"]: (r["line_count"], r["total_amount"])
           for r in documents.line_totals(q, "quotation").collect()}
    assert got == {"Q1": (2, Decimal("2000")), "Q2": (2, Decimal("6")),
                   "Q3": (0, Decimal("0")), "Q4": (0, Decimal("0"))}


def test_purchase_order_total(spark):
    po = table(spark, "purchase_order", [{
        "name": "PO1", "supplier": "S", "docstatus": 0, "modified": dt.datetime(2025, 1, 1),
        "lines": [{"idx": 1, "item": "I", "quantity": D(10), "unit_price": D(50)},
                  {"idx": 2, "item": "I", "quantity": D(5), "unit_price": D(100)}]}])
    assert documents.line_totals(po, "purchase_order").first()["total_amount"] == Decimal(1000)


def test_codes(spark):
    df = spark.createDataFrame([("Supplier A",), ("Electronics",), ("AB",), ("",), (None,),
                                ("Ø20 mm",), ("--",)], "v string")
    got = [r[0] for r in df.select(code3("v")).collect()]
    assert got == ["SUP", "ELE", "AB", "GEN", "GEN", "Ø20", "GEN"]


def test_delivery_needs_sales_order_unless_provisional(spark):
    notes = table(spark, "delivery_note", [note("N1", [], provisional=True, sales_order=None),
                                           note("N2", [], provisional=None, sales_order=""),
                                           note("N3", [], sales_order=" ")])
    assert [r["name"] for r in quality.check_delivery_orders(notes).collect()] == ["N2"]


def test_invoice_types(spark):
    inv = table(spark, "invoice", [
        {"name": "A", "type": "AP", "entity": "E", "docstatus": 0, "modified": AS_OF_TS},
        {"name": "B", "type": "AR", "entity": "E", "docstatus": 0, "modified": AS_OF_TS},
        {"name": "C", "type": "Credit", "entity_type": "X", "entity": "E", "docstatus": 0,
         "modified": AS_OF_TS}])
    got = {r["name"]: r["entity_type"] for r in documents.derive_invoice_types(inv).collect()}
    assert got == {"A": "Supplier", "B": "Customer", "C": "X"}


def test_lending_leaves_declared_stock(spark):
    items = known_items(table(spark, "stock_item", [item("A", 10, 10)]))
    notes = table(spark, "delivery_note", [note("N1", [("A", 4)], lending=True)])
    submit_only = table(spark, "delivery_event", [event(1, "N1", "submit", 0)])
    both = table(spark, "delivery_event", [event(1, "N1", "submit", 0),
                                           event(2, "N1", "cancel", 5)])
    for events, want in ((submit_only, (6, 10)), (both, (10, 10))):
        mv = stock.stock_movements(stock.counted_events(events, notes))
        r = stock.apply_stock_deltas(items, mv, AS_OF_TS).first()
        assert (r["stock_physical"], r["stock_declared"]) == tuple(Decimal(x) for x in want)


def test_ledger_flags_and_posting_rejects_only_the_overdraw(spark):
    items = known_items(table(spark, "stock_item", [item("A", 10, 10)]))
    notes = table(spark, "delivery_note", [note("N1", [("A", 8)]), note("N2", [("A", 5)]),
                                           note("N3", [("A", 2)])])
    events = table(spark, "delivery_event", [event(1, "N1", "submit", 0),
                                             event(2, "N2", "submit", 1),
                                             event(3, "N3", "submit", 2)])
    counted = stock.counted_events(events, notes)
    ledger = {r["note"]: r["negative"] for r in
              stock.stock_ledger(items, stock.stock_movements(counted)).collect()}
    assert ledger == {"N1": False, "N2": True, "N3": True}
    posting = stock.post_deliveries(items, counted)
    verdicts = {r["note"]: r["accepted"] for r in posting.verdicts.collect()}
    assert verdicts == {"N1": True, "N2": False, "N3": True}
    assert posting.balances.first()["stock_physical"] == Decimal(0)


def test_rejected_note_uses_no_stock_on_any_item(spark):
    items = known_items(table(spark, "stock_item", [item("A", 5, 5), item("B", 0, 0)]))
    notes = table(spark, "delivery_note", [note("N1", [("A", 5), ("B", 1)]),
                                           note("N2", [("A", 5)])])
    events = table(spark, "delivery_event", [event(1, "N1", "submit", 0),
                                             event(2, "N2", "submit", 1)])
    v = {r["note"]: (r["accepted"], r["reason"]) for r in
         stock.post_deliveries(items, stock.counted_events(events, notes)).verdicts.collect()}
    assert v == {"N1": (False, "negative_stock"), "N2": (True, None)}


def test_stock_audit_message(spark):
    df = spark.createDataFrame([(Decimal("-5"),), (Decimal("0"),), (Decimal("2.5"),),
                                (Decimal("10"),)], "x decimal(18,6)")
    assert [r[0] for r in df.select(plain_signed("x")).collect()] == ["-5", "+0", "+2.5", "+10"]


def test_line_and_history_rules(spark):
    q = table(spark, "quotation", [priced_doc("Q", [(0, 1), (1, 0), (1, -1)])])
    got = {(r["idx"], r["rule"]) for r in quality.check_lines(q, "quotation").collect()}
    assert got == {(1, "quantity_not_positive"), (3, "negative_price")}
    hist = [{"idx": 1, "thb_unit_price": D(1), "exchange_rate": D(0)},
            {"idx": 2, "thb_unit_price": D(1), "exchange_rate": D(-1)},
            {"idx": 3, "thb_unit_price": D(-1), "exchange_rate": None}]
    items = table(spark, "stock_item", [item("A", price_history=hist)])
    got = {(r["idx"], r["rule"]) for r in quality.check_price_history(items).collect()}
    assert got == {(2, "negative_rate"), (3, "negative_price")}


def test_cancelled_supplementary_order_does_not_block(spark):
    def po(name, docstatus):
        return {"name": name, "supplier": "S", "is_supplementary": True, "parent_po": "P",
                "docstatus": docstatus, "modified": AS_OF_TS}
    pos = table(spark, "purchase_order", [po("A", 1), po("B", 2)])
    blocked = {r["name"] for r in quality.duplicate_supplementary(pos, pos).collect()}
    assert blocked == {"B"}
    pos = table(spark, "purchase_order", [po("A", 1), po("B", 1), po("C", 2)])
    got = {r["name"]: r["conflicting_po"] for r in
           quality.duplicate_supplementary(pos, pos).collect()}
    assert got == {"A": "B", "B": "A", "C": "A"}


def gap(name, deadline=None, qty=5, resolved=None, status=None, product="P", **kw):
    row = {"name": name, "product": product, "shipment": "S", "po": "PO", "deadline": deadline,
           "gap_qty": D(qty), "resolved_qty": D(resolved), "status": status,
           "modified": AS_OF_TS}
    row.update(kw)
    return row


def test_expiry_labels(spark):
    gaps = table(spark, "customs_gap", [
        gap(f"G{d}", AS_OF_D + dt.timedelta(days=d)) for d in (-1, 0, 6, 7)])
    got = [(r["name"], r["label"]) for r in customs.expiring_gaps(gaps, AS_OF_D).collect()]
    assert got == [("G-1", "Expired"), ("G0", "0d left"), ("G6", "6d left")]


def test_fifo_fills_the_earliest_gap_first(spark):
    gaps = table(spark, "customs_gap", [gap("G1", AS_OF_D), gap("G2", AS_OF_D + dt.timedelta(1))])
    decls = table(spark, "customs_declaration", [
        {"name": "D1", "product": "P", "date": AS_OF_D, "quantity": D(7), "modified": AS_OF_TS}])
    open_ = customs.open_gaps(gaps, AS_OF_D)
    alloc = customs.fifo_allocate(open_, customs.positive_declarations(decls))
    got = {r["name"]: (r["resolved_qty"], r["status"], r["resolution_ref"])
           for r in customs.fifo_reconcile(open_, alloc).collect()}
    assert got == {"G1": (Decimal(5), "Resolved", "D1"), "G2": (Decimal(2), "Partial", "D1")}


def test_inventory_severity_rounds_first(spark):
    def summary(phys_cost, decl_cost):
        items = table(spark, "stock_item", [item("A", 1, 1, landed=phys_cost, declared=decl_cost)])
        return dashboard.inventory_summary(items).first()
    assert (summary(10000, 8496)["gap_pct"], summary(10000, 8496)["severity"]) == (
        Decimal("15.0"), "high")
    assert summary(10000, 8494)["severity"] == "critical"
    assert summary(100, 130)["severity"] == "ok"


def test_alert_and_watch_severity_differ_on_sign(spark):
    items = known_items(table(spark, "stock_item", [item("A", landed=75, declared=100)]))
    assert dashboard.cost_alerts(items).first()["severity"] == "high"
    w = dashboard.price_watchlist(items).first()
    assert (w["severity"], w["label"]) == ("critical", "-25.0%")


def test_risk_banner_caps_gaps_at_five(spark):
    gaps = table(spark, "customs_gap", [gap(f"G{i}", AS_OF_D) for i in range(8)])
    items = known_items(table(spark, "stock_item", [
        item(f"S{i}", landed=200, declared=100) for i in range(7)]))
    r = dashboard.critical_risk_count(gaps, items, AS_OF_D).first()
    assert (r["expiring"], r["deviations"], r["total"], r["severity"]) == (5, 7, 12, "critical")


def test_settings_bounds():
    Settings()
    with pytest.raises(ValueError):
        Settings(default_markup_multiplier=Decimal(-1))
    with pytest.raises(ValueError):
        Settings(default_gap_deadline_days=0)


def test_role_view(spark):
    items = table(spark, "stock_item", [item("A")])
    assert "cost_landed" not in role_view(items, "stock_item", "Sales").columns
    assert "cost_landed" in role_view(items, "stock_item", "Finance").columns
    with pytest.raises(NoGrant):
        role_view(items, "stock_item", "Procurement")


def test_percentages_are_rounded_once(spark):
    from decimal import Decimal

    rows = [("a", Decimal("15.049999960"), Decimal("100")), ("b", Decimal("15.05"), Decimal("100")),
            ("c", Decimal("-2.25"), Decimal("100")), ("d", Decimal("1"), Decimal("0"))]
    from pyspark.sql import functions as F

    from tradeledger.operators.dashboard import _pct_1dp

    frame = spark.createDataFrame(rows, "k string, n decimal(30,9), d decimal(18,6)")
    # Both sides times a thousand, so that no digit is lost to the six decimals of a value.
    got = dict(frame.select("k", _pct_1dp(F.col("n") * 1000, F.col("d") * 1000)).collect())
    assert got == {"a": Decimal("15.0"), "b": Decimal("15.1"), "c": Decimal("-2.3"), "d": Decimal("0.0")}


def test_cash_flow_report_has_a_total_without_invoices(spark):
    import datetime as dt

    from tradeledger.operators.finance import cash_flow_report
    from tradeledger.schemas import SCHEMAS

    rows = cash_flow_report(spark.createDataFrame([], SCHEMAS["invoice"]), dt.date(2025, 12, 31)).collect()
    assert [(r["due_date"], r["receivable"], r["net"], r["is_total"]) for r in rows] == [(None, 0, 0, True)]


def test_gap_keys_that_join_alike_stay_apart(spark):
    from tradeledger.operators.quality import duplicate_gap_keys

    gaps = spark.createDataFrame([("a|b", "c", "p", 1), ("a", "b|c", "p", 2), ("x", "y", "z", 3), ("x", "y", "z", 4)],
                                 "product string, shipment string, po string, n int")
    assert [tuple(r) for r in duplicate_gap_keys(gaps).collect()] == [("customs_gap", "x|y|z", 2)]
