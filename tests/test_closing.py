"""Deliveries at their cost, month ends, versions and party links, worked by hand on small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import D, event, item, note, write_tables
from tests.builders import table as typed
from tradeledger.operators.links import trace_versions
from tradeledger.plans import closing, customs, links, stock
from tradeledger.sources import SchemaMismatch, read_table


def adjustment(id, sku, day, landed=None, declared=None, **more):
    return {"adjustment_id": id, "item": sku, "adjusted_ts": day, "cost_landed_delta": D(landed),
            "cost_declared_delta": D(declared), **more}


MARCH = dt.datetime(2025, 3, 1)


@pytest.fixture
def ledger(spark, scratch):
    """Item A costs 10, and 12 from the tenth minute of March 2025; B has no cost."""
    return write_tables(spark, scratch + "/in", {
        "stock_item": [item("A", 100, 100, 10, 8, price_history=[{"idx": 4}]), item("B", 5, 5)],
        "delivery_note": [
            note("before", [("A", 1), ("B", 2)]), note("at", [("A", 3)]), note("after", [("A", 4), ("A", 1)]),
            note("lent", [("A", 2)], lending=True), note("back", [("A", 9)]), note("much", [("B", 9)]),
            note("empty", [])],
        "delivery_event": [
            event(1, "before", "submit", 9), event(2, "at", "submit", 10), event(3, "after", "submit", 11),
            event(4, "lent", "submit", 12), event(5, "back", "submit", 13), event(6, "back", "cancel", 60 * 24 * 40),
            event(7, "much", "submit", 14), event(8, "empty", "submit", 15), event(1, "before", "submit", 9)],
        "cost_adjustment": [
            adjustment(1, "A", MARCH + dt.timedelta(minutes=10), 2, None),
            adjustment(2, "A", dt.datetime(2025, 5, 5), 1, 1), adjustment(2, "A", dt.datetime(2025, 5, 5), 1, 1),
            adjustment(3, "B", dt.datetime(2023, 1, 1), 7), adjustment(4, "A", dt.datetime(2026, 1, 1), 50)]})


def test_goods_are_costed_when_they_leave(spark, ledger, scratch):
    found = {(row["month"], row["lending"]): tuple(row)[3:] for row in closing.cost_of_goods_delivered(spark, ledger).collect()}
    march = dt.date(2025, 3, 1)
    assert found == {(march, False): (3, D(11), D(10 + 14 + 36 + 60), D(72)), (march, True): (1, D(2), D(24), D(16))}
    stock.delivery_posting(spark, ledger, scratch + "/posted")
    again = closing.cost_of_goods_delivered(spark, ledger, verdicts=scratch + "/posted/verdicts")
    assert {(row["month"], row["lending"]): tuple(row)[3:] for row in again.collect()} == found


def test_months_are_written_without_a_shuffle(spark, ledger, scratch, monkeypatch):
    plans, write = [], closing.write_documents

    def noting(df, *where):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *where)

    monkeypatch.setattr(closing, "write_documents", noting)
    closing.monthly_inventory_close(spark, ledger, scratch + "/out")
    assert len(plans) == 24 and not any("Exchange" in plan for plan in plans)


def test_month_ends(spark, ledger, scratch):
    rows = closing.monthly_inventory_close(spark, ledger, scratch + "/out").collect()
    found = {(row["sku"], row["month"]): row for row in rows}
    assert len(rows) == len(found) == 2 * 24
    for (sku, month), row in found.items():
        after = found.get((sku, (month + dt.timedelta(days=31)).replace(day=1)))
        if after:
            assert (after["opening_physical"], after["opening_declared"]) == (row["closing_physical"], row["closing_declared"])
    march, april, may = (found["A", dt.date(2025, m, 1)] for m in (3, 4, 5))
    assert (march["opening_physical"], march["closing_physical"], march["closing_declared"]) == (100, 80, 82)
    assert (march["cost_landed"], march["physical_value"], march["last_history_idx"]) == (12, 960, 5)
    assert (april["closing_physical"], april["closing_declared"]) == (89, 91)
    assert (may["cost_landed"], may["cost_declared"], may["last_history_idx"]) == (13, 9, 7)
    assert found["A", dt.date(2025, 12, 1)]["cost_landed"] == 13
    first = found["B", dt.date(2024, 1, 1)]
    assert (first["opening_physical"], first["cost_landed"], first["last_history_idx"]) == (5, 7, 1)
    snapshot = {row["sku"]: row for row in read_table(spark, scratch + "/out/2025-03", "stock_item").collect()}
    assert (snapshot["A"]["stock_physical"], snapshot["A"]["cost_landed"]) == (80, 12)
    history = spark.read.parquet(scratch + "/out/price_history")
    assert history.count() == history.select("sku", "idx").distinct().count() == 4


def test_versions_of_long_chains_and_circles(spark):
    chain = [("t", f"d{k}", f"d{k - 1}" if k else None) for k in range(100)]
    odd = [("t", "self", "self"), ("t", "x", "y"), ("t", "y", "z"), ("t", "z", "x"), ("t", "into", "x"), ("t", "more", "into"),
           ("t", "lost", "nobody"), ("t", "blank", ""), ("t", "twin", "d0"), ("u", "d1", "d0")]
    rows = spark.createDataFrame(chain + odd, "table_name string, name string, amended_from string")
    found = {(row["table_name"], row["name"]): tuple(row)[2:] for row in trace_versions(rows).collect()}
    assert all(found["t", f"d{k}"] == ("d0", k, k < 99) for k in range(100))
    assert [found["t", name] for name in ("self", "x", "y", "z", "into", "more")] == [
        (None, None, False), (None, None, True), (None, None, True), (None, None, True), (None, None, True),
        (None, None, False)]
    assert [found["t", name] for name in ("lost", "blank", "twin")] == [
        ("lost", 0, False), ("blank", 0, False), ("d0", 1, False)]
    assert found["u", "d1"] == ("d1", 0, False)
    assert trace_versions(rows.where("false")).count() == 0


def test_party_links_are_rewritten(spark, scratch):
    folder = write_tables(spark, scratch + "/in", {
        "party": [{"name": n, "party_type": t} for n, t in (
            ("Ada", "Customer"), ("Bo", "Customer"), ("BO", "Customer"), ("Ada", "Supplier"))],
        "quotation": [{"name": "q1", "customer": "ada  "}, {"name": "q2", "customer": "bo"}, {"name": "q3", "customer": "Ada"}],
        "sales_order": [{"name": "s", "customer": " Ada"}], "delivery_note": [],
        "purchase_order": [{"name": "p", "supplier": "ADA", "is_supplementary": True}],
        "invoice": [{"name": "i", "type": "Credit", "entity": "ada"}, {"name": "j", "type": "AR", "entity": "ada"}]})
    found = {row["name"]: (row["outcome"], row["repaired_party"]) for row in
             links.party_link_repair(spark, folder, scratch + "/out").collect()}
    assert found == {"q1": ("repaired", "Ada"), "q2": ("ambiguous", None), "s": ("unknown", None),
                     "p": ("repaired", "Ada"), "j": ("repaired", "Ada")}
    written = {table: {row["name"]: row for row in read_table(spark, scratch + "/out", table).collect()}
               for table in links.PARTY_COLUMNS}
    assert {k: row["customer"] for k, row in written["quotation"].items()} == {"q1": "Ada", "q2": "bo", "q3": "Ada"}
    assert {k: row["entity"] for k, row in written["invoice"].items()} == {"i": "ada", "j": "Ada"}
    assert written["purchase_order"]["p"]["is_supplementary"] is True


def test_history_goes_on_in_the_next_night(spark, ledger, scratch):
    stock.nightly_item_snapshot(spark, ledger, scratch + "/one")
    history = scratch + "/one/price_history"
    stock.nightly_item_snapshot(spark, ledger, scratch + "/two", history=history)
    rows = spark.read.parquet(history)
    assert rows.count() == rows.select("sku", "idx").distinct().count() == 10


def test_reconciled_gaps_are_the_next_input(spark, scratch):
    def gap(name, qty, **more):
        return {"name": name, "product": "A", "gap_qty": D(qty), "deadline": dt.date(2026, 1, int(name[1:])), **more}

    folder = write_tables(spark, scratch + "/in", {
        "customs_gap": [gap("g1", 5), gap("g2", 5), gap("g3", 4, status="Resolved", resolved_qty=D(4))],
        "customs_declaration": [{"name": "d", "product": "A", "quantity": D(7), "date": dt.date(2025, 1, 1)},
                                {"name": "e", "product": "B", "quantity": D(3), "date": dt.date(2025, 1, 1)}]})
    first = customs.fifo_reconciliation(spark, folder, scratch + "/one").collect()
    assert {(row["name"], row["resolved_qty"], row["status"]) for row in first} == {("g1", 5, "Resolved"), ("g2", 2, "Partial")}
    gaps = {row["name"]: row["resolved_qty"] for row in read_table(spark, scratch + "/one", "customs_gap").collect()}
    assert gaps == {"g1": 5, "g2": 2, "g3": 4}
    assert [row["name"] for row in read_table(spark, scratch + "/one", "customs_declaration").collect()] == ["e"]
    second = customs.fifo_reconciliation(spark, scratch + "/one", scratch + "/two").collect()
    assert [(row["name"], row["resolved_qty"]) for row in second] == [("g2", 2)]


@pytest.mark.parametrize("odd", ["select name, party_type from {t}", "select *, 1 as more from {t}",
                                 "select * except (phone), 1 as phone from {t}"])
def test_every_part_file_must_have_the_declared_columns(spark, scratch, odd):
    parties = typed(spark, "party", [{"name": "Ada", "party_type": "Customer"}])
    for place in ("first", "last"):
        path = f"{scratch}/{place}/party.parquet"
        wrong = spark.sql(odd, t=parties)
        for df in (wrong, parties, parties) if place == "first" else (parties, parties, wrong):
            df.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch):
            read_table(spark, f"{scratch}/{place}", "party")
