"""Dashboard jobs: the cards an Admin sees, singly and refreshed together."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators import customs, dashboard, finance
from tradeledger.operators.catalog import known_items
from tradeledger.plans.common import Tables, output_dir
from tradeledger.plans.finance import duty_estimate
from tradeledger.settings import AS_OF, DEFAULT_SETTINGS, Settings
from tradeledger.sources import materialize, run_concurrently, write_table


def inventory_summary(spark: SparkSession, tables_dir: str, role: str = "Admin") -> DataFrame:
    """Whole-inventory value on both tracks; every distinct item row counts."""
    return dashboard.inventory_summary(Tables(spark, tables_dir).rows("stock_item"), role)


def dual_track_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dual_track_report(Tables(spark, tables_dir).item_values(
        "item_name", "stock_physical", "stock_declared", "cost_landed", "cost_declared"))


def critical_risk_count(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                        role: str = "Admin") -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard.critical_risk_count(t.docs("customs_gap", customs.near_expiry(as_of)),
                                         t.item_values("cost_landed", "cost_declared", "item_name"), as_of, role)


def po_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.po_funnel(Tables(spark, tables_dir).docs("purchase_order"))


def shipment_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.shipment_modes(Tables(spark, tables_dir).docs("shipment", dashboard.on_the_way()))


def todo_counts(spark: SparkSession, tables_dir: str, role: str = "Admin") -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboard.todo_counts(t.docs("invoice", dashboard.awaits_final_invoice()),
                                 t.docs("purchase_order", dashboard.draft_supplementary()),
                                 t.docs("shipment", dashboard.on_the_way()),
                                 t.docs("customs_gap", customs.unresolved()), t.docs("customs_declaration"), role)


CARDS = ("gap_expiry", "cost_deviation", "banner", "inventory", "customs_gaps", "ap_invoices",
         "todo", "shipments", "po_funnel", "cash_flow", "price_watch")


def dashboard_refresh(spark: SparkSession, tables_dir: str, out: str | None = None,
                      as_of: dt.date = AS_OF, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All eleven Admin cards, one headline count and severity each, computed from one
    consistent snapshot of the tables (written once, then read by every card)."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "dashboard_refresh", out)
    sources = {"stock_item": t.rows("stock_item"), "customs_gap": t.docs("customs_gap"),
               "customs_declaration": t.docs("customs_declaration"), "invoice": t.docs("invoice"),
               "purchase_order": t.docs("purchase_order"), "shipment": t.docs("shipment")}
    run_concurrently(*[(lambda n=name: write_table(sources[n], f"{out}/snapshot/{n}"))
                       for name in sources])
    snap = {name: spark.read.parquet(f"{out}/snapshot/{name}") for name in sources}
    items = known_items(snap["stock_item"])
    gaps = snap["customs_gap"]

    def card(name: str, df: DataFrame, count, severity) -> DataFrame:
        return df.select(F.lit(name).alias("card"), F.lit(count).cast("long").alias("count")
                         if count is None else count.cast("long").alias("count"),
                         (F.lit(None).cast("string") if severity is None else severity)
                         .alias("severity"))

    def rows_card(name: str, df: DataFrame, with_severity: bool) -> DataFrame:
        n = df.agg(F.count(F.lit(1)).alias("n"))
        sev = F.when(F.col("n") > 0, F.lit("critical")).otherwise(F.lit("ok")) \
            if with_severity else None
        return card(name, n, F.col("n"), sev)

    def sum_card(name: str, df: DataFrame, column: str) -> DataFrame:
        s = df.agg(F.coalesce(F.sum(column), F.lit(0)).alias("n"))
        return card(name, s, F.col("n"), None)

    risk = dashboard.critical_risk_count(gaps, items, as_of)
    inv = dashboard.inventory_summary(snap["stock_item"])
    summary = customs.customs_gap_summary(gaps, as_of)
    ap = finance.ap_invoice_summary(snap["invoice"], settings)
    # The card has no headline, but its figures are computed and stored with the others.
    flow = materialize(finance.ap_due(snap["invoice"], as_of).crossJoin(
        duty_estimate(gaps, items, as_of, Decimal("0.10"))), f"{out}/cash_flow")
    cards = [
        rows_card("gap_expiry", customs.expiring_gaps(gaps, as_of), True),
        rows_card("cost_deviation", dashboard.deviations(items), True),
        card("banner", risk, F.col("total"), F.col("severity")),
        card("inventory", inv, None, F.col("severity")),
        card("customs_gaps", summary, F.col("total"), F.col("severity")),
        card("ap_invoices", ap, F.col("overdue"), F.col("severity")),
        sum_card("todo", dashboard.todo_counts(snap["invoice"], snap["purchase_order"],
                                               snap["shipment"], gaps,
                                               snap["customs_declaration"]), "count"),
        sum_card("shipments", dashboard.shipment_modes(snap["shipment"]), "total"),
        sum_card("po_funnel", dashboard.po_funnel(snap["purchase_order"]), "count"),
        card("cash_flow", flow, None, None),
        rows_card("price_watch", dashboard.price_watchlist(items), False),
    ]
    result = cards[0]
    for c in cards[1:]:
        result = result.unionByName(c)
    return materialize(result, f"{out}/cards")
