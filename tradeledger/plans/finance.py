"""Finance jobs: invoice intake and links, open invoices, payables and cash flow."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions import dec, nz
from tradeledger.operators import customs, documents, finance, quality
from tradeledger.plans.common import Tables, output_dir
from tradeledger.schemas import STATUS_DOMAINS
from tradeledger.settings import AS_OF, DEFAULT_SETTINGS, Settings
from tradeledger.sources import materialize, write_documents, write_table


def derive_invoice_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = documents.derive_invoice_types(Tables(spark, tables_dir).docs("invoice"))
    return inv.select("name", "type", "entity_type", "related_order_type")


def _links(t: Tables) -> DataFrame:
    return quality.resolve_invoice_links(t.docs("invoice"), t.raw("party"),
                                         t.docs("purchase_order"), t.docs("sales_order"))


def link_violations(resolved: DataFrame) -> DataFrame:
    entity = quality.violations(resolved.where(~F.col("entity_found")), "invoice",
                                rule="unresolved_entity", field="entity", value=F.col("entity"))
    order = quality.violations(resolved.where(~F.col("related_order_found")), "invoice",
                               rule="unresolved_related_order", field="related_order",
                               value=F.col("related_order"))
    return entity.unionByName(order)


def resolve_invoice_links(spark: SparkSession, tables_dir: str, out: str | None = None
                          ) -> DataFrame:
    """Resolves each invoice's party and order and writes violation rows for the rest."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "resolve_invoice_links", out)
    resolved = materialize(_links(t), f"{out}/resolved")
    write_table(link_violations(resolved), f"{out}/violations")
    return resolved.select("name", "entity_type", "entity_found", "related_order_type",
                           "related_order_found")


def invoice_intake(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Derives types, fills defaults, resolves links and validates invoices; writes valid
    invoices, quarantines the others and writes their violation rows."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "invoice_intake", out)
    resolved = documents.apply_defaults(_links(t), "invoice")
    valid = F.coalesce(
        F.col("type").isin("AP", "AR") & F.col("status").isin(*STATUS_DOMAINS["invoice"])
        & F.col("entity_found") & F.coalesce(F.col("related_order_found"), F.lit(True)),
        F.lit(False))
    checked = materialize(resolved.withColumn("valid", valid), f"{out}/checked")
    write_documents(checked.where("valid"), out, "invoice")
    write_table(checked.where(~F.col("valid")), f"{out}/quarantine")
    write_table(link_violations(checked).unionByName(
        quality.check_schema(checked, "invoice")), f"{out}/violations")
    return checked.select("name", "type", "entity_type", "entity", "related_order_type",
                          "status", "is_provisional", "valid")


def unpaid_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finance.unpaid_invoices(Tables(spark, tables_dir).docs("invoice", finance.is_open()))


def ap_invoice_summary(spark: SparkSession, tables_dir: str,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return finance.ap_invoice_summary(Tables(spark, tables_dir).docs("invoice", finance.is_open()), settings)


def cash_flow_report(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                     terms_days: int = 30, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return finance.cash_flow_report(Tables(spark, tables_dir).docs("invoice", finance.is_open()), as_of,
                                    terms_days, settings)


def duty_estimate(gaps: DataFrame, items: DataFrame, as_of: dt.date, duty_rate: Decimal,
                  window_days: int = 30) -> DataFrame:
    """Customs duty on the open quantity of unresolved gaps due within the window."""
    due = gaps.where(customs.unresolved()
                     & F.col("deadline").between(F.lit(as_of), F.date_add(F.lit(as_of), window_days)))
    costs = items.select(F.col("sku").alias("product"), "cost_declared")
    joined = due.join(costs, "product", "left")
    value = customs.open_qty() * nz("cost_declared") * F.lit(duty_rate)
    return joined.agg(dec(F.coalesce(F.sum(value), F.lit(0))).alias("duty_est"))


def cash_flow_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                      terms_days: int = 30, duty_rate: Decimal = Decimal("0.10"),
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """ap_due, duty_est and their sum for the next 30 days."""
    t = Tables(spark, tables_dir)
    ap = finance.ap_due(t.docs("invoice", finance.is_open()), as_of, terms_days, settings)
    duty = duty_estimate(t.docs("customs_gap", customs.unresolved()), t.item_values("cost_declared"), as_of,
                         duty_rate)
    both = ap.crossJoin(duty)
    return both.select("ap_due", "duty_est",
                       dec(F.col("ap_due") + F.col("duty_est")).alias("net_requirement"))


def party_balances(spark: SparkSession, tables_dir: str, out: str | None = None, first: dt.date = dt.date(2024, 1, 1),
                   last: dt.date = dt.date(2025, 12, 1), settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly account statement of every customer and supplier in THB. A paid invoice is settled in full on its
    payment date, but not before its own date; any other stays owed. Invoices without an exchange rate or a date
    have no place in a statement and are written to ``{out}/unplaced_invoices``."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "party_balances", out)
    owed = t.docs("invoice", F.col("type").isin("AR", "AP") & (F.col("docstatus") != 2)
                  & (finance.is_open() | (F.col("status") == "Paid")))
    valued = finance.with_thb(owed, settings)
    lost = F.col("thb").isNull() | F.col("invoice_date").isNull()
    write_table(valued.where(lost).withColumn("reason", F.when(F.col("thb").isNull(), "no_rate").otherwise("no_date"))
                .drop("thb"), f"{out}/unplaced_invoices")
    placed = valued.where(~lost).select(
        F.when(F.col("type") == "AR", "Customer").otherwise("Supplier").alias("party_type"),
        F.col("entity").alias("party"), dec("thb").alias("value"), "invoice_date",
        F.when(F.col("status") == "Paid", F.greatest("payment_date", "invoice_date")).alias("settled"))
    return finance.party_statements(placed, first, last)
