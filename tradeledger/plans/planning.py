"""Jobs that compare what deliveries did with what was promised, bought and billed.

Each takes the verdicts of an earlier posting (``verdicts``, the folder that ``delivery_posting`` wrote them to), and
posts the deliveries itself only without them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions import dec, is_true, nz
from tradeledger.operators import costs, customs, finance
from tradeledger.plans.common import Tables, output_dir
from tradeledger.plans.stock import departures, final_stock, fulfilment, posted
from tradeledger.settings import AS_OF, DEFAULT_SETTINGS, Settings
from tradeledger.sources import materialize, run_concurrently, write_documents, write_table


def _sum(column: str | Column) -> Column:
    return dec(F.sum(column))


def dual_track_reconciliation(spark: SparkSession, tables_dir: str, out: str | None = None,
                              verdicts: str | None = None) -> DataFrame:
    """Why physical and declared stock of an item differ: goods not yet declared to customs, goods out on loan, and
    what neither explains. Open gaps of unknown products are written to ``{out}/unplaced_gaps``."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "dual_track_reconciliation", out)
    done = posted(t, verdicts)
    gaps = t.docs("customs_gap", customs.unresolved())
    write_table(gaps.join(t.items.select(F.col("sku").alias("product")), "product", "left_anti"), f"{out}/unplaced_gaps")
    open_gaps = gaps.groupBy(F.col("product").alias("sku")).agg(_sum(customs.open_qty()).alias("gap"))
    lent = (t.docs("delivery_note", is_true("is_lending"))
            .join(done.where("accepted AND NOT cancelled").select(F.col("note").alias("name")), "name", "left_semi")
            .select(F.inline("lines")).groupBy(F.col("item").alias("sku")).agg(_sum("quantity").alias("lent")))
    difference = dec(F.col("stock_physical") - F.col("stock_declared"))
    return final_stock(t, done).join(open_gaps, "sku", "left").join(lent, "sku", "left").select(
        "sku", "stock_physical", "stock_declared", difference.alias("track_difference"),
        dec(nz("gap")).alias("open_gap_qty"), dec(nz("lent")).alias("lent_qty"),
        dec(difference - nz("gap") + nz("lent")).alias("unexplained_qty"))


def replenishment_plan(spark: SparkSession, tables_dir: str, verdicts: str | None = None, as_of: dt.date = AS_OF,
                       days: int = 60) -> DataFrame:
    """How much of each item to order, so that stock and incoming goods cover the order backlog and as much again as
    left in the last ``days`` days."""
    t = Tables(spark, tables_dir)
    done = posted(t, verdicts)
    open_qty = dec(nz("quantity")) - dec(nz("received_qty"))
    incoming = (t.docs("purchase_order", F.col("status").isin("Ordered", "Confirmed", "Shipped") & (F.col("docstatus") != 2))
                .select(F.inline("lines")).where(open_qty > 0)
                .groupBy(F.col("item").alias("sku")).agg(_sum(open_qty).alias("incoming_qty")))
    waiting = F.col("status").isNull() | F.col("status").isin("Confirmed", "Processing")
    backlog = (fulfilment(t, done).where(waiting & (F.col("docstatus") != 2) & (F.col("open_qty") > 0))
               .groupBy(F.col("item").alias("sku")).agg(_sum("open_qty").alias("backlog_qty")))
    recent = departures(t, done).where(
        F.to_date("ts").between(F.date_sub(F.lit(as_of), days - 1), F.lit(as_of))).select("name")
    demand = (t.docs("delivery_note").join(recent, "name", "left_semi").select(F.inline("lines"))
              .groupBy(F.col("item").alias("sku")).agg(_sum("quantity").alias("demand_qty")))
    plan = final_stock(t, done).join(t.items.select("sku", "supplier"), "sku")
    for part in (incoming, backlog, demand):
        plan = plan.join(part, "sku", "left")
    quantities = {"stock_qty": "stock_physical", "incoming_qty": "incoming_qty", "backlog_qty": "backlog_qty",
                  "demand_qty": "demand_qty"}
    missing = F.col("backlog_qty") + F.col("demand_qty") - F.col("stock_qty") - F.col("incoming_qty")
    return plan.select("sku", "supplier", *[dec(nz(column)).alias(name) for name, column in quantities.items()]) \
        .withColumn("order_qty", dec(F.greatest(missing, F.lit(0))))


def sales_order_profit(spark: SparkSession, tables_dir: str, verdicts: str | None = None,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """What each sales order was billed in THB, less the landed cost of the goods delivered on it at the time they
    left. Lent goods are not sold. Invoices without an exchange rate add nothing and count as unconverted."""
    t = Tables(spark, tables_dir)
    sold = t.docs("delivery_note", ~is_true("is_lending") & F.col("sales_order").isNotNull()).join(
        departures(t, posted(t, verdicts)), "name").select("sales_order", "ts", F.inline("lines"))
    costed = costs.costs_at(t.items, costs.counted_adjustments(t.raw("cost_adjustment"), t.items), sold)
    delivered = costed.groupBy(F.col("sales_order").alias("name")).agg(
        _sum(F.col("quantity") * F.col("cost_landed").cast("decimal(19,6)")).alias("delivered"))
    bills = finance.with_thb(t.docs("invoice", (F.col("type") == "AR") & (F.col("docstatus") != 2)), settings)
    billed = bills.groupBy(F.col("related_order").alias("name")).agg(
        F.count(F.lit(1)).alias("invoices"), _sum("thb").alias("billed"), F.count_if(F.col("thb").isNull()).alias("open"))
    return t.docs("sales_order").select("name", "customer").join(billed, "name", "left").join(delivered, "name", "left").select(
        "name", "customer", nz("invoices").alias("invoice_count"), dec(nz("billed")).alias("invoiced_value"),
        nz("open").alias("unconverted"), dec(nz("delivered")).alias("delivered_cost"),
        dec(dec(nz("billed")) - dec(nz("delivered"))).alias("profit"))


def document_status_refresh(spark: SparkSession, tables_dir: str, out: str | None = None, verdicts: str | None = None,
                            as_of: dt.date = AS_OF, terms_days: int = 30) -> DataFrame:
    """Brings document statuses up to date: quotations expire, sales orders are in progress or completed, purchase
    orders received, invoices overdue. Cancelled documents stay. Returns the changes and writes the four tables with
    them; a second run on those changes nothing."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "document_status_refresh", out)
    status, live = F.col("status"), F.col("docstatus") != 2

    def changed(table: str, where: Column, new: str) -> DataFrame:
        return t.docs(table, live & where).select(F.lit(table).alias("table_name"), "name", status.alias("old_status"),
                                                  F.lit(new).alias("new_status"))

    arrived = F.forall("lines", lambda line: nz(line["received_qty"]) >= nz(line["quantity"]))
    progress = fulfilment(t, posted(t, verdicts)).where(
        live & (status.isNull() | status.isin("Confirmed", "Processing"))).groupBy(F.col("sales_order").alias("name")).agg(
        F.first("status").alias("old_status"), F.max("delivered_qty").alias("delivered"), F.max("open_qty").alias("open"))
    orders = progress.where("delivered > 0").select(
        F.lit("sales_order").alias("table_name"), "name", "old_status",
        F.when(F.col("open") > 0, "Processing").otherwise("Completed").alias("new_status"))
    changes = materialize(
        changed("quotation", (status == "Sent") & (F.col("valid_until") < F.lit(as_of)), "Expired")
        .unionByName(orders.where(~F.col("old_status").eqNullSafe(F.col("new_status"))))
        .unionByName(changed("purchase_order", status.isin("Ordered", "Confirmed", "Shipped") & (F.size("lines") > 0)
                             & arrived, "Received"))
        .unionByName(changed("invoice", status.isin("Unpaid", "Partial")
                             & (F.date_add("invoice_date", terms_days) < F.lit(as_of)), "Overdue")), f"{out}/changes")

    def rewrite(table: str) -> None:
        new = changes.where(F.col("table_name") == table).select("name", "new_status")
        write_documents(t.docs(table).join(new, "name", "left").withColumn("status", F.coalesce("new_status", "status")),
                        out, table)

    run_concurrently(*[lambda table=table: rewrite(table)
                       for table in ("quotation", "sales_order", "purchase_order", "invoice")])
    return changes
