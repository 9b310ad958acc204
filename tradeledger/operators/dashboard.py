"""Dashboard cards and the per-item dual-track report.

Each card is one lazy DataFrame: counts and sums are partial aggregations, top-k cards use
Spark's distributed top-k, and thresholds are compared on exact decimals (cross-multiplied)
so that 15.04 % and 15.06 % fall on the right side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import dec, is_true, nz
from tradeledger.operators.customs import expiring_gaps, fifo_ready_count
from tradeledger.operators.ordered import ranked
from tradeledger.schemas import STATUS_DOMAINS

MONEY_ROLES = ("Admin", "Finance")


def _pct_1dp(num: Column, den: Column) -> Column:
    """round(100 * num / den, 1) half up, 0 when den is 0. Counts whole tenths of a percent, since
    a quotient of decimals is rounded before it could be rounded here."""
    n, d = num.cast("decimal(30,6)"), F.nullif(den.cast("decimal(30,6)"), F.lit(0))
    tenths = F.call_function("div", F.abs(n) * 2000 + F.abs(d), F.abs(d) * 2)
    signed = tenths * F.when((n < 0) != (d < 0), -1).otherwise(1)
    return F.coalesce((signed.cast("decimal(20,0)") / 10).cast("decimal(10,1)"), F.lit(0).cast("decimal(10,1)"))


def _severity_of_pct(p: Column) -> Column:
    return (F.when(p > 15, F.lit("critical")).when(p > 5, F.lit("high"))
            .otherwise(F.lit("ok")))


def _track_values(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "__pv": nz("stock_physical") * nz("cost_landed"),
        "__dv": nz("stock_declared") * nz("cost_declared")})


def inventory_summary(items: DataFrame, role: str = "Admin") -> DataFrame:
    """Whole-inventory value on both tracks: phys_val, decl_val, phys_qty, gap, gap_pct,
    severity. The percentage is rounded to 1 decimal before the severity is read from it.
    Roles without money access get phys_qty and severity only."""
    agg = _track_values(items).agg(
        dec(F.coalesce(F.sum("__pv"), F.lit(0))).alias("phys_val"),
        dec(F.coalesce(F.sum("__dv"), F.lit(0))).alias("decl_val"),
        dec(F.coalesce(F.sum(nz("stock_physical")), F.lit(0))).alias("phys_qty"))
    gap = dec(F.col("phys_val") - F.col("decl_val"))
    out = agg.select("phys_val", "decl_val", "phys_qty", gap.alias("gap"))
    out = out.withColumn("gap_pct", _pct_1dp(F.col("gap"), F.col("phys_val")))
    out = out.withColumn("severity", _severity_of_pct(F.col("gap_pct")))
    if role not in MONEY_ROLES:
        return out.select("phys_qty", "severity")
    return out


def dual_track_report(items: DataFrame) -> DataFrame:
    """Per known item: quantities, costs and values on both tracks, their gaps, gap_pct and
    severity."""
    v = _track_values(items)
    pv, dv = dec("__pv"), dec("__dv")
    gap = dec(pv - dv)
    return v.select(
        "sku", "item_name", dec(nz("stock_physical")).alias("stock_physical"),
        dec(nz("stock_declared")).alias("stock_declared"),
        dec(nz("stock_physical") - nz("stock_declared")).alias("qty_gap"),
        "cost_landed", "cost_declared", pv.alias("phys_val"), dv.alias("decl_val"),
        gap.alias("val_gap"), _pct_1dp(gap, pv).alias("gap_pct"),
        _severity_of_pct(_pct_1dp(gap, pv)).alias("severity"))


def deviations(items: DataFrame, threshold: int = 10, baseline: str = "cost_declared"
               ) -> DataFrame:
    """Known items whose landed cost is more than ``threshold`` percent off ``baseline``:
    adds ``dev`` (exact decimal percentage) and ``deviation_pct`` (double)."""
    b, cl = F.col(baseline), F.col("cost_landed")
    base = items.where((b > 0) & cl.isNotNull())
    qualifies = F.abs(cl - b) * 100 > b * threshold
    dev = (cl - b).cast("decimal(20,6)") * 100 / b
    return base.where(qualifies).withColumns({"dev": dev, "deviation_pct": dev.cast("double")})


def cost_deviations(items: DataFrame, threshold: int = 10, baseline: str = "cost_declared"
                    ) -> DataFrame:
    """sku, item_name, deviation_pct, rank by absolute deviation (descending), then sku."""
    dv = deviations(items, threshold, baseline).select("sku", "item_name", "deviation_pct", "dev")
    return ranked(dv, [F.abs(F.col("dev")).desc(), F.col("sku")]).select(
        "sku", "item_name", "deviation_pct", F.col("rank").cast("int"))


def _top_deviations(items: DataFrame, k: int) -> DataFrame:
    dv = deviations(items)
    order = [F.abs(F.col("dev")).desc(), F.col("sku").asc()]
    top = dv.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def cost_alerts(items: DataFrame) -> DataFrame:
    """The four largest deviations: critical when the signed deviation is above 20."""
    top = _top_deviations(items, 4)
    critical = (F.col("cost_landed") - F.col("cost_declared")) * 5 > F.col("cost_declared")
    return top.select("rank", "sku", "item_name",
                      F.round("dev", 1).cast("decimal(10,1)").alias("deviation_pct"),
                      F.when(critical, F.lit("critical")).otherwise(F.lit("high")).alias("severity"))


def price_watchlist(items: DataFrame) -> DataFrame:
    """The five largest deviations with a signed label: critical when the absolute
    deviation is above 20."""
    top = _top_deviations(items, 5)
    pct = F.round("dev", 1).cast("decimal(10,1)")
    critical = F.abs(F.col("cost_landed") - F.col("cost_declared")) * 5 > F.col("cost_declared")
    label = F.concat(F.when(F.col("dev") >= 0, F.lit("+")).otherwise(F.lit("")),
                     pct.cast("string"), F.lit("%"))
    return top.select("rank", "sku", "item_name", pct.alias("deviation_pct"), label.alias("label"),
                      F.when(critical, F.lit("critical")).otherwise(F.lit("high")).alias("severity"))


def critical_risk_count(gaps: DataFrame, items: DataFrame, as_of: dt.date,
                        role: str = "Admin") -> DataFrame:
    """expiring (at most 5) plus deviations (uncapped), by role: Finance or Procurement see
    gaps, Finance sees deviations, Admin sees both."""
    zero = F.lit(0).cast("long")
    sees_gaps = role in ("Admin", "Finance", "Procurement")
    sees_devs = role in ("Admin", "Finance")
    exp = expiring_gaps(gaps, as_of).agg(F.count(F.lit(1)).alias("expiring")) if sees_gaps \
        else gaps.sparkSession.range(1).select(zero.alias("expiring"))
    dev = deviations(items).agg(F.count(F.lit(1)).alias("deviations")) if sees_devs \
        else items.sparkSession.range(1).select(zero.alias("deviations"))
    out = exp.crossJoin(dev).select(F.col("expiring").cast("long"),
                                    F.col("deviations").cast("long"))
    total = F.col("expiring") + F.col("deviations")
    return out.select("expiring", "deviations", total.alias("total"),
                      F.when(total == 0, F.lit("ok")).otherwise(F.lit("critical")).alias("severity"))


def todo_counts(invoices: DataFrame, pos: DataFrame, shipments: DataFrame, gaps: DataFrame,
                decls: DataFrame, role: str = "Admin") -> DataFrame:
    """Tasks waiting per team with a count above 0: task, count, severity."""
    def count_of(df: DataFrame, cond: Column, task: str, severity: str) -> DataFrame:
        return df.where(cond).agg(F.count(F.lit(1)).cast("long").alias("count")).select(
            F.lit(task).alias("task"), "count", F.lit(severity).alias("severity"))

    tasks = []
    if role in ("Admin", "Finance"):
        tasks.append(count_of(invoices, awaits_final_invoice(), "provisional_invoices", "high"))
    if role in ("Admin", "Procurement"):
        tasks.append(count_of(pos, draft_supplementary(), "draft_supplementary_pos", "high"))
    if role in ("Admin", "Finance", "Procurement"):
        tasks.append(fifo_ready_count(gaps, decls).select(
            F.lit("fifo_ready").alias("task"), F.col("ready").alias("count"),
            F.lit("medium").alias("severity")))
    if role in ("Admin", "Warehouse", "Procurement"):
        tasks.append(count_of(shipments, on_the_way(),
                              "shipments_to_receive", "medium"))
    out = tasks[0]
    for t in tasks[1:]:
        out = out.unionByName(t)
    return out.where(F.col("count") > 0)


def awaits_final_invoice() -> Column:
    return (F.col("type") == "AP") & F.col("is_provisional") & (F.col("status").isNull() | (F.col("status") != "Paid"))


def draft_supplementary() -> Column:
    return F.col("is_supplementary") & (F.col("status").isNull() | (F.col("status") == "Draft"))


def on_the_way() -> Column:
    return F.col("status").isin("In Transit", "Arrived at Port")


def shipment_modes(shipments: DataFrame) -> DataFrame:
    """Shipments on their way per mode (null mode is its own row): mode, total,
    delay_count, flagged."""
    moving = shipments.where(on_the_way())
    agg = moving.groupBy("mode").agg(F.count(F.lit(1)).cast("long").alias("total"),
                                     F.count_if(is_true("is_delayed")).cast("long")
                                     .alias("delay_count"))
    return agg.withColumn("flagged", F.col("delay_count") > 0)


def po_funnel(pos: DataFrame) -> DataFrame:
    """Count per purchase-order status in schema order, relative to the largest count."""
    statuses = STATUS_DOMAINS["purchase_order"]
    live = pos.where(F.col("docstatus") != 2).withColumn(
        "status", F.coalesce(F.col("status"), F.lit(statuses[0])))
    counts = live.agg(*[F.count_if(F.col("status") == s).cast("long").alias(f"c{i}")
                        for i, s in enumerate(statuses)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(s).alias("status"),
                              F.col(f"c{i}").alias("count")) for i, s in enumerate(statuses)])
    flat = counts.select(F.greatest(*[F.col(f"c{i}") for i in range(len(statuses))]).alias("max"),
                         F.inline(rows))
    pct = F.when(F.col("max") == 0, F.lit(0)).otherwise(
        F.round(F.col("count").cast("decimal(38,6)") * 100 / F.col("max"), 0))
    return flat.select(F.col("position").cast("int"), "status", "count", "max",
                       pct.cast("int").alias("pct"))
