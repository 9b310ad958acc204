"""Stock and cost of every item at the end of every month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import dec, nz
from tradeledger.operators.costs import last_history_idx


def closings(items: DataFrame, moves: DataFrame, adjustments: DataFrame, history: DataFrame,
             first: dt.date, last: dt.date) -> DataFrame:
    """One row per item and month from ``first`` to ``last``, also without activity.

    ``moves`` (sku, event_ts, dp, dd), ``adjustments`` (item, adjusted_ts, dl, dd) and ``history`` (sku, date, idx)
    are added up by month; what came before ``first`` belongs to its opening. An item then has one row a month,
    along which the sums run, however busy it is.
    """
    before = F.add_months(F.lit(first), -1)

    def month(day: str) -> Column:
        return F.greatest(F.trunc(day, "month"), before).alias("month")

    moved = moves.groupBy("sku", month("event_ts")).agg(F.sum("dp").alias("p"), F.sum("dd").alias("d"))
    changed = adjustments.groupBy(F.col("item").alias("sku"), month("adjusted_ts")).agg(
        F.sum("dl").alias("landed"), F.sum("dd").alias("declared"))
    numbered = history.groupBy("sku", month("date")).agg(F.max("idx").alias("idx"))
    calendar = items.select(
        "sku", nz("stock_physical").alias("p0"), nz("stock_declared").alias("d0"), nz("cost_landed").alias("landed0"),
        nz("cost_declared").alias("declared0"),
        F.explode(F.sequence(before, F.lit(last), F.expr("interval 1 month"))).alias("month")).join(
        last_history_idx(items), "sku")
    rows = calendar
    for part in (moved, changed, numbered):
        rows = rows.join(part, ["sku", "month"], "left")
    so_far = Window.partitionBy("sku").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    def total(start: str, change: str) -> Column:
        return dec(F.col(start) + F.sum(nz(change)).over(so_far))

    ends = rows.select(
        "sku", "month", nz("p").alias("p"), nz("d").alias("d"), total("p0", "p").alias("closing_physical"),
        total("d0", "d").alias("closing_declared"), total("landed0", "landed").alias("cost_landed"),
        total("declared0", "declared").alias("cost_declared"),
        F.greatest("__base", F.max("idx").over(so_far)).cast("int").alias("last_history_idx"))

    def value(quantity: str, cost: str) -> Column:
        return dec(F.col(quantity).cast("decimal(19,6)") * F.col(cost).cast("decimal(18,6)"))

    return ends.where(F.col("month") >= F.lit(first)).select(
        "sku", "month", dec(F.col("closing_physical") - F.col("p")).alias("opening_physical"),
        dec(F.col("closing_declared") - F.col("d")).alias("opening_declared"), "closing_physical", "closing_declared",
        "cost_landed", "cost_declared", value("closing_physical", "cost_landed").alias("physical_value"),
        value("closing_declared", "cost_declared").alias("declared_value"), "last_history_idx")
