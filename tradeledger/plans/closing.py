"""What was delivered and what is left: cost of goods, and the item master month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions import dec, is_true, nz
from tradeledger.operators import costs, months, stock
from tradeledger.plans.common import Tables, output_dir
from tradeledger.plans.stock import counted_notes, departures, posted
from tradeledger.sources import run_concurrently, stage, write_documents, write_table


def cost_of_goods_delivered(spark: SparkSession, tables_dir: str, verdicts: str | None = None) -> DataFrame:
    """Monthly quantity and cost of the goods delivered to each customer, at the item costs valid when they left.
    Lent goods have rows of their own. ``verdicts`` is the folder of verdicts that an earlier posting wrote; without
    it the deliveries are posted first."""
    t = Tables(spark, tables_dir)
    left = departures(t, posted(t, verdicts))
    lines = t.docs("delivery_note").join(left, "name").select("name", "customer", "is_lending", "ts", F.inline("lines"))
    costed = costs.costs_at(t.items, costs.counted_adjustments(t.raw("cost_adjustment"), t.items), lines)

    def total(cost: str) -> Column:
        return dec(F.sum(nz("quantity") * F.col(cost).cast("decimal(19,6)"))).alias(cost.replace("cost_", "") + "_cost")

    return costed.groupBy("customer", F.trunc("ts", "month").alias("month"), is_true("is_lending").alias("lending")).agg(
        F.countDistinct("name").alias("notes"), dec(F.sum(nz("quantity"))).alias("quantity"),
        total("cost_landed"), total("cost_declared"))


def monthly_inventory_close(spark: SparkSession, tables_dir: str, out: str | None = None, *,
                            first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2025, 12, 1),
                            verdicts: str | None = None) -> DataFrame:
    """Closes the item master for every month from ``first`` to ``last`` (first days of months): stock before and
    after, costs and values at the end, and the last number of the price history.

    Writes each month's closing items to ``{out}/{month}/stock_item.parquet``, which a job can take as its opening,
    and the price-history rows by month to ``{out}/price_history``. ``verdicts`` as in cost_of_goods_delivered.
    """
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "monthly_inventory_close", out)
    end = F.add_months(F.lit(last), 1)
    accepted = posted(t, verdicts).where("accepted").select("note")
    moves = stock.note_moves(counted_notes(t).join(accepted, "note", "left_semi")).where(F.col("event_ts") < end)
    adjustments = costs.counted_adjustments(t.raw("cost_adjustment"), t.items).where(F.col("adjusted_ts") < end)
    history = stage(costs.price_history_rows(t.items, adjustments), "price-history")
    closed = stage(months.closings(t.items, moves, adjustments, history, first, last), "closings")

    # An item's closings are joined to it once, so that the months need no shuffle of their own.
    closings = F.collect_list(F.struct(
        "month", F.col("closing_physical").alias("stock_physical"), F.col("closing_declared").alias("stock_declared"),
        "cost_landed", "cost_declared")).alias("closings")
    items = stage(t.items.drop("stock_physical", "stock_declared", "cost_landed", "cost_declared").join(
        closed.groupBy("sku").agg(closings), "sku"), "closed-items")

    def close(month: dt.date) -> None:
        now = F.filter("closings", lambda closing: closing["month"] == month)
        write_documents(items.select("*", F.inline(now)), f"{out}/{month:%Y-%m}", "stock_item")

    ends = [dt.date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    run_concurrently(
        lambda: write_table(history.withColumn("month", F.date_format("date", "yyyy-MM")), f"{out}/price_history",
                            partition_by=["month"]),
        *[lambda month=month: close(month) for month in ends])
    return closed
