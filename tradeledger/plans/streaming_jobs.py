"""Streaming jobs over the stored event tables, read as streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.plans.common import Tables, output_dir
from tradeledger.sources import materialize, read_stream, write_table
from tradeledger.streaming import costs as cost_stream
from tradeledger.streaming import deliveries


def delivery_stream_posting(spark: SparkSession, tables_dir: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts delivery events as a stream in arrival order, with whole-note rejection, and
    writes the item snapshot when the available input is consumed. Rerunning with the same
    ``out`` resumes from its checkpoint without posting an event twice."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "delivery_stream_posting", out)
    events = read_stream(spark, tables_dir, "delivery_event",
                         max_files_per_trigger=max_files_per_trigger)
    query = deliveries.post_delivery_stream(events, t.items, t.docs("delivery_note"),
                                            f"{out}/state", f"{out}/checkpoint")
    query.awaitTermination()
    balances = deliveries.final_balances(spark, t.items, f"{out}/state")
    snapshot = (t.items.drop("stock_physical", "stock_declared")
                .join(balances, "sku", "inner"))
    write_table(snapshot, f"{out}/stock_item", mode="overwrite")
    return materialize(balances, f"{out}/balances")


def cost_stream_posting(spark: SparkSession, tables_dir: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies cost adjustments as a stream, appending price history per batch, and writes
    the item snapshot when the available input is consumed."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "cost_stream_posting", out)
    adjustments = read_stream(spark, tables_dir, "cost_adjustment",
                              max_files_per_trigger=max_files_per_trigger)
    query = cost_stream.post_cost_stream(adjustments, t.items, f"{out}/state",
                                         f"{out}/checkpoint")
    query.awaitTermination()
    costs_now = cost_stream.final_costs(spark, t.items, f"{out}/state")
    snapshot = t.items.drop("cost_landed", "cost_declared").join(costs_now, "sku", "inner")
    write_table(snapshot, f"{out}/stock_item", mode="overwrite")
    return materialize(costs_now, f"{out}/costs")
