"""Item costs and price history kept current from a stream of cost adjustments.

Costs are additive, so the cost of an item does not depend on batch boundaries. Its history
does: each row holds the cost after its adjustment in ``(adjusted_ts, adjustment_id)`` order.
A batch whose adjustments of an item all come after that item's last one appends rows
computed from the running state (the usual case). An item that receives an earlier
adjustment than one already applied gets its whole history recomputed in that batch, which
then supersedes the item's rows of earlier batches; :func:`current_history` reads the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions import dec
from tradeledger.operators import costs
from tradeledger.streaming import state as st

def _key():
    return F.struct(*[F.col(c) for c in costs.ADJUSTMENT_ORDER])


def current_costs(spark: SparkSession, items: DataFrame, state: str,
                  before: int | None = None) -> DataFrame:
    """sku, __cl0, __cd0, __base, __last: costs, last history idx and last applied
    adjustment key after the last committed batch."""
    last = st.last_committed(spark, state, before)
    if last is None:
        return costs.history_base(items).withColumn(
            "__last", F.lit(None).cast("struct<adjusted_ts:timestamp_ntz,adjustment_id:bigint>"))
    return st.read_batch(spark, state, "costs", last)


class CostBatchPoster:
    """``foreachBatch`` function: applies one micro-batch of cost adjustments."""

    def __init__(self, items: DataFrame, state: str):
        self.items = items
        self.state = state

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = self.state
        log = st.read_part(spark, state, "log", before=batch_id)
        new = costs.counted_adjustments(batch, self.items)
        if log is not None:
            new = new.join(log.select("adjustment_id"), "adjustment_id", "left_anti")
        new = new.persist()
        base = current_costs(spark, self.items, state, before=batch_id)

        first = new.groupBy(F.col("item").alias("sku")).agg(F.min(_key()).alias("__first"))
        late = (first.join(base, "sku").where(F.col("__first") <= F.col("__last"))
                .select("sku"))
        on_time = new.join(late.select(F.col("sku").alias("item")), "item", "left_anti")
        rows = costs.price_history_rows(self.items, on_time, base=base)
        if log is not None:
            seen_all = log.drop("batch").unionByName(new.drop("dl", "dd"))
            late_adj = costs.counted_adjustments(
                seen_all.join(late.select(F.col("sku").alias("item")), "item", "left_semi"),
                self.items)
            rows = rows.unionByName(costs.price_history_rows(self.items, late_adj))

        recorded = F.coalesce(F.col("record_history"), F.lit(True))
        emitted = (F.when(recorded & (F.col("dl") != 0), 1).otherwise(0)
                   + F.when(recorded & (F.col("dd") != 0), 1).otherwise(0))
        sums = new.groupBy(F.col("item").alias("sku")).agg(
            F.sum("dl").alias("__sl"), F.sum("dd").alias("__sd"),
            F.sum(emitted).alias("__n"), F.max(_key()).alias("__max"))
        after = base.join(sums, "sku", "left").select(
            "sku", (F.col("__cl0") + F.coalesce("__sl", F.lit(0))).alias("__cl0"),
            (F.col("__cd0") + F.coalesce("__sd", F.lit(0))).alias("__cd0"),
            (F.col("__base") + F.coalesce("__n", F.lit(0))).alias("__base"),
            F.when(F.col("__last").isNull(), F.col("__max"))
             .when(F.col("__max").isNull(), F.col("__last"))
             .otherwise(F.greatest("__last", "__max")).alias("__last"))

        st.write_batch(new.drop("dl", "dd"), state, "log", batch_id)
        st.write_batch(rows, state, "history", batch_id)
        st.write_batch(late, state, "replaced", batch_id)
        st.write_batch(after, state, "costs", batch_id)
        st.commit(spark, state, batch_id)
        new.unpersist()


def post_cost_stream(adjustments: DataFrame, items: DataFrame, state: str, checkpoint: str, *,
                     available_now: bool = True):
    """Starts the stream over ``adjustments`` (a streaming DataFrame) for known ``items``."""
    writer = (adjustments.writeStream.foreachBatch(CostBatchPoster(items, state))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def final_costs(spark: SparkSession, items: DataFrame, state: str) -> DataFrame:
    c = current_costs(spark, items, state)
    return c.select("sku", dec("__cl0").alias("cost_landed"), dec("__cd0").alias("cost_declared"))


def current_history(spark: SparkSession, state: str) -> DataFrame | None:
    """Price history rows after all committed batches: an item's rows from batches before
    its latest full recompute are superseded."""
    rows = st.read_part(spark, state, "history")
    if rows is None:
        return None
    replaced = st.read_part(spark, state, "replaced")
    if replaced is None:
        return rows.drop("batch")
    last = replaced.groupBy("sku").agg(F.max("batch").alias("__rb"))
    kept = rows.join(last, "sku", "left").where(
        F.col("__rb").isNull() | (F.col("batch") >= F.col("__rb")))
    return kept.drop("batch", "__rb")

