"""Stock kept current from a stream of delivery-note submit and cancel events.

Events are applied in arrival order, ``(received_ts, event_id)``; nothing is dropped as late.
A note spans several items, so per-key streaming state cannot accept or reject it whole.
Instead each micro-batch runs the whole-note posting of :mod:`tradeledger.operators.stock`
against the balances left by the previous batch, inside ``foreachBatch``. Between batches
the job keeps, under a state folder: the balances of every known item, the verdict of every
note with a counted submit (and whether its cancel was counted), and the ids of events seen,
so that replays and duplicates count once across batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeledger.functions import dec, nz
from tradeledger.operators import stock
from tradeledger.sources import stage
from tradeledger.streaming import state as st

ORDER = stock.ARRIVAL_ORDER


def latest_notes(notes_state: DataFrame | None) -> DataFrame | None:
    """The latest verdict row per note across batches."""
    if notes_state is None:
        return None
    w = Window.partitionBy("note").orderBy(F.col("batch").desc())
    return notes_state.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r", "batch")


def current_balances(spark: SparkSession, items: DataFrame, state: str,
                     before: int | None = None) -> DataFrame:
    """sku, p0, d0: balances after the last committed batch (opening stock before any)."""
    last = st.last_committed(spark, state, before)
    if last is None:
        return items.select("sku", nz("stock_physical").alias("p0"),
                            nz("stock_declared").alias("d0"))
    return st.read_batch(spark, state, "balances", last).select(
        "sku", F.col("stock_physical").alias("p0"), F.col("stock_declared").alias("d0"))


class DeliveryBatchPoster:
    """``foreachBatch`` function: posts one micro-batch of delivery events."""

    def __init__(self, items: DataFrame, notes: DataFrame, state: str):
        self.items = items
        self.notes = notes.select(F.col("name").alias("note"), "is_lending", "lines")
        self.state = state

    def counted(self, events: DataFrame, prior: DataFrame | None) -> DataFrame:
        """Counted events of the batch, given the notes decided in earlier batches."""
        j = events.join(self.notes, "note", "inner")
        if prior is not None:
            j = j.join(prior.select("note", F.lit(True).alias("__had"),
                                    F.col("cancelled").alias("__pc")), "note", "left")
        else:
            j = j.withColumn("__had", F.lit(None).cast("boolean")) \
                .withColumn("__pc", F.lit(None).cast("boolean"))
        w = Window.partitionBy("note")
        key = F.struct(*[F.col(c) for c in ORDER])
        submit, cancel = F.col("action") == "submit", F.col("action") == "cancel"
        had = F.coalesce(F.col("__had"), F.lit(False))
        j = j.withColumn("__fs", F.min(F.when(submit & ~had, key)).over(w))
        after_submit = had | (key > F.col("__fs"))
        j = j.withColumn("__fc", F.min(F.when(
            cancel & ~F.coalesce(F.col("__pc"), F.lit(False)) & after_submit, key)).over(w))
        counted = j.where((submit & (key == F.col("__fs"))) | (cancel & (key == F.col("__fc"))))
        return counted.drop("__fs", "__fc", "__had", "__pc")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = self.state
        seen = st.read_part(spark, state, "seen", before=batch_id)
        events = batch.dropDuplicates(["event_id"])
        if seen is not None:
            events = events.join(seen.select("event_id"), "event_id", "left_anti")
        events = events.persist()
        prior = latest_notes(st.read_part(spark, state, "notes", before=batch_id))
        opening = current_balances(spark, self.items, state, before=batch_id)

        # Stored once, since what follows reads the events with their lines several times.
        counted = stage(self.counted(events, prior), "counted-events")
        moves = stock.note_moves(counted.repartition("note"), ORDER)
        pending = stock.static_reasons(counted, self.items)
        fixed = None
        if prior is not None:
            fixed = prior.where(F.col("accepted").isNotNull()).select("note", "accepted")
        verdicts = stock.decide_deliveries(opening, moves, pending, fixed=fixed, order=ORDER)

        decided = verdicts.select("note", "accepted")
        if fixed is not None:
            decided = decided.unionByName(fixed)
        applied = moves.join(decided.where("accepted"), "note", "left_semi")
        sums = applied.groupBy("sku").agg(F.sum("dp").alias("__dp"), F.sum("dd").alias("__dd"))
        balances = opening.join(sums, "sku", "left").select(
            "sku", dec(F.col("p0") + nz("__dp")).alias("stock_physical"),
            dec(F.col("d0") + nz("__dd")).alias("stock_declared"))

        cancels = counted.where(F.col("action") == "cancel").select("note").distinct() \
            .withColumn("__c", F.lit(True))
        new_notes = verdicts.join(cancels, "note", "left").select(
            "note", "submit_event_id", "accepted", "reason",
            (F.col("accepted") & F.col("__c").isNotNull()).alias("cancelled"))
        updates = new_notes
        if prior is not None:
            reopened = prior.join(cancels, "note", "inner").select(
                "note", "submit_event_id", "accepted", "reason",
                F.col("accepted").alias("cancelled"))
            updates = updates.unionByName(reopened)

        st.write_batch(events.select("event_id"), state, "seen", batch_id)
        st.write_batch(updates, state, "notes", batch_id)
        st.write_batch(balances, state, "balances", batch_id)
        st.commit(spark, state, batch_id)
        events.unpersist()


def post_delivery_stream(events: DataFrame, items: DataFrame, notes: DataFrame, state: str,
                         checkpoint: str, *, available_now: bool = True):
    """Starts the stream: ``events`` is a streaming DataFrame of delivery events; ``items``
    the known items; ``notes`` the delivery notes, one row per name. Returns the query."""
    writer = (events.writeStream.foreachBatch(DeliveryBatchPoster(items, notes, state))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def final_balances(spark: SparkSession, items: DataFrame, state: str) -> DataFrame:
    b = current_balances(spark, items, state)
    return b.select("sku", dec("p0").alias("stock_physical"), dec("d0").alias("stock_declared"))


def note_verdicts(spark: SparkSession, state: str) -> DataFrame | None:
    return latest_notes(st.read_part(spark, state, "notes"))
