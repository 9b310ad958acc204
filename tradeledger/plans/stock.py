"""Delivery jobs: movements, ledgers, whole-note posting and delivery-note intake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions import blank, dec, is_true, non_empty, nz
from tradeledger.operators import costs, documents, quality, stock
from tradeledger.plans.common import Tables, output_dir
from tradeledger.plans.items import append_history
from tradeledger.schemas import STATUS_DOMAINS
from tradeledger.settings import AS_OF_TS
from tradeledger.sources import materialize, run_concurrently, stage, write_documents, write_fitting, write_table


def counted_notes(t: Tables, order=stock.EVENT_ORDER) -> DataFrame:
    return stock.counted_events(t.raw("delivery_event"), t.docs("delivery_note"), order)


def stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed stock movements per note line of every counted event."""
    return stock.stock_movements(counted_notes(Tables(spark, tables_dir)))


def apply_stock_deltas(spark: SparkSession, tables_dir: str,
                       as_of_ts: dt.datetime = AS_OF_TS) -> DataFrame:
    """Every movement added to the opening stock of known items, with no rejection."""
    t = Tables(spark, tables_dir)
    return stock.apply_stock_deltas(t.items, stock.stock_movements(counted_notes(t)), as_of_ts)


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of balances after every movement, flagging negative balances."""
    t = Tables(spark, tables_dir)
    return stock.stock_ledger(t.items, stock.stock_movements(counted_notes(t)))


def post(t: Tables, order=stock.EVENT_ORDER) -> stock.Posting:
    return stock.post_deliveries(t.items, counted_notes(t, order), order=order)


def posted(t: Tables, verdicts: str | None = None) -> DataFrame:
    """The verdicts on all delivery notes: those in the folder ``verdicts``, where an earlier posting wrote them,
    or else of a new posting."""
    return t.spark.read.parquet(verdicts) if verdicts else stage(post(t).verdicts, "verdicts")


def final_stock(t: Tables, verdicts: DataFrame) -> DataFrame:
    """sku, stock_physical and stock_declared of every known item after a posting with these verdicts."""
    accepted = counted_notes(t).join(verdicts.where("accepted").select("note"), "note", "left_semi")
    return stock.apply_stock_deltas(t.items, stock.stock_movements(accepted), AS_OF_TS).drop("modified")


def departures(t: Tables, verdicts: DataFrame) -> DataFrame:
    """name and ts of every note that left and did not come back: when its submit happened."""
    done = verdicts.where("accepted AND NOT cancelled").select("note", F.col("submit_event_id").alias("event_id"))
    return t.raw("delivery_event").dropDuplicates(["event_id"]).join(done, ["event_id", "note"]).select(
        F.col("note").alias("name"), F.col("event_ts").alias("ts"))


def write_posting(t: Tables, posting: stock.Posting, out: str,
                  as_of_ts: dt.datetime = AS_OF_TS) -> DataFrame:
    """Writes verdicts, quarantined notes, the audit trail and the item snapshot; returns
    the written snapshot."""
    verdicts = materialize(posting.verdicts, f"{out}/verdicts")
    rejected = verdicts.where(~F.col("accepted")).select("note", "reason")
    notes = t.docs("delivery_note")
    accepted = posting.accepted_moves.join(verdicts.where("accepted").select("note"), "note",
                                           "left_semi")
    trail = stock.stock_ledger(t.items, stock.stock_movements(accepted))
    run_concurrently(
        lambda: write_table(notes.join(rejected, notes["name"] == rejected["note"], "inner")
                            .drop("note"), f"{out}/quarantine"),
        lambda: write_table(trail, f"{out}/stock_audit"))
    snapshot = (t.items.join(posting.balances.withColumnsRenamed(
        {"stock_physical": "__p", "stock_declared": "__d"}), "sku", "inner")
        .withColumns({"stock_physical": F.col("__p"), "stock_declared": F.col("__d"),
                      "modified": F.when(F.col("touched"), F.lit(as_of_ts).cast("timestamp_ntz"))
                      .otherwise(F.col("modified"))})
        .drop("__p", "__d", "touched"))
    return write_fitting(snapshot, out, "stock_item")


def delivery_posting(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Posts every submit and cancel with whole-note rejection and writes the new item
    snapshot. Returns sku, stock_physical, stock_declared per known item."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "delivery_posting", out)
    snapshot = write_posting(t, post(t), out)
    return snapshot.select("sku", dec("stock_physical").alias("stock_physical"),
                           dec("stock_declared").alias("stock_declared"))


def delivery_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every counted submit: accepted or rejected (with reason), and cancelled."""
    return post(Tables(spark, tables_dir)).verdicts


def stock_negative_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each item's stock would first fall below zero if every delivery were posted, to see
    which notes the rejection of whole notes stops."""
    t = Tables(spark, tables_dir)
    return stock.negative_exposure(t.items, stock.stock_movements(counted_notes(t)))


def fulfilment(t: Tables, verdicts: DataFrame) -> DataFrame:
    """Ordered, delivered and open quantity per sales order and item, with the order's customer, status and
    docstatus."""
    orders = t.docs("sales_order")
    done = verdicts.where("accepted AND NOT cancelled").select(F.col("note").alias("name"))
    none = F.lit(0).cast("decimal(18,6)")
    ordered = orders.select(F.col("name").alias("sales_order"), F.inline("lines")).select(
        "sales_order", "item", nz("quantity").alias("ordered"), none.alias("delivered"))
    delivered = (t.docs("delivery_note", non_empty("sales_order")).join(done, "name", "left_semi")
                 .select("sales_order", F.inline("lines"))
                 .select("sales_order", "item", none.alias("ordered"), nz("quantity").alias("delivered")))
    sums = ordered.unionByName(delivered).where(non_empty("item")).groupBy("sales_order", "item").agg(
        dec(F.sum("ordered")).alias("ordered_qty"), dec(F.sum("delivered")).alias("delivered_qty"))
    heads = orders.select(F.col("name").alias("sales_order"), "customer", "status", "docstatus")
    return sums.join(heads, "sales_order").select(
        "sales_order", "customer", "status", "item", "ordered_qty", "delivered_qty",
        dec(F.col("ordered_qty") - F.col("delivered_qty")).alias("open_qty"), "docstatus")


def sales_order_fulfilment(spark: SparkSession, tables_dir: str, verdicts: str | None = None) -> DataFrame:
    """Ordered against really delivered quantity per sales order and item. Only notes that were
    accepted and not cancelled count as delivered; items delivered but never ordered show too.
    ``verdicts`` is the folder of verdicts that an earlier posting wrote."""
    t = Tables(spark, tables_dir)
    return fulfilment(t, posted(t, verdicts)).drop("docstatus")


def check_delivery_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    notes = Tables(spark, tables_dir).raw("delivery_note")
    return quality.check_delivery_orders(notes).select("name", "rule", "severity").distinct()


def delivery_note_violations(notes: DataFrame, party: DataFrame, sales_orders: DataFrame,
                             items: DataFrame) -> DataFrame:
    """Every rule a delivery note breaks: table_name, name, idx, rule, severity."""
    customers = party.where(F.col("party_type") == "Customer").select(
        F.col("name").alias("__c")).distinct()
    so_names = sales_orders.select(F.col("name").alias("__so")).distinct()
    skus = items.where(non_empty("sku")).select(F.col("sku").alias("__sku")).distinct()
    statuses = STATUS_DOMAINS["delivery_note"]

    def rows(df: DataFrame, rule: str, idx=None) -> DataFrame:
        return df.select(F.lit("delivery_note").alias("table_name"), "name",
                         (idx if idx is not None else F.lit(None)).cast("int").alias("idx"),
                         F.lit(rule).alias("rule"), F.lit("error").alias("severity"))

    header = [
        rows(notes.where(F.coalesce(F.size("lines") == 0, F.lit(True))), "no_lines"),
        rows(notes.where(F.col("status").isNotNull() & ~F.col("status").isin(*statuses)),
             "status_domain"),
        rows(notes.join(customers, notes["customer"] == customers["__c"], "left_anti"),
             "unknown_customer"),
        rows(notes.where(~is_true("is_provisional") & blank("sales_order")),
             "sales_order_required"),
        rows(notes.where(non_empty("sales_order"))
             .join(so_names, F.col("sales_order") == F.col("__so"), "left_anti"),
             "unknown_sales_order"),
    ]
    lines = notes.select("name", F.inline("lines"))
    line_rows = [
        rows(lines.where(quality.bad_quantity(F.col("quantity"))), "quantity_not_positive",
             F.col("idx")),
        rows(lines.join(skus, lines["item"] == skus["__sku"], "left_anti"), "unknown_item",
             F.col("idx")),
    ]
    out = header[0]
    for df in header[1:] + line_rows:
        out = out.unionByName(df)
    return out


def delivery_note_intake(spark: SparkSession, tables_dir: str, out: str | None = None
                         ) -> DataFrame:
    """Validates incoming notes: writes the valid ones with defaults filled, quarantines the
    others and writes the violation rows, which it returns."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "delivery_note_intake", out)
    notes = t.docs("delivery_note")
    viol = materialize(delivery_note_violations(notes, t.raw("party"), t.raw("sales_order"),
                                                t.raw("stock_item")), f"{out}/violations")
    bad = viol.select(F.col("name").alias("__n")).distinct()
    write_documents(documents.apply_defaults(
        notes.join(bad, notes["name"] == bad["__n"], "left_anti"), "delivery_note"), out, "delivery_note")
    write_table(notes.join(bad, notes["name"] == bad["__n"], "left_semi"), f"{out}/quarantine")
    return viol


def nightly_item_snapshot(spark: SparkSession, tables_dir: str, out: str | None = None,
                          as_of_ts: dt.datetime = AS_OF_TS, history: str | None = None) -> DataFrame:
    """Item master after the day: stock after accepted postings, costs after all
    adjustments. Writes the snapshot, the price history rows and the note verdicts. ``history`` is
    the price_history folder of the night before, which is continued."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "nightly_item_snapshot", out)
    posting = post(t)
    write_table(posting.verdicts, f"{out}/verdicts")
    adj = costs.counted_adjustments(t.raw("cost_adjustment"), t.items)
    append_history(t, adj, history, out)
    new_costs = costs.apply_cost_deltas(t.items, adj, as_of_ts)
    snapshot = (t.items.drop("stock_physical", "stock_declared", "cost_landed", "cost_declared",
                             "modified")
                .join(posting.balances, "sku", "inner")
                .join(new_costs, "sku", "inner")
                .withColumn("modified", F.when(F.col("touched"), F.lit(as_of_ts)
                                               .cast("timestamp_ntz"))
                            .otherwise(F.col("modified")))
                .drop("touched"))
    written = write_fitting(snapshot, out, "stock_item")
    return written.select("sku", dec("stock_physical").alias("stock_physical"),
                          dec("stock_declared").alias("stock_declared"),
                          dec(nz("cost_landed")).alias("cost_landed"),
                          dec(nz("cost_declared")).alias("cost_declared"))
