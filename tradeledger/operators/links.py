"""Links between documents: versions of one document, orders and their invoices, misspelled parties."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions import dec, fx_rate, non_empty, nz, thb_value
from tradeledger.sources import stage

_EXACT = "decimal(38,12)"


def trace_versions(documents: DataFrame) -> DataFrame:
    """``documents`` (table_name, name, amended_from) with the original that each goes back to, how many steps
    away it is (version), and whether another document has replaced it (superseded).

    Every link first points one document back. In each round a link takes over the one that it points to, so
    its reach doubles and chains of any length end after few rounds. Links in a circle never end: as soon as a
    round settles nothing, only they are left, and their original and version are null.
    """
    names = documents.select("table_name", F.col("name").alias("to"))
    links = stage(documents.where(non_empty("amended_from"))
                  .select("table_name", "name", F.col("amended_from").alias("to"))
                  .join(names, ["table_name", "to"]), "version-links")
    replaced = links.where("name != to").select("table_name", F.col("to").alias("name")).distinct()
    onward = links.select("table_name", F.col("name").alias("to"), F.lit(False).alias("settled"))
    reach = stage(links.join(onward, ["table_name", "to"], "left").select(
        "table_name", "name", "to", F.lit(1).cast("long").alias("steps"), F.coalesce("settled", F.lit(True)).alias("settled")),
        "versions")
    open_links = reach.where("not settled").count()
    while open_links:
        there = reach.select("table_name", F.col("name").alias("to"), F.col("to").alias("further"),
                             F.col("steps").alias("more"), F.col("settled").alias("ends"))
        moved = reach.where("not settled").join(there, ["table_name", "to"]).select(
            "table_name", "name", F.col("further").alias("to"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("ends").alias("settled"))
        reach = stage(reach.where("settled").unionByName(moved), "versions")
        before, open_links = open_links, reach.where("not settled").count()
        if open_links == before:
            break
    found = documents.join(reach, ["table_name", "name"], "left").join(
        replaced.withColumn("superseded", F.lit(True)), ["table_name", "name"], "left")
    none, settled = F.col("to").isNull(), F.col("settled")
    return found.select("table_name", "name",
                        F.when(none, F.col("name")).when(settled, F.col("to")).alias("original"),
                        F.when(none, 0).when(settled, F.col("steps")).cast("int").alias("version"),
                        F.coalesce("superseded", F.lit(False)).alias("superseded"))


def _lines_value(quantity: str, rate: Column) -> Column:
    """Sum of a quantity times the unit price over an order's lines, in THB."""
    total = F.aggregate(F.coalesce("lines", F.array()), F.lit(0).cast(_EXACT),
                        lambda sum, line: (sum + nz(line[quantity]) * nz(line["unit_price"])).cast(_EXACT))
    # These types hold the product with all its decimals.
    return dec(total.cast("decimal(28,12)") * rate.cast("decimal(9,4)"))


def match_invoices(orders: DataFrame, invoices: DataFrame, fx: Mapping[str, Decimal]) -> DataFrame:
    """What each purchase order ordered, received and was billed for, in THB.

    Invoices and orders name each other, on either side or both; every pair counts once. An invoice may belong
    to several orders, and counts in full for each. Without any rate an invoice adds nothing and counts as
    unconverted; an order without one has no values.
    """
    bills = invoices.where((F.col("type") == "AP") & (F.col("docstatus") != 2)).select(
        F.col("name").alias("invoice"), "related_order",
        thb_value("total_amount", "actual_exchange_rate", "currency", fx).cast(_EXACT).alias("value"))
    named_by_invoice = bills.where(non_empty("related_order")).select(
        F.col("related_order").alias("name"), "invoice", "value")
    named_by_order = orders.where(non_empty("invoice_id")).select("name", F.col("invoice_id").alias("invoice")) \
        .join(bills.drop("related_order"), "invoice").select("name", "invoice", "value")
    billed = (named_by_invoice.unionByName(named_by_order).dropDuplicates(["name", "invoice"]).groupBy("name")
              .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("value").alias("billed"),
                   F.count_if(F.col("value").isNull()).alias("unconverted")))
    rate = fx_rate("currency", fx)
    values = orders.select("name", "supplier", _lines_value("quantity", rate).alias("ordered_value"),
                           _lines_value("received_qty", rate).alias("received_value"))
    return values.join(billed, "name", "left").select(
        "name", "supplier", "ordered_value", "received_value", nz("invoice_count").alias("invoice_count"),
        dec(nz("billed")).alias("invoiced_value"), nz("unconverted").alias("unconverted"),
        dec(dec(nz("billed")) - F.col("received_value")).alias("difference"))


def repair_parties(links: DataFrame, parties: DataFrame) -> DataFrame:
    """The links (table_name, name, party_type, stored_party) that name no party of their type exactly, each with
    an outcome: ``repaired`` if one party differs only by case or trailing blanks, which comes as
    repaired_party, else ``unknown`` or ``ambiguous``."""
    def key(name: str) -> Column:
        return F.rtrim(F.lower(name))

    names = parties.select("party_type", F.col("name").alias("stored_party")).distinct()
    alike = names.groupBy("party_type", key("stored_party").alias("key")).agg(
        F.count(F.lit(1)).alias("parties"), F.min("stored_party").alias("party"))
    lost = links.join(names, ["party_type", "stored_party"], "left_anti").withColumn("key", key("stored_party"))
    one = F.col("parties") == 1
    return lost.join(alike, ["party_type", "key"], "left").select(
        "table_name", "name", "stored_party",
        F.when(one, "repaired").when(F.col("parties").isNull(), "unknown").otherwise("ambiguous").alias("outcome"),
        F.when(one, F.col("party")).alias("repaired_party"))
