"""Payables, receivables and cash flow in THB.

An invoice is open when its status is Unpaid, Partial or Overdue, whatever its docstatus.
Its THB value uses its own exchange rate when above 0, else the currency's fixed rate;
with neither it is *unconverted*: counted, but left out of sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import dec, is_true, thb_value
from tradeledger.operators.documents import derive_invoice_types
from tradeledger.operators.ordered import ranked
from tradeledger.schemas import OPEN_INVOICE_STATUSES
from tradeledger.settings import DEFAULT_SETTINGS, Settings


def is_open() -> Column:
    return F.col("status").isin(*OPEN_INVOICE_STATUSES)


def open_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.where(is_open())


def with_thb(invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return invoices.withColumn(
        "thb", thb_value("total_amount", "actual_exchange_rate", "currency", settings.fx))


def unpaid_invoices(invoices: DataFrame, entity_type: str | None = None,
                    entity: str | None = None) -> DataFrame:
    """Open invoices, oldest first (null dates last, then name): rank, name, entity_type,
    entity, total_amount, status, invoice_date, currency. Without ``entity`` every party's
    invoices are listed; with it, only that party's (of ``entity_type`` when given).

    No single task sorts the whole table.
    """
    inv = derive_invoice_types(open_invoices(invoices))
    if entity is not None:
        inv = inv.where(F.col("entity") == entity)
    if entity_type is not None:
        inv = inv.where(F.col("entity_type") == entity_type)
    listed = inv.select("name", "entity_type", "entity", "total_amount", "status", "invoice_date", "currency")
    return ranked(listed, [F.col("invoice_date").asc_nulls_last(), F.col("name")]).select(
        F.col("rank").cast("int"), *listed.columns)


def ap_invoice_summary(invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row over open AP invoices: overdue, overdue_amount, provisional,
    total_outstanding, unconverted, severity."""
    ap = with_thb(open_invoices(invoices).where(F.col("type") == "AP"), settings)
    overdue = F.col("status") == "Overdue"
    agg = ap.agg(
        F.count_if(overdue).cast("long").alias("overdue"),
        dec(F.coalesce(F.sum(F.when(overdue, F.col("thb"))), F.lit(0))).alias("overdue_amount"),
        F.count_if(is_true("is_provisional")).cast("long").alias("provisional"),
        dec(F.coalesce(F.sum("thb"), F.lit(0))).alias("total_outstanding"),
        F.count_if(F.col("thb").isNull()).cast("long").alias("unconverted"))
    sev = (F.when(F.col("overdue") > 0, F.lit("critical"))
           .when(F.col("provisional") > 0, F.lit("high")).otherwise(F.lit("medium")))
    return agg.withColumn("severity", sev)


def due_in_window(as_of: dt.date, terms_days: int = 30, window_days: int = 30) -> "F.Column":
    due = F.date_add(F.col("invoice_date"), terms_days)
    return due.between(F.lit(as_of), F.date_add(F.lit(as_of), window_days))


def ap_due(invoices: DataFrame, as_of: dt.date, terms_days: int = 30,
           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    ap = with_thb(open_invoices(invoices).where(F.col("type") == "AP"), settings)
    return ap.where(due_in_window(as_of, terms_days)).agg(
        dec(F.coalesce(F.sum("thb"), F.lit(0))).alias("ap_due"))


def cash_flow_report(invoices: DataFrame, as_of: dt.date, terms_days: int = 30,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """THB receivable, payable and net per due date within 30 days of ``as_of``, plus a total
    row (``is_total``), which is there even if nothing is due."""
    inv = with_thb(open_invoices(invoices).where(F.col("type").isin("AP", "AR")), settings)
    inv = inv.withColumn("due_date", F.date_add(F.col("invoice_date"), terms_days)) \
        .where(due_in_window(as_of, terms_days))

    def sums(kind: str) -> F.Column:
        return dec(F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("thb"))), F.lit(0)))

    amounts = [sums("AR").alias("receivable"), sums("AP").alias("payable")]
    days = inv.groupBy("due_date").agg(*amounts).withColumn("is_total", F.lit(False))
    total = inv.agg(*amounts).select(F.lit(None).cast("date").alias("due_date"), "*", F.lit(True).alias("is_total"))
    return days.unionByName(total).select(
        "due_date", "receivable", "payable", dec(F.col("receivable") - F.col("payable")).alias("net"), "is_total")


def party_statements(invoices: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Account statement of every party for each month from ``first`` to ``last``, also without activity.

    ``invoices``: party_type, party, value, invoice_date, settled (null while owed). What happened before ``first``
    is part of the first opening, what comes after ``last`` is ignored. Everything is added up by month before the
    balances run along a party's months, so a party with many invoices is no larger than any other.
    """
    before = F.add_months(F.lit(first), -1)
    party, zero = ["party_type", "party"], F.lit(0).cast("decimal(38,6)")

    def entries(day: str, invoiced: Column, paid: Column) -> DataFrame:
        month = F.greatest(F.trunc(day, "month"), before)
        return invoices.where(F.trunc(day, "month") <= F.lit(last)).groupBy(*party, month.alias("month")).agg(
            F.sum(invoiced).alias("invoiced"), F.sum(paid).alias("paid"))

    invoiced = entries("invoice_date", F.col("value"), zero)
    calendar = invoiced.select(*party).distinct().select(
        *party, F.explode(F.sequence(before, F.lit(last), F.expr("interval 1 month"))).alias("month"),
        zero.alias("invoiced"), zero.alias("paid"))
    months = invoiced.unionByName(entries("settled", zero, F.col("value"))).unionByName(calendar).groupBy(
        *party, "month").agg(dec(F.sum("invoiced")).alias("invoiced"), dec(F.sum("paid")).alias("paid"))
    so_far = Window.partitionBy(*party).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = dec(F.sum(F.col("invoiced") - F.col("paid")).over(so_far))
    return months.withColumn("closing", closing).where(F.col("month") >= F.lit(first)).select(
        *party, "month", dec(F.col("closing") - F.col("invoiced") + F.col("paid")).alias("opening"),
        "invoiced", "paid", "closing")
