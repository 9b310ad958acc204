"""What each role of the company gets to see: its own copy of the data, and its own dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions import dec
from tradeledger.operators import dashboard
from tradeledger.operators.access import FULL_READ_ROLES, TABLE_GRANTS, role_view
from tradeledger.operators.access import PARTY_TYPES as ROLE_PARTIES
from tradeledger.plans.common import Tables, output_dir
from tradeledger.plans.dashboard import CARDS, dashboard_refresh
from tradeledger.schemas import PARTY_TYPES
from tradeledger.settings import AS_OF, DEFAULT_SETTINGS, Settings
from tradeledger.sources import run_concurrently, stage, write_table

ROLES = ("Admin", "Finance", "Procurement", "Warehouse", "Sales")

_SHARED_CARDS = ("banner", "todo", "shipments", "po_funnel")
ROLE_CARDS = {"Admin": CARDS, "Finance": CARDS, "Procurement": _SHARED_CARDS + ("gap_expiry", "inventory", "customs_gaps"),
              "Warehouse": _SHARED_CARDS + ("inventory",), "Sales": _SHARED_CARDS}
ROLE_TASKS = {"Admin": ("provisional_invoices", "draft_supplementary_pos", "fifo_ready", "shipments_to_receive"),
              "Finance": ("provisional_invoices", "fifo_ready"),
              "Procurement": ("draft_supplementary_pos", "fifo_ready", "shipments_to_receive"),
              "Warehouse": ("shipments_to_receive",), "Sales": ()}


def role_data_sets(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes ``{out}/{role}/{document_type}.parquet`` for every document type that a role may read, with only the
    rows and columns it may read, and returns their sizes. Customers and suppliers are types of their own."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "role_data_sets", out)
    tables = dict(zip(TABLE_GRANTS, run_concurrently(
        *[lambda table=table: stage(t.rows(table), table) for table in TABLE_GRANTS])))

    def share(role: str, kind: str, rows: DataFrame) -> tuple[str, str, int, int]:
        path = f"{out}/{role}/{kind}.parquet"
        write_table(rows, path)
        return role, kind, spark.read.schema(rows.schema).parquet(path).count(), len(rows.columns)

    steps = []
    for role in ROLES:
        for table in (table for table, readers in TABLE_GRANTS.items() if role in readers):
            seen = role_view(tables[table], table, role)
            kinds = {table: seen}
            if table == "party":
                kinds = {kind.lower(): seen.where(F.col("party_type") == kind) for kind in PARTY_TYPES
                         if role not in ROLE_PARTIES or ROLE_PARTIES[role] == kind}
            steps += [lambda role=role, kind=kind, rows=rows: share(role, kind, rows)
                      for kind, rows in kinds.items()]
    return spark.createDataFrame(run_concurrently(*steps),
                                 "role string, document_type string, row_count bigint, column_count int")


def role_dashboards(spark: SparkSession, tables_dir: str, out: str | None = None, as_of: dt.date = AS_OF,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The dashboard as each role sees it: its own cards and tasks, risks only from cards it has, and amounts of
    money only for those who may see money; others see the quantity in stock. All roles share one refresh."""
    out = output_dir(spark, "role_dashboards", out)
    cards = dashboard_refresh(spark, tables_dir, out, as_of, settings)
    snap = {name: spark.read.parquet(f"{out}/snapshot/{name}") for name in (
        "stock_item", "invoice", "purchase_order", "shipment", "customs_gap", "customs_declaration")}
    seen = spark.createDataFrame([(role, card) for role, own in ROLE_CARDS.items() for card in own],
                                 "role string, card string")
    tasks = spark.createDataFrame([(role, task) for role, own in ROLE_TASKS.items() for task in own],
                                  "role string, task string")
    waiting = dashboard.todo_counts(*[snap[name] for name in (
        "invoice", "purchase_order", "shipment", "customs_gap", "customs_declaration")])
    todo = tasks.join(waiting, "task").groupBy("role").agg(F.sum("count").alias("tasks"))
    shown = seen.join(cards, "card")
    risks = shown.where(F.col("card").isin("gap_expiry", "cost_deviation")).groupBy("role").agg(F.sum("count").alias("risks"))
    stock = dashboard.inventory_summary(snap["stock_item"]).select(
        F.lit("inventory").alias("card"), dec("phys_val").alias("money"), dec("phys_qty").alias("pieces"))
    flow = spark.read.parquet(f"{out}/cash_flow").select(
        F.lit("cash_flow").alias("card"), dec(F.col("ap_due") + F.col("duty_est")).alias("money"),
        F.lit(None).cast("decimal(38,6)").alias("pieces"))
    card, found = F.col("card"), F.coalesce("risks", F.lit(0))
    return shown.join(risks, "role", "left").join(todo, "role", "left").join(stock.unionByName(flow), "card", "left").select(
        "role", "card",
        F.when(card == "banner", found).when(card == "todo", F.coalesce("tasks", F.lit(0))).otherwise(F.col("count"))
         .alias("count"),
        F.when(card == "banner", F.when(found > 0, "critical").otherwise("ok")).otherwise(F.col("severity")).alias("severity"),
        F.when(F.col("role").isin(*FULL_READ_ROLES), F.col("money")).otherwise(F.col("pieces")).alias("amount"))
