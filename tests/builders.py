"""Small tables built by the tests, typed with the declared schemas."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tradeledger.schemas import SCHEMAS


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema=schema)


def item(sku, phys=None, decl=None, landed=None, declared=None, **kw) -> dict:
    row = {"sku": sku, "item_name": kw.pop("item_name", f"item {sku}"),
           "stock_physical": D(phys), "stock_declared": D(decl), "cost_landed": D(landed),
           "cost_declared": D(declared), "modified": kw.pop("modified", dt.datetime(2025, 1, 1))}
    row.update(kw)
    return row


def note(name, lines, lending=None, provisional=None, sales_order="SO-1", **kw) -> dict:
    row = {"name": name, "customer": "C", "sales_order": sales_order, "status": "Picked",
           "is_provisional": provisional, "is_lending": lending, "docstatus": 1,
           "modified": dt.datetime(2025, 1, 1),
           "lines": None if lines is None else [
               {"idx": i + 1, "item": it, "quantity": D(q)} for i, (it, q) in enumerate(lines)]}
    row.update(kw)
    return row


def event(event_id, note_name, action, minute, received_minute=None) -> dict:
    base = dt.datetime(2025, 3, 1)
    ts = base + dt.timedelta(minutes=minute)
    rts = base + dt.timedelta(minutes=minute if received_minute is None else received_minute)
    return {"event_id": event_id, "note": note_name, "action": action, "event_ts": ts,
            "received_ts": rts, "source": "test"}


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Writes each table as ``{folder}/{name}.parquet`` and returns the folder."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
