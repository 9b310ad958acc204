"""Streaming posting equals batch posting in arrival order, whatever the batch boundaries,
also after a stop and restart, and replays count once across batches."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import event, item, note, write_tables
from tests.models import post_sequentially
from tests.test_models import scenario
from tradeledger.operators import stock
from tradeledger.plans.streaming_jobs import cost_stream_posting, delivery_stream_posting
from tradeledger.schemas import SCHEMAS


def arrow_type(dtype):
    name = dtype.simpleString()
    if name.startswith("decimal"):
        return pa.decimal128(18, 6)
    return {"bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
            "boolean": pa.bool_(), "int": pa.int32(), "date": pa.date32()}[name]


def land_files(folder: str, table: str, chunks: list[list[dict]], start: int = 0) -> None:
    """Writes each chunk as one file, in order, with increasing modification times."""
    schema = SCHEMAS[table]
    arrow = pa.schema([(f.name, arrow_type(f.dataType)) for f in schema.fields])
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(chunks, start):
        path = f"{folder}/part-{i:04d}.parquet"
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
        pq.write_table(pa.table(cols, schema=arrow), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def test_delivery_stream_equals_arrival_order_posting_across_restarts(spark, scratch):
    items, notes, events = scenario(5, 50)
    folder = write_tables(spark, f"{scratch}/tables", {
        "stock_item": [item(s, p, d) for s, (p, d) in items.items()],
        "delivery_note": [note(n, lines, lending=l) for n, (l, lines) in notes.items()]})
    rows = sorted((event(e, n, a, m, r) for e, n, a, m, r in events),
                  key=lambda x: (x["received_ts"], x["event_id"]))
    chunks = [rows[i:i + 15] for i in range(0, len(rows), 15)]
    chunks[-1] = chunks[-1] + [rows[0]]  # a replay arriving again later
    land = f"{folder}/delivery_event.parquet"
    out = f"{scratch}/run"
    land_files(land, "delivery_event", chunks[:3])
    delivery_stream_posting(spark, folder, out=out, max_files_per_trigger=1)
    land_files(land, "delivery_event", chunks[3:], start=3)
    got = {r["sku"]: (r["stock_physical"], r["stock_declared"])
           for r in delivery_stream_posting(spark, folder, out=out, max_files_per_trigger=1)
           .collect()}
    base = dt.datetime(2025, 3, 1)
    want, _ = post_sequentially(items, notes, [
        (e, n, a, base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=r))
        for e, n, a, m, r in events], key=lambda e: (e[4], e[0]))
    assert got == want


def test_delivery_stream_joins_events_to_notes_once_per_batch(spark, scratch, monkeypatch):
    read = []
    decide = stock.decide_deliveries

    def decided(opening, moves, pending, **options):
        read.extend(moves.inputFiles() + pending.inputFiles())
        return decide(opening, moves, pending, **options)

    monkeypatch.setattr(stock, "decide_deliveries", decided)
    folder = write_tables(spark, f"{scratch}/tables", {
        "stock_item": [item("A", 5, 5)], "delivery_note": [note("N", [("A", 2)])]})
    land_files(f"{folder}/delivery_event.parquet", "delivery_event", [[event(1, "N", "submit", 0, 0)]])
    assert delivery_stream_posting(spark, folder, out=f"{scratch}/run").first()["stock_physical"] == 3
    assert read and not any("delivery_note.parquet" in file for file in read)
