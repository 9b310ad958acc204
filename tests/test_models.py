"""Randomized comparison of whole-note posting and FIFO reconciliation with sequential
models, including odd rows: unknown items, bad quantities, replays, late and early cancels."""

import datetime as dt
import random
import time
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.builders import D, event, item, note, table
from tests.models import fifo_sequentially, post_sequentially
from tradeledger.operators import customs, stock
from tradeledger.operators.catalog import known_items


def scenario(seed: int, n_notes: int = 40):
    rnd = random.Random(seed)
    skus = [f"S{i}" for i in range(5)]
    items = {s: (rnd.randint(0, 30), rnd.randint(0, 30)) for s in skus}
    notes = {}
    for i in range(n_notes):
        lines = []
        for _ in range(rnd.randint(0, 3)):
            it = rnd.choice(skus + ["UNKNOWN"] if rnd.random() < 0.05 else skus)
            q = rnd.choice([None, 0, -1] if rnd.random() < 0.05 else [1, 2, 3, 5, 8])
            lines.append((it, q))
        notes[f"N{i:03d}"] = (rnd.random() < 0.2, lines)
    events, eid = [], 0
    for name in list(notes) + ["GHOST"]:
        for action in ["submit"] + (["cancel"] if rnd.random() < 0.3 else []) + (
                ["submit"] if rnd.random() < 0.1 else []):
            eid += 1
            minute = rnd.randint(0, 500)
            ev = (eid, name, action, minute, minute + rnd.choice([0, 0, 0, 30, 400]))
            events.append(ev)
            if rnd.random() < 0.05:
                events.append(ev)
    return items, notes, events


def frames(spark, items, notes, events):
    it = table(spark, "stock_item", [item(s, p, d) for s, (p, d) in items.items()]
               + [item("DUP", 1, 1), item("DUP", 2, 2)])
    nt = table(spark, "delivery_note", [note(n, lines, lending=l) for n, (l, lines) in notes.items()])
    ev = table(spark, "delivery_event", [event(e, n, a, m, r) for e, n, a, m, r in events])
    return known_items(it), nt, ev


@pytest.mark.parametrize("seed", range(6))
def test_posting_matches_one_at_a_time(spark, seed):
    items, notes, events = scenario(seed)
    known, nt, ev = frames(spark, items, notes, events)
    posting = stock.post_deliveries(known, stock.counted_events(ev, nt))
    want_bal, want_ver = post_sequentially(
        items, notes, [(e, n, a, dt.datetime(2025, 3, 1) + dt.timedelta(minutes=m), r)
                       for e, n, a, m, r in events], key=lambda e: (e[3], e[0]))
    got_bal = {r["sku"]: (r["stock_physical"], r["stock_declared"])
               for r in posting.balances.collect()}
    assert got_bal == want_bal
    got_ver = {r["note"]: (r["submit_event_id"], r["accepted"], r["reason"], r["cancelled"])
               for r in posting.verdicts.collect()}
    assert got_ver == want_ver


def test_accepted_notes_never_overdraw(spark):
    items, notes, events = scenario(11, 60)
    known, nt, ev = frames(spark, items, notes, events)
    counted = stock.counted_events(ev, nt)
    posting = stock.post_deliveries(known, counted)
    ledger = stock.stock_ledger(known, stock.stock_movements(posting.accepted_moves))
    assert ledger.where("negative").count() == 0


def test_long_chains_over_two_items_take_few_steps(spark, monkeypatch):
    """Every second note asks for more than is left of both items, the others for half of it."""
    left, notes, want = 2 ** 12, [], []
    for i in range(10):
        notes += [note(f"N{2 * i:02d}", [("A", left // 2), ("B", left // 2)]),
                  note(f"N{2 * i + 1:02d}", [("A", left // 2 + 1), ("B", left // 2 + 1)])]
        want += [(f"N{2 * i:02d}", True), (f"N{2 * i + 1:02d}", False)]
        left //= 2
    steps, stage = [], stock.stage
    monkeypatch.setattr(stock, "stage", lambda df, name: steps.append(name) or stage(df, name))
    posting = stock.post_deliveries(
        known_items(table(spark, "stock_item", [item("A", 2 ** 12, 2 ** 12), item("B", 2 ** 12, 2 ** 12)])),
        stock.counted_events(table(spark, "delivery_event", [event(i, n["name"], "submit", i, i)
                                                             for i, n in enumerate(notes)]),
                             table(spark, "delivery_note", notes)))
    assert sorted((r["note"], r["accepted"]) for r in posting.verdicts.collect()) == want
    assert len(steps) <= 15


def test_items_are_walked_by_lists_of_moves(spark, monkeypatch):
    """A history is one row for each item, or several rows if it is long, with the same verdicts."""
    items, notes, events = scenario(3)
    known, nt, ev = frames(spark, items, notes, events)
    rows, runs, stage = [], [], stock.stage

    def counting(df, name):
        stored = stage(df, name)
        if name == "histories":
            rows.append((stored.count(), stored.select("item_no").distinct().count()))
        return stored

    monkeypatch.setattr(stock, "stage", counting)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for batch in (usual, "2"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        runs.append(sorted(map(tuple, stock.post_deliveries(known, stock.counted_events(ev, nt)).verdicts.collect())))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert runs[0] == runs[1]
    (short, in_short), (long, in_long) = rows
    assert short == in_short == in_long < long


def test_item_with_many_parts_looks_up_refused_notes_quickly(spark, monkeypatch):
    histories = spark.createDataFrame([], "item_no long, part long, p0 long, d0 long, notes array<long>, "
                                          "amounts array<long>, kinds array<tinyint>")
    monkeypatch.setattr(type(histories), "mapInPandas", lambda df, walk, schema: walk)
    walk = stock._refusals(histories)
    parts, refused = 400, np.random.default_rng(1).permutation(300_000) * 20_000
    elsewhere = pd.DataFrame({"item_no": 0, "part": -1, "note_no": refused, "p0": 0, "d0": 0,
                              "notes": None, "amounts": None, "kinds": None})
    # Every second note is refused elsewhere, so the stock just lasts.
    moves = pd.DataFrame({"item_no": 0, "part": range(parts), "note_no": 0, "p0": parts // 2, "d0": parts // 2,
                          "notes": [np.array([n * 10_000]) for n in range(parts)],
                          "amounts": [np.array([-1])] * parts, "kinds": [np.array([1])] * parts})
    begun = time.process_time()
    assert sum(map(len, walk(iter([elsewhere, moves])))) == 0
    assert time.process_time() - begun < 10
    assert sum(map(len, walk(iter([moves])))) == parts // 2


def test_result_does_not_depend_on_partitioning(spark):
    items, notes, events = scenario(3)
    known, nt, ev = frames(spark, items, notes, events)
    runs = []
    for parts in ("1", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        posting = stock.post_deliveries(known, stock.counted_events(ev.repartition(int(parts)), nt))
        runs.append(sorted(map(tuple, posting.verdicts.collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert runs[0] == runs[1]


@pytest.mark.parametrize("seed", range(4))
def test_fifo_matches_sequential_filling(spark, seed):
    rnd = random.Random(seed)
    base = dt.date(2025, 12, 1)
    gaps = [(f"G{i:02d}", rnd.choice("PQR"), base + dt.timedelta(days=rnd.randint(0, 5)),
             rnd.randint(1, 9)) for i in range(25)]
    decls = [(f"D{i:02d}", rnd.choice("PQRX"), base + dt.timedelta(days=rnd.randint(0, 5)),
              rnd.randint(1, 12)) for i in range(12)]
    g = table(spark, "customs_gap", [
        {"name": n, "product": p, "shipment": "S", "po": "PO", "deadline": d, "gap_qty": D(q),
         "resolved_qty": D(0), "status": "Pending", "modified": dt.datetime(2025, 1, 1)}
        for n, p, d, q in gaps])
    dc = table(spark, "customs_declaration", [
        {"name": n, "product": p, "date": d, "quantity": D(q), "modified": dt.datetime(2025, 1, 1)}
        for n, p, d, q in decls])
    alloc = customs.fifo_allocate(customs.open_gaps(g, base), customs.positive_declarations(dc))
    got = {(r["gap"], r["declaration"]): r["quantity"] for r in alloc.collect()}
    want = fifo_sequentially(gaps, decls)
    assert got == {k: Decimal(v) for k, v in want.items()}
    for product in "PQR":
        given = sum((q for (gn, _), q in got.items() if dict((x[0], x[1]) for x in gaps)[gn] == product),
                    Decimal(0))
        open_total = sum(Decimal(q) for _, p, _, q in gaps if p == product)
        declared = sum(Decimal(q) for _, p, _, q in decls if p == product)
        assert given == min(open_total, declared)
