"""Stock on two tracks, moved by delivery-note submit and cancel events.

A submit takes each line's quantity off physical stock and, unless the note is a lending,
off declared stock; a cancel of an accepted note gives it back. Posting rejects a note
*whole* when any of its items would go below zero, and a rejected note uses no stock, so a
later note can still fit. That makes posting order-dependent across items; see
:func:`decide_deliveries` for how it is computed without a sequential loop.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import dec, is_true, nz, plain_signed
from tradeledger.operators.ordered import running_sums
from tradeledger.sources.sinks import stage
from tradeledger.schemas import DEC_WIDE

log = logging.getLogger(__name__)

EVENT_ORDER = ("event_ts", "event_id")
ARRIVAL_ORDER = ("received_ts", "event_id")


def _key(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def counted_events(events: DataFrame, notes: DataFrame,
                   order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """The events that count, with their note's ``is_lending`` and ``lines``.

    Replays (equal event_id) count once; events of unknown notes are dropped. Per note, the
    first submit in ``order`` counts, and a cancel counts once, only after that submit.
    ``notes`` must already hold one row per name. The per-note window is keyed by note,
    whose events are few, and reuses the partitioning of the join before it.
    """
    ev = events.dropDuplicates(["event_id"])
    n = notes.select(F.col("name").alias("note"), "is_lending", "lines")
    joined = ev.join(n, "note", "inner")
    w = Window.partitionBy("note")
    key = _key(order)
    submit, cancel = F.col("action") == "submit", F.col("action") == "cancel"
    staged = joined.withColumn("__fs", F.min(F.when(submit, key)).over(w))
    staged = staged.withColumn(
        "__fc", F.min(F.when(cancel & (key > F.col("__fs")), key)).over(w))
    counted = staged.where((submit & (key == F.col("__fs"))) | (cancel & (key == F.col("__fc"))))
    return counted.drop("__fs", "__fc")


def stock_movements(counted: DataFrame) -> DataFrame:
    """Signed movements per line of each counted event (lines with a null quantity give none):
    event_id, event_ts, note, idx, item, action, physical_delta, declared_delta."""
    flat = counted.select("event_id", "event_ts", "note", "action", "is_lending",
                          F.inline("lines")).where(F.col("quantity").isNotNull())
    sign = F.when(F.col("action") == "submit", F.lit(-1)).otherwise(F.lit(1))
    physical = dec(F.col("quantity") * sign)
    return flat.select(
        "event_id", "event_ts", "note", "idx", "item", "action",
        physical.alias("physical_delta"),
        F.when(is_true("is_lending"), F.lit(0).cast(DEC_WIDE)).otherwise(physical)
         .alias("declared_delta"))


def _nonzero(df: DataFrame) -> DataFrame:
    return df.where((F.col("physical_delta") != 0) | (F.col("declared_delta") != 0))


def apply_stock_deltas(items: DataFrame, movements: DataFrame,
                       as_of_ts: dt.datetime) -> DataFrame:
    """Adds every movement to its item's opening stock, with no rejection.

    ``items`` are known items. Movements on other items are skipped and movements that move
    nothing are ignored. Returns sku, stock_physical, stock_declared, modified; modified is
    ``as_of_ts`` for items a movement touched. The sums are partial aggregations, so a hot
    item costs no more than a cold one.
    """
    sums = (_nonzero(movements).groupBy("item")
            .agg(F.sum("physical_delta").alias("__dp"), F.sum("declared_delta").alias("__dd")))
    joined = items.join(sums, items["sku"] == sums["item"], "left")
    return joined.select(
        "sku",
        dec(nz("stock_physical") + nz("__dp")).alias("stock_physical"),
        dec(nz("stock_declared") + nz("__dd")).alias("stock_declared"),
        F.when(F.col("item").isNotNull(), F.lit(as_of_ts)).otherwise(F.col("modified"))
         .cast("timestamp_ntz").alias("modified"))


def stock_ledger(items: DataFrame, movements: DataFrame) -> DataFrame:
    """Balances after every movement on a known item, each flagged where a track is below 0.

    Every movement is treated as applied. Per item the order is (event_ts, event_id, idx);
    the running balance is computed per (item, day) with day offsets, so a house item's
    history is spread over many tasks. Returns sku, event_id, idx, note, action, both deltas,
    both balances, negative and the audit message.
    """
    opening = items.select("sku", nz("stock_physical").alias("__p0"),
                           nz("stock_declared").alias("__d0"))
    mv = _nonzero(movements).join(opening, movements["item"] == opening["sku"], "inner")
    run = running_sums(mv, ["sku"], ["event_ts", "event_id", "idx"], F.to_date("event_ts"),
                       {"__cp": F.col("physical_delta"), "__cd": F.col("declared_delta")})
    action = F.when(F.col("action") == "submit", F.lit("deducted")).otherwise(F.lit("restored"))
    p = dec(F.col("__p0") + F.col("__cp"))
    d = dec(F.col("__d0") + F.col("__cd"))
    return run.select(
        "sku", "event_id", "idx", "note", action.alias("action"),
        dec("physical_delta").alias("physical_delta"),
        dec("declared_delta").alias("declared_delta"),
        p.alias("stock_physical"), d.alias("stock_declared"),
        ((p < 0) | (d < 0)).alias("negative"),
        F.concat(F.lit("Stock "), action, F.lit(" via DN "), F.col("note"), F.lit(": physical="),
                 plain_signed("physical_delta"), F.lit(", declared="),
                 plain_signed("declared_delta")).alias("message"))


def negative_exposure(items: DataFrame, movements: DataFrame) -> DataFrame:
    """Per known item, the first event after which a track is below 0 if nothing is rejected, with
    both balances after it. Items that never go below 0 give no row."""
    opening = items.select("sku", nz("stock_physical").alias("__p0"), nz("stock_declared").alias("__d0"))
    events = _nonzero(movements.groupBy(F.col("item").alias("sku"), "event_id", "event_ts", "note", "action").agg(
        F.sum("physical_delta").alias("physical_delta"), F.sum("declared_delta").alias("declared_delta")))
    run = running_sums(events.join(opening, "sku"), ["sku"], ["event_ts", "event_id"], F.to_date("event_ts"),
                       {"__cp": F.col("physical_delta"), "__cd": F.col("declared_delta")})
    balances = run.withColumns({"stock_physical": dec(F.col("__p0") + F.col("__cp")),
                                "stock_declared": dec(F.col("__d0") + F.col("__cd"))})
    below = balances.where((F.col("stock_physical") < 0) | (F.col("stock_declared") < 0))
    first = below.groupBy("sku").agg(F.min(F.struct(
        "event_ts", "event_id", "note", "action", "stock_physical", "stock_declared")).alias("e"))
    return first.select("sku", "e.event_id", "e.event_ts", "e.note", "e.action", "e.stock_physical",
                        "e.stock_declared", (F.col("e.stock_physical") < 0).alias("physical_negative"),
                        (F.col("e.stock_declared") < 0).alias("declared_negative"))


# ---------------------------------------------------------------------------------------------
# Whole-note posting


def note_moves(counted: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """One row per (counted event, item): note, sku, is_submit, the order columns and the
    signed deltas summed over the event's lines of that item."""
    flat = counted.select("note", "action", "is_lending", *order, F.inline("lines"))
    summed = flat.groupBy("note", "action", "is_lending", *order, F.col("item").alias("sku")) \
        .agg(F.sum("quantity").alias("__q"))
    sign = F.when(F.col("action") == "submit", F.lit(-1)).otherwise(F.lit(1))
    dp = dec(F.col("__q") * sign)
    return summed.select(
        "note", "sku", (F.col("action") == "submit").alias("is_submit"), *order,
        dp.alias("dp"),
        F.when(is_true("is_lending"), F.lit(0).cast(DEC_WIDE)).otherwise(dp).alias("dd"))


def static_reasons(counted: DataFrame, items: DataFrame) -> DataFrame:
    """Per counted submit: note, submit_event_id and the reason it fails before any stock is
    looked at: 'unknown_item', else 'bad_quantity', else null."""
    submits = counted.where(F.col("action") == "submit")
    flat = submits.select("note", F.inline_outer("lines"))
    skus = items.select(F.col("sku").alias("__sku"), F.lit(True).alias("__known"))
    checked = flat.join(skus, flat["item"] == skus["__sku"], "left")
    has_line = F.col("idx").isNotNull() | F.col("item").isNotNull() | F.col("quantity").isNotNull()
    per_note = checked.groupBy("note").agg(
        F.bool_or(has_line & F.col("__known").isNull()).alias("__unknown"),
        F.bool_or(has_line & (F.col("quantity").isNull() | (F.col("quantity") <= 0)))
         .alias("__bad"))
    ids = submits.select("note", F.col("event_id").alias("submit_event_id"))
    return ids.join(per_note, "note", "left").select(
        "note", "submit_event_id",
        F.when(F.col("__unknown"), F.lit("unknown_item"))
         .when(F.col("__bad"), F.lit("bad_quantity")).alias("reason"))


def decide_deliveries(opening: DataFrame, moves: DataFrame, pending: DataFrame, *,
                      fixed: DataFrame | None = None, order: Sequence[str] = EVENT_ORDER
                      ) -> DataFrame:
    """Accept or reject every pending note exactly as one-at-a-time posting in ``order`` would.

    ``opening`` (sku, p0, d0) holds the balances of known items before the first move;
    ``moves`` the output of :func:`note_moves`; ``pending`` (note, submit_event_id, reason)
    the notes to decide, with their static reason; ``fixed`` (note, accepted) notes decided
    earlier whose cancels may appear in ``moves``.

    Every item walks through its own moves and refuses the notes that would overdraw it. It leaves out
    notes that other items refuse, as far as those are known. Items for which that changed walk again,
    until nothing changes. An answer depends on earlier moves only, so after every round at least one
    more note has its final answer, and the last answers are those of posting one note at a time. Few
    items walk more than three times. Returns note, submit_event_id, accepted, reason.
    """
    # Numbers stand for notes and items below, since the moves are shuffled several times.
    pending = stage(pending.withColumn("note_no", F.monotonically_increasing_id()), "pending")
    opening = stage(opening.withColumn("item_no", F.monotonically_increasing_id()), "opening")
    state = pending.where(F.col("reason").isNull()).select("note", "note_no", F.lit(False).alias("settled"))
    if fixed is not None:
        state = state.unionByName(fixed.where("accepted").select(
            "note", F.lit(-1).cast("long").alias("note_no"), F.lit(True).alias("settled")))
    histories = stage(_histories(moves, state, order).join(opening, "sku").select(
        "item_no", "part", _micro("p0").alias("p0"), _micro("d0").alias("d0"), "notes", "amounts", "kinds"), "histories")
    n_items = opening.count()
    refusals = stage(_refusals(histories), "refusals")
    refused = stage(_refused_notes(refusals), "refused-notes")
    changed = refused.select("note_no", F.col("refused_by").alias("now"), F.lit(None).cast("long").alias("before"))
    while True:
        again = stage(_affected_items(histories, changed), "affected-items")
        n_again = again.count()
        log.info("delivery posting: %d of %d items walk again", n_again, n_items)
        if not n_again:
            break
        walking, kept = histories, None
        if 2 * n_again < n_items:
            walking, kept = histories.join(again, "item_no", "left_semi"), refusals.join(again, "item_no", "left_anti")
        found = _refusals(walking, _submits(walking).join(refused, "note_no").where(_elsewhere("refused_by")))
        refusals = stage(found if kept is None else found.unionByName(kept), "refusals")
        before, refused = refused, stage(_refused_notes(refusals), "refused-notes")
        changed = stage(refused.withColumnRenamed("refused_by", "now").join(
            before.withColumnRenamed("refused_by", "before"), "note_no", "full")
            .where(~F.col("now").eqNullSafe(F.col("before"))), "changed-notes")
    # A note without a move on a known item has nothing that could fail.
    accepted = F.col("reason").isNull() & F.col("refused_by").isNull()
    return pending.join(refused, "note_no", "left").select(
        "note", "submit_event_id", accepted.alias("accepted"),
        F.coalesce("reason", F.when(~accepted, F.lit("negative_stock"))).alias("reason"))


#: Stands for the item in ``refused_by`` if several refuse a note.
_SEVERAL = -1


def _refused_notes(refusals: DataFrame) -> DataFrame:
    """note_no and refused_by: the one item that refuses the note, or ``_SEVERAL``."""
    return refusals.groupBy("note_no").agg(F.when(F.min("item_no") == F.max("item_no"), F.min("item_no"))
                                           .otherwise(F.lit(_SEVERAL)).alias("refused_by"))


def _elsewhere(refused_by: str) -> Column:
    """Whether an item other than the row's own refuses the note."""
    return F.coalesce(F.col(refused_by) != F.col("item_no"), F.lit(False))


def _affected_items(histories: DataFrame, changed: DataFrame) -> DataFrame:
    """The items (item_no) with a note that other items refuse ``now`` and did not ``before``, or the reverse."""
    return (_submits(histories).join(changed, "note_no")
            .where(_elsewhere("now") != _elsewhere("before")).select("item_no").distinct())


def _micro(c: str) -> Column:
    """A quantity as an exact whole number of millionths (the stored scale), so the walk
    compares integers; ANSI casts fail loudly rather than overflow."""
    return (F.col(c).cast("decimal(38,6)") * 1_000_000).cast("long")


#: What a move is, as bits: a submit; the cancel of a note decided earlier; of a note that is cancelled later;
#: on physical stock only.
_SUBMIT, _SETTLED, _CANCELLED, _LENT = 1, 2, 4, 8


def _histories(moves: DataFrame, state: DataFrame, order: Sequence[str]) -> DataFrame:
    """The moves of the notes in ``state``, by item and in order: sku, part, notes, amounts and kinds.

    Every round of posting shuffles the moves. In lists they take a fraction of the bytes of single rows, as their
    place stands for their time. An item with many moves has several parts, numbered in order.
    """
    def listed(batches):
        import numpy as np
        import pandas as pd

        part = 0
        for pdf in batches:
            if pdf.empty:
                continue
            sku = pdf["sku"].to_numpy()
            starts = np.flatnonzero(np.append(True, sku[1:] != sku[:-1]))
            lists = {name: np.split(pdf[c].to_numpy(), starts[1:])
                     for name, c in (("notes", "note_no"), ("amounts", "amount"), ("kinds", "kind"))}
            yield pd.DataFrame({"sku": sku[starts], "part": np.arange(part, part + len(starts)), **lists})
            part += len(starts)

    cancelled = F.max(~F.col("is_submit")).over(Window.partitionBy("note"))
    bits = {_SUBMIT: F.col("is_submit"), _SETTLED: F.col("settled"), _CANCELLED: F.col("cancelled"),
            _LENT: F.col("dd") != F.col("dp")}
    kind = sum((F.when(is_set, bit).otherwise(0) for bit, is_set in bits.items()), F.lit(0))
    return (moves.withColumn("cancelled", cancelled).join(state, "note")
            .select("sku", *order, "note_no", _micro("dp").alias("amount"), kind.cast("tinyint").alias("kind"))
            .repartition("sku").sortWithinPartitions("sku", *order).select("sku", "note_no", "amount", "kind")
            .mapInPandas(listed, "sku string, part long, notes array<long>, amounts array<long>, kinds array<tinyint>"))


def _submits(histories: DataFrame) -> DataFrame:
    """item_no and note_no of every submit."""
    return (histories.select("item_no", F.inline(F.arrays_zip("notes", "kinds")))
            .where(F.col("kinds").bitwiseAND(F.lit(_SUBMIT).cast("tinyint")) != 0)
            .select("item_no", F.col("notes").alias("note_no")))


def _refusals(histories: DataFrame, elsewhere: DataFrame | None = None) -> DataFrame:
    """item_no and note_no of every submit that would overdraw the item, given the notes that others refuse:
    ``elsewhere`` has item_no and note_no of those.

    Accepting a note and then deducting it is a non-linear recurrence, which no window function
    expresses, so it runs in pandas. The walk reads an item's history part by part and remembers only
    accepted notes that are cancelled later, and the numbers of the notes refused elsewhere.
    """
    columns = ["item_no", "part", "note_no", "p0", "d0", "notes", "amounts", "kinds"]

    def walk(batches):
        from array import array

        import numpy as np
        import pandas as pd

        current, begun, physical, declared = None, False, 0, 0
        out: set[int] = set()
        refused = array("q")
        for pdf in batches:
            items, found = [], []
            for item, part, note_no, p0, d0, notes, amounts, kinds in zip(*[pdf[c].tolist() for c in columns]):
                if item != current:
                    current, begun, out, refused = item, False, set(), array("q")
                if part < 0:
                    refused.append(note_no)
                    continue
                if not begun:
                    begun, physical, declared = True, p0, d0
                    # Sorted once, as an item with many moves has many parts to look up.
                    ordered = np.sort(np.array(refused, dtype=np.int64))
                gone = (ordered.searchsorted(notes, side="right") > ordered.searchsorted(notes)).tolist()
                for note, amount, kind, is_gone in zip(notes.tolist(), amounts.tolist(), kinds.tolist(), gone):
                    lent = kind & _LENT
                    if kind & _SUBMIT:
                        fits = physical + amount >= 0 and declared + (0 if lent else amount) >= 0
                        if not fits:
                            items.append(item)
                            found.append(note)
                        moved = fits and not is_gone
                        if moved and kind & _CANCELLED:
                            out.add(note)
                    else:
                        moved = kind & _SETTLED or note in out
                        out.discard(note)
                    if moved:
                        physical += amount
                        declared += 0 if lent else amount
            yield pd.DataFrame({"item_no": pd.Series(items, dtype="int64"),
                                "note_no": pd.Series(found, dtype="int64")})

    nothing = F.lit(0).cast("long")
    rows = histories.withColumn("note_no", nothing).select(columns)
    if elsewhere is not None:
        rows = rows.unionByName(elsewhere.select(
            "item_no", F.lit(-1).cast("long").alias("part"), "note_no", nothing.alias("p0"), nothing.alias("d0"),
            *[F.lit(None).cast(histories.schema[c].dataType).alias(c) for c in ("notes", "amounts", "kinds")]))
    # Each item is walked inside one partition: partitions are hashed by item and sorted by (item, part), with
    # the notes refused elsewhere first, and the walk starts anew at every item.
    return (rows.repartition("item_no").sortWithinPartitions("item_no", "part")
            .mapInPandas(walk, schema="item_no long, note_no long"))


@dataclass
class Posting:
    """Result of posting delivery events: new balances, note verdicts and the audit trail."""
    balances: DataFrame   # sku, stock_physical, stock_declared, touched
    verdicts: DataFrame   # note, submit_event_id, accepted, reason, cancelled
    accepted_moves: DataFrame  # counted events of accepted notes


def post_deliveries(items: DataFrame, counted: DataFrame, *,
                    order: Sequence[str] = EVENT_ORDER) -> Posting:
    """Posts counted events in ``order`` against known ``items`` with whole-note rejection."""
    counted = stage(counted, "counted-events")
    opening = items.select("sku", nz("stock_physical").alias("p0"),
                           nz("stock_declared").alias("d0"))
    # Dealt by note once, the events need no further shuffle to sum their lines by item.
    by_note = counted.repartition("note")
    moves = note_moves(by_note, order)
    pending = static_reasons(counted, items)
    verdicts = decide_deliveries(opening, moves, pending, order=order)
    cancels = counted.where(F.col("action") == "cancel").select("note").distinct() \
        .withColumn("__c", F.lit(True))
    verdicts = verdicts.join(cancels, "note", "left").select(
        "note", "submit_event_id", "accepted", "reason",
        (F.col("accepted") & F.col("__c").isNotNull()).alias("cancelled"))
    acc = verdicts.where("accepted").select("note")
    accepted_events = counted.join(acc, "note", "left_semi")
    sums = (note_moves(by_note.join(acc, "note", "left_semi"), order).groupBy("sku")
            .agg(F.sum("dp").alias("__dp"), F.sum("dd").alias("__dd"),
                 F.bool_or((F.col("dp") != 0) | (F.col("dd") != 0)).alias("touched")))
    balances = opening.join(sums, "sku", "left").select(
        "sku", dec(F.col("p0") + nz("__dp")).alias("stock_physical"),
        dec(F.col("d0") + nz("__dd")).alias("stock_declared"),
        F.coalesce(F.col("touched"), F.lit(False)).alias("touched"))
    return Posting(balances=balances, verdicts=verdicts, accepted_moves=accepted_events)
