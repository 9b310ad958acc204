"""Mixing sources to target weights by balanced sampling with the cube method.

A source whose target is 1.3 times its size gives every document once and three in ten a second
time. Which ones is a sampling problem: each document starts with the same inclusion probability.
Three undecided documents at a time move along the one direction that changes neither the expected
number of words nor of documents, until one of them is in or out. Two documents at most stay
undecided in the end. With a dozen of all sizes that were kept back they are the landing problem:
of all ways to round them, the one that comes nearest to the expected number of words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.joins import counted
from tradeledger.sources import stage

_PER_TASK = 50_000
_LANDING = 12


def targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
            most: float = 2.0) -> DataFrame:
    """Adds ``target`` to a table (source, source_size) with one row per source.

    Sources in code point order, null last, get ``weights`` in turn and share ``share`` times all
    sizes by them. No target exceeds ``most`` times its source's size; what is above goes to the
    other sources by weight. So targets are ``weight * level`` up to that limit. Going through the
    sources in the order in which they reach their limits, the level that the rest could have rises
    up to the first source that keeps below its limit and falls from there on.
    """
    # One row per source, so the whole table fits one task.
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    pick = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.select("source", "source_size", pick[place % len(weights)].alias("weight")) \
        .withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size",
                    F.least("limit", F.col("weight") * F.col("level")).cast("double").alias("target")))


def fly(chance: np.ndarray, size: np.ndarray, land: bool = False) -> np.ndarray:
    """Moves inclusion probabilities to 0 or 1 in the given order and keeps their sum and the
    expected size. At most two stay between; with ``land`` none does."""
    chance = chance.astype(float).copy()
    random = np.random.default_rng(len(chance))
    open_: list[int] = []
    flying = np.flatnonzero((chance > 0) & (chance < 1))
    kept_back = flying[:0]
    if land and len(flying):
        kept_back = np.unique(flying[np.linspace(0, len(flying) - 1, _LANDING).astype(int)])
    for i in np.setdiff1d(flying, kept_back).tolist():
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = (int(size[k]) for k in open_)
        way = np.array([b - c, c - a, a - b], dtype=float)
        if not way.any():
            way = np.array([1.0, -1.0, 0.0])
        now = chance[open_]
        moves = way != 0
        up = np.where(way > 0, 1 - now, now)[moves] / np.abs(way[moves])
        down = np.where(way > 0, now, 1 - now)[moves] / np.abs(way[moves])
        far, back = up.min(), down.min()
        forward = random.random() * (far + back) < back
        now = now + way * far if forward else now - way * back
        stop = np.flatnonzero(moves)[(up if forward else down).argmin()]
        now[stop] = round(now[stop])
        now[np.abs(now - np.round(now)) < 1e-12] = np.round(now[np.abs(now - np.round(now)) < 1e-12])
        chance[open_] = now
        open_ = [k for k, p in zip(open_, now) if 0 < p < 1]
    if len(kept_back):
        last = np.concatenate([open_, kept_back]).astype(int)
        choices = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        missed = np.abs((choices - chance[last]) @ size[last].astype(float))
        documents = np.abs((choices - chance[last]).sum(axis=1))
        chance[last] = choices[np.lexsort((documents, missed))[0]]
    return chance


def mixing_plan(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source", *,
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per row of ``docs`` how often the mix takes it: id, version (a hash of the text), source,
    size (words), source_size, target, copies (int) and taken (copies * size).

    A null or blank text has size 0. Rows that are equal in id, text and source count as one
    document and are taken equally often. A source's documents are dealt over tasks of bounded
    size; what stays open there meets again in fewer tasks until one is left.
    """
    rows = stage(docs.select(
        F.col(id).alias("id"), F.xxhash64(text).alias("version"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    wanted = stage(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most),
                   "source-targets")
    r, w = rows.alias("r"), counted(wanted).alias("w")
    full = r.join(w, F.col("r.source").eqNullSafe(F.col("w.source"))).select("r.*", "source_size", "target")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    unit = F.xxhash64("id", "version", F.lit("unit"))
    state = full.groupBy("id", "version", "source").agg(
        F.sum("size").alias("size"), F.first(times - F.floor(times)).alias("chance")) \
        .select(F.col("source"), unit.alias("unit"), "size", "chance")
    left = rows.count()

    def move(units: pd.DataFrame) -> pd.DataFrame:
        # By size, so that neighbours can stand in for each other.
        units = units.sort_values(["size", "unit"], ascending=[False, True])
        return units.assign(chance=fly(units["chance"].to_numpy(), units["size"].to_numpy(), tasks == 1))

    done = []
    while True:
        tasks = -(-left // _PER_TASK) or 1
        group = state.withColumn("task", F.pmod(F.xxhash64("unit"), F.lit(tasks)))
        state = stage(group.groupBy("source", "task").applyInPandas(move, group.schema).drop("task"), "mixing")
        done.append(state.where("chance = 1").select("source", "unit"))
        if tasks == 1:
            break
        state = state.where("chance > 0 and chance < 1")
        left = state.count()
    extra = done[0]
    for more in done[1:]:
        extra = extra.unionByName(more)
    f, e = full.withColumn("unit", unit).alias("f"), extra.withColumn("more", F.lit(1)).alias("e")
    both = (F.col("f.unit") == F.col("e.unit")) & F.col("f.source").eqNullSafe(F.col("e.source"))
    copies = (F.floor(times) + F.coalesce("more", F.lit(0))).cast("int")
    return (f.join(e, both, "left").select("f.*", copies.alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")).drop("unit"))


def mixed(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as :func:`mixing_plan` says, or not."""
    plan = (mixing_plan(docs, text, id, source, **options).where("copies > 0")
            .select("id", "version", "source", "copies").distinct().alias("p"))
    d = docs.select(F.struct(*docs.columns).alias("row"), F.col(id).alias("id"), F.col(source).alias("source"),
                    F.xxhash64(text).alias("version")).alias("d")
    same = ((F.col("d.version") == F.col("p.version")) & F.col("d.id").eqNullSafe(F.col("p.id"))
            & F.col("d.source").eqNullSafe(F.col("p.source")))
    return (d.join(plan, same).select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))
