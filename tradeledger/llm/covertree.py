"""All vectors that point nearly the same way, found exactly with cover trees.

A cover tree nests groups of vectors: every group has a centre and a reach, and each level halves the
reach. Two groups whose centres are further apart than both reaches and the threshold together cannot
hold a link, so the traversal of two trees at once compares centres first and looks inside only where
that is possible. The vectors are dealt over tasks in the same way: by the nearest of a few centres,
in blocks of bounded size, and two blocks meet in a task only if they can hold a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.joins import connected, counted
from tradeledger.sources import stage

_SLACK = 1e-9
_TILE = 1024
_SMALL = 64


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def leaders(points: np.ndarray, reach: float) -> np.ndarray:
    """For each point the index of its leader: an earlier leader within ``reach``, or itself."""
    leader = np.arange(len(points))
    chosen = np.empty(0, dtype=int)
    for at in range(0, len(points), _TILE):
        part = points[at:at + _TILE]
        free = np.ones(len(part), dtype=bool)
        if len(chosen):
            apart = _distances(part, points[chosen])
            nearest = apart.argmin(axis=1)
            free = apart[np.arange(len(part)), nearest] > reach
            leader[at:at + len(part)][~free] = chosen[nearest[~free]]
        inside = _distances(part, part) <= reach
        for i in np.flatnonzero(free):
            if free[i]:
                followers = np.flatnonzero(free & inside[i])
                leader[at + followers] = at + i
                free[followers] = False
                chosen = np.append(chosen, at + i)
    return leader


@dataclass
class Group:
    """A node: its parts are groups, or single points where ``inner`` is None."""
    centres: np.ndarray
    reaches: np.ndarray
    points: np.ndarray
    inner: list[Group | None]


def cover_tree(vectors: np.ndarray, points: np.ndarray, reach: float, least: float) -> Group:
    """The tree over ``vectors[points]``, down to groups of the reach ``least``."""
    own = vectors[points]
    leader = leaders(own, reach) if reach > least and len(points) > 32 else np.arange(len(points))
    apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", own, own[leader]), 0))
    widest = np.zeros(len(own))
    np.maximum.at(widest, leader, apart)
    # A few points that lie far apart are quicker to compare one by one than as a group.
    loose = (np.bincount(leader, minlength=len(own)) < _SMALL) & (widest > least)
    leader = np.where(loose[leader], np.arange(len(own)), leader)
    first, part = np.unique(leader, return_inverse=True)
    sizes = np.bincount(part)
    inner: list[Group | None] = [None] * len(first)
    reaches = np.zeros(len(first))
    members = np.split(np.argsort(part, kind="stable"), np.cumsum(sizes)[:-1])
    for k in np.flatnonzero(sizes > 1):
        reaches[k] = _distances(own[first[k]][None], own[members[k]]).max()
        inner[k] = cover_tree(vectors, points[members[k]], reach / 2, least)
    return Group(own[first], reaches, points[first], inner)


def close_points(a: Group, b: Group, within: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All pairs within the distance, one point from each tree, as (points of a, points of b, matrix
    of booleans)."""
    a_single = np.array([g is None for g in a.inner])
    b_single = np.array([g is None for g in b.inner])
    for at in range(0, len(a.centres), _TILE):
        rows = slice(at, at + _TILE)
        close = (_distances(a.centres[rows], b.centres)
                 <= within + a.reaches[rows, None] + b.reaches[None] + _SLACK)
        both = close & a_single[rows, None] & b_single[None]
        if both.any():
            i, j = np.flatnonzero(both.any(axis=1)), np.flatnonzero(both.any(axis=0))
            yield a.points[rows][i], b.points[j], both[np.ix_(i, j)]
        for i, j in zip(*np.nonzero(close & ~both)):
            yield from close_points(_opened(a, at + i), _opened(b, j), within)


def _opened(group: Group, k: int) -> Group:
    inner = group.inner[k]
    return inner if inner is not None else Group(group.centres[k:k + 1], np.zeros(1), group.points[k:k + 1], [None])


def _units(vectors: pd.Series) -> np.ndarray:
    wide = np.stack(vectors.to_numpy()).astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # no overflow in the squares
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _linked(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between two blocks, or within one: per vector how many rows it links with, and of the
    links themselves enough to connect what all of them connect."""
    block = rows["block"].to_numpy()
    units = _units(rows["vector"])
    within = math.sqrt(2 - 2 * similarity)
    halves = [np.flatnonzero(block == b) for b in np.unique(block)]
    alone = rows["own"].iloc[0]
    trees = [cover_tree(units, half, 1.0, within / 2) for half in halves]
    pairs = [(trees[0], trees[0])] if alone else [(trees[0], trees[1])] if len(trees) == 2 else []
    copies = rows["copies"].to_numpy()
    links, group = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    ties: list[tuple[int, int]] = []
    for a, b in pairs:
        for i, j, close in close_points(a, b, within):
            near = units[i] @ units[j].T >= similarity
            close = close & near & (i[:, None] != j[None])
            links[i] += close @ copies[j]
            if not alone:
                links[j] += copies[i] @ close
            for k in np.flatnonzero(close.any(axis=1)):
                others = j[close[k]]
                labels, first = np.unique(group[others], return_index=True)
                new = labels != group[i[k]]
                if new.any():
                    ties += [(int(i[k]), int(others[f])) for f in first[new]]
                    group[np.isin(group, labels[new])] = group[i[k]]
    node = rows["node"].to_numpy()
    found = np.flatnonzero(links)
    a, b = np.array(ties, dtype=int).reshape(-1, 2).T
    return pd.concat([pd.DataFrame({"a": node[found], "b": node[found], "n": links[found]}),
                      pd.DataFrame({"a": node[a], "b": node[b], "n": 0})])


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: not null, without null or non-finite parts, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, vector: str = "embedding", id: str = "vec_id", *,
                 similarity: float = 0.95, block: int = 8192, centres: int = 64) -> DataFrame:
    """Per row: id, n_links (other rows with at least this cosine), component (the smallest id that
    links connect with it, itself included).

    Rows without a usable vector link with nothing; vectors of different lengths do not link. Rows
    with one id count as one for components. Equal vectors are compared once, whatever their number.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    distinct = stage(rows.where(usable("vector")).groupBy("vector").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    number = distinct.count()
    # The upper level of the tree: a few centres from a sample of bounded size.
    wanted = min(centres, -(-number // block))
    sample = distinct.orderBy(F.xxhash64("node")).limit(wanted).select("vector").toPandas()["vector"]
    size = max((len(v) for v in sample), default=0)
    middle = _units(sample[[len(v) == size for v in sample]]) if size else np.zeros((1, 1))

    @F.pandas_udf("centre int, apart double")
    def nearest(found: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(found), 2))
        fits = np.array([len(v) == size for v in found], dtype=bool)
        out[~fits, 0] = [-len(v) for v in found[~fits]]
        if fits.any():
            apart = _distances(_units(found[fits]), middle)
            out[fits] = np.column_stack([apart.argmin(axis=1), apart.min(axis=1)])
        return pd.DataFrame({"centre": out[:, 0].astype(np.int32), "apart": out[:, 1]})

    placed = stage(distinct.withColumn("at", nearest("vector")).select("node", "copies", "vector", "at.*"),
                   "placed-vectors")
    # One row per centre, and one per unusual vector length; the latter only meet themselves.
    groups = {r["centre"]: (-(-r["n"] // block), r["reach"]) for r in placed.groupBy("centre").agg(
        F.count(F.lit(1)).alias("n"), F.max("apart").alias("reach")).collect()}
    within = math.sqrt(2 - 2 * similarity)
    meetings = []
    for a, (parts_a, reach_a) in groups.items():
        for b, (parts_b, reach_b) in groups.items():
            far = a != b and (min(a, b) < 0 or _distances(middle[a][None], middle[b][None])[0, 0]
                              > reach_a + reach_b + within + _SLACK)
            if not far:
                meetings += [(a, parts_a, b, part) for part in range(parts_b)]
    spark = vectors.sparkSession
    meets = spark.createDataFrame(meetings, "centre int, parts int, other int, part int")
    mine = F.struct("centre", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"))
    theirs = F.struct(F.col("other").alias("centre"), "part")
    dealt = placed.join(counted(meets), "centre").select(
        "node", "copies", "vector", F.to_json(mine).alias("block"),
        F.to_json(F.least(mine, theirs)).alias("low"), F.to_json(F.greatest(mine, theirs)).alias("high"),
        (mine == theirs).alias("own"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        return _linked(part, similarity)

    found = stage(dealt.groupBy("low", "high").applyInPandas(search, f"a {kind}, b {kind}, n long"), "vector-links")
    links = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    named = (distinct.join(links, "node", "left").join(connected(found.where("n = 0").select("a", "b")), "node", "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    changed = stage(named.where("n_links > 0"), "linked-vectors")
    return rows.join(changed, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"))
