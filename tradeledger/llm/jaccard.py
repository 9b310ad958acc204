"""Documents whose word shingles overlap, and the groups that such links connect.

Comparing all documents of a large group of near copies with each other would take quadratic
time, so the search narrows down first:

1. Documents with equal sets of shingles are one from here on.
2. Of each set only the beginning in one common order is looked at. Similar sets share a known
   number of shingles there, so a set without that many shared ones has no links.
3. The others fall into groups that connect sets with enough shared shingles, and into classes of
   similar size. Each is searched by itself. For shingles that few sets have, every two sets are
   counted; the others count as if any two sets shared them. So one quoted passage does not connect
   texts that are otherwise different.
4. Within a group a set is looked up among leaders only, by the number of inverted lists it
   occurs in. Distances (1 - similarity) obey the triangle inequality, so the followers of a
   leader need a look only if the leader is less than two thresholds away.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.joins import connected, counted
from tradeledger.sources import stage

#: Shingles of up to so many sets are counted by pairs of sets.
_FEW_SETS = 8


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted hashes of the text's distinct word sequences. Words are what white space separates,
    with A to Z in lower case; a text of fewer words is one shingle, one without words has none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    width = min(words, len(codes))
    hashes = np.full(len(codes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        hashes = (hashes ^ codes[k:len(codes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return np.unique(hashes)


def _least_shared(n: int) -> int:
    """How many shingles two similar sets share at their beginnings, the smaller having ``n``."""
    return n // 10 + 1


def _beginning(hashes: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set: those that few texts have come first, then smaller hashes.
    The length leaves out so many that similar sets still share ``_least_shared`` of them."""
    n = len(hashes)
    often = np.isin(hashes, common, assume_unique=True, kind="sort")
    length = n - -(-percent * n // 100) + _least_shared(n)
    return np.concatenate([hashes[~often], hashes[often]])[:length]


def _common_shingles(texts: DataFrame, words: int, sample: int) -> np.ndarray:
    """Shingles in at least three of about ``sample`` different texts. They only steer the order,
    so a rough idea is enough and its size does not grow with the input."""
    picked = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30))
                         < F.lit(float(1 << 30) * sample / max(1, texts.count())))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame({"shingle": np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)})

    often = (picked.select("text").distinct().mapInPandas(listed, "shingle long")
             .groupBy("shingle").count().where("count >= 3").select("shingle").toPandas())
    return np.sort(often["shingle"].to_numpy(np.int64).view(np.uint64))


class _Leaders:
    """Sets that can be found by the number of elements they share with another."""

    def __init__(self) -> None:
        self.sets: list[np.ndarray] = []
        self.lists: dict[int, array] = defaultdict(lambda: array("i"))

    def add(self, hashes: np.ndarray) -> int:
        for h in hashes.tolist():
            self.lists[h].append(len(self.sets))
        self.sets.append(hashes)
        return len(self.sets) - 1

    def sharing(self, hashes: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
        """Leaders that share at least ``least`` elements, with that number."""
        lists = [np.frombuffer(self.lists[h], np.int32) for h in hashes.tolist() if h in self.lists]
        if len(lists) < least:
            return
        shared = np.bincount(np.concatenate(lists))
        # No view of the lists may be left when the caller adds to them.
        lists.clear()
        found = np.flatnonzero(shared >= least)
        yield from zip(found.tolist(), shared[found].tolist())


def similar_sets(nodes: list, sets: list[np.ndarray], percent: int) -> Iterator[tuple]:
    """Links between sets that share ``percent`` of their union: enough of them to connect
    exactly what all links would connect, in linear number."""
    group = list(range(len(nodes)))

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    def alike(shared: int, x: int, y: int, least: int) -> bool:
        return 100 * shared >= least * (len(sets[x]) + len(sets[y]) - shared)

    near = 2 * percent - 100
    leaders, followers = _Leaders(), []
    for x, hashes in enumerate(sets):
        close = [(shared, leader) for leader, shared in leaders.sharing(hashes, -(-near * len(hashes) // 100))
                 if alike(shared, x, followers[leader][0], near)]
        followed = False
        for shared, leader in close:
            first = followers[leader][0]
            if alike(shared, x, first, percent):
                if top(x) != top(first):
                    group[top(x)] = top(first)
                    yield nodes[x], nodes[first]
                if not followed:
                    followers[leader].append(x)
                    followed = True
        for _, leader in close:
            if top(x) == top(followers[leader][0]):  # and so all that follow it
                continue
            for y in followers[leader]:
                if top(x) == top(y):
                    continue
                shared = len(np.intersect1d(hashes, sets[y], assume_unique=True))
                if alike(shared, x, y, percent):
                    group[top(x)] = top(y)
                    yield nodes[x], nodes[y]
        if not followed:
            leaders.add(hashes)
            followers.append([x])


def _close_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that may be similar, by the shingles in ``rare`` that both have, if they also
    shared as many others as the one with fewer of those has (``n_often``)."""
    sets = F.sort_array(F.collect_list(F.struct("node", "n", "n_often")))
    pairs = (rare.groupBy("shingle").agg(sets.alias("sets")).select("sets", F.posexplode("sets").alias("at", "a"))
             .select("a", F.explode(F.slice("sets", F.col("at") + 2, _FEW_SETS)).alias("b"))
             .where((F.col("a.node") != F.col("b.node"))
                    & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))))
    return (pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") + F.least("a.n_often", "b.n_often") > F.floor(F.least("a.n", "b.n") / 10))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def similar_texts(docs: DataFrame, text: str = "text", id: str = "doc_id", *, words: int = 5,
                  percent: int = 80, block: int = 1_000_000, sample: int = 5_000) -> DataFrame:
    """Per row of ``docs``: id, n_shingles and component, the smallest id among the rows that
    links connect with it (itself included). Two rows link if at least ``percent`` (over 50) of
    the union of their shingles is in both.

    Every link counts: no candidate is dropped. Texts without a word, and null ones, link with
    nothing. Rows with one id are one document and their links count together; a row without an
    id has a null component. A group of more than ``block`` shingles is cut into parts, and each
    two parts are searched together, so that a task never holds more than two parts.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    kind = docs.schema[id].dataType.simpleString()
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    common = _common_shingles(texts.where(F.col("text").isNotNull()), words, sample)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch[at:at + 500]
                sets = [shingles(t, words) for t in rows["text"]]
                yield pd.DataFrame({
                    "id": rows["id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "whole": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "start": [_beginning(s, common, percent).view(np.int64) for s in sets]})

    sets = stage(texts.mapInPandas(
        describe, f"id {kind}, n_shingles long, whole binary, start array<long>"), "shingle-sets")
    filled = sets.where("n_shingles > 0 and id is not null")
    distinct = filled.groupBy("whole").agg(F.min("id").alias("node"), F.first("n_shingles").alias("n"),
                                           F.first("start").alias("start"))
    by_shingle = Window.partitionBy("shingle")
    shared = stage(
        distinct.select("node", "n", F.explode("start").alias("shingle"))
        .withColumns({"first": F.min("node").over(by_shingle), "last": F.max("node").over(by_shingle),
                      "often": F.count(F.lit(1)).over(by_shingle) > _FEW_SETS})
        .where("first != last").select("node", "n", "shingle", "often"), "shared-shingles")
    smallest = F.ceil(F.col("n") * percent / 100 - 1e-6)
    likely = stage(shared.groupBy("node", "n").agg(F.count(F.lit(1)).alias("count"), F.count_if("often").alias("n_often"))
                   .where(F.col("count") > F.floor(smallest / 10))
                   .select("node", "n", "n_often", (F.col("n_often") > F.floor(smallest / 10)).alias("by_often")),
                   "likely-similar")
    ties = stage(_close_pairs(shared.where("not often").join(counted(likely), ["node", "n"]), percent).unionByName(
        shared.where("often").join(counted(likely.where("by_often").select("node", "n")), ["node", "n"], "left_semi")
        .select(F.col("node").alias("a"), F.min("node").over(by_shingle).alias("b")).where("a != b").distinct()), "ties")
    tied = connected(ties)
    # Similar sets have similar sizes: each is searched with its own size class and the next.
    size_class = F.floor(F.log("n") / math.log(100 / percent * 1.0001)).cast("int")
    parts = Window.partitionBy("component", "size_class")
    groups = stage(
        tied.unionByName(tied.select(F.col("component").alias("node"), "component").distinct())
        .join(likely.groupBy("node").agg(F.max("n").alias("n")), "node")
        .withColumn("own_class", size_class)
        .withColumn("size_class", F.explode(F.array(F.col("own_class"), F.col("own_class") + 1)))
        .withColumns({"total": F.sum("n").over(parts), "largest": F.max("own_class").over(parts),
                      "sets": F.count(F.lit(1)).over(parts)})
        # Without a set of its own class, a group holds only what the class below searches already.
        .where("largest = size_class and sets > 1")
        .select("node", "n", "component", "size_class", F.ceil(F.col("total") / block).cast("int").alias("parts"),
                (F.col("total") <= block / 10).alias("small")), "similar-groups")
    # Small groups go to Python together, since each call takes longer than most of their searches.
    together = max(docs.sparkSession.sparkContext.defaultParallelism,
                   4 * (groups.where("small").agg(F.sum("n")).first()[0] or 0) // block)
    bunch = F.when(F.col("small"), F.pmod(F.xxhash64("component", "size_class"), F.lit(together)))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(
                hashes=[shingles(t, words).view(np.int64) for t in batch["text"]])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.sort_values("id").groupby(["component", "size_class"]):
            found += similar_sets(group["id"].tolist(), [np.asarray(h).view(np.uint64) for h in group["hashes"]], percent)
        return pd.DataFrame(found, columns=["a", "b"])

    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = groups.select(
        F.col("node").alias("id"), "component", "size_class", bunch.alias("bunch"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    members = texts.join(counted(groups.select(F.col("node").alias("id")).distinct()), "id", "left_semi") \
        .mapInPandas(hashed, f"id {kind}, hashes array<long>")
    links = (members.join(counted(pairs), "id")
             .groupBy("bunch", *[F.when(F.col("bunch").isNull(), F.col(c)) for c in ("component", "size_class")],
                      F.least("own", "other"), F.greatest("own", "other"))
             .applyInPandas(search, f"a {kind}, b {kind}"))
    linked = connected(links)
    copies = filled.groupBy("whole").agg(F.min("id").alias("node"), F.max("id").alias("last"))
    named = (copies.join(counted(linked), "node", "left")
             .select("whole", F.coalesce("component", "node").alias("component"), "last"))
    changed = stage(named.where("component != last").select("whole", "component"), "similar-texts")
    return (sets.join(counted(changed), "whole", "left")
            .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "id"))
                    .otherwise(F.col("id")).alias("component")))
