"""Approximate nearest neighbours with a neighbour graph.

A neighbour of a neighbour is likely to be a neighbour. NN-descent starts with rough neighbours and
joins the graph with itself a few times, each time keeping the nearest of what it finds. A query then
walks the graph towards itself: it looks at the neighbours of the best vectors found so far until none
of them leads any closer.

The vectors are dealt over shards of bounded size, each with a graph of its own. Every query visits
every shard and the results are merged, so neither side has to fit one machine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.covertree import usable
from tradeledger.llm.joins import counted
from tradeledger.sources import stage


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


def nearest_of(vectors: np.ndarray, node: np.ndarray, other: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest candidates of each node from pairs (node, other), one row per node; a
    node with too few repeats its last."""
    key = np.unique(node.astype(np.int64) * len(vectors) + other)
    node, other = np.divmod(key, len(vectors))
    node, other = node[node != other], other[node != other]
    apart = np.empty(len(node), dtype=np.float32)
    for at in range(0, len(node), 1 << 18):
        part = slice(at, at + (1 << 18))
        difference = vectors[node[part]] - vectors[other[part]]
        apart[part] = np.einsum("ij,ij->i", difference, difference)
    order = np.lexsort((apart, node))
    node, other = node[order], other[order]
    sizes = np.bincount(node, minlength=len(vectors))
    first = np.cumsum(sizes) - sizes
    pick = first[:, None] + np.minimum(np.arange(degree), np.maximum(sizes - 1, 0)[:, None])
    none = sizes == 0
    pick[none] = 0
    found = other[pick] if len(other) else np.zeros(pick.shape, dtype=np.int64)
    found[none] = np.flatnonzero(none)[:, None]
    return found.astype(np.int32)


def first_graph(vectors: np.ndarray, degree: int, tries: int = 4, leaf: int = 64) -> np.ndarray:
    """Rough neighbours: vectors that lie close to each other along random directions."""
    random = np.random.default_rng(0)
    nodes, others = [], []
    for _ in range(tries):
        parts = [np.arange(len(vectors))]
        while len(parts[0]) > leaf:
            halves = []
            for part in parts:
                along = vectors[part] @ random.standard_normal(vectors.shape[1]).astype(np.float32)
                halves += np.array_split(part[np.argsort(along, kind="stable")], 2)
            parts = halves
        for part in parts:
            nodes.append(np.repeat(part, len(part)))
            others.append(np.tile(part, len(part)))
    return nearest_of(vectors, np.concatenate(nodes), np.concatenate(others), degree)


def walk(vectors: np.ndarray, graph: np.ndarray, query: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """Greedy search: the ``beam`` nearest vectors found, when the neighbours of all of them are known."""
    seen = np.zeros(len(vectors), dtype=bool)
    open_ = np.zeros(len(vectors), dtype=bool)
    new = np.unique(start)
    best, apart = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.float32)
    while len(new):
        seen[new] = open_[new] = True
        difference = vectors[new] - query
        best = np.concatenate([best, new])
        apart = np.concatenate([apart, np.einsum("ij,ij->i", difference, difference)])
        if len(best) > beam:
            keep = np.argpartition(apart, beam - 1)[:beam]
            best, apart = best[keep], apart[keep]
        waiting = np.flatnonzero(open_[best])
        nearest = best[waiting[np.argsort(apart[waiting])[:max(16, beam // 8)]]]
        open_[nearest] = False
        new = np.unique(graph[nearest])
        new = new[~seen[new]]
        while not len(new) and open_[best].any():
            rest = best[open_[best]]
            open_[rest] = False
            new = np.unique(graph[rest])
            new = new[~seen[new]]
    return best


def neighbour_graph(shards: DataFrame, *, degree: int = 20, rounds: int = 3) -> DataFrame:
    """NN-descent: (shard, node, near) with the nodes of the nearest vectors found, by distance.

    ``shards`` is a stored table (shard, node, vector) with nodes numbered from 0 in each shard. A
    round joins every node, by its links in either direction, with its neighbours' neighbours."""
    schema = "shard long, node int, near array<int>"

    def result(shard: int, near: np.ndarray) -> pa.Table:
        flat = pa.array(near.ravel(), pa.int32())
        lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32), flat)
        return pa.table({"shard": np.full(len(near), shard), "node": np.arange(len(near), dtype=np.int32), "near": lists})

    def ordered(rows: pa.Table) -> np.ndarray:
        return _matrix(rows["vector"], np.float32)[np.argsort(rows["node"].to_numpy())]

    def begin(rows: pa.Table) -> pa.Table:
        return result(rows["shard"][0].as_py(), first_graph(ordered(rows), degree))

    def refine(rows: pa.Table, found: pa.Table) -> pa.Table:
        near = _matrix(found["near"], np.int64)
        node = np.repeat(found["node"].to_numpy(), near.shape[1])
        return result(rows["shard"][0].as_py(), nearest_of(ordered(rows), node, near.ravel(), degree))

    graph = stage(shards.groupBy("shard").applyInArrow(begin, schema), "neighbours")
    for _ in range(rounds):
        links = graph.select("shard", "node", F.explode("near").alias("via"))
        either = links.union(links.select("shard", F.col("via").alias("node"), F.col("node").alias("via"))).distinct()
        further = either.join(graph.select("shard", F.col("node").alias("via"), "near"), ["shard", "via"]) \
            .select("shard", "node", "near").union(graph)
        graph = stage(shards.groupBy("shard").cogroup(further.groupBy("shard")).applyInArrow(refine, schema),
                      "neighbours")
    return graph


def nearest(vectors: DataFrame, queries: DataFrame, vector: str = "embedding", id: str = "vec_id", *,
            k: int = 10, shard: int = 8192, query_block: int = 10_000, degree: int = 20, rounds: int = 3,
            beam: int = 320) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries`` (same columns), by
    Euclidean distance: query_id, rank (from 1), id, score.

    A row with the query's own id is no candidate. Equal distances go by the smaller id. Rows without
    a usable vector, without an id, or with another length than most take no part.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
                .where(F.col("id").isNotNull() & usable("vector")))

    kind = vectors.schema[id].dataType.simpleString()
    rows = clean(vectors)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == usual["size"])
    # Of equal vectors only the smallest ids can be among the nearest; k + 1, as one may be the query.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = stage(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("vector")
                     .agg(F.array_sort(F.collect_list("id")).alias("ids")), "distinct-vectors")
    parts = -(-distinct.count() // shard)
    number = F.row_number().over(Window.partitionBy("shard").orderBy(F.element_at("ids", 1))) - 1
    shards = stage(distinct.withColumn("shard", F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(parts)))
                   .withColumn("node", number.cast("int")), "vector-shards")
    graph = neighbour_graph(shards.select("shard", "node", "vector"), degree=degree, rounds=rounds)

    asked = stage(clean(queries).where(F.size("vector") == usual["size"]).distinct(), "vector-queries")
    blocks = max(1, -(-asked.count() // query_block))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    index = shards.join(graph, ["shard", "node"]).select("shard", every_block, "node", "vector", "ids", "near")
    visits = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("shard"),
                          F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                          F.col("id").alias("query_id"), F.col("vector").alias("query"))

    def search(points: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(points) and len(wanted):
            points = points.sort_values("node")
            exact = np.stack(points["vector"].to_numpy()).astype(np.float64)
            near = np.stack(points["near"].to_numpy())
            rough, ids = exact.astype(np.float32), points["ids"].tolist()
            start = np.linspace(0, len(points) - 1, min(len(points), beam)).astype(int)
            for query_id, query in zip(wanted["query_id"], wanted["query"]):
                query = np.asarray(query, dtype=np.float64)
                found = walk(rough, near, query.astype(np.float32), start, beam)
                apart = np.sqrt(((exact[found] - query) ** 2).sum(axis=1))
                best = sorted((d, i) for d, at in zip(apart.tolist(), found.tolist()) for i in ids[at] if i != query_id)
                out += [(query_id, i, d) for d, i in best[:k]]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    found = (index.groupBy("shard", "block").cogroup(visits.groupBy("shard", "block"))
             .applyInPandas(search, f"query_id {kind}, id {kind}, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
