"""Vector operators against brute force, odd vectors included."""

import numpy as np

from tradeledger.llm import covertree, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def vectors(spark, n=600, size=16):
    random = np.random.default_rng(3)
    centres = random.standard_normal((n // 6, size))
    found = np.concatenate([centres, centres[random.integers(0, 20, n - len(centres))]])
    found[len(centres):] += 0.08 * random.standard_normal((n - len(centres), size))
    found[-5:] = found[0]
    found = found.astype(np.float32)
    rows = [(i, v.tolist(), 0, "clash") for i, v in enumerate(found)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None] * size, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(1000 + i, v, 0, "") for i, v in enumerate(odd)], SCHEMA), found.astype(float)


def test_near_vectors_match_brute_force(spark):
    table, found = vectors(spark)
    units = found / np.linalg.norm(found, axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    np.fill_diagonal(close, False)
    group = np.arange(len(found))
    for _ in range(len(found)):
        least = np.where(close, group[None], len(found)).min(axis=1)
        if (least >= group).all():
            break
        group = np.minimum(group, least)
    got = {r["id"]: (r["n_links"], r["component"]) for r in covertree.near_vectors(table, block=100).collect()}
    assert {i: got[i] for i in range(len(found))} == {
        i: (int(close[i].sum()), int(group[i])) for i in range(len(found))}
    assert all(got[i] == (0, i) for i in range(1000, 1006))
    assert covertree.near_vectors(table.where("false")).count() == 0


def test_nearest_neighbours_are_found(spark):
    table, found = vectors(spark)
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), shard=200).toPandas()
    hits = 0
    for query, rows in got.groupby("query_id"):
        apart = np.sqrt(((found - found[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(len(found)), apart))[:10]
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11))
        assert np.allclose(rows["score"], apart[rows["id"]], rtol=1e-12)
        hits += len(set(best) & set(rows["id"]))
    assert got["query_id"].nunique() == 30 and hits >= 0.9 * 300
    few = neighbours.nearest(table.where("vec_id < 4"), table.where("vec_id = 0"))
    assert few.count() == 3
    assert neighbours.nearest(table.where("false"), table).count() == 0
