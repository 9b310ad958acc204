"""The quality model, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tradeledger.llm.textquality import FEATURES, features, fit, score, train


def a_text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 60))]
    if good:
        return " ".join(words).capitalize() + "."
    return " | ".join(words) if rng.random() < 0.5 else " ".join(words[:3] * 20).upper()


def test_tables_and_pairs_learn_what_single_numbers_cannot():
    rng = np.random.default_rng(0)
    values = rng.uniform(-1, 1, size=(4000, 3))
    both = values[:, 0] * values[:, 1] > 0
    model = fit(values[:3000], both[:3000])
    assert ((model.scores(values[3000:]) > 0.5) == both[3000:]).mean() > 0.9
    assert (0, 1) in model.pairs
    single = np.abs(values[:, 2]) < 0.5
    model = fit(values[:3000], single[:3000], pairs=0)
    assert ((model.scores(values[3000:]) > 0.5) == single[3000:]).mean() > 0.95


def test_unseen_texts_are_judged(spark):
    rng = random.Random(1)
    rows = [(k, a_text(rng, k % 3 > 0), int(k % 3 > 0), "x") for k in range(900)]
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    labels = data.where("doc_id < 600").select("doc_id", "quality")
    docs = data.drop("quality")
    model = train(docs, labels)
    found = data.where("doc_id >= 600").select("quality", score("text", model).alias("p")).toPandas()
    assert ((found["p"] >= 0.5) == (found["quality"] == 1)).mean() > 0.97
    again = train(docs.repartition(7), labels)
    assert all(np.array_equal(a, b) for a, b in zip(model.tables, again.tables))


def test_odd_texts_and_labels(spark):
    for text in (None, "", " \n\t", "\ud800", "a", "字" * 3_000_000, "x " * 1_000_000):
        values = features(text)
        assert len(values) == len(FEATURES) and np.isfinite(values).all()
    docs = spark.createDataFrame([(1, None), (1, "Twice."), (2, ""), (None, "No id.")], "doc_id long, text string")
    for labels in ([], [(1, None)], [(1, 1), (1, 1), (2, 1)], [(1, 1), (2, 0)]):
        model = train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert docs.select(score("text", model).alias("p")).where(F.col("p").between(0, 1)).count() == 4
    assert docs.where("false").select(score("text", model)).count() == 0
