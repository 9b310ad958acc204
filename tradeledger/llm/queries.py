"""Jobs over a folder of tables. Each applies one operator to a whole table with the settings meant
for production and returns one row per document, page or vector."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm import (
    covertree, html, jaccard, language, lines, mixing, neighbours, packing, privacy, textquality, urls, whitening,
)
from tradeledger.sources import stage


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    return mixing.mixing_plan(_table(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenized(_table(spark, tables, "documents"), tokenizer)
    sums = stage(pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.packed(sums).withColumnRenamed("id", "doc_id")


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that earlier ones hold already."""
    return lines.drop_repeated_lines(_table(spark, tables, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard.similar_texts(_table(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document. A quarter of the documents is held out of the training, to
    measure how well unseen texts are told apart."""
    docs = _table(spark, tables, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    models = language.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify(docs, models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.accepted")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every page."""
    return html.rendered(_table(spark, tables, "pages")).select("page_id", "url", "text")


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return urls.judged(_table(spark, tables, "pages").select("page_id", "url")).drop("url")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of what has a fixed form."""
    found = privacy.personal_data(_table(spark, tables, "documents"))
    names = F.array(*[F.lit(kind) for kind in privacy.KINDS])
    formal = F.filter("spans", lambda s: s["kind"] < len(privacy.KINDS) - 1)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(n: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("long")

    counts = [number(n).alias(f"n_{kind}") for n, kind in enumerate(privacy.KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(formal), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95; the smallest id of each is kept."""
    return covertree.near_vectors(_table(spark, tables, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, tables, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The four strongest components of every embedding, uncorrelated and of unit variance."""
    return (whitening.whiten(_table(spark, tables, "embeddings")).withColumnRenamed("id", "vec_id")
            .withColumn("deviation", F.col("deviation").try_cast("long")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How good every document is. A third of the documents is held out of the training, to measure how well
    unseen texts are judged."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _table(spark, tables, "documents")
    model = textquality.train(docs, _table(spark, tables, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), textquality.score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
