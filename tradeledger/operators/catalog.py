"""The item master as the other operators see it.

An SKU is *known* when it is non-empty and every stored row carrying it is the same row
(re-exported copies are harmless). An SKU loaded twice with different values is ambiguous:
postings and reports leave it out, and the uniqueness check reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tradeledger.functions import non_empty


def known_items(items: DataFrame) -> DataFrame:
    """One row per known SKU, with all its columns.

    Equality of all rows is tested with the smallest and largest whole row per SKU: one
    aggregation with map-side partial results, so a hot SKU never gathers in one task.
    """
    cols = items.columns
    per_sku = (items.where(non_empty("sku"))
               .groupBy("sku")
               .agg(F.min(F.struct(*cols)).alias("lo"), F.max(F.struct(*cols)).alias("hi")))
    return per_sku.where(F.col("lo") == F.col("hi")).select("lo.*")


def known_values(items: DataFrame, *columns: str) -> DataFrame:
    """As ``known_items``, but only sku and ``columns``. Rows are told apart by a hash of all their columns, so wide
    rows with their price history are not shuffled."""
    # A hash skips nulls, so where they are is hashed as well; the text of nested values shows it.
    parts = [part for f in items.schema for part in (
        F.col(f.name).isNull(), F.col(f.name).cast("string") if isinstance(f.dataType, ArrayType) else F.col(f.name))]
    row = F.xxhash64(*parts)
    per_sku = items.where(non_empty("sku")).groupBy("sku").agg(
        F.min(F.struct(*columns)).alias("values"), F.min(row).alias("lo"), F.max(row).alias("hi"))
    return per_sku.where(F.col("lo") == F.col("hi")).select("sku", "values.*")
