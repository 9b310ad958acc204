"""Running sums and running numbers that stay parallel when one group is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` puts a whole group into one task: a house
item carrying a third of all delivery lines, or one yearly numbering series, would run on a
single core. Here every group is cut into ordered buckets (for example the day of an event):
a small aggregate gives each bucket's total, an exclusive prefix over the bucket totals gives
each bucket's offset, and the row-level window runs per (group, bucket) only. The bucket
column must never decrease along the order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.sources import stage

_B = "__bucket"


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _attach(rows: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Joins each row to its bucket's offsets; keys compare null-safely."""
    r, o = rows.alias("__r"), offsets.alias("__o")
    cond = [F.col(f"__r.{k}").eqNullSafe(F.col(f"__o.{k}")) for k in keys]
    extra = [c for c in offsets.columns if c not in keys]
    return r.join(o, cond, "inner").select("__r.*", *[F.col(f"__o.{c}") for c in extra])


def running_sums(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                 bucket: Column | None, values: Mapping[str, Column], *,
                 inclusive: bool = True) -> DataFrame:
    """Adds one column per entry of ``values``: its sum over earlier rows of the group in
    ``order`` (and the row itself when ``inclusive``). Sums of no rows are 0.

    ``bucket=None`` runs one plain window per group; callers use it only for inputs whose
    size they have checked, where a whole group fits one task."""
    by = list(by)
    if bucket is None:
        frame = (Window.partitionBy(*by).orderBy(*_cols(order))
                 .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
        return df.select("*", *[F.coalesce(F.sum(expr).over(frame), F.lit(0)).alias(name)
                                for name, expr in values.items()])
    staged = df.withColumn(_B, bucket)
    for name, expr in values.items():
        staged = staged.withColumn(f"__v_{name}", expr)
    totals = staged.groupBy(*by, _B).agg(
        *[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in values])
    before = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, _B, *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}")
                   for n in values])
    frame = (Window.partitionBy(*by, _B).orderBy(*_cols(order))
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    inner = staged.select(
        "*", *[F.coalesce(F.sum(f"__v_{n}").over(frame), F.lit(0)).alias(f"__i_{n}")
               for n in values])
    joined = _attach(inner, offsets, [*by, _B])
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__o_{n}") + F.col(f"__i_{n}")).alias(n) for n in values])
    return out


def ranked(df: DataFrame, order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """Adds ``name``: the place of each row of the whole table in ``order``, from 1.

    The buckets are sampled ranges of the order itself, so they hold about equally many rows however
    the values are spelled or clustered. They are stored once, since a second sample could differ."""
    ranges = df.repartitionByRange(*_cols(order)).withColumn("__range", F.spark_partition_id())
    return running_numbers(stage(ranges, "ranges"), [], order, F.col("__range"), name).drop("__range")


def running_numbers(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                    bucket: Column, name: str = "n") -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... per group in ``order``, consecutive across buckets."""
    by = list(by)
    staged = df.withColumn(_B, bucket)
    counts = staged.groupBy(*by, _B).agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, _B, F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__o"))
    inner = staged.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*by, _B).orderBy(*_cols(order))))
    joined = _attach(inner, offsets, [*by, _B])
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col("__o") + F.col("__r")).cast("long").alias(name))
