"""Customs gaps: quantities still to be declared by a deadline, and their reconciliation.

First-in first-out reconciliation fills each product's open gaps, earliest deadline first,
from its unallocated declarations, earliest first. Both sides are laid on one quantity axis
by running sums; gap g and declaration d share the overlap of their intervals. Rather than
joining every gap of a product with every declaration of it (quadratic for a busy product),
the interval ends of both sides are merged as breakpoints: each breakpoint names exactly one
(gap, declaration) pair, found by counting the ends below it, so the work is linear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import blank, dec, non_empty, nz
from tradeledger.operators.ordered import running_sums
from tradeledger.sources.sinks import stage

# Number of quantity buckets per product on the merged axis: the running counts of a busy
# product are spread over up to this many tasks.
AXIS_BUCKETS = 1024


def open_qty() -> Column:
    return dec(nz("gap_qty") - nz("resolved_qty"))


def unresolved() -> Column:
    return F.col("status").isNull() | (F.col("status") != "Resolved")


def prepare_gaps(gaps: DataFrame, items: DataFrame, as_of: dt.date,
                 deadline_days: int = 30) -> DataFrame:
    """Fills general_name from the product's customs_name (known items only), a missing
    deadline with ``as_of + deadline_days``, resolved_qty 0 and status Pending; flags
    duplicate (product, shipment, po) keys. ``gaps`` must hold one row per name."""
    names = items.select(F.col("sku").alias("__sku"), F.col("customs_name").alias("__cn"))
    joined = gaps.join(names, gaps["product"] == names["__sku"], "left")
    key = Window.partitionBy("product", "shipment", "po")
    return joined.select(
        *[c for c in gaps.columns if c not in ("general_name", "deadline", "resolved_qty",
                                                "status")],
        F.when(blank("general_name"), F.col("__cn")).otherwise(F.col("general_name"))
         .alias("general_name"),
        F.coalesce(F.col("deadline"), F.date_add(F.lit(as_of), deadline_days)).alias("deadline"),
        F.coalesce(F.col("resolved_qty"), F.lit(0).cast("decimal(18,6)")).alias("resolved_qty"),
        F.coalesce(F.col("status"), F.lit("Pending")).alias("status"),
        (F.min("name").over(key) != F.max("name").over(key)).alias("duplicate_key"))


def open_gaps(gaps: DataFrame, as_of: dt.date, deadline_days: int = 30) -> DataFrame:
    """Gaps that can still receive: unresolved with open quantity above 0; a missing
    deadline counts as ``as_of + deadline_days``."""
    return (gaps.where(unresolved())
            .withColumn("open_qty", open_qty())
            .where(F.col("open_qty") > 0)
            .withColumn("deadline",
                        F.coalesce(F.col("deadline"), F.date_add(F.lit(as_of), deadline_days))))


def positive_declarations(decls: DataFrame) -> DataFrame:
    return decls.where(F.col("quantity") > 0)


def fifo_allocate(gaps: DataFrame, decls: DataFrame) -> DataFrame:
    """Allocations of declared quantity to open gaps, first in first out per product.

    ``gaps``: open gaps (name, product, deadline, open_qty). ``decls``: positive declarations
    (name, product, date, quantity), one row per name. Returns gap, declaration, product,
    quantity, plus the declaration's position (``decl_rank``) in its product's order.
    """
    g = running_sums(gaps.select("name", "product", "deadline", "open_qty"), ["product"],
                     ["deadline", "name"], F.col("deadline"),
                     {"g_end": F.col("open_qty"), "g_rank": F.lit(1)})
    d = running_sums(decls.select("name", "product", "date", "quantity"), ["product"],
                     ["date", "name"], F.col("date"),
                     {"d_end": F.col("quantity"), "d_rank": F.lit(1)})
    g, d = stage(g, "gap_axis"), stage(d, "declaration_axis")
    limit = (g.groupBy("product").agg(F.max("g_end").alias("__tg"))
             .join(d.groupBy("product").agg(F.max("d_end").alias("__td")), "product")
             .select("product", F.least("__tg", "__td").alias("__limit")))
    ends = (g.select("product", F.col("g_end").alias("pos"), F.lit(1).alias("is_g"),
                     F.lit(0).alias("is_d"))
            .unionByName(d.select("product", F.col("d_end").alias("pos"), F.lit(0).alias("is_g"),
                                  F.lit(1).alias("is_d"))))
    points = (ends.join(limit, "product").where(F.col("pos") <= F.col("__limit"))
              .groupBy("product", "pos", "__limit")
              .agg(F.sum("is_g").alias("n_g"), F.sum("is_d").alias("n_d")))
    axis_bucket = F.floor(F.col("pos") * AXIS_BUCKETS / F.col("__limit"))
    counted = running_sums(points, ["product"], ["pos"], axis_bucket,
                           {"c_g": F.col("n_g"), "c_d": F.col("n_d")})
    pairs = counted.select("product", (F.col("c_g") - F.col("n_g") + 1).alias("g_rank"),
                           (F.col("c_d") - F.col("n_d") + 1).alias("d_rank"))
    gg = g.select("product", "g_rank", F.col("name").alias("gap"), "g_end",
                  (F.col("g_end") - F.col("open_qty")).alias("g_start"))
    dd = d.select("product", "d_rank", F.col("name").alias("declaration"), "d_end",
                  (F.col("d_end") - F.col("quantity")).alias("d_start"))
    joined = pairs.join(gg, ["product", "g_rank"]).join(dd, ["product", "d_rank"])
    qty = F.least("g_end", "d_end") - F.greatest("g_start", "d_start")
    return joined.select("gap", "declaration", "product", dec(qty).alias("quantity"),
                         F.col("d_rank").alias("decl_rank")).where(F.col("quantity") > 0)


def fifo_reconcile(gaps: DataFrame, allocations: DataFrame) -> DataFrame:
    """Open gaps after reconciliation: name, product, resolved_qty, status, resolution_ref.

    ``gaps`` are the open gaps given to :func:`fifo_allocate`, with their stored columns.
    """
    received = allocations.groupBy(F.col("gap").alias("name")).agg(
        F.sum("quantity").alias("__got"),
        F.max_by("declaration", "decl_rank").alias("__ref"))
    joined = gaps.join(received, "name", "left")
    resolved = dec(nz("resolved_qty") + nz("__got"))
    status = (F.when(resolved >= F.col("gap_qty"), F.lit("Resolved"))
              .when(resolved > 0, F.lit("Partial")).otherwise(F.lit("Pending")))
    return joined.select("name", "product", resolved.alias("resolved_qty"), status.alias("status"),
                         F.coalesce(F.col("__ref"), F.col("resolution_ref")).alias("resolution_ref"))


def merge_reconciled(gaps: DataFrame, updated: DataFrame) -> DataFrame:
    """The whole gap table ``gaps`` with the changes that :func:`fifo_reconcile` made to the open ones."""
    changes = updated.select("name", F.col("resolved_qty").alias("__r"), F.col("status").alias("__s"),
                             F.col("resolution_ref").alias("__ref"))
    return (gaps.join(changes, "name", "left")
            .withColumns({"resolved_qty": F.coalesce(F.col("__r").cast("decimal(18,6)"), F.col("resolved_qty")),
                          "status": F.coalesce("__s", "status"),
                          "resolution_ref": F.coalesce("__ref", "resolution_ref")})
            .drop("__r", "__s", "__ref"))


def remaining_declarations(decls: DataFrame, allocations: DataFrame) -> DataFrame:
    """Declarations with the quantity they still hold after the allocations."""
    used = allocations.groupBy(F.col("declaration").alias("name")).agg(
        F.sum("quantity").alias("__used"))
    out = decls.join(used, "name", "left").withColumn(
        "quantity", (F.col("quantity") - nz("__used")).cast("decimal(18,6)")).drop("__used")
    return out.where(F.col("quantity") > 0)


def fifo_ready_count(gaps: DataFrame, decls: DataFrame) -> DataFrame:
    """ready: products with both an open gap and a positive declaration."""
    gp = gaps.where(unresolved() & (open_qty() > 0)).select("product").distinct()
    dp = positive_declarations(decls).select("product").distinct()
    return gp.join(dp, "product", "inner").agg(F.count(F.lit(1)).cast("long").alias("ready"))


def days_left(as_of: dt.date) -> Column:
    return F.datediff(F.col("deadline"), F.lit(as_of)).cast("int")


def near_expiry(as_of: dt.date, days: int = 7) -> Column:
    return (unresolved() & F.col("deadline").isNotNull()
            & (F.col("deadline") < F.date_add(F.lit(as_of), days)))


def expiring_gaps(gaps: DataFrame, as_of: dt.date, days: int = 7, limit: int = 5) -> DataFrame:
    """The ``limit`` gaps nearest to or past their deadline: rank, name, display_name,
    deadline, open_qty, days_left, label. A distributed top-k: each task keeps ``limit``."""
    near = gaps.where(near_expiry(as_of, days))
    top = near.orderBy("deadline", "name").limit(limit)
    left = days_left(as_of)
    return top.select(
        F.row_number().over(Window.orderBy("deadline", "name")).cast("int").alias("rank"),
        "name",
        F.when(non_empty("general_name"), F.col("general_name")).otherwise(F.col("name"))
         .alias("display_name"),
        "deadline", open_qty().alias("open_qty"), left.alias("days_left"),
        F.when(left < 0, F.lit("Expired")).otherwise(F.concat(left.cast("string"), F.lit("d left")))
         .alias("label"))


def age_bucket(left: Column) -> Column:
    return (F.when(left < 0, F.lit("expired")).when(left <= 6, F.lit("0-6"))
            .when(left <= 30, F.lit("7-30")).when(left.isNotNull(), F.lit("over 30")))


def gap_aging(gaps: DataFrame, as_of: dt.date) -> DataFrame:
    """Every unresolved gap: name, product, open_qty, deadline, days_left, bucket."""
    left = days_left(as_of)
    return gaps.where(unresolved()).select(
        "name", "product", open_qty().alias("open_qty"), "deadline", left.alias("days_left"),
        age_bucket(left).alias("bucket"))


def customs_gap_summary(gaps: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: total, open_qty, near_expiry, last_resolved, severity."""
    agg = gaps.agg(
        F.count_if(unresolved()).cast("long").alias("total"),
        dec(F.coalesce(F.sum(F.when(unresolved(), open_qty())), F.lit(0))).alias("open_qty"),
        F.count_if(near_expiry(as_of)).cast("long").alias("near_expiry"),
        F.max(F.when(F.col("status") == "Resolved", F.col("modified"))).alias("last_resolved"))
    sev = (F.when(F.col("total") == 0, F.lit("ok")).when(F.col("near_expiry") > 0, F.lit("critical"))
           .when(F.col("total") > 10, F.lit("high")).otherwise(F.lit("medium")))
    return agg.withColumn("severity", sev)
