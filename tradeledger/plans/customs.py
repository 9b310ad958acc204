"""Customs jobs: gap intake, first-in first-out reconciliation, expiry and ageing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions import dec
from tradeledger.operators import customs, quality
from tradeledger.plans.common import Tables, output_dir
from tradeledger.settings import AS_OF, DEFAULT_SETTINGS, Settings
from tradeledger.sources import materialize, stage, write_documents, write_table


def _prepared(t: Tables, as_of: dt.date, settings: Settings) -> DataFrame:
    return customs.prepare_gaps(t.docs("customs_gap"), t.items, as_of,
                                settings.default_gap_deadline_days)


def customs_gap_intake(spark: SparkSession, tables_dir: str, out: str | None = None,
                       as_of: dt.date = AS_OF, settings: Settings = DEFAULT_SETTINGS
                       ) -> DataFrame:
    """Prepares incoming gaps, writes them and reports duplicate gap keys."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "customs_gap_intake", out)
    prepared = materialize(_prepared(t, as_of, settings), f"{out}/prepared")
    write_documents(prepared, out, "customs_gap")
    write_table(quality.duplicate_gap_keys(t.raw("customs_gap")), f"{out}/duplicate_keys")
    return prepared.select("name", "product", "general_name", "deadline",
                           dec("resolved_qty").alias("resolved_qty"), "status", "duplicate_key")


def _reconcile(gaps: DataFrame, decls: DataFrame, as_of: dt.date, deadline_days: int):
    open_ = stage(customs.open_gaps(gaps, as_of, deadline_days), "open_gaps")
    positive = customs.positive_declarations(decls)
    allocations = stage(customs.fifo_allocate(open_, positive), "allocations")
    updated = customs.fifo_reconcile(open_, allocations)
    return allocations, updated, positive


def fifo_allocations(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = Tables(spark, tables_dir)
    alloc, _, _ = _reconcile(t.docs("customs_gap", customs.unresolved()), t.docs("customs_declaration"), as_of,
                             settings.default_gap_deadline_days)
    return alloc.select("gap", "declaration", "product", "quantity")


def fifo_reconciliation(spark: SparkSession, tables_dir: str, out: str | None = None,
                        as_of: dt.date = AS_OF, settings: Settings = DEFAULT_SETTINGS
                        ) -> DataFrame:
    """Reconciles open gaps with declarations; writes allocations, the gap table with its
    changes and the declaration quantity left, both as input for the next run. Returns the updated open gaps."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "fifo_reconciliation", out)
    alloc, updated, positive = _reconcile(t.docs("customs_gap", customs.unresolved()), t.docs("customs_declaration"),
                                          as_of, settings.default_gap_deadline_days)
    write_table(alloc.drop("decl_rank"), f"{out}/allocations")
    write_documents(customs.remaining_declarations(positive, alloc), out, "customs_declaration")
    updated = materialize(updated, f"{out}/changes")
    write_documents(customs.merge_reconciled(t.docs("customs_gap"), updated), out, "customs_gap")
    return updated


def fifo_ready_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customs.fifo_ready_count(t.raw("customs_gap"), t.raw("customs_declaration"))


def expiring_gaps(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return customs.expiring_gaps(
        Tables(spark, tables_dir).docs("customs_gap", customs.near_expiry(as_of)), as_of)


def customs_gap_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF
                        ) -> DataFrame:
    return customs.customs_gap_summary(Tables(spark, tables_dir).docs("customs_gap"), as_of)


def gap_aging_report(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF
                     ) -> DataFrame:
    return customs.gap_aging(Tables(spark, tables_dir).docs("customs_gap", customs.unresolved()), as_of)


def customs_compliance_run(spark: SparkSession, tables_dir: str, out: str | None = None,
                           as_of: dt.date = AS_OF, settings: Settings = DEFAULT_SETTINGS
                           ) -> DataFrame:
    """Nightly run: prepare gaps, reconcile them first-in first-out, age what stays open.
    Writes the prepared gaps, allocations, updated gaps and the ageing report."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "customs_compliance_run", out)
    prepared = materialize(_prepared(t, as_of, settings), f"{out}/prepared_gaps")
    alloc, updated, _ = _reconcile(prepared, t.docs("customs_declaration"), as_of,
                                   settings.default_gap_deadline_days)
    write_table(alloc.drop("decl_rank"), f"{out}/allocations")
    gaps = materialize(customs.merge_reconciled(prepared, updated), f"{out}/customs_gap")
    return materialize(customs.gap_aging(gaps, as_of), f"{out}/gap_aging")
