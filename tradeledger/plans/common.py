"""Shared reading of the document tables for jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tradeledger.operators.catalog import known_items, known_values
from tradeledger.sources import once, read_table, run_dir, stage


class Tables:
    """Lazy, typed access to the tables under one folder, with copies counted once."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._raw: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_table(self.spark, self.base, table)
        return self._raw[table]

    def docs(self, table: str, where: Column | None = None) -> DataFrame:
        """Documents keyed by name, one row per name. Copies are equal rows, so ``where`` is applied
        before they are removed and reaches the scan."""
        rows = self.raw(table)
        return once(rows if where is None else rows.where(where), "name")

    def rows(self, table: str) -> DataFrame:
        """Distinct whole rows, for tables whose copies are equal rows."""
        return once(self.raw(table))

    @cached_property
    def items(self) -> DataFrame:
        """Known items, computed once per job and written under the shared checkpoint folder:
        most jobs read them several times, and the equality test over whole rows is the
        expensive part."""
        return stage(known_items(self.raw("stock_item")), "known_items")

    def item_values(self, *columns: str) -> DataFrame:
        """sku and ``columns`` of known items, not stored in between: for jobs that read them once."""
        return known_values(self.raw("stock_item"), *columns)


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out if out else run_dir(spark, job)
