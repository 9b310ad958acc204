"""Loading raw document tables: typed read, schema check, and one clean copy per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.plans.common import output_dir
from tradeledger.schemas import DOCUMENT_TABLES, KEYS
from tradeledger.sources import read_table, run_concurrently, write_table


def document_load(spark: SparkSession, tables_dir: str, out: str | None = None,
                  tables: tuple[str, ...] = DOCUMENT_TABLES) -> DataFrame:
    """Reads every table with its declared schema (a file whose schema differs fails the
    job), writes it without exact copies (nested lines keep their order) and reports
    table_name, rows_read, distinct_rows and keys per table."""
    out = output_dir(spark, "document_load", out)
    raws = {table: read_table(spark, tables_dir, table) for table in tables}
    run_concurrently(*[
        (lambda t=table: write_table(raws[t].distinct(), f"{out}/{t}", mode="overwrite"))
        for table in tables])
    result = None
    for table in tables:
        clean = spark.read.parquet(f"{out}/{table}")
        key = F.struct(*KEYS[table])
        non_null = None
        for k in KEYS[table]:
            cond = F.col(k).isNotNull()
            non_null = cond if non_null is None else non_null & cond
        stats = raws[table].agg(F.count(F.lit(1)).cast("long").alias("rows_read")).crossJoin(
            clean.agg(F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                      F.count_distinct(F.when(non_null, key)).cast("long").alias("keys")))
        part = stats.select(F.lit(table).alias("table_name"), "rows_read", "distinct_rows", "keys")
        result = part if result is None else result.unionByName(part)
    return result
