"""Jobs on the links between documents, and from documents to parties."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators import links
from tradeledger.plans.common import Tables, output_dir
from tradeledger.settings import DEFAULT_SETTINGS, Settings
from tradeledger.sources import materialize, run_concurrently, write_documents

AMENDED = ("quotation", "sales_order", "purchase_order", "delivery_note", "invoice")
#: The column of each table that names a party.
PARTY_COLUMNS = {"quotation": "customer", "sales_order": "customer", "delivery_note": "customer",
                 "purchase_order": "supplier", "invoice": "entity"}


def document_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the original it was amended from, through any number of versions, and whether a newer
    version has replaced it. Reports on current documents leave the superseded ones out."""
    t = Tables(spark, tables_dir)
    return links.trace_versions(reduce(DataFrame.unionByName, [
        t.docs(table).select(F.lit(table).alias("table_name"), "name", "amended_from") for table in AMENDED]))


def purchase_invoice_match(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every purchase order with the value ordered, received and invoiced, to find orders billed above or
    below what arrived."""
    t = Tables(spark, tables_dir)
    return links.match_invoices(t.docs("purchase_order"), t.docs("invoice"), settings.fx)


def party_link_repair(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Mends links to customers and suppliers that miss their party only by case or trailing blanks. Writes the
    five document tables with the mended links, and returns every link that was not good."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "party_link_repair", out)
    kind = {table: F.lit("Supplier" if table == "purchase_order" else "Customer") for table in PARTY_COLUMNS}
    kind["invoice"] = F.when(F.col("type") == "AR", "Customer").when(F.col("type") == "AP", "Supplier")
    named = reduce(DataFrame.unionByName, [
        t.docs(table).select(F.lit(table).alias("table_name"), "name", kind[table].alias("party_type"),
                             F.col(column).alias("stored_party")).where("party_type is not null")
        for table, column in PARTY_COLUMNS.items()])
    repairs = materialize(links.repair_parties(named, t.raw("party")), f"{out}/party_links")

    def rewrite(table: str, column: str) -> None:
        mended = repairs.where((F.col("table_name") == table) & (F.col("outcome") == "repaired")) \
            .select("name", "repaired_party")
        write_documents(t.docs(table).join(mended, "name", "left")
                        .withColumn(column, F.coalesce("repaired_party", column)), out, table)

    run_concurrently(*[lambda table=table, column=column: rewrite(table, column)
                       for table, column in PARTY_COLUMNS.items()])
    return repairs
