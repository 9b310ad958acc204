"""Data-quality jobs: single checks, party intake and the full audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators import quality
from tradeledger.plans.common import Tables, output_dir
from tradeledger.schemas import LINE_TABLES, PARTY_TYPES
from tradeledger.sources import materialize, run_concurrently, write_table

SCHEMA_CHECKED = ("party", "quotation", "sales_order", "purchase_order", "delivery_note",
                  "invoice", "customs_gap")


def check_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = None
    for table in LINE_TABLES:
        part = quality.check_lines(t.raw(table), table)
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "name", "idx", "rule", "severity").distinct()


def warn_missing_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    pos = Tables(spark, tables_dir).raw("purchase_order")
    return quality.warn_missing_invoice(pos).select("name", F.col("value").alias("status"),
                                                    "rule", "severity").distinct()


def _schema_violations(t: Tables) -> DataFrame:
    out = None
    for table in SCHEMA_CHECKED:
        part = quality.check_schema(t.raw(table), table)
        out = part if out is None else out.unionByName(part)
    return out


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _schema_violations(Tables(spark, tables_dir))
    return v.select("table_name", "name", "rule", "field", "severity").distinct()


def duplicate_supplementary(spark: SparkSession, tables_dir: str) -> DataFrame:
    pos = Tables(spark, tables_dir).docs("purchase_order", F.col("is_supplementary"))
    return quality.duplicate_supplementary(pos, pos)


def _link_tables(t: Tables) -> dict[str, DataFrame]:
    """Raw tables for link checks; copies give equal violation rows, removed afterwards."""
    return {name: t.raw(name) for name in ("quotation", "sales_order", "purchase_order",
                                            "delivery_note", "shipment", "customs_gap", "party",
                                            "stock_item")}


def check_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = quality.check_links(_link_tables(Tables(spark, tables_dir)))
    return v.select("table_name", "name", "idx", "field", "value")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_unique({"stock_item": t.raw("stock_item"), "party": t.raw("party"),
                                 "customs_gap": t.raw("customs_gap")})


def party_intake(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One row per (party_type, name) with e-mail check and duplicate flag; writes the party
    master and reports duplicate names and malformed e-mail addresses."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "party_intake", out)
    rows = t.rows("party")
    cols = rows.columns
    per_key = rows.groupBy("party_type", "name").agg(
        F.min(F.struct(*cols)).alias("r"), F.count(F.lit(1)).alias("__n"))
    email = F.col("r.email")
    master = per_key.select(
        "name", "party_type", F.col("r.country").alias("country"),
        F.when(email.isNull(), F.lit(None).cast("boolean"))
         .otherwise(email.rlike(quality.EMAIL_PATTERN)).alias("email_ok"),
        (F.col("__n") > 1).alias("duplicate"),
        *[F.col(f"r.{c}").alias(c) for c in cols if c not in ("name", "party_type", "country")])
    master = materialize(master, f"{out}/party")
    write_table(quality.duplicate_parties(rows), f"{out}/duplicate_names")
    bad_email = rows.where(F.col("email").isNotNull() & ~F.col("email").rlike(quality.EMAIL_PATTERN))
    write_table(quality.violations(bad_email, "party", rule="email", field="email",
                                   value=F.col("email")), f"{out}/malformed_email")
    return master.select("name", "party_type", "country", "email_ok", "duplicate")


def party_duplicates_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and supplier names, wherever they are used, that differ only by case or trailing
    blanks: party_type, name, match_key and whether the party master has exactly that name."""
    t = Tables(spark, tables_dir)

    def names(table: str, column: str, kind: Column, in_party: bool = False) -> DataFrame:
        return t.raw(table).select(kind.alias("party_type"), F.col(column).alias("name"),
                                   F.lit(in_party).alias("in_party"))

    used = names("party", "name", F.col("party_type"), True)
    for table in ("quotation", "sales_order", "delivery_note"):
        used = used.unionByName(names(table, "customer", F.lit("Customer")))
    for table in ("purchase_order", "stock_item"):
        used = used.unionByName(names(table, "supplier", F.lit("Supplier")))
    used = used.unionByName(names("invoice", "entity", F.when(F.col("type") == "AR", "Customer")
                                  .when(F.col("type") == "AP", "Supplier")))
    spelled = (used.where(F.col("party_type").isin(*PARTY_TYPES) & F.col("name").isNotNull())
               .groupBy("party_type", "name").agg(F.max("in_party").alias("in_party"))
               .withColumn("match_key", F.rtrim(F.lower("name"))))
    shared = spelled.groupBy("party_type", "match_key").count().where("count > 1").drop("count")
    return spelled.join(shared, ["party_type", "match_key"], "left_semi").select(
        "party_type", "name", "match_key", "in_party")


def data_quality_audit(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every schema, line, link, uniqueness and business check over all document tables, as
    one violation table: table_name, name, idx, field, rule, severity, value. The checks run
    as concurrent jobs, each writing its part; the parts are read back as one table."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "data_quality_audit", out)
    parts = [_schema_violations(t), quality.check_links(_link_tables(t))]
    for table in LINE_TABLES:
        parts.append(quality.check_lines(t.raw(table), table))
    parts.append(quality.check_price_history(t.raw("stock_item")).select(
        F.lit("stock_item").alias("table_name"), F.col("sku").alias("name"),
        F.col("idx").cast("int").alias("idx"), F.lit("price_history").alias("field"), "rule",
        "severity", F.lit(None).cast("string").alias("value")))
    parts.append(quality.check_delivery_orders(t.raw("delivery_note")))
    parts.append(quality.warn_missing_invoice(t.raw("purchase_order")))
    dup = quality.check_unique({"stock_item": t.raw("stock_item"), "party": t.raw("party"),
                                "customs_gap": t.raw("customs_gap")})
    parts.append(dup.select("table_name", F.col("key").alias("name"),
                            F.lit(None).cast("int").alias("idx"), F.lit("key").alias("field"),
                            F.lit("duplicate_key").alias("rule"), F.lit("error").alias("severity"),
                            F.col("rows").cast("string").alias("value")))
    pos = t.docs("purchase_order")
    parts.append(quality.duplicate_supplementary(pos, pos).select(
        F.lit("purchase_order").alias("table_name"), "name", F.lit(None).cast("int").alias("idx"),
        F.lit("parent_po").alias("field"), F.lit("duplicate_supplementary").alias("rule"),
        F.lit("error").alias("severity"), F.col("conflicting_po").alias("value")))
    links = quality.resolve_invoice_links(t.docs("invoice"), t.raw("party"), pos,
                                          t.docs("sales_order"))
    parts.append(quality.violations(links.where(~F.col("entity_found")), "invoice",
                                    rule="unresolved_entity", field="entity",
                                    value=F.col("entity")))
    parts.append(quality.violations(links.where(~F.col("related_order_found")), "invoice",
                                    rule="unresolved_related_order", field="related_order",
                                    value=F.col("related_order")))
    parts.append(quality.violations(
        t.raw("customs_declaration").where(F.coalesce(F.col("quantity") <= 0, F.lit(True))),
        "customs_declaration", rule="quantity_not_positive", field="quantity",
        value=F.col("quantity")))
    parts.append(quality.missing_links(t.raw("customs_declaration"), "customs_declaration",
                                       "product", t.raw("stock_item").select(
                                           F.col("sku").alias("key"))))
    run_concurrently(*[
        (lambda i=i, p=p: write_table(p.select(*quality.VIOLATION_COLUMNS), f"{out}/parts/{i:02d}"))
        for i, p in enumerate(parts)])
    return spark.read.parquet(*[f"{out}/parts/{i:02d}" for i in range(len(parts))]).distinct()
