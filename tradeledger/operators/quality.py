"""Data-quality checks. Each returns violation rows instead of stopping at the first failure.

The common shape is ``table_name, name, idx, field, rule, severity, value``; ``idx`` is the
line number for line-level rules and null otherwise. Link checks are anti-joins against the
distinct target keys, so the probe side stays small and hot link values are handled by
adaptive skew splitting instead of gathering in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions import blank, is_true, non_empty
from tradeledger.operators.documents import derive_invoice_types
from tradeledger.schemas import INVOICE_TYPES, PARTY_TYPES, STATUS_DOMAINS

EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

VIOLATION_COLUMNS = ["table_name", "name", "idx", "field", "rule", "severity", "value"]


def violations(df: DataFrame, table: str, *, rule: str, field: str | None,
               severity: str = "error", idx: Column | None = None,
               value: Column | None = None, name: str | Column = "name") -> DataFrame:
    """Shapes failing rows into the violation schema."""
    n = F.col(name) if isinstance(name, str) else name
    return df.select(
        F.lit(table).alias("table_name"), n.cast("string").alias("name"),
        (idx if idx is not None else F.lit(None)).cast("int").alias("idx"),
        F.lit(field).cast("string").alias("field"), F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bad_quantity(q: Column) -> Column:
    return q.isNull() | (q <= 0)


def check_lines(docs: DataFrame, table: str) -> DataFrame:
    """Line rules: quantity must be above 0 (null fails); a unit price must not be negative
    (null and 0 pass). Delivery lines carry no price. Runs on the nested array in place."""
    priced = table != "delivery_note"
    frames = []
    flat = docs.select("name", F.inline(F.filter(
        "lines", lambda l: bad_quantity(l["quantity"]) | (l["unit_price"] < 0 if priced
                                                          else F.lit(False)))))
    frames.append(violations(flat.where(bad_quantity(F.col("quantity"))), table,
                             rule="quantity_not_positive", field="quantity", idx=F.col("idx"),
                             value=F.col("quantity")))
    if priced:
        frames.append(violations(flat.where(F.col("unit_price") < 0), table,
                                 rule="negative_price", field="unit_price", idx=F.col("idx"),
                                 value=F.col("unit_price")))
    return _union(frames)


def check_price_history(items: DataFrame) -> DataFrame:
    """Price-history entries with a negative THB price, or a negative rate (0 and null pass).
    Returns sku, idx, rule, severity, one row per failing (sku, idx, rule)."""
    entries = (items.where(non_empty("sku"))
               .select("sku", F.explode(F.filter(
                   "price_history", lambda e: (e["thb_unit_price"] < 0) | (e["exchange_rate"] < 0)))
                   .alias("e")))
    rules = entries.select(
        "sku", F.col("e.idx").alias("idx"),
        F.explode(F.array_compact(F.array(
            F.when(F.col("e.thb_unit_price") < 0, F.lit("negative_price")),
            F.when(F.col("e.exchange_rate") < 0, F.lit("negative_rate"))))).alias("rule"))
    return rules.distinct().withColumn("severity", F.lit("error"))


def check_delivery_orders(notes: DataFrame) -> DataFrame:
    """Notes that are not provisional need a sales order."""
    need = notes.where(~is_true("is_provisional") & blank("sales_order"))
    return violations(need, "delivery_note", rule="sales_order_required", field="sales_order")


def warn_missing_invoice(pos: DataFrame) -> DataFrame:
    """Shipped or received purchase orders without an invoice: a warning that never blocks."""
    miss = pos.where(F.col("status").isin("Shipped", "Received") & blank("invoice_id"))
    return violations(miss, "purchase_order", rule="missing_invoice", field="invoice_id",
                      severity="warning", value=F.col("status"))


# Required fields per table, checked as null or empty.
REQUIRED: dict[str, tuple[str, ...]] = {
    "party": ("name",),
    "quotation": ("customer",),
    "sales_order": ("customer",),
    "purchase_order": ("supplier", "currency"),
    "delivery_note": ("customer",),
    "invoice": ("type", "entity"),
    "customs_gap": ("product", "shipment", "po", "general_name", "deadline", "gap_qty"),
}
NEEDS_LINES = ("quotation", "sales_order", "delivery_note")


def _missing(df: DataFrame, c: str) -> Column:
    return blank(c) if df.schema[c].dataType.simpleString() == "string" else F.col(c).isNull()


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Required fields, status and type domains, e-mail form and required lines.

    One pass over the table: every rule of a row becomes an element of an array that is
    exploded, so the table is scanned once whatever the number of rules.
    """
    checks: list[Column] = []

    def rule(cond: Column, rule_name: str, field: str) -> None:
        checks.append(F.when(cond, F.struct(F.lit(rule_name).alias("rule"),
                                            F.lit(field).alias("field"))))

    for c in REQUIRED.get(table, ()):
        rule(_missing(df, c), "required", c)
    if table in STATUS_DOMAINS:
        rule(F.col("status").isNotNull() & ~F.col("status").isin(*STATUS_DOMAINS[table]),
             "domain", "status")
    if table == "invoice":
        rule(F.col("type").isNotNull() & ~F.col("type").isin(*INVOICE_TYPES), "domain", "type")
    if table == "party":
        rule(F.col("email").isNotNull() & ~F.col("email").rlike(EMAIL_PATTERN), "email", "email")
    if table in NEEDS_LINES:
        rule(F.coalesce(F.size("lines") == 0, F.lit(True)), "no_lines", "lines")
    if not checks:
        raise ValueError(f"no schema rules for {table}")
    failing = df.select("name", F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return failing.select(
        F.lit(table).alias("table_name"), F.col("name"), F.lit(None).cast("int").alias("idx"),
        F.col("v.field").alias("field"), F.col("v.rule").alias("rule"),
        F.lit("error").alias("severity"), F.lit(None).cast("string").alias("value"))


def missing_links(src: DataFrame, table: str, field: str, targets: DataFrame, *,
                  target_key: str = "key", idx: Column | None = None,
                  name: str = "name") -> DataFrame:
    """Rows of ``src`` whose non-empty ``field`` has no equal value in ``targets``."""
    probe = src.where(non_empty(field))
    keys = targets.select(F.col(target_key).alias("__key")).distinct()
    broken = probe.join(keys, probe[field] == keys["__key"], "left_anti")
    return violations(broken, table, rule="missing_link", field=field, idx=idx,
                      value=F.col(field), name=name)


# Declared links: (table, field, target). Targets name a document table, a party type or
# the item master.
LINKS: tuple[tuple[str, str, str], ...] = (
    ("quotation", "customer", "Customer"),
    ("sales_order", "customer", "Customer"),
    ("delivery_note", "customer", "Customer"),
    ("purchase_order", "supplier", "Supplier"),
    ("sales_order", "quote", "quotation"),
    ("delivery_note", "sales_order", "sales_order"),
    ("purchase_order", "parent_po", "purchase_order"),
    ("quotation", "amended_from", "quotation"),
    ("sales_order", "amended_from", "sales_order"),
    ("purchase_order", "amended_from", "purchase_order"),
    ("delivery_note", "amended_from", "delivery_note"),
    ("customs_gap", "product", "stock_item"),
    ("customs_gap", "shipment", "shipment"),
    ("customs_gap", "po", "purchase_order"),
)
LINE_ITEM_TABLES = ("quotation", "sales_order", "purchase_order", "delivery_note")


def link_targets(tables: dict[str, DataFrame]) -> DataFrame:
    """target, key: every value a link may point to, tagged with what it names."""
    party = tables["party"].where(F.col("party_type").isin(*PARTY_TYPES)).select(
        F.col("party_type").alias("target"), F.col("name").alias("key"))
    skus = tables["stock_item"].where(non_empty("sku")).select(
        F.lit("stock_item").alias("target"), F.col("sku").alias("key"))
    out = party.unionByName(skus)
    for t in sorted({target for _, _, target in LINKS} - {"Customer", "Supplier", "stock_item"}):
        out = out.unionByName(tables[t].select(F.lit(t).alias("target"), F.col("name").alias("key")))
    return out.distinct()


def check_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared link that is not empty and whose target does not exist.

    All link values of all tables are tagged with their target and checked in one
    anti-join against one tagged table of target keys: one shuffle of the link values
    instead of one per link, and hot values are split by adaptive skew handling. Copies of
    a document give equal violation rows, which are removed at the end.
    """
    probes = []
    for table, field, target in LINKS:
        probes.append(tables[table].select(
            F.lit(table).alias("table_name"), F.col("name"), F.lit(None).cast("int").alias("idx"),
            F.lit(field).alias("field"), F.col(field).alias("value"), F.lit(target).alias("target")))
    for table in LINE_ITEM_TABLES:
        lines = tables[table].select("name", F.inline("lines"))
        probes.append(lines.select(
            F.lit(table).alias("table_name"), F.col("name"), F.col("idx").cast("int"),
            F.lit("item").alias("field"), F.col("item").alias("value"),
            F.lit("stock_item").alias("target")))
    links = _union(probes).where(non_empty("value"))
    targets = link_targets(tables)
    broken = links.join(targets, (links["target"] == targets["target"])
                        & (links["value"] == targets["key"]), "left_anti")
    return broken.select(
        "table_name", "name", "idx", "field", F.lit("missing_link").alias("rule"),
        F.lit("error").alias("severity"), "value").distinct()


def duplicate_skus(items: DataFrame) -> DataFrame:
    """Non-empty SKUs carried by two or more different item rows: table_name, key, rows."""
    rows = items.distinct().where(non_empty("sku"))
    return _duplicated(rows.groupBy(F.lit("stock_item").alias("table_name"),
                                    F.col("sku").alias("key")).count())


def duplicate_parties(party: DataFrame) -> DataFrame:
    """Customer and supplier names carried by two or more different rows of their type."""
    rows = party.distinct().where(F.col("party_type").isin(*PARTY_TYPES))
    return _duplicated(rows.groupBy(F.lower(F.col("party_type")).alias("table_name"),
                                    F.col("name").alias("key")).count())


def duplicate_gap_keys(gaps: DataFrame) -> DataFrame:
    """(product, shipment, po) keys shared by two or more different gap rows."""
    rows = gaps.distinct()
    counts = rows.groupBy("product", "shipment", "po").count()
    return _duplicated(counts.select(F.lit("customs_gap").alias("table_name"), "count",
                                     F.concat_ws("|", "product", "shipment", "po").alias("key")))


def _duplicated(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("count") > 1).select(
        "table_name", "key", F.col("count").cast("long").alias("rows"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys shared by two or more different rows: table_name, key, rows.

    Exact copies are removed first; the count per key is a partial aggregation.
    """
    return (duplicate_skus(tables["stock_item"])
            .unionByName(duplicate_parties(tables["party"]))
            .unionByName(duplicate_gap_keys(tables["customs_gap"])))


def duplicate_supplementary(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Supplementary orders blocked by another live supplementary order of the same parent.

    Returns name, parent_po, conflicting_po (the smallest other live name). The two smallest
    live names per parent are found with two aggregations, never by gathering a parent's
    orders into one list.
    """
    cands = candidates.where(is_true("is_supplementary") & non_empty("parent_po")) \
        .select("name", "parent_po")
    live = existing.where(is_true("is_supplementary") & non_empty("parent_po")
                          & (F.col("docstatus") != 2)).select("name", "parent_po")
    first = live.groupBy("parent_po").agg(F.min("name").alias("m1"))
    second = (live.join(first, "parent_po").where(F.col("name") > F.col("m1"))
              .groupBy("parent_po").agg(F.min("name").alias("m2")))
    smallest = first.join(second, "parent_po", "left")
    joined = cands.join(smallest, "parent_po", "inner")
    other = F.when(F.col("m1") != F.col("name"), F.col("m1")).otherwise(F.col("m2"))
    return (joined.select("name", "parent_po", other.alias("conflicting_po"))
            .where(F.col("conflicting_po").isNotNull()))


def resolve_invoice_links(invoices: DataFrame, party: DataFrame, pos: DataFrame,
                          sos: DataFrame) -> DataFrame:
    """Adds entity_found and related_order_found after deriving the invoice types.

    The party is looked up in the table its entity_type names (a tagged union of customers
    and suppliers), the order in the table its related_order_type names.
    """
    inv = derive_invoice_types(invoices)
    parties = (party.where(F.col("party_type").isin(*PARTY_TYPES))
               .select(F.col("party_type").alias("__et"), F.col("name").alias("__en"))
               .distinct().withColumn("__ef", F.lit(True)))
    orders = (pos.select(F.lit("Purchase Order").alias("__ot"), F.col("name").alias("__on"))
              .unionByName(sos.select(F.lit("Sales Order").alias("__ot"),
                                      F.col("name").alias("__on")))
              .distinct().withColumn("__of", F.lit(True)))
    with_party = inv.join(parties, (inv["entity_type"] == parties["__et"])
                          & (inv["entity"] == parties["__en"]), "left")
    with_order = with_party.join(
        orders, (with_party["related_order_type"] == orders["__ot"])
        & (with_party["related_order"] == orders["__on"]), "left")
    return with_order.select(
        *inv.columns,
        F.coalesce(F.col("__ef"), F.lit(False)).alias("entity_found"),
        F.when(blank("related_order"), F.lit(None).cast("boolean"))
         .otherwise(F.coalesce(F.col("__of"), F.lit(False))).alias("related_order_found"))
