"""Document-level operators: totals, nesting of line tables, defaults and derived types.

Lines are nested arrays inside their documents. Per-document work (totals, line checks) runs
on the array in place with higher-order functions, so it needs no shuffle at all.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions import dec, non_empty, nz
from tradeledger.operators.identifiers import number_text
from tradeledger.operators.ordered import running_numbers
from tradeledger.schemas import DEC_WIDE, DEFAULT_STATUS, LINE_TABLES, SCHEMAS
from tradeledger.settings import DEFAULT_SETTINGS, Settings

_EXACT = "decimal(38,12)"


def lines_total(lines: str | Column = "lines") -> Column:
    """Sum of quantity times unit price over a document's lines (nulls as 0); 0 without lines."""
    arr = F.col(lines) if isinstance(lines, str) else lines
    zero = F.lit(Decimal(0)).cast(_EXACT)
    total = F.aggregate(
        F.coalesce(arr, F.array()), zero,
        lambda acc, l: (acc + nz(l["quantity"]) * nz(l["unit_price"])).cast(_EXACT))
    return total.cast(DEC_WIDE)


def line_count(lines: str | Column = "lines") -> Column:
    arr = F.col(lines) if isinstance(lines, str) else lines
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def with_line_amounts(docs: DataFrame) -> DataFrame:
    """Overwrites each line's stored amount with quantity times unit price, nulls as 0. An amount
    too large to store becomes null."""
    return docs.withColumn("lines", F.transform(
        "lines", lambda l: l.withField(
            "amount", (nz(l["quantity"]) * nz(l["unit_price"])).try_cast("decimal(18,6)"))))


def line_totals(docs: DataFrame, doctype: str) -> DataFrame:
    """doctype, name, line_count, total_amount for documents already counted once."""
    return docs.select(F.lit(doctype).alias("doctype"), "name",
                       line_count().alias("line_count"), lines_total().alias("total_amount"))


def unnest_lines(docs: DataFrame, doctype: str) -> DataFrame:
    """One flat row per element of ``lines``: doctype, parent, idx, item, quantity,
    unit_price, amount, received_qty. Documents without lines give no rows."""
    line_fields = set(SCHEMAS[doctype]["lines"].dataType.elementType.fieldNames())
    flat = docs.select(F.col("name").alias("parent"), F.inline("lines"))

    def field(name: str) -> Column:
        return dec(name) if name in line_fields else F.lit(None).cast(DEC_WIDE)

    return flat.select(F.lit(doctype).alias("doctype"), "parent", "idx", "item",
                       field("quantity").alias("quantity"), field("unit_price").alias("unit_price"),
                       field("amount").alias("amount"), field("received_qty").alias("received_qty"))


def nest_lines(headers: DataFrame, lines: DataFrame, fields: list[str]) -> DataFrame:
    """Rebuilds documents from a header table (``name``) and a flat line table (``parent``,
    ``idx`` and ``fields``): lines sorted by idx, an empty array for a header without lines.

    Lines are grouped per document only; a document's lines are bounded by the document.
    """
    grouped = (lines.groupBy("parent")
               .agg(F.array_sort(F.collect_list(F.struct("idx", *fields))).alias("__lines")))
    joined = headers.join(grouped, headers["name"] == grouped["parent"], "left")
    empty = F.array().cast(grouped.schema["__lines"].dataType)
    return joined.select(headers["*"], F.coalesce("__lines", empty).alias("lines"))


def derive_invoice_types(invoices: DataFrame) -> DataFrame:
    """AP sets Supplier / Purchase Order, AR sets Customer / Sales Order; other types keep
    their stored values."""
    t = F.col("type")
    return invoices.withColumns({
        "entity_type": F.when(t == "AP", "Supplier").when(t == "AR", "Customer")
                        .otherwise(F.col("entity_type")),
        "related_order_type": F.when(t == "AP", "Purchase Order").when(t == "AR", "Sales Order")
                               .otherwise(F.col("related_order_type")),
    })


def markup_default(settings: Settings = DEFAULT_SETTINGS) -> Decimal:
    m = settings.default_markup_multiplier
    return Decimal(m) if m not in (None, 0) and Decimal(m) != 0 else Decimal("1.0")


def fill_markup(items: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """A null or zero markup multiplier becomes the configured default (1.0 when that is
    unset or zero); other values, negative ones included, stay. Adds ``filled``."""
    m = F.col("markup_multiplier")
    keep = m.isNotNull() & (m != 0)
    return items.withColumns({
        "filled": ~keep,
        "markup_multiplier": F.when(keep, dec(m)).otherwise(
            F.lit(markup_default(settings)).cast(DEC_WIDE)),
    })


# Columns that have a declared default, per table, and the default value.
DEFAULTS: dict[str, dict[str, object]] = {
    "quotation": {"status": DEFAULT_STATUS["quotation"]},
    "sales_order": {"status": DEFAULT_STATUS["sales_order"]},
    "purchase_order": {"status": DEFAULT_STATUS["purchase_order"], "is_supplementary": False,
                       "received_qty": Decimal(0)},
    "delivery_note": {"status": DEFAULT_STATUS["delivery_note"], "is_provisional": False,
                      "is_lending": False},
    "invoice": {"status": DEFAULT_STATUS["invoice"], "is_provisional": False},
    "customs_gap": {"status": DEFAULT_STATUS["customs_gap"], "resolved_qty": Decimal(0)},
    "stock_item": {"stock_physical": Decimal(0), "stock_declared": Decimal(0)},
}

# Defaults that apply to fields of the nested lines rather than to the document.
LINE_DEFAULTS = {("purchase_order", "received_qty")}


def _fill_field(field: str, value: Column):
    return lambda line: line.withField(field, F.coalesce(line[field], value))


def _count_nulls(field: str):
    return lambda acc, line: acc + F.when(line[field].isNull(), 1).otherwise(0)


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Fills the declared defaults of one table; nothing else changes."""
    out = df
    for column, value in DEFAULTS.get(table, {}).items():
        lit = F.lit(value)
        if (table, column) in LINE_DEFAULTS:
            dtype = SCHEMAS[table]["lines"].dataType.elementType[column].dataType
            out = out.withColumn("lines", F.transform("lines", _fill_field(column, lit.cast(dtype))))
        else:
            out = out.withColumn(column, F.coalesce(F.col(column), lit.cast(df.schema[column].dataType)))
    return out


def default_fill_counts(df: DataFrame, table: str) -> DataFrame:
    """How many values ``apply_defaults`` fills per column: table_name, column_name, filled."""
    aggs = []
    for column in DEFAULTS.get(table, {}):
        if (table, column) in LINE_DEFAULTS:
            missing = F.aggregate(F.coalesce("lines", F.array()), F.lit(0).cast("long"),
                                  _count_nulls(column))
            aggs.append(F.sum(missing).alias(column))
        else:
            aggs.append(F.count_if(F.col(column).isNull()).alias(column))
    wide = df.agg(*aggs)
    stacked = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.coalesce(F.col(c), F.lit(0)).cast("long").alias("filled"))
               for c in DEFAULTS.get(table, {})]
    return wide.select(F.inline(F.array(*stacked)))


def has_lines(lines: str = "lines") -> Column:
    return F.coalesce(F.size(lines) > 0, F.lit(False))


def convert_quotes(quotes: DataFrame, existing_orders: DataFrame, series: str
                   ) -> tuple[DataFrame, DataFrame]:
    """Converts accepted quotations into new sales orders; returns (orders, rejected).

    ``quotes`` hold one row per name. Only status exactly Accepted converts, and a quotation
    some existing order already links to is skipped (converting twice would create two
    orders); valid_until is not checked. New orders copy customer and currency, link the
    quotation, copy each line's idx, item, quantity and unit price with recomputed amounts,
    get the default status and names ``{series}-{n:04d}`` after the largest existing number
    of the series, in quotation (modified, name) order. ``rejected`` are the quotations that
    are not accepted.
    """
    linked = existing_orders.where(non_empty("quote")).select(F.col("quote").alias("__q")).distinct()
    accepted = quotes.where(F.col("status") == "Accepted")
    fresh = accepted.join(linked, accepted["name"] == linked["__q"], "left_anti")
    rejected = quotes.where(F.coalesce(F.col("status") != "Accepted", F.lit(True)))
    pattern = rf"^{series}-([0-9]+)$"
    last = (existing_orders.select(F.regexp_extract("name", pattern, 1).alias("d"))
            .where(F.col("d") != "")
            .agg(F.max(F.col("d").cast("decimal(38,0)")).cast("long").alias("__last")))
    numbered = running_numbers(fresh, [], ["modified", "name"], F.to_date("modified"), "__rank")
    numbered = numbered.crossJoin(last)
    n = F.coalesce(F.col("__last"), F.lit(0)) + F.col("__rank")
    orders = numbered.select(
        F.concat(F.lit(f"{series}-"), number_text(n)).alias("name"),
        F.col("name").alias("quote"), "customer", "currency",
        F.lit(DEFAULT_STATUS["sales_order"]).alias("status"),
        F.transform("lines", lambda l: F.struct(
            l["idx"].alias("idx"), l["item"].alias("item"), l["quantity"].alias("quantity"),
            l["unit_price"].alias("unit_price"),
            (nz(l["quantity"]) * nz(l["unit_price"])).try_cast("decimal(18,6)").alias("amount")))
        .alias("lines"))
    orders = orders.withColumns({"total_amount": lines_total(), "line_count": line_count()})
    return orders, rejected


__all__ = ["convert_quotes", "DEFAULTS", "LINE_TABLES", "apply_defaults", "default_fill_counts",
           "derive_invoice_types", "fill_markup", "has_lines", "line_count",
           "line_totals", "lines_total", "nest_lines", "unnest_lines", "with_line_amounts"]
