"""Declared schemas and value domains of the document tables.

Every table is read with the schema declared here; a file whose columns or types differ is an
error, not something to coerce. Money and quantities are ``decimal(18,6)`` so that sums do not
depend on partition order, and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 6)
# Sums and products are reported at the widest precision with the stored scale.
DEC_WIDE = T.DecimalType(38, 6)
TS = T.TimestampNTZType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


def _s(*names: str) -> list[T.StructField]:
    return [_f(n, T.StringType()) for n in names]


PRICE_HISTORY_ENTRY = T.StructType([
    _f("idx", T.IntegerType()), _f("date", T.DateType()), _f("type", T.StringType()),
    _f("cost_type", T.StringType()), _f("foreign_amount", DEC), _f("exchange_rate", DEC),
    _f("is_temporary_rate", T.BooleanType()), _f("thb_unit_price", DEC), _f("source", T.StringType()),
])

PRICED_LINE = T.StructType([
    _f("idx", T.IntegerType()), _f("item", T.StringType()), _f("quantity", DEC),
    _f("unit_price", DEC), _f("amount", DEC),
])

PO_LINE = T.StructType(PRICED_LINE.fields + [_f("received_qty", DEC)])

DELIVERY_LINE = T.StructType([
    _f("idx", T.IntegerType()), _f("item", T.StringType()), _f("quantity", DEC),
])

_DOC_TAIL = [_f("docstatus", T.IntegerType()), _f("amended_from", T.StringType()), _f("modified", TS)]

SCHEMAS: dict[str, T.StructType] = {
    "party": T.StructType(
        _s("name", "party_type", "country", "contact_person", "email", "phone") + [_f("modified", TS)]),
    "stock_item": T.StructType(
        _s("sku", "item_name", "customs_name", "hs_code", "category", "sub_category", "supplier",
           "source_currency")
        + [_f(c, DEC) for c in ("source_price", "weight_kg", "stock_physical", "stock_declared",
                                "cost_landed", "cost_declared", "overhead_pct", "markup_multiplier")]
        + [_f("modified", TS), _f("price_history", T.ArrayType(PRICE_HISTORY_ENTRY))]),
    "quotation": T.StructType(
        _s("name", "customer", "status", "currency") + [_f("valid_until", T.DateType()),
                                                        _f("total_amount", DEC)]
        + _DOC_TAIL + [_f("lines", T.ArrayType(PRICED_LINE))]),
    "sales_order": T.StructType(
        _s("name", "customer", "status", "currency", "quote") + [_f("total_amount", DEC)]
        + _DOC_TAIL + [_f("lines", T.ArrayType(PRICED_LINE))]),
    "purchase_order": T.StructType(
        _s("name", "supplier", "status", "currency", "invoice_id")
        + [_f("is_supplementary", T.BooleanType()), _f("parent_po", T.StringType()),
           _f("total_amount", DEC)]
        + _DOC_TAIL + [_f("lines", T.ArrayType(PO_LINE))]),
    "delivery_note": T.StructType(
        _s("name", "customer", "sales_order", "status")
        + [_f("is_provisional", T.BooleanType()), _f("is_lending", T.BooleanType())]
        + _DOC_TAIL + [_f("lines", T.ArrayType(DELIVERY_LINE))]),
    "delivery_event": T.StructType(
        [_f("event_id", T.LongType())] + _s("note", "action")
        + [_f("event_ts", TS), _f("received_ts", TS), _f("source", T.StringType())]),
    "invoice": T.StructType(
        [_f("name", T.StringType()), _f("invoice_date", T.DateType())]
        + _s("type", "entity_type", "entity", "status", "currency")
        + [_f("total_amount", DEC), _f("actual_exchange_rate", DEC), _f("payment_date", T.DateType())]
        + _s("related_order_type", "related_order") + [_f("is_provisional", T.BooleanType())]
        + _DOC_TAIL),
    "shipment": T.StructType(
        _s("name", "status", "mode") + [_f("is_delayed", T.BooleanType()), _f("eta", T.DateType()),
                                        _f("modified", TS)]),
    "customs_gap": T.StructType(
        _s("name", "product", "shipment", "po", "general_name", "status")
        + [_f("deadline", T.DateType()), _f("gap_qty", DEC), _f("resolved_qty", DEC),
           _f("resolution_ref", T.StringType()), _f("modified", TS)]),
    "customs_declaration": T.StructType(
        _s("name", "product") + [_f("date", T.DateType()), _f("quantity", DEC),
                                 _f("entry_number", T.StringType()), _f("modified", TS)]),
    "cost_adjustment": T.StructType(
        [_f("adjustment_id", T.LongType()), _f("item", T.StringType()), _f("adjusted_ts", TS),
         _f("cost_landed_delta", DEC), _f("cost_declared_delta", DEC),
         _f("record_history", T.BooleanType()), _f("history_type", T.StringType()),
         _f("source", T.StringType()), _f("exchange_rate", DEC), _f("foreign_amount", DEC),
         _f("is_temporary_rate", T.BooleanType())]),
}

DOCUMENT_TABLES = ("party", "stock_item", "quotation", "sales_order", "purchase_order",
                   "delivery_note", "delivery_event", "invoice", "shipment", "customs_gap",
                   "customs_declaration", "cost_adjustment")

# Key columns per table: documents are keyed by name; the event tables by their ids.
KEYS: dict[str, tuple[str, ...]] = {
    "party": ("party_type", "name"),
    "stock_item": ("sku",),
    "delivery_event": ("event_id",),
    "cost_adjustment": ("adjustment_id",),
}
for _t in DOCUMENT_TABLES:
    KEYS.setdefault(_t, ("name",))

# Business status domains, in schema order; the first value is the default for a null status.
STATUS_DOMAINS: dict[str, tuple[str, ...]] = {
    "quotation": ("Draft", "Sent", "Accepted", "Rejected", "Expired"),
    "sales_order": ("Confirmed", "Processing", "Completed", "Cancelled"),
    "purchase_order": ("Draft", "Ordered", "Confirmed", "Shipped", "Received"),
    "delivery_note": ("Picked", "Shipped", "Delivered"),
    "invoice": ("Draft", "Unpaid", "Partial", "Paid", "Overdue"),
    "customs_gap": ("Pending", "Partial", "Resolved"),
}
DEFAULT_STATUS = {table: values[0] for table, values in STATUS_DOMAINS.items()}

INVOICE_TYPES = ("AP", "AR")
OPEN_INVOICE_STATUSES = ("Unpaid", "Partial", "Overdue")
PARTY_TYPES = ("Customer", "Supplier")

# docstatus values of submittable documents.
DRAFT, SUBMITTED, CANCELLED = 0, 1, 2

# Line-table layout of each document table with nested lines.
LINE_TABLES = ("quotation", "sales_order", "purchase_order", "delivery_note")
