"""Read access by role: which tables a role may read and which item columns it sees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Roles with a read grant, per table.
TABLE_GRANTS: dict[str, tuple[str, ...]] = {
    "party": ("Admin", "Sales", "Finance", "Warehouse"),
    "stock_item": ("Admin", "Finance", "Warehouse", "Sales"),
    "quotation": ("Admin", "Sales", "Finance"),
    "sales_order": ("Admin", "Sales", "Finance"),
    "purchase_order": ("Admin", "Finance", "Warehouse"),
    "delivery_note": ("Admin", "Warehouse", "Sales", "Finance"),
    "invoice": ("Admin", "Finance", "Sales"),
    "customs_gap": ("Admin", "Finance", "Procurement", "System Manager"),
}

# Item columns only Admin and Finance may read.
RESTRICTED_COLUMNS: dict[str, tuple[str, ...]] = {
    "stock_item": ("cost_landed", "cost_declared", "overhead_pct", "markup_multiplier",
                   "price_history"),
}
FULL_READ_ROLES = ("Admin", "Finance")

# Roles that may read only one type of party.
PARTY_TYPES = {"Sales": "Customer", "Warehouse": "Supplier"}


class NoGrant(PermissionError):
    """The role has no read grant on the table."""


def role_view(df: DataFrame, table: str, role: str) -> DataFrame:
    """The columns of ``table`` that ``role`` may read; raises :class:`NoGrant` without a
    grant. All rows are kept, but for parties of a type that the role may not read."""
    if role not in TABLE_GRANTS.get(table, ()):
        raise NoGrant(f"role {role!r} may not read {table}")
    if role in FULL_READ_ROLES:
        return df
    if table == "party" and role in PARTY_TYPES:
        df = df.where(F.col("party_type") == PARTY_TYPES[role])
    hidden = set(RESTRICTED_COLUMNS.get(table, ()))
    return df.select(*[c for c in df.columns if c not in hidden])
