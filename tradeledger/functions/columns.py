"""Scalar column expressions.

They stay inside whole-stage code generation: no Python UDFs. Source values are spelled out
case by case where the source system relied on loose truthiness (null, empty and zero alike).
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeledger.schemas import DEC_WIDE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: str | Column) -> Column:
    """True when a string is null or exactly empty; a value of blanks only is not empty."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def non_empty(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_true(c: str | Column) -> Column:
    """A boolean flag where null reads as false."""
    return F.coalesce(col(c), F.lit(False))


def nz(c: str | Column) -> Column:
    """Null as zero, keeping the column's type."""
    return F.coalesce(col(c), F.lit(0))


def dec(c: str | Column) -> Column:
    """Cast to the wide decimal used for reported sums and products."""
    return col(c).cast(DEC_WIDE)


def zero_as_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != 0, c)


def code3(c: str | Column) -> Column:
    """Code of a naming value: first 3 Unicode letters or digits, upper-cased; GEN when none."""
    code = F.upper(F.substring(F.regexp_replace(col(c), r"[^\p{L}\p{N}]", ""), 1, 3))
    return F.when(code.isNull() | (code == ""), F.lit("GEN")).otherwise(code)


def plain_signed(c: str | Column) -> Column:
    """A decimal as text with its sign always shown and no trailing zeros: -5, +0, +2.5."""
    c = col(c)
    text = F.regexp_replace(c.cast(DEC_WIDE).cast("string"), r"\.?0+$", "")
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), text)


def fx_rate(currency: str | Column, fx: Mapping[str, Decimal]) -> Column:
    """Fixed THB rate of a currency code (exact match), or null for an unknown currency."""
    expr = None
    for code, rate in fx.items():
        branch = F.lit(Decimal(rate)).cast("decimal(18,6)")
        expr = F.when(col(currency) == code, branch) if expr is None else expr.when(
            col(currency) == code, branch)
    return expr if expr is not None else F.lit(None).cast("decimal(18,6)")


def thb_value(amount: str | Column, rate: str | Column, currency: str | Column,
              fx: Mapping[str, Decimal]) -> Column:
    """Amount in THB: by the document's own rate when above 0, else by the currency's fixed rate.

    Null when neither rate exists (the document is unconverted). The product keeps all its
    decimals; sums of it are rounded once, at the end.
    """
    r = col(rate)
    use = F.when(r > 0, r).otherwise(fx_rate(currency, fx))
    return nz(amount) * use
