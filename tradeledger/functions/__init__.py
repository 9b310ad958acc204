"""Column expressions shared by the operators; all of them are built-in Spark functions."""

from tradeledger.functions.columns import (
    blank, code3, dec, fx_rate, is_true, non_empty, nz, plain_signed, thb_value, zero_as_null,
)

__all__ = ["blank", "code3", "dec", "fx_rate", "is_true", "non_empty", "nz", "plain_signed",
           "thb_value", "zero_as_null"]
