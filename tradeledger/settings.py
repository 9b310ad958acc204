"""Company settings, injected into operators as literals.

The settings are a single row in the source system; here they are a frozen dataclass whose
bounds are checked on construction (markup in (0, 10], gap deadline in (0, 365] days).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


def _default_fx() -> dict[str, Decimal]:
    # THB per unit of each supported currency, used when an invoice has no rate of its own.
    return {"THB": Decimal("1"), "USD": Decimal("35"), "CNY": Decimal("5")}


@dataclass(frozen=True)
class Settings:
    company_name: str = "Company"
    default_currency: str = "THB"
    default_markup_multiplier: Decimal | None = Decimal("1.0")
    default_gap_deadline_days: int = 30
    fx: dict[str, Decimal] = field(default_factory=_default_fx)

    def __post_init__(self) -> None:
        m = self.default_markup_multiplier
        if m is not None and not (Decimal(0) < Decimal(m) <= Decimal(10)):
            raise ValueError(f"default markup multiplier must be in (0, 10], got {m}")
        if not (0 < self.default_gap_deadline_days <= 365):
            raise ValueError(
                f"default gap deadline days must be in (0, 365], got {self.default_gap_deadline_days}")


DEFAULT_SETTINGS = Settings()

# The business day the jobs report on, and the timestamp they stamp on changed rows.
AS_OF = dt.date(2025, 12, 31)
AS_OF_TS = dt.datetime(2025, 12, 31, 23, 59, 59)
