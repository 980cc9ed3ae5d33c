"""Assumed calendar and promotion effects on the base demand of a series."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_payday


@dataclass(frozen=True)
class DemandFactors:
    """Demand multipliers for weekdays (Monday first), paydays, months (keyed by number) and promotions."""

    weekdays: tuple[float, ...] = (0.85, 0.95, 1.0, 1.0, 1.1, 1.4, 1.15)
    payday: float = 1.3
    months: Mapping[int, float] = field(default_factory=lambda: {1: 0.85, 12: 1.5})
    promotion: float = 1.6

    def uplift(self, date_col: Column, promo: Column) -> Column:
        """Return the product of the multipliers that apply to the given date and promotion flag."""
        weekday_factors = F.lit([float(factor) for factor in self.weekdays])
        month_factors = F.lit(
            [float(self.months.get(month, 1)) for month in range(1, 13)]
        )
        return (
            F.get(weekday_factors, F.weekday(date_col))
            * F.when(is_payday(date_col), self.payday).otherwise(1.0)
            * F.element_at(month_factors, F.month(date_col))
            * F.when(promo != 0, self.promotion).otherwise(1.0)
        )
