"""Price changes and the exchanges' daily price limits. Changes are expressed in percent: 1.0 is 1%."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.columns import ColumnOrName, as_column
from fundlake.functions.numbers import round_half_even
from fundlake.functions.symbols import starts_with_any

PRICE_COLUMNS = ("open", "high", "low", "close")

# Decimal places of stored values.
LIMIT_DECIMALS = 3
PRICE_DECIMALS = 4
NAV_DECIMALS = 6
FACTOR_DECIMALS = 6

# Prefixes of codes that trade in the wide band, which takes precedence over special treatment (ST).
WIDE_BAND_PREFIXES = ("15", "58")

# Upper and lower daily price limits, as multipliers of the previous close.
WIDE_BAND = (1.2, 0.8)
NORMAL_BAND = (1.1, 0.9)
SPECIAL_TREATMENT_BAND = (1.05, 0.95)

# Maximum plausible daily move: the band plus a tolerance of 0.5 percentage points.
WIDE_MOVE_LIMIT = 20.5
NORMAL_MOVE_LIMIT = 10.5


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the rounded percent change from `base` to `value`, or null if either is null or `base` is 0."""
    return round_half_even((F.try_divide(value, base) - 1) * 100, PRICE_DECIMALS)


def pct_change(close: ColumnOrName, preclose: ColumnOrName) -> Column:
    """Return a bar's percent change, or infinity if `preclose` is 0 so that the move limit rejects the bar."""
    return F.when(as_column(preclose) == 0, math.inf).otherwise(
        percent_change(close, preclose)
    )


def move_limit(
    symbol: ColumnOrName, wide_prefixes: Sequence[str] = WIDE_BAND_PREFIXES
) -> Column:
    return F.when(starts_with_any(symbol, wide_prefixes), WIDE_MOVE_LIMIT).otherwise(
        NORMAL_MOVE_LIMIT
    )


def price_limits(
    symbol: ColumnOrName,
    preclose: ColumnOrName,
    is_st: ColumnOrName,
    wide_prefixes: Sequence[str] = WIDE_BAND_PREFIXES,
) -> dict[str, Column]:
    """Return the `limit_up` and `limit_down` columns. Both are null if there is no previous close."""
    is_wide_band, is_special_treatment, preclose = (
        starts_with_any(symbol, wide_prefixes),
        as_column(is_st),
        as_column(preclose),
    )

    def compute_limit(side: int) -> Column:
        multiplier = F.when(is_wide_band, WIDE_BAND[side]).when(
            is_special_treatment, SPECIAL_TREATMENT_BAND[side]
        )
        return round_half_even(
            preclose * multiplier.otherwise(NORMAL_BAND[side]), LIMIT_DECIMALS
        )

    return {"limit_up": compute_limit(0), "limit_down": compute_limit(1)}
