"""Numeric parsing and rounding. The warehouse accepts finite doubles and treats anything else as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.columns import ColumnOrName, as_column
from fundlake.functions.text import WHITESPACE_PATTERN

# Decimal or scientific notation. A plain cast would also accept "1d", "0x1p3" and "NaN".
_NUMBER = rf"^{WHITESPACE_PATTERN}[+-]?+(?=\.?\d)\d*+\.?+\d*+(?:[eE][+-]?+\d++)?+{WHITESPACE_PATTERN}\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above every number, so it would pass `> 0`."""
    value = as_column(value)
    return F.when(value - value == 0, value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double, ignoring surrounding whitespace; null if invalid."""
    text = as_column(text)
    return finite(F.when(F.rlike(text, F.lit(_NUMBER)), text.try_cast("double")))


def whole_units(value: ColumnOrName) -> Column:
    """Truncate a double toward zero to a bigint, returning null on overflow."""
    # The cast saturates 2^63, the smallest double that overflows, to the maximum bigint.
    return F.nullif(as_column(value).try_cast("bigint"), F.lit(2**63 - 1))


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Apply the warehouse's rounding rule: scale, round half to even and scale back, all in double precision.

    `round` and `bround` convert to decimal and break ties differently: a 10% limit on 1.535 is
    1.688 here but 1.689 with those. Adding zero normalizes negative zero.
    """
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale + 0.0
