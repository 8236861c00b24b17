"""Conversions between instrument identifier formats.

The formats are raw code `514321`, symbol `514321.SH` (canonical in the warehouse), dotted `sh.514321`
(listings and indices), compact `sh514321` (the quote vendor), and market number (the turnover vendor).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.columns import ColumnOrName, as_column

# Code prefixes that identify the exchange.
SHENZHEN_FUND_PREFIXES = ("15", "16", "0", "3")
SHENZHEN_INDEX_PREFIXES = ("399",)
SHANGHAI_VENDOR_PREFIXES = ("5", "6")


def starts_with_any(text: ColumnOrName, prefixes: Sequence[str]) -> Column:
    return (
        F.rlike(text, F.lit(f"^(?:{'|'.join(map(re.escape, prefixes))})"))
        if prefixes
        else F.lit(False)
    )


def is_raw_code(code: ColumnOrName) -> Column:
    """Check whether `code` is exactly six ASCII digits."""
    return F.rlike(code, F.lit(r"^\d{6}\z"))


def is_dotted(code: ColumnOrName) -> Column:
    return F.contains(code, F.lit("."))


def code_of_symbol(symbol: ColumnOrName) -> Column:
    """Extract the raw code from a symbol: `514321.SH` -> `514321`."""
    return F.substring_index(symbol, ".", 1)


def code_of_dotted(dotted: ColumnOrName) -> Column:
    """Extract the raw code from a dotted code: `sh.514321` -> `514321`."""
    return F.substring_index(dotted, ".", -1)


def fund_symbol(code: ColumnOrName) -> Column:
    """Add a fund's exchange suffix. Values that already contain a dot are left unchanged."""
    return _add_exchange_suffix(code, SHENZHEN_FUND_PREFIXES)


def index_symbol(code: ColumnOrName) -> Column:
    """Add an index's exchange suffix. `000300` maps to Shanghai as an index, but to Shenzhen as a fund."""
    return _add_exchange_suffix(code, SHENZHEN_INDEX_PREFIXES)


def market_number(code: ColumnOrName) -> Column:
    """Return 1 for Shanghai and 0 for Shenzhen."""
    return starts_with_any(code, SHANGHAI_VENDOR_PREFIXES).cast("int")


def dotted_code(code: ColumnOrName) -> Column:
    return F.concat(_exchange_prefix(code), F.lit("."), code)


def compact_code(code: ColumnOrName) -> Column:
    """Convert a fund's raw code or an index's dotted code to the quote vendor's key."""
    return F.when(is_dotted(code), F.replace(code, F.lit("."))).otherwise(
        F.concat(_exchange_prefix(code), code)
    )


def file_key(symbol: ColumnOrName) -> Column:
    """Convert a symbol to a path-safe name, e.g. `514321_SH`."""
    return F.translate(symbol, ".:", "__")


def _exchange_prefix(code: ColumnOrName) -> Column:
    return F.when(starts_with_any(code, SHANGHAI_VENDOR_PREFIXES), "sh").otherwise("sz")


def _add_exchange_suffix(
    code: ColumnOrName, shenzhen_prefixes: Sequence[str]
) -> Column:
    code = as_column(code)
    suffix = (
        F.when(is_dotted(code), "")
        .when(starts_with_any(code, shenzhen_prefixes), ".SZ")
        .otherwise(".SH")
    )
    return F.concat(code, suffix)
