"""Standardize validated rows for storage: suffixed symbols, rounded values and one row per key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import finite, round_half_even
from fundlake.functions.prices import (
    FACTOR_DECIMALS,
    NAV_DECIMALS,
    PRICE_DECIMALS,
    PRICE_COLUMNS,
)
from fundlake.functions.symbols import fund_symbol, index_symbol
from fundlake.functions.text import trim_whitespace
from fundlake.operators.quality import accepted, merged_tally, rejection
from fundlake.operators.versions import LANDING_ORDER, latest_with_totals
from fundlake.schemas import ADJUST_FACTOR, ETF_DAILY, ETF_NAV, INDEX_DAILY, TableSpec


def standard_fund_bars(bars: DataFrame) -> DataFrame:
    """Normalize fund symbols and round prices. A null volume becomes 0, and the amount is not rounded."""
    prices = _round_columns((*PRICE_COLUMNS, "preclose", "pct_chg"), PRICE_DECIMALS)
    return bars.withColumns(
        {
            "symbol": fund_symbol(trim_whitespace("symbol")),
            "volume": F.expr("coalesce(volume, 0)"),
            **prices,
        }
    )


def standard_index_bars(bars: DataFrame) -> DataFrame:
    """Normalize index symbols and round prices. A null volume stays null."""
    return bars.withColumns(
        {
            "symbol": index_symbol(trim_whitespace("symbol")),
            **_round_columns(PRICE_COLUMNS, PRICE_DECIMALS),
        }
    )


def standard_navs(navs: DataFrame) -> DataFrame:
    return navs.withColumns(
        {
            "symbol": fund_symbol(trim_whitespace("symbol")),
            **_round_columns(("nav", "acc_nav"), NAV_DECIMALS),
        }
    )


def standard_factors(factors: DataFrame) -> DataFrame:
    """Normalize fund symbols and round factors. A null factor stays null, and its row is kept."""
    rounded_factors = _round_columns(("fore_adjust", "back_adjust"), FACTOR_DECIMALS)
    return factors.withColumns(
        {"symbol": fund_symbol(trim_whitespace("symbol")), **rounded_factors}
    )


_STANDARDIZERS = {
    ETF_DAILY: standard_fund_bars,
    INDEX_DAILY: standard_index_bars,
    ETF_NAV: standard_navs,
    ADJUST_FACTOR: standard_factors,
}


def to_load_batch(
    validated_df: DataFrame, table: TableSpec, *extra_columns: str
) -> DataFrame:
    """Build a load batch: `table`'s standardized columns, validation results, landing order and `extra_columns`."""
    standardized = _STANDARDIZERS[table](
        validated_df.withColumn("rejection", rejection(validated_df))
    )
    return standardized.select(
        *table.columns,
        "rule",
        "tally",
        "rejection",
        *_landing_order_columns(validated_df),
        *extra_columns,
    )


def drop_superseded(batch: DataFrame) -> DataFrame:
    """Keep each key's latest accepted version and every rejected row. A rejected correction supersedes nothing."""
    keys = ["symbol", "date", "rejection", "rule"]
    return latest_with_totals(
        batch,
        keys,
        _landing_order_columns(batch),
        batch.drop(*keys, "tally").columns,
        merged_tally(),
    )


def select_valid_rows(batch: DataFrame, table: TableSpec) -> DataFrame:
    """Return the batch's accepted rows, projected to the columns of `table`."""
    return accepted(batch).select(*table.columns)


def _landing_order_columns(df: DataFrame) -> list[str]:
    return [name for name in LANDING_ORDER if name in df.columns]


def _round_columns(names: Iterable[str], decimals: int) -> dict[str, Column]:
    """Build a rounding expression per column. A value that overflows when scaled becomes null, not infinity."""
    return {name: finite(round_half_even(name, decimals)) for name in names}
