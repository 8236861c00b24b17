"""Schema definitions for the warehouse tables and landing feeds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table with a flat schema and one row per key."""

    name: str
    schema: str
    keys: tuple[str, ...] = ("date", "symbol")

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]


_BAR = "date date, symbol string, open double, high double, low double, close double, volume bigint, amount double"

ETF_DAILY = TableSpec(
    "etf_daily",
    f"{_BAR}, preclose double, pct_chg double, is_st boolean, limit_up double, limit_down double",
)
INDEX_DAILY = TableSpec("index_daily", _BAR)
ADJUST_FACTOR = TableSpec(
    "adjust_factor", "date date, symbol string, fore_adjust double, back_adjust double"
)
ETF_NAV = TableSpec("etf_nav", "date date, symbol string, nav double, acc_nav double")
ETF_PREMIUM = TableSpec(
    "etf_premium",
    "date date, symbol string, close double, nav double, premium_rate double",
)
ETF_METADATA = TableSpec(
    "etf_metadata",
    "symbol string, name string, etf_type string, tracking_index string, list_date date, delist_date date",
    keys=("symbol",),
)
TABLES = (ETF_DAILY, INDEX_DAILY, ADJUST_FACTOR, ETF_NAV, ETF_PREMIUM, ETF_METADATA)

# In every feed `seq` is the landing order: higher is later.
LANDING_SCHEMAS = {
    "kline_payloads": (
        "seq bigint, code string, fq_type string, start_date date, end_date date, fetched_at timestamp, payload string"
    ),
    "nav_pages": (
        "seq bigint, code string, start_date date, end_date date, page int, fetched_at timestamp, payload string"
    ),
    "amount_bars": "seq bigint, code string, datetime string, amount double, start_pos int, pos int",
    "tabular_bars": (
        "seq bigint, kind string, symbol string, date string, open string, high string, low string, close string, "
        "volume string, amount string, preclose string, pct_chg string, is_st string, fetched_at timestamp"
    ),
    "tabular_factors": "seq bigint, symbol string, date string, fore_adjust string, back_adjust string",
    "listings": "seq bigint, snapshot_date date, code string, name string, list_date string, delist_date string",
    "classification": (
        "category_pos bigint, etf_type string, "
        "mapping array<struct<code: string, name: string, tracking_index: string>>"
    ),
    "trade_calendar": "date date, is_trading boolean",
    "stored_bars": ETF_DAILY.schema,
    "stored_nav": ETF_NAV.schema,
    "staged_bars": f"seq bigint, batch_name string, {ETF_DAILY.schema}",
    "progress_ledger": "job string, item string",
}
