"""Parsers for tabular feeds with string values and English or Chinese headers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from fundlake.functions.columns import with_pushdown_barrier
from fundlake.functions.dates import parse_date
from fundlake.functions.numbers import finite, parse_number, whole_units
from fundlake.functions.prices import PRICE_COLUMNS
from fundlake.functions.text import parse_flag
from fundlake.sources.spreading import repartition_if_small

# Maps vendor headers to warehouse column names.
HEADER_MAPPING = {
    "日期": "date",
    "开盘": "open",
    "最高": "high",
    "最低": "low",
    "收盘": "close",
    "成交量": "volume",
    "成交额": "amount",
    "前收盘": "preclose",
    "涨跌幅": "pct_chg",
    "是否ST": "is_st",
    "单位净值": "nav",
    "累计净值": "acc_nav",
    "前复权因子": "fore_adjust",
    "后复权因子": "back_adjust",
    "pctChg": "pct_chg",
    "isST": "is_st",
    "foreAdjustFactor": "fore_adjust",
    "backAdjustFactor": "back_adjust",
}

_NUMERIC_COLUMNS = (
    *PRICE_COLUMNS,
    "amount",
    "preclose",
    "pct_chg",
    "nav",
    "acc_nav",
    "fore_adjust",
    "back_adjust",
)


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(HEADER_MAPPING)


def parse_rows(df: DataFrame, trade_date: date | None = None) -> DataFrame:
    """Rename and cast the market data columns in `df` to match the warehouse schema.

    Values may be strings or already typed; unparseable values become null. The raw date is kept
    as `date_text`. If there is no date column, `trade_date` is used. Nothing is dropped.
    """
    df = normalize_headers(df)
    types = {field.name: field.dataType for field in df.schema}
    parsed_cols = {
        name: _parse_number_column(name, types[name])
        for name in _NUMERIC_COLUMNS
        if name in types
    }
    if "volume" in types:
        parsed_cols["volume"] = whole_units(
            _parse_number_column("volume", types["volume"])
        )
    if "is_st" in types:
        parsed_cols["is_st"] = _parse_flag_column("is_st", types["is_st"])
    if "date" not in types:
        return df.withColumns({**parsed_cols, "date": F.lit(trade_date).cast("date")})
    parsed_cols["date_text"] = F.expr("CAST(date AS string)")
    return df.withColumns(parsed_cols).withColumn(
        "date", with_pushdown_barrier(parse_date("date_text"))
    )


def parse_bars(tabular_bars: DataFrame) -> DataFrame:
    """Parse the mixed feed of 'etf' and 'index' bars. `preclose` and `pct_chg` are null for indices."""
    fund_only_cols = {
        name: F.expr(f"if(kind = 'etf', {name}, NULL)")
        for name in ("preclose", "pct_chg")
    }
    return parse_rows(repartition_if_small(tabular_bars).withColumns(fund_only_cols))


def parse_fund_bars(tabular_bars: DataFrame) -> DataFrame:
    return parse_rows(repartition_if_small(tabular_bars.filter("kind = 'etf'")))


def parse_index_bars(tabular_bars: DataFrame) -> DataFrame:
    return parse_rows(
        tabular_bars.filter("kind = 'index'").drop("preclose", "pct_chg", "is_st")
    )


def _parse_number_column(name: str, source_type: DataType) -> Column:
    if isinstance(source_type, NumericType):
        return finite(F.expr(f"CAST({name} AS double)"))
    return parse_number(F.expr(f"CAST({name} AS string)"))


def _parse_flag_column(name: str, source_type: DataType) -> Column:
    if isinstance(source_type, NumericType):
        return F.coalesce(_parse_number_column(name, source_type) != 0, F.lit(False))
    return parse_flag(F.expr(f"CAST({name} AS string)"))
