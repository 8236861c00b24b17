"""Compare funds with the indices they track. `index_bars` holds rows from the index table.

Most funds may track the same index. The join key includes both index and date, which avoids skew
by distributing that index's rows across dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.prices import ANNUALIZATION_FACTOR
from fundlake.operators.premium import premium_rate
from fundlake.operators.series import asof_join, date_window
from fundlake.schemas import TableSpec
from fundlake.sources.classification import with_category

# NAVs older than this are too stale to match to a bar.
MAX_NAV_AGE_DAYS = 10

PANEL = TableSpec(
    "research_panel",
    "date date, symbol string, close double, nav_date date, nav double, premium_rate double, "
    "etf_type string, index_symbol string, index_close double",
)


def panel(
    bars: DataFrame, navs: DataFrame, classification: DataFrame, index_bars: DataFrame
) -> DataFrame:
    """Join each bar with the latest NAV on or before its date, its category and the same-day index close."""
    nav_history = navs.selectExpr("symbol", "date", "date AS nav_date", "nav")
    is_recent = F.date_diff("date", "nav_date") <= MAX_NAV_AGE_DAYS
    recent_nav_cols = {
        name: F.when(is_recent, F.col(name)) for name in ("nav_date", "nav")
    }
    bars_with_nav = asof_join(
        bars.select("date", "symbol", "close"), nav_history, "symbol"
    ).withColumns(recent_nav_cols)
    classified_bars = with_category(
        bars_with_nav.withColumn("premium_rate", premium_rate()), classification
    )
    return _with_index_close(classified_bars, index_bars, "left").select(*PANEL.columns)


def compute_yearly_tracking(
    navs: DataFrame,
    classification: DataFrame,
    index_bars: DataFrame,
    min_days: int = 20,
) -> DataFrame:
    """Compute the yearly tracking error and beta of each fund's cumulative NAV against its index."""
    classified_navs = with_category(
        navs.filter("acc_nav > 0").select("date", "symbol", "acc_nav"), classification
    )
    symbol_window = date_window("symbol")
    return_cols = {
        name: (F.try_divide(value_col, F.lag(value_col).over(symbol_window)) - 1) * 100
        for name, value_col in (("fund", "acc_nav"), ("index", "index_close"))
    }
    paired_returns = (
        _with_index_close(classified_navs, index_bars, "inner")
        .withColumns(return_cols)
        .dropna(subset=list(return_cols))
    )
    yearly_stats = paired_returns.groupBy(
        "symbol", F.expr("year(date) AS year"), "index_symbol"
    ).agg(
        F.expr("count(*) AS days"),
        (F.expr("stddev_samp(fund - index)") * ANNUALIZATION_FACTOR).alias(
            "tracking_error"
        ),
        F.expr("if(min(index) < max(index), regr_slope(fund, index), NULL) AS beta"),
    )
    return yearly_stats.filter(F.col("days") >= min_days)


def _with_index_close(df: DataFrame, index_bars: DataFrame, how: str) -> DataFrame:
    index_closes = index_bars.selectExpr(
        "date", "symbol AS index_symbol", "close AS index_close"
    )
    return df.join(index_closes, ["date", "index_symbol"], how)
