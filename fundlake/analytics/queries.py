"""Named queries that build each research table from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.analytics import (
    adjustments,
    momentum,
    point_in_time,
    premiums,
    prices,
    tracking,
)
from fundlake.operators import premium
from fundlake.operators.factors import factors_by_symbol
from fundlake.plans.tabular import index_closes
from fundlake.scratch import ScratchDir
from fundlake.sources.landing import Landing
from fundlake.sources.quotes import Fallback, decode_bars
from fundlake.sources.requests import filter_funds, filter_history_requests
from fundlake.sources.tabular import parse_rows
from fundlake.warehouse.tables import FactTable


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward- and backward-adjusted closes for every stored bar."""
    landing = Landing(spark, data_dir)
    return adjustments.compute_adjusted_closes(
        landing.stored_bars, factors_by_symbol(parse_rows(landing.tabular_factors))
    )


def total_return_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's yearly price return and its total return including splits and distributions."""
    return adjustments.compute_yearly_total_return(adjusted_prices(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum quintile portfolios with monthly rebalancing."""
    landing = Landing(spark, data_dir)
    return momentum.backtest_momentum_quintiles(
        landing.stored_bars, factors_by_symbol(parse_rows(landing.tabular_factors))
    )


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer distributions and splits from the quote vendor's adjusted price histories."""
    payloads = filter_funds(
        filter_history_requests(Landing(spark, data_dir).quotes)
    ).filter("fq_type IN ('', 'hfq')")
    return adjustments.detect_factor_changes(decode_bars(payloads, Fallback.NEVER))


def research_panel(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Join each bar with its NAV, category and index close; write monthly partitions to `destination` if given."""
    landing = Landing(spark, data_dir)
    index_bars = index_closes(landing.tabular_bars)
    table = FactTable(
        spark,
        tracking.PANEL,
        destination or f"{ScratchDir(spark).path}/{tracking.PANEL.name}",
    )
    table.fill(
        tracking.panel(
            landing.stored_bars, landing.stored_nav, landing.classification, index_bars
        )
    )
    return table.read()


def point_in_time_panel(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return each fund's latest known close and NAV per trading day; write monthly partitions to `destination` if given."""
    landing = Landing(spark, data_dir)
    table = FactTable(
        spark,
        point_in_time.PANEL,
        destination or f"{ScratchDir(spark).path}/{point_in_time.PANEL.name}",
    )
    table.fill(
        point_in_time.as_known(landing.quotes, landing.nav_pages, landing.calendar)
    )
    return table.read()


def tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly tracking error of each fund's cumulative NAV against its index."""
    landing = Landing(spark, data_dir)
    return tracking.compute_yearly_tracking(
        landing.stored_nav, landing.classification, index_closes(landing.tabular_bars)
    )


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly candles for every fund."""
    return prices.resample_bars(Landing(spark, data_dir).stored_bars)


def fund_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's yearly growth, volatility and maximum drawdown."""
    return prices.compute_yearly_performance(Landing(spark, data_dir).stored_bars)


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling mean, range, volatility and relative volume for every stored bar."""
    return prices.compute_rolling_indicators(Landing(spark, data_dir).stored_bars)


def limit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's streaks of limit-up or limit-down closes."""
    return prices.find_limit_streaks(Landing(spark, data_dir).stored_bars)


def category_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and turnover by fund category and month, with subtotals."""
    landing = Landing(spark, data_dir)
    return prices.compute_turnover_rollup(landing.stored_bars, landing.classification)


def premium_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five largest premiums and five largest discounts to NAV."""
    return premiums.get_daily_extremes(_load_premiums(Landing(spark, data_dir)))


def premium_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more premium rates that are all above 1% or all below -1%."""
    return premiums.find_episodes(_load_premiums(Landing(spark, data_dir)))


def premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 1%, 50% and 99% quantiles of premiums per category and year."""
    landing = Landing(spark, data_dir)
    return premiums.estimate_quantiles_by_category(
        _load_premiums(landing), landing.classification
    )


def forecast_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean-reversion speed of each fund's premium and forecast its next value."""
    return premiums.fit_mean_reversion(_load_premiums(Landing(spark, data_dir)))


def _load_premiums(landing: Landing) -> DataFrame:
    return premium.premiums(landing.stored_bars, landing.stored_nav)
