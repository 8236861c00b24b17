"""Query entry points that run each report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators.bars import since
from fundlake.operators.calendar import TradeDays, with_trading_days
from fundlake.operators.factors import factors_by_symbol, history_factors
from fundlake.operators.quality import validate_fund_bars, summarize_quality
from fundlake.operators.worklists import pending_bars
from fundlake.reports import (
    audits,
    cleaning,
    completeness,
    inventory,
    reconciliation,
    restatements,
    turnover,
)
from fundlake.schemas import ETF_DAILY, ETF_NAV
from fundlake.sources.classification import flatten
from fundlake.sources.landing import Landing
from fundlake.sources.listings import get_latest_listings
from fundlake.sources.quotes import decode_bars, filter_unadjusted
from fundlake.sources.requests import (
    filter_funds,
    filter_history_requests,
    get_requested_dates,
)
from fundlake.sources.tabular import parse_bars, parse_fund_bars, parse_rows
from fundlake.sources.turnover import decode_amounts, deduplicate_amounts


def quality_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tabular feed's input rows, drops per rule, accepted rows and warnings by kind and date."""
    validated = validate_fund_bars(parse_bars(Landing(spark, data_dir).tabular_bars))
    return summarize_quality(validated, ["kind", "date"]).drop("d2")


def history_quality_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill's validation and count the bars that each rule would drop per fund."""
    counts = cleaning.quality_by_fund(_decode_fund_history(Landing(spark, data_dir)))
    return counts.select(
        "code", "input_count", "c1", "c2", "c3", "c5", "c7", "pass_count", "w2"
    )


def split_day_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical bars that exceed the move limit, flagging those explained by the vendor's factors."""
    landing = Landing(spark, data_dir)
    return cleaning.explain_large_moves(
        _decode_fund_history(landing), parse_rows(landing.tabular_factors)
    )


def spike_tolerant_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each historical close against the previous close and the last accepted close."""
    return cleaning.validate_against_last_accepted(
        _decode_fund_history(Landing(spark, data_dir))
    )


def flatten_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the classification to one row per symbol, with its entry and category counts."""
    return flatten(Landing(spark, data_dir).classification)


def pending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested trading day, return the stored funds that are missing a bar."""
    landing = Landing(spark, data_dir)
    return pending_bars(
        landing.stored_bars,
        TradeDays.among(get_requested_dates(landing.quotes), landing.calendar),
    )


def align_to_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous and latest trading day for each stored NAV."""
    landing = Landing(spark, data_dir)
    return with_trading_days(
        landing.stored_nav.select("date", "symbol"), landing.calendar
    )


def amount_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month how many zero amounts the turnover repair would fill and how many would remain."""
    landing = Landing(spark, data_dir)
    return turnover.summarize_repair_impact(
        deduplicate_amounts(landing.amount_bars), landing.stored_bars
    )


def latest_amount_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's five most recent turnover amounts."""
    return turnover.get_latest_dates(
        deduplicate_amounts(Landing(spark, data_dir).amount_bars)
    )


def feed_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct fund and bar counts in the turnover feed by month, by year and overall."""
    return turnover.estimate_distinct_counts(
        decode_amounts(Landing(spark, data_dir).amount_bars)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the snapshot's stored and staged tables: row count, symbol count, date range and columns."""
    landing = Landing(spark, data_dir)
    return inventory.profile_tables(
        {
            name: landing.read(name)
            for name in ("stored_bars", "stored_nav", "staged_bars")
        }
    )


def vendor_close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund closes that differ between the two price vendors or are missing from one of them."""
    landing = Landing(spark, data_dir)
    quote_bars = decode_bars(filter_funds(filter_unadjusted(landing.quotes)))
    return reconciliation.find_close_mismatches(
        quote_bars, parse_fund_bars(landing.tabular_bars)
    )


def amount_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ratio of the turnover vendor's amounts to the tabular vendor's for each fund."""
    landing = Landing(spark, data_dir)
    return reconciliation.compare_amounts(
        deduplicate_amounts(landing.amount_bars), parse_fund_bars(landing.tabular_bars)
    )


def bar_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that the quote vendor restated after initial delivery."""
    return restatements.find_restated_closes(Landing(spark, data_dir).quotes)


def nav_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NAVs that the vendor restated after initial delivery, which makes stored premiums stale."""
    return restatements.find_restated_navs(Landing(spark, data_dir).nav_pages)


def factor_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's quote-derived adjustment factors with the tabular vendor's."""
    landing = Landing(spark, data_dir)
    derived = history_factors(
        since(decode_bars(filter_funds(filter_history_requests(landing.quotes))))
    )
    return reconciliation.compare_adjust_factors(
        derived, factors_by_symbol(parse_rows(landing.tabular_factors))
    )


def stored_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored bars per fund that violate a quality rule or whose limits do not match their previous close."""
    return audits.revalidate_by_fund(Landing(spark, data_dir).stored_bars)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more stored bars with an unchanged close and zero range."""
    return audits.find_stale_prices(Landing(spark, data_dir).stored_bars)


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger items across all resumable jobs that are malformed, are unlisted or have no stored rows."""
    landing = Landing(spark, data_dir)
    tables = {ETF_DAILY.name: landing.stored_bars, ETF_NAV.name: landing.stored_nav}
    return audits.audit_ledger(landing.ledger, landing.listings, tables)


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each fund's stored history as date ranges to refetch."""
    landing = Landing(spark, data_dir)
    return completeness.session_gaps(landing.stored_bars, landing.calendar)


def preclose_break_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars whose `preclose` differs from the close of the previous row or previous trading day."""
    landing = Landing(spark, data_dir)
    return completeness.find_preclose_mismatches(landing.stored_bars, landing.calendar)


def store_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the funds listed on each trading day have a bar, turnover and a NAV."""
    landing = Landing(spark, data_dir)
    funds = get_latest_listings(landing.listings)
    return completeness.coverage_by_day(
        landing.stored_bars, landing.stored_nav, funds, landing.calendar
    )


def _decode_fund_history(landing: Landing) -> DataFrame:
    return decode_bars(
        filter_funds(filter_unadjusted(filter_history_requests(landing.quotes)))
    )
