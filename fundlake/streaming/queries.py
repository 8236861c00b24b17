"""Query wrappers that run each stream over a data directory in a temporary warehouse and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.plans.snapshot import create_sandbox
from fundlake.sources.landing import Landing
from fundlake.streaming.monitors import FailureBursts, FeedHealth, QualityGate
from fundlake.streaming.tables import (
    AmountRepairStream,
    FactorStream,
    FundBarStream,
    IndexBarStream,
    NavStream,
    PremiumStream,
)


def stream_etf_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ETF bar table incrementally from daily payloads, applying late bars and corrections."""
    landing = Landing(spark, data_dir)
    return FundBarStream(
        create_sandbox(landing), landing, earlier_bars=landing.stored_bars
    ).catch_up()


def stream_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index bar table incrementally from daily payloads, applying late bars and corrections."""
    landing = Landing(spark, data_dir)
    return IndexBarStream(create_sandbox(landing), landing).catch_up()


def stream_adjust_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adjustment factor table incrementally from daily payloads, applying late closes and corrections."""
    landing = Landing(spark, data_dir)
    return FactorStream(create_sandbox(landing), landing).catch_up()


def stream_nav_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incoming NAV pages into the stored NAV table and return the updated table."""
    landing = Landing(spark, data_dir)
    return NavStream(create_sandbox(landing, "stored_nav"), landing).catch_up()


def stream_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium for each fund and date that has both a close and a NAV."""
    landing = Landing(spark, data_dir)
    return PremiumStream(create_sandbox(landing), landing).catch_up()


def stream_amount_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill zero amounts in stored bars from incoming turnover pages and return the patched bars."""
    landing = Landing(spark, data_dir)
    return AmountRepairStream(
        create_sandbox(landing, "stored_bars"), landing
    ).catch_up()


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the string-typed tabular feed into accepted and quarantined rows and return cumulative counts per rule."""
    landing = Landing(spark, data_dir)
    return QualityGate(create_sandbox(landing), landing).catch_up()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, unusable and empty quote responses."""
    landing = Landing(spark, data_dir)
    return FeedHealth(create_sandbox(landing), landing).catch_up()


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of three or more failed quote requests per instrument, with gaps of at most 30 minutes."""
    landing = Landing(spark, data_dir)
    return FailureBursts(create_sandbox(landing), landing).catch_up()
