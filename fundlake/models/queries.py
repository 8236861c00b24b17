"""Query entry points that run each model against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.models import (
    anomalies,
    categories,
    imputation,
    market_factor,
    peers,
    segments,
    similarity,
)
from fundlake.plans.tabular import index_closes
from fundlake.sources.landing import Landing


def fund_twin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated funds and identify each group's most traded member."""
    return similarity.group_correlated_funds(Landing(spark, data_dir).stored_bars)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's five nearest peers by the correlation of daily returns."""
    return peers.find_nearest_peers(Landing(spark, data_dir).stored_bars)


def infer_tracking_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the index that each fund's cumulative NAV tracks most closely."""
    landing = Landing(spark, data_dir)
    return similarity.best_matching_index(
        landing.stored_nav, index_closes(landing.tabular_bars)
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's loading on the dominant common factor of all returns."""
    return market_factor.factor_loadings(Landing(spark, data_dir).stored_bars)


def classify_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fund's category with a model trained on the trading behaviour of labelled funds."""
    landing = Landing(spark, data_dir)
    return categories.predict_categories(
        landing.stored_bars, landing.stored_nav, landing.classification
    ).rows


def cluster_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into four segments by volatility, liquidity and share of zero-volume days."""
    return segments.segment_funds(Landing(spark, data_dir).stored_bars)


def impute_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate turnover for bars with a missing amount and for held-out bars with a known one."""
    return imputation.impute_amounts(Landing(spark, data_dir).stored_bars).rows


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid bars and NAVs by anomaly score, relative to each fund's history and its peers."""
    landing = Landing(spark, data_dir)
    return anomalies.rank_anomalies(landing.stored_bars, landing.stored_nav)
