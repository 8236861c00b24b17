"""Analytics on the premium table: daily extremes, sustained episodes, quantiles and mean reversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.series import date_window, runs
from fundlake.sources.classification import with_category

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000


def get_daily_extremes(premiums: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` largest premiums and discounts per date. Spark applies the limit per task before the shuffle."""
    classified_premiums = premiums.filter("premium_rate <> 0").withColumn(
        "side", _classify_premium(0)
    )
    rank = F.row_number().over(
        Window.partitionBy("date", "side").orderBy(
            F.abs("premium_rate").desc(), "symbol"
        )
    )
    return classified_premiums.select(
        "date", "side", rank.alias("place"), "symbol", "premium_rate"
    ).filter(F.col("place") <= top_n)


def find_episodes(
    premiums: DataFrame, threshold: float = 1.0, min_days: int = 3
) -> DataFrame:
    """Find streaks in which a fund stayed more than `threshold` percent above, or below, its NAV."""
    peak_rate = F.expr("max_by(premium_rate, abs(premium_rate)) AS peak_rate")
    return runs(
        premiums, _classify_premium(threshold), F.expr("count(*) AS days"), peak_rate
    ).filter(F.col("days") >= min_days)


def estimate_quantiles_by_category(
    premiums: DataFrame, classification: DataFrame
) -> DataFrame:
    """Compute approximate `QUANTILES` per category and year by merging per-task sketches."""
    estimates = F.percentile_approx(
        "premium_rate", list(QUANTILES.values()), _QUANTILE_ACCURACY
    ).alias("estimates")
    groups = with_category(premiums, classification).groupBy(
        "etf_type", F.expr("year(date) AS year")
    )
    quantile_exprs = [f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)]
    return groups.agg(F.expr("count(*) AS premiums"), estimates).selectExpr(
        "etf_type", "year", "premiums", *quantile_exprs
    )


def fit_mean_reversion(premiums: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Fit a least-squares AR(1) model to each fund's premiums and return its coefficients, half-life and next forecast."""
    lagged_premiums = premiums.withColumn(
        "before", F.lag("premium_rate").over(date_window("symbol"))
    )
    regression_stats = lagged_premiums.groupBy("symbol").agg(
        F.expr("count(before) AS pairs"),
        F.expr("min(before) < max(before) AS varies"),
        F.expr("regr_slope(premium_rate, before) AS slope"),
        F.expr("regr_intercept(premium_rate, before) AS intercept"),
        F.expr("max(date) AS last_date"),
        F.expr("max_by(premium_rate, date) AS last_rate"),
    )
    return regression_stats.filter(f"varies AND pairs >= {min_pairs:d}").selectExpr(
        "symbol",
        "pairs",
        "slope",
        "intercept",
        "if(slope > 0 AND slope < 1, ln(0.5D) / ln(slope), NULL) AS half_life",
        "last_date",
        "intercept + slope * last_rate AS forecast",
    )


def _classify_premium(threshold: float) -> Column:
    rate = F.col("premium_rate")
    return F.when(rate > threshold, "premium").when(rate < -threshold, "discount")
