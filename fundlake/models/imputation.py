"""Impute turnover for bars that have no vendor-supplied amount.

Turnover is volume times the day's average price. The model estimates that price from the open,
high, low and close, and also learns the volume unit. A single model is shared by all funds, so it
also covers funds with no known amounts.
"""

from __future__ import annotations

import logging
import sys
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Known amounts on every fifth day of the month are held out.
HOLDOUT_MODULUS = 5

# Maximum plausible absolute log ratio of an intraday price to the close. Amounts that imply more are outliers.
_MAX_LOG_DISTANCE = 0.4

# The prior puts the average price at the midpoint of the day's range and has the weight of about one bar.
_PRIOR_WEIGHTS = {"open": 0.0, "high": 0.5, "low": 0.5}
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class ImputationResult:
    """Held-out and imputed bars, with the median test error of the model and of the volume * close baseline.

    `left_out` counts the training bars excluded as outliers because their amount was inconsistent with their prices.
    """

    rows: DataFrame
    median_error: float | None
    naive_median_error: float | None
    left_out: int


def impute_amounts(bars: DataFrame) -> ImputationResult:
    """Predict amounts that are 0, null or held out. Stored amounts are not modified."""
    role_expr = f"""CASE
        WHEN amount > 0 THEN if(day(date) % {HOLDOUT_MODULUS} = 0, 'test', 'train')
        WHEN amount = 0 OR amount IS NULL THEN 'impute'
    END"""
    traded = bars.filter("volume > 0").withColumns(
        {"role": F.expr(role_expr), "at_close": F.expr("volume * close")}
    )
    log_correction, outlier_count = _fit_ridge(
        traded.filter("role = 'train'").withColumn(
            "label", F.expr("ln(amount / at_close)")
        )
    )
    estimate = F.least(
        F.col("at_close") * F.exp(log_correction), F.lit(sys.float_info.max)
    )
    predictions = traded.filter("role <> 'train'").withColumn(
        "predicted_amount", estimate
    )

    error_exprs = [
        f"percentile_approx(abs({estimate_col} / amount - 1), 0.5)"
        for estimate_col in ("predicted_amount", "at_close")
    ]
    error, naive_error = (
        predictions.filter("role = 'test'").selectExpr(*error_exprs).first()
    )
    log.info(
        "Median error on the held-out bars: %s, against %s for volume times close.",
        error,
        naive_error,
    )
    log.info("%d training bars were left out as implausible.", outlier_count)
    rows = predictions.selectExpr(
        "date", "symbol", "role", "nullif(amount, 0) AS amount", "predicted_amount"
    )
    return ImputationResult(rows, error, naive_error, outlier_count)


def _fit_ridge(train: DataFrame) -> tuple[Column, int]:
    """Fit `label`, ln(amount / (volume * close)), and return the prediction expression and the excluded outlier count.

    The ridge regression shrinks toward `_PRIOR_WEIGHTS`, so it can be fitted on a single bar.
    """
    lower_bound = F.lit(-_MAX_LOG_DISTANCE)
    upper_bound = F.lit(_MAX_LOG_DISTANCE)
    log_ratios = (
        F.greatest(
            lower_bound, F.least(upper_bound, F.expr(f"ln({price_col} / close)"))
        )
        for price_col in _PRIOR_WEIGHTS
    )
    features = [F.lit(1.0), *log_ratios]
    log_volume_unit = train.selectExpr(
        "coalesce(percentile_approx(label, 0.5, 1000), 0)"
    ).first()[0]
    is_inlier = F.coalesce(
        F.abs(F.col("label") - log_volume_unit) <= _MAX_LOG_DISTANCE, F.lit(False)
    )
    cross_products = [
        F.sum(F.when(is_inlier, x * y))
        for x in features
        for y in (*features, F.col("label"))
    ]
    outlier_count, *sums = train.agg(F.count_if(~is_inlier), *cross_products).first()

    moments = np.array([total or 0.0 for total in sums]).reshape(len(features), -1)
    prior = np.array(
        [log_volume_unit if moments[0, 0] else 0.0, *_PRIOR_WEIGHTS.values()]
    )
    weights = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)),
        moments[:, -1] + _RIDGE_PENALTY * prior,
    )
    return (
        sum(feature * weight for feature, weight in zip(features, weights.tolist())),
        outlier_count,
    )
