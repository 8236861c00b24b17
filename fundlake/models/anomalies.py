"""Anomaly ranking for stored rows that pass the fixed validation rules.

Each signal is normalized by the median and interquartile range of the fund's own history. It is
then divided by the typical magnitude across the other funds on that date (a geometric mean), if
that exceeds 1. This keeps a market-wide crash from dominating the ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.ordering import with_global_row_number
from fundlake.operators.quality import accepted, validate_rows, validate_fund_bars
from fundlake.operators.series import date_window
from fundlake.schemas import ETF_DAILY, ETF_NAV
from fundlake.scratch import materialize

# Signal name -> (source table, minimum scale). The floor on the scale prevents false positives
# from small moves in low-volatility funds. All signals are log ratios.
SIGNALS = {
    "close_spike": (ETF_DAILY.name, 0.003),
    "day_range": (ETF_DAILY.name, 0.003),
    "implied_price": (ETF_DAILY.name, 0.003),
    "volume": (ETF_DAILY.name, 0.3),
    "nav_spike": (ETF_NAV.name, 0.003),
    "premium": (ETF_NAV.name, 0.003),
}

# Minimum number of other funds on a date for the peer adjustment to be meaningful.
MIN_PEERS = 4

_QUARTILES = [0.25, 0.5, 0.75]
_IQR_TO_STDDEV_RATIO = 1.349


def rank_anomalies(bars: DataFrame, navs: DataFrame) -> DataFrame:
    """Return one row per valid bar and NAV, ranked so that `place` 1 is the most anomalous.

    `signal` names the highest-scoring signal and `score` is its size in robust standard deviations:

        close_spike, nav_spike  the value jumps and reverts, unlike a split, which does not revert
        day_range               the high or the low lies far outside the open and the close
        implied_price           amount divided by volume is far from the day's prices
        volume                  far more or fewer units traded than usual
        premium                 the NAV is far from the close
    """
    signals = _compute_signals(
        accepted(validate_fund_bars(bars)), accepted(validate_rows(navs))
    )
    scored = _adjust_for_peers(materialize(_to_robust_z_scores(signals)))
    top_signals = scored.select(
        "date",
        "symbol",
        F.inline(F.array(_top_signal(ETF_DAILY.name), _top_signal(ETF_NAV.name))),
    )
    scores = (
        top_signals.filter("present")
        .select("table_name", "date", "symbol", "worst.signal", "worst.score")
        .fillna(0)
    )
    return with_global_row_number(
        scores, "place", F.desc("score"), "table_name", "date", "symbol"
    )


def _compute_signals(bars: DataFrame, navs: DataFrame) -> DataFrame:
    """Return one row per symbol and date, with all signals and a presence flag for each source table."""
    bar_signals = bars.select(
        "symbol",
        "date",
        "close",
        F.lit(True).alias(ETF_DAILY.name),
        _spike_size("close").alias("close_spike"),
        F.expr("ln(high / low) - abs(ln(close / open)) AS day_range"),
        F.expr("ln(try_divide(amount, volume) / ((high + low) / 2)) AS implied_price"),
        F.expr("ln(volume) AS volume"),
    )
    nav_signals = navs.select(
        "symbol",
        "date",
        "nav",
        F.lit(True).alias(ETF_NAV.name),
        _spike_size("nav").alias("nav_spike"),
    )
    joined = bar_signals.join(nav_signals, ["symbol", "date"], "full")
    return joined.withColumn("premium", F.expr("ln(close / nav)")).drop("close", "nav")


def _spike_size(value_col: str) -> Column:
    """Return the log ratio of a value to its closest (or only) adjacent value; null if it lies between the two."""
    log_ratios = [
        F.log(F.col(value_col) / offset_fn(value_col).over(date_window("symbol")))
        for offset_fn in (F.lag, F.lead)
    ]
    min_ratio = F.least(*log_ratios)
    max_ratio = F.greatest(*log_ratios)
    return F.when(min_ratio >= 0, min_ratio).when(max_ratio <= 0, max_ratio)


def _to_robust_z_scores(signals: DataFrame) -> DataFrame:
    """Replace each signal with its robust z-score, based on the fund's median and interquartile range."""

    def z_score(name: str, min_scale: float) -> Column:
        q1, median, q3 = (F.col(f"{name}_usual")[i] for i in range(3))
        scale = F.greatest((q3 - q1) / _IQR_TO_STDDEV_RATIO, F.lit(min_scale))
        return (F.col(name) - median) / scale

    symbol_window = Window.partitionBy("symbol")
    quartiles = {
        f"{name}_usual": F.percentile_approx(name, _QUARTILES, 1000).over(symbol_window)
        for name in SIGNALS
    }
    z_scores = {
        name: z_score(name, min_scale) for name, (_, min_scale) in SIGNALS.items()
    }
    return signals.withColumns(quartiles).withColumns(z_scores).drop(*quartiles)


def _adjust_for_peers(z_scores: DataFrame) -> DataFrame:
    """Replace each z-score with its absolute value, scaled down on dates when other funds also score high."""
    log_magnitudes = {name: F.log1p(F.abs(name)) for name in SIGNALS}
    sums = [
        F.sum(log_magnitude).alias(f"{name}_sum")
        for name, log_magnitude in log_magnitudes.items()
    ]
    counts = [F.count(name).alias(f"{name}_count") for name in SIGNALS]

    def adjusted_score(name: str) -> Column:
        peer_count = F.col(f"{name}_count") - 1
        peer_mean = F.when(
            peer_count >= MIN_PEERS,
            F.expm1((F.col(f"{name}_sum") - log_magnitudes[name]) / peer_count),
        )
        return F.abs(name) / F.greatest(peer_mean, F.lit(1.0))

    # The aggregate has one row per date, so it is small enough to broadcast.
    with_daily_stats = z_scores.join(
        F.broadcast(z_scores.groupBy("date").agg(*sums, *counts)), "date"
    )
    return with_daily_stats.withColumns(
        {name: adjusted_score(name) for name in SIGNALS}
    )


def _top_signal(table: str) -> Column:
    """Build a struct with the presence flag for `table` and the name and score of its highest-scoring signal."""
    scores = [
        F.when(
            F.isnotnull(name),
            F.struct(F.col(name).alias("score"), F.lit(name).alias("signal")),
        )
        for name, (source_table, _) in SIGNALS.items()
        if source_table == table
    ]
    top_score = F.greatest(*scores).alias("worst")
    return F.struct(
        F.lit(table).alias("table_name"), F.col(table).alias("present"), top_score
    )
