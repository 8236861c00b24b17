"""Reports on the turnover feed. `feed` has one (code, date, amount) row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import month_key
from fundlake.functions.symbols import code_of_symbol

# Number of bars that the daily lookup requests from the turnover vendor.
DAILY_LOOKUP_BARS = 5

# A sketch keeps 2^14 hashes. It is exact up to that many values and has a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def summarize_repair_impact(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Return monthly counts of feed rows, stored bars, and zero amounts before and after a repair."""
    feed_flags = feed.selectExpr(
        "code", "date", "amount > 0 AS usable", "true AS in_feed"
    )
    stored_counts = bars.groupBy(code_of_symbol("symbol").alias("code"), "date").agg(
        F.expr("count(*) AS bars"), F.expr("count_if(amount = 0) AS zeros")
    )
    monthly_counts = (
        feed_flags.join(stored_counts, ["code", "date"], "full")
        .groupBy(F.expr("trunc(date, 'month') AS month_start"))
        .agg(
            F.expr("count(in_feed) AS feed_rows"),
            F.expr("sum(bars) AS stored_rows"),
            F.expr("sum(zeros) AS zero_before"),
            F.expr("sum(zeros) FILTER (WHERE usable) AS repairable"),
        )
    )
    return monthly_counts.fillna(0).select(
        month_key("month_start").alias("month"),
        "month_start",
        F.expr("add_months(month_start, 1) AS next_month"),
        "feed_rows",
        "stored_rows",
        "zero_before",
        "repairable",
        F.expr("zero_before - repairable AS zero_after"),
    )


def get_latest_dates(feed: DataFrame, num_bars: int = DAILY_LOOKUP_BARS) -> DataFrame:
    """Return each code's latest dates, ranked from 1 as `recency`. Spark applies the limit per task before shuffling."""
    recency = F.row_number().over(Window.partitionBy("code").orderBy(F.desc("date")))
    return feed.select("code", recency.alias("recency"), "date", "amount").filter(
        F.col("recency") <= num_bars
    )


def estimate_distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct code and bar counts per month, per year and for 'all'.

    The feed is scanned once to build monthly sketches, which are then merged. A merged theta sketch
    depends only on the set of values, so neither duplicates nor partitioning affect the estimates.
    """
    monthly_sketches = deliveries.groupBy(F.expr("trunc(date, 'month') AS month")).agg(
        F.expr("count(*) AS row_count"),
        F.theta_sketch_agg(F.xxhash64("code"), _SKETCH_BITS).alias("codes"),
        F.theta_sketch_agg(F.xxhash64("code", "date"), _SKETCH_BITS).alias("bars"),
    )
    periods = F.array(month_key("month"), F.date_format("month", "yyyy"), F.lit("all"))
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in ("codes", "bars")
    ]
    by_period = monthly_sketches.withColumn("period", F.explode(periods)).groupBy(
        "period"
    )
    return by_period.agg(F.expr("sum(row_count) AS row_count"), *estimates)
