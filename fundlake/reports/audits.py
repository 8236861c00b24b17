"""Audits of stored data, which may have been loaded through a path that skips some quality rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.symbols import is_raw_code
from fundlake.operators.quality import validate_fund_bars
from fundlake.operators.series import date_window, runs
from fundlake.operators.worklists import distinct_codes, finished_items, with_membership
from fundlake.sources.listings import get_listed_codes

# Ledger items are fund codes for `_FUND_JOBS` and months for `_MONTH_JOB`.
_FUND_JOBS = ("etf_daily", "adjust_factor", "etf_nav", "amount_fetch")
_MONTH_JOB = "amount_upsert"


def revalidate_bars(bars: DataFrame) -> DataFrame:
    """Return each stored bar's violated `rule`, if any, and whether its price limits are stale.

    The backfill skips the limit check, and replayed and corrected bars are not revalidated on write.
    """
    stored_bars = bars.withColumn("stored_limits", F.struct("limit_up", "limit_down"))
    stale_limits_expr = (
        "NOT stored_limits <=> struct(limit_up, limit_down) AS stale_limits"
    )
    return validate_fund_bars(stored_bars).selectExpr(
        "date", "symbol", "rule", stale_limits_expr
    )


def revalidate_by_fund(bars: DataFrame) -> DataFrame:
    """Count the `revalidate_bars` findings per symbol and report the date of the first one."""
    agg_exprs = [
        "count(*) AS bars",
        "count(rule) AS rule_breaks",
        "count_if(stale_limits) AS stale_limits",
        "min(date) FILTER (WHERE rule IS NOT NULL OR stale_limits) AS first_finding",
    ]
    return revalidate_bars(bars).groupBy("symbol").agg(*map(F.expr, agg_exprs))


def find_stale_prices(bars: DataFrame, min_bars: int = 2) -> DataFrame:
    """Find runs of bars with an unchanged close and zero range, caused by an inactive fund or a stale vendor feed.

    `traded_bars` distinguishes the two: a price cannot stay unchanged for long while the fund is trading.
    """
    lagged = bars.withColumn("before", F.lag("close").over(date_window("symbol")))
    stale_close = F.expr("if(close = before AND high = low, close, NULL)")
    stale_runs = runs(
        lagged,
        stale_close,
        F.expr("count(*) AS bars"),
        F.expr("count_if(volume > 0) AS traded_bars"),
    )
    return stale_runs.withColumnRenamed("side", "close").filter(
        F.col("bars") >= min_bars
    )


def audit_ledger(
    ledger: DataFrame, listings: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find invalid ledger items across all resumable jobs.

    Items are flagged as 'malformed' or as an 'unlisted' fund. If the job's table is in `tables`, a finished
    fund that is missing from it is flagged as 'no_rows', since a resumed backfill would always skip it.
    """
    listed_codes = get_listed_codes(listings)

    def audit_fund_job(job_name: str) -> DataFrame:
        items = with_membership(
            finished_items(ledger, job_name), listed_codes, "listed"
        )
        finding = F.when(~is_raw_code("code"), "malformed").when(
            ~F.col("listed"), "unlisted"
        )
        if job_name in tables:
            items = with_membership(items, distinct_codes(tables[job_name]), "stored")
            finding = finding.when(~F.col("stored"), "no_rows")
        return items.select(F.lit(job_name), "code", finding)

    month_finding = F.when(
        ~F.col("code").rlike(r"^\d{4}-(0[1-9]|1[0-2])\z"), "malformed"
    )
    month_items = finished_items(ledger, _MONTH_JOB).select(
        F.lit(_MONTH_JOB), "code", month_finding
    )
    findings = reduce(
        DataFrame.union, map(audit_fund_job, _FUND_JOBS), month_items
    ).toDF("job", "item", "finding")
    return findings.filter("finding IS NOT NULL")
