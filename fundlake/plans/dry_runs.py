"""Dry runs that apply the load transformations to the landed feeds without writing any output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import in_dates
from fundlake.operators.calendar import TradeDays
from fundlake.operators.factors import daily_factors
from fundlake.operators.quality import (
    validate_rows,
    validate_fund_bars,
    summarize_quality,
)
from fundlake.operators.standardize import to_load_batch, drop_superseded
from fundlake.operators.worklists import (
    filter_by_codes,
    distinct_symbols,
    fetchable_codes,
    finished_items,
)
from fundlake.plans import daily, history
from fundlake.schemas import ADJUST_FACTOR, ETF_DAILY, ETF_NAV, INDEX_DAILY, TableSpec
from fundlake.scratch import materialize
from fundlake.sources.landing import Landing
from fundlake.sources.listings import get_listed_codes
from fundlake.sources.nav_pages import extract_nav_rows
from fundlake.sources.quotes import decode_first_bars, filter_unadjusted
from fundlake.sources.requests import (
    filter_daily_requests,
    filter_funds,
    filter_indices,
)
from fundlake.sources.tabular import parse_fund_bars, parse_index_bars, parse_rows

# Pipeline stages that an instrument's request can reach, in order.
_ANSWERED, _DECODED, _ACCEPTED = 1, 2, 3


def reconcile_row_counts(landing: Landing, ledger: DataFrame) -> DataFrame:
    """Break down each bulk load's `input_count` into `kept`, `dropped` and `superseded` rows, and count warnings.

    Tabular bar loads count warnings on all rows that pass C1 to C7; backfills also require a valid date.
    """

    def get_pending_codes(table: TableSpec) -> DataFrame:
        return get_listed_codes(landing.listings).join(
            finished_items(ledger, table.name), "code", "left_anti"
        )

    def build_tabular_batch(validated: DataFrame, table: TableSpec) -> DataFrame:
        return drop_superseded(to_load_batch(validated, table))

    def summarize_batch(job: str, batch: DataFrame) -> DataFrame:
        warning_condition = "pass_count > 0" if job.startswith("history") else "true"
        daily_metrics = summarize_quality(
            batch, ["date"], F.expr("count(rule) AS dropped")
        )
        metric_exprs = {
            "input_count": "input_count",
            "kept": "pass_count",
            "dropped": "dropped",
            "superseded": "input_count - pass_count - dropped",
            "w1": f"if({warning_condition}, w1, 0)",
            "w2": f"if({warning_condition}, w2, 0)",
        }
        sum_exprs = (
            f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items()
        )
        return daily_metrics.selectExpr(f"'{job}' AS job", *sum_exprs)

    batches = {
        "load_tabular_etf": build_tabular_batch(
            validate_fund_bars(parse_fund_bars(landing.tabular_bars)), ETF_DAILY
        ),
        "load_tabular_index": build_tabular_batch(
            validate_rows(parse_index_bars(landing.tabular_bars)), INDEX_DAILY
        ),
        "load_tabular_factors": build_tabular_batch(
            validate_rows(parse_rows(landing.tabular_factors)), ADJUST_FACTOR
        ),
        "history_etf_bars": history.fund_bar_batch(
            landing, get_pending_codes(ETF_DAILY)
        ),
        "history_index_bars": history.index_bar_batch(landing),
        "history_nav": history.nav_batch(landing, get_pending_codes(ETF_NAV)),
    }
    return reduce(
        DataFrame.union, (summarize_batch(job, batch) for job, batch in batches.items())
    )


def missing_instruments(
    landing: Landing, bars: DataFrame, days: TradeDays
) -> DataFrame:
    """Return the stored funds and known indices for which a daily job accepts no row on one or more of `days`.

    `attempts` counts the landed responses. `reason` is 'no_answer' if there were none, 'no_data' if none
    contained a bar or NAV, and 'rejected' otherwise. Fund bars already in `bars` are not reported as missing.
    """
    funds = materialize(fetchable_codes(bars))
    stored_bars = bars.filter(in_dates("date", days.and_previous()))
    quotes = filter_daily_requests(landing.quotes, days)
    fund_quotes, nav_pages = (
        filter_funds(filter_by_codes(feed, funds))
        for feed in (quotes, filter_daily_requests(landing.nav_pages, days))
    )
    closes = materialize(
        decode_first_bars(fund_quotes).select(
            "symbol", "date", "fq_type", "seq", "pos", "close"
        )
    )

    def tag_stage(rows: DataFrame, stage: int, date_col: str = "date") -> DataFrame:
        return rows.selectExpr("symbol", f"{date_col} AS date", f"{stage} AS stage")

    def tag_validation_stage(validated: DataFrame, date_col: str = "date") -> DataFrame:
        return validated.selectExpr(
            "symbol",
            f"{date_col} AS date",
            f"if(rule IS NULL, {_ACCEPTED}, {_DECODED}) AS stage",
        )

    fund_responses = tag_stage(filter_unadjusted(fund_quotes), _ANSWERED, "start_date")
    new_bars = daily.validate_new_bars(landing.quotes, stored_bars, days, funds)
    stages_by_table = {
        ETF_DAILY: [
            fund_responses,
            tag_validation_stage(new_bars),
            tag_stage(stored_bars, _ACCEPTED),
        ],
        ADJUST_FACTOR: [
            fund_responses,
            tag_stage(filter_unadjusted(closes), _DECODED),
            tag_stage(daily_factors(closes), _ACCEPTED),
        ],
        ETF_NAV: [
            tag_stage(nav_pages, _ANSWERED, "start_date"),
            tag_validation_stage(
                validate_rows(extract_nav_rows(nav_pages)), "start_date"
            ),
        ],
        INDEX_DAILY: [
            tag_stage(
                filter_indices(filter_unadjusted(quotes)), _ANSWERED, "start_date"
            ),
            tag_validation_stage(daily.validate_index_bars(landing.quotes, days)),
        ],
    }
    expected_symbols = dict.fromkeys(stages_by_table, filter_funds(funds)) | {
        INDEX_DAILY: distinct_symbols(filter_indices(landing.quotes))
    }
    gaps = (
        _find_missing_days(
            table, expected_symbols[table], reduce(DataFrame.union, stages), days
        )
        for table, stages in stages_by_table.items()
    )
    return reduce(DataFrame.union, gaps)


def _find_missing_days(
    table: TableSpec, expected_symbols: DataFrame, stages: DataFrame, days: TradeDays
) -> DataFrame:
    """Return each instrument's missing days. Exploding only those days avoids a cross join of instruments and days."""
    attempts = F.count_if(F.col("stage") == _ANSWERED).alias("attempts")
    requests = materialize(
        stages.groupBy("symbol", "date").agg(attempts, F.max("stage").alias("stage"))
    )
    accepted_dates = (
        requests.filter(F.col("stage") == _ACCEPTED)
        .groupBy("symbol")
        .agg(F.collect_list("date").alias("has"))
    )
    missing_dates = F.array_except(
        F.lit(list(days)).cast("array<date>"), F.coalesce("has", F.array())
    )
    missing_keys = expected_symbols.join(accepted_dates, "symbol", "left").select(
        "symbol", F.explode(missing_dates).alias("date")
    )
    reason = f"CASE stage WHEN {_ANSWERED} THEN 'no_data' WHEN {_DECODED} THEN 'rejected' ELSE 'no_answer' END"
    return missing_keys.join(
        requests.filter(F.col("stage") < _ACCEPTED), ["symbol", "date"], "left"
    ).selectExpr(
        "date",
        f"'{table.name}' AS table_name",
        "symbol",
        "coalesce(attempts, 0) AS attempts",
        f"{reason} AS reason",
    )
