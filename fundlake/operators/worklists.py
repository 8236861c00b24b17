"""List the known funds and identify those that still need processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import with_pushdown_barrier
from fundlake.functions.dates import in_dates
from fundlake.functions.symbols import code_of_symbol, fund_symbol, is_raw_code
from fundlake.functions.text import trim_whitespace
from fundlake.operators.calendar import TradeDays

# Maximum number of failed codes listed in a report. The rest are only counted.
MAX_REPORTED_FAILURES = 20


def distinct_symbols(df: DataFrame) -> DataFrame:
    return df.select("symbol").distinct()


def distinct_codes(df: DataFrame) -> DataFrame:
    """Return the distinct raw codes of the `symbol` column."""
    return df.select(code_of_symbol("symbol").alias("code")).distinct()


def fetchable_codes(stored_df: DataFrame) -> DataFrame:
    """Return the six-digit codes whose fund symbol exists in `stored_df`."""
    funds = distinct_symbols(stored_df).withColumn("code", code_of_symbol("symbol"))
    # Block predicate pushdown so the filter runs after the distinct, once per fund instead of once per bar.
    is_fetchable = with_pushdown_barrier(
        is_raw_code("code") & (fund_symbol("code") == F.col("symbol"))
    )
    return (
        funds.withColumn("fetchable", is_fetchable).filter("fetchable").select("code")
    )


def filter_by_codes(responses: DataFrame, codes: DataFrame) -> DataFrame:
    """Filter `responses` to the six-digit codes in `codes`.

    There are at most a million such codes, so they are broadcast to avoid shuffling the payloads.
    """
    return responses.join(
        F.broadcast(codes.select("code").filter(is_raw_code("code")).distinct()),
        "code",
        "left_semi",
    )


def ledger_items(ledger: DataFrame, job: str) -> DataFrame:
    """Return a job's ledger items as `code`, trimmed because ledgers may be edited by hand."""
    return ledger.filter(F.col("job") == job).select(
        trim_whitespace("item").alias("code")
    )


def finished_items(ledger: DataFrame, job: str) -> DataFrame:
    return ledger_items(ledger, job).distinct()


def with_membership(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row has a match in `keys_df`, whose keys must be distinct."""
    return df.join(
        keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, "left"
    ).fillna({flag_col: False})


def count_fund_outcomes(funds: DataFrame) -> DataFrame:
    """Count (code, finished, loaded) rows as `funds`, `finished`, `loaded` and `failed`, and list the first failures.

    The six-digit codes are pre-aggregated by three-digit prefix to keep the sorted arrays small.
    """
    is_failed = "NOT finished AND NOT loaded"
    conditions = {
        "funds": "true",
        "finished": "finished",
        "loaded": "loaded AND NOT finished",
        "failed": is_failed,
    }

    def build_failed_codes_sql(codes_sql: str) -> str:
        return f"slice(sort_array({codes_sql}), 1, {MAX_REPORTED_FAILURES}) AS failed_codes"

    prefix_counts = funds.groupBy(F.substring("code", 1, 3)).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
        F.expr(
            build_failed_codes_sql(f"collect_list(code) FILTER (WHERE {is_failed})")
        ),
    )
    totals = (f"coalesce(sum({name}), 0) AS {name}" for name in conditions)
    return prefix_counts.selectExpr(
        *totals, build_failed_codes_sql("flatten(collect_list(failed_codes))")
    )


def pending_bars(stored_bars: DataFrame, days: TradeDays) -> DataFrame:
    """Find the `days` on which each stored fund is missing a bar, and flag whether the previous close is missing too.

    Each fund's existing dates are collected into an array and only the missing days are exploded,
    which avoids a cross join of all funds and days.
    """
    relevant_date = F.when(in_dates("date", days.and_previous()), F.col("date")).alias(
        "date"
    )
    # The distinct collapses a fund's other bars into one row. Without it, collect_list would sort the whole table.
    funds = (
        stored_bars.select("symbol", relevant_date)
        .distinct()
        .groupBy("symbol")
        .agg(F.collect_list("date").alias("has"))
    )
    missing_bars = funds.withColumn(
        "date", F.explode(F.array_except(F.lit(list(days)).cast("array<date>"), "has"))
    )
    # Safe to broadcast: one row per trading day.
    return missing_bars.join(
        F.broadcast(days.frame(stored_bars.sparkSession)), "date"
    ).selectExpr(
        "date",
        "symbol",
        "prev_date",
        "coalesce(NOT array_contains(has, prev_date), false) AS needs_prev_close",
    )
