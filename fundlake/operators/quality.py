"""Data quality rules. A rejected row is attributed to the first rule that it violates.

    C1  a price is missing or not positive
    C2  the high is below the low
    C3  volume or amount is negative, or the NAV is missing or not positive
    C4  the code is not six digits
    C5  the price change is larger than the exchange allows
    C6  the reported change disagrees with the prices by more than one percentage point
    C7  the open or the close is outside the day's range
    D1  the date is invalid
    D2  the date is before the start of the warehouse's history
    V1  the close is more than 0.01 outside the day's price limits

Two warnings are counted but do not reject rows:

    W1  volume without amount, or amount without volume
    W2  zero volume
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import with_pushdown_barrier
from fundlake.functions.numbers import round_half_even
from fundlake.functions.prices import (
    PRICE_DECIMALS,
    PRICE_COLUMNS,
    WIDE_BAND_PREFIXES,
    move_limit,
    price_limits,
)

RULES = ("C1", "C2", "C3", "C4", "C5", "C6", "C7", "D1", "D2", "V1")
WARNINGS = ("W1", "W2")


@dataclass(frozen=True)
class Check:
    """One failure condition of a rule. It applies only to DataFrames that have all the columns in `reads`."""

    rule: str
    reads: tuple[str, ...]
    broken_if: str
    also_shows: tuple[str, ...] = ()


# A comparison with null evaluates to null, which does not count as a violation.
CHECKS = (
    *(
        Check("C1", (price,), f"{price} IS NULL OR {price} <= 0")
        for price in PRICE_COLUMNS
    ),
    Check("C2", ("high", "low"), "high < low"),
    Check("C3", ("volume",), "volume < 0"),
    Check("C3", ("amount",), "amount < 0"),
    Check("C3", ("nav",), "nav IS NULL OR nav <= 0"),
    Check("C4", ("code",), r"code NOT RLIKE r'^\d{6}\z'"),
    Check("C4", ("symbol",), r"symbol IS NULL OR symbol NOT RLIKE r'^\d{6}(\.|\z)'"),
    Check("C5", ("pct_chg", "move_limit"), "abs(pct_chg) > move_limit"),
    Check(
        "C6",
        ("pct_chg", "close", "preclose"),
        "preclose > 0 AND abs(pct_chg - try_divide(close - preclose, preclose) * 100) > 1",
    ),
    Check("C7", ("open", "low", "high"), "open < low OR open > high"),
    Check("C7", ("close", "low", "high"), "close < low OR close > high"),
    Check("D1", ("date",), "date IS NULL", also_shows=("date_text",)),
    Check("D2", ("date", "history_start"), "date < history_start"),
    Check(
        "V1",
        ("rounded_close", "limit_up", "limit_down"),
        "rounded_close > limit_up + 0.01D OR rounded_close < limit_down - 0.01D",
    ),
)


def validate_rows(df: DataFrame, history_start: date | None = None) -> DataFrame:
    """Validate typed rows in one pass, adding `rule` (first violated rule, or null) and `tally` (warning counts)."""
    if history_start:
        df = df.withColumn("history_start", F.lit(history_start))
    branches = " ".join(
        f"WHEN {check.broken_if} THEN '{check.rule}'"
        for check in _applicable_checks(df)
    )
    rule = F.expr(f"CASE {branches} END" if branches else "CAST(NULL AS string)")
    return df.withColumns({"tally": _tally(df), "rule": with_pushdown_barrier(rule)})


def validate_fund_bars(
    bars: DataFrame,
    enforce_limits: bool = True,
    history_start: date | None = None,
    wide_prefixes: Sequence[str] = WIDE_BAND_PREFIXES,
) -> DataFrame:
    """Derive the day's price limits, then run `validate_rows`, including the fund-only rules (C5, C6, V1)."""
    derived_columns = price_limits(
        "symbol", round_half_even("preclose", PRICE_DECIMALS), "is_st", wide_prefixes
    )
    derived_columns["move_limit"] = move_limit("symbol", wide_prefixes)
    if enforce_limits:
        derived_columns["rounded_close"] = round_half_even("close", PRICE_DECIMALS)
    return validate_rows(bars.withColumns(derived_columns), history_start)


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("rule IS NULL")


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("rule IS NOT NULL")


def rejection(validated_df: DataFrame) -> Column:
    """Build the quarantine record of a rejected row as a struct, or null for an accepted row.

    Symbol and date keep their source values. `detail` lists the rule's inputs, such as `high=3.98, low=3.99`.
    """
    columns = validated_df.columns
    fields = {
        "seq": "seq",
        "pos": "pos" if "pos" in columns else "0",
        "kind": "kind" if "kind" in columns else "CAST(NULL AS string)",
        "symbol": "symbol",
        "date": "date_text" if "date_text" in columns else "CAST(date AS string)",
        "rule": "rule",
        "detail": _rule_detail_sql(validated_df),
    }
    fields_sql = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    return F.expr(f"CASE WHEN rule IS NOT NULL THEN struct({fields_sql}) END")


def summarize_quality(
    validated_df: DataFrame, batch_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate per batch: `input_count`, a count per rule, `pass_count`, warnings `w1` and `w2`, and `extra_aggs`.

    The input and warning counts include superseded versions of each row. Warnings are counted only for rows
    that pass C1 to C7. W1 is suppressed for a batch in which every amount is 0, because that indicates a
    vendor that does not supply turnover.
    """
    warning_filter = "FILTER (WHERE rule IS NULL OR rule NOT LIKE 'C%')"
    counts = [
        "coalesce(sum(tally.deliveries), 0) AS input_count",
        *(f"count_if(rule = '{rule}') AS {rule.lower()}" for rule in RULES),
        "count_if(rule IS NULL) AS pass_count",
        f"if(bool_and(tally.zero_amount) {warning_filter}, 0, coalesce(sum(tally.w1) {warning_filter}, 0)) AS w1",
        f"coalesce(sum(tally.w2) {warning_filter}, 0) AS w2",
    ]
    return validated_df.groupBy(*batch_keys).agg(*map(F.expr, counts), *extra_aggs)


def merged_tally() -> Column:
    """Return an aggregate that merges `tally` across a row's versions, preserving counts through deduplication."""
    sums = ", ".join(
        f"sum(tally.{name}) AS {name}" for name in ("deliveries", "w1", "w2")
    )
    return F.expr(
        f"struct({sums}, bool_and(tally.zero_amount) AS zero_amount) AS tally"
    )


def _applicable_checks(df: DataFrame) -> list[Check]:
    columns = set(df.columns)
    return [check for check in CHECKS if columns.issuperset(check.reads)]


def _tally(df: DataFrame) -> Column:
    """Build the `tally` struct. A row counts as one input record, or as `deliveries` if already deduplicated."""
    version_count = "deliveries" if "deliveries" in df.columns else "1L"
    volume, amount = (
        name if name in df.columns else "NULL" for name in ("volume", "amount")
    )
    mismatched = f"{volume} = 0 AND {amount} > 0 OR {volume} > 0 AND {amount} = 0"
    warnings = f"bigint({mismatched}) AS w1, bigint({volume} = 0) AS w2, {amount} <=> 0 AS zero_amount"
    return F.expr(f"struct({version_count} AS deliveries, {warnings})")


def _rule_detail_sql(validated_df: DataFrame) -> str:
    rule_columns: dict[str, list[str]] = {}
    for check in _applicable_checks(validated_df):
        rule_columns.setdefault(check.rule, []).extend(
            [*check.reads, *set(check.also_shows) & set(validated_df.columns)]
        )

    def format_fields(names: list[str]) -> str:
        return ", ".join(
            f"'{name}=' || coalesce(CAST({name} AS string), 'null')"
            for name in dict.fromkeys(names)
        )

    branches = " ".join(
        f"WHEN '{rule}' THEN concat_ws(', ', {format_fields(names)})"
        for rule, names in rule_columns.items()
    )
    return f"CASE rule {branches} END"
