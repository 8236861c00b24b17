"""Parsers for snapshots of the exchanges' security listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import parse_exact_date
from fundlake.functions.symbols import (
    SHANGHAI_VENDOR_PREFIXES,
    code_of_dotted,
    fund_symbol,
    is_raw_code,
    starts_with_any,
)
from fundlake.operators.versions import latest

# A listing is an exchange-traded fund if its name contains the keyword and its code has one of the prefixes.
FUND_NAME_KEYWORD = "ETF"
FUND_CODE_PREFIXES = ("51", "15", "16")


def parse_fund_listings(
    listings: DataFrame, prefixes: Sequence[str] = FUND_CODE_PREFIXES
) -> DataFrame:
    """Return fund rows from all snapshots, with the original `dotted` code, raw `code`, `symbol` and parsed dates."""
    name_matches = listings.filter(
        F.contains("name", F.lit(FUND_NAME_KEYWORD))
    ).withColumnRenamed("code", "dotted")
    funds = name_matches.withColumn("code", code_of_dotted("dotted")).filter(
        starts_with_any("code", prefixes)
    )
    return funds.withColumns(
        {
            "symbol": fund_symbol("code"),
            "list_date": parse_exact_date("list_date"),
            "delist_date": parse_exact_date("delist_date"),
        }
    )


def get_latest_listings(
    listings: DataFrame, prefixes: Sequence[str] = FUND_CODE_PREFIXES
) -> DataFrame:
    """Return each fund's most recently landed listing, including funds absent from later snapshots."""
    return latest(
        parse_fund_listings(listings, prefixes),
        ["symbol"],
        ["seq"],
        ["name", "list_date", "delist_date"],
    )


def get_listed_codes(
    listings: DataFrame, prefixes: Sequence[str] = FUND_CODE_PREFIXES
) -> DataFrame:
    """Return the distinct six-digit codes of all funds ever listed on any exchange."""
    return (
        parse_fund_listings(listings, prefixes)
        .filter(is_raw_code("code"))
        .select("code")
        .distinct()
    )


def get_tradable_codes(
    listings: DataFrame, prefixes: Sequence[str] = FUND_CODE_PREFIXES
) -> DataFrame:
    """Return the distinct codes of funds listed on the exchange that matches their code prefix."""
    dotted_prefixes = [
        f"{'sh' if prefix.startswith(SHANGHAI_VENDOR_PREFIXES) else 'sz'}.{prefix}"
        for prefix in prefixes
    ]
    return (
        parse_fund_listings(listings, prefixes)
        .filter(starts_with_any("dotted", dotted_prefixes))
        .select("code")
        .distinct()
    )
