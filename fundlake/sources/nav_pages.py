"""Parsers for the net asset value (NAV) vendor's HTML pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import with_pushdown_barrier
from fundlake.functions.dates import parse_exact_date
from fundlake.functions.numbers import finite
from fundlake.functions.symbols import fund_symbol
from fundlake.sources.spreading import repartition_if_small

# The vendor's formats: a table row that starts with date, NAV per unit and cumulative NAV, and
# the response's total page count, which appears at the end of each page.
NAV_ROW_PATTERN = r"<tr>\s*<td>(\d{4}-\d{2}-\d{2})</td>\s*<td[^>]*>([\d.]+)</td>\s*<td[^>]*>([\d.]+)</td>"
PAGE_COUNT_PATTERN = r"pages:(\d+)"


def extract_nav_rows(pages: DataFrame) -> DataFrame:
    """Extract uncleaned NAV rows and their position `pos` from every page, including truncated pages."""
    matches = F.regexp_extract_all("payload", F.lit(NAV_ROW_PATTERN), 0)
    html_rows = (
        repartition_if_small(pages)
        .select("*", F.posexplode(matches).alias("pos", "html"))
        .drop("payload")
    )
    # The regex has already validated the row structure, so extract the cells without matching again.
    date_text, nav, acc_nav = (
        F.substring_index(F.substring_index("html", "</td>", i), ">", -1)
        for i in (1, 2, 3)
    )
    parsed_cols = {
        "symbol": fund_symbol("code"),
        "date_text": date_text,
        "nav": finite(nav.try_cast("double")),
        "acc_nav": finite(acc_nav.try_cast("double")),
    }
    return (
        html_rows.withColumns(parsed_cols)
        .withColumn("date", with_pushdown_barrier(parse_exact_date("date_text")))
        .drop("html")
    )


def is_complete_page() -> Column:
    """Check that the payload contains a page count, which truncated pages and error pages lack."""
    return F.coalesce(F.rlike("payload", F.lit(PAGE_COUNT_PATTERN)), F.lit(False))


def page_count() -> Column:
    return F.regexp_extract("payload", PAGE_COUNT_PATTERN, 1).try_cast("int")
