"""Parsers for the quote vendor's JSON responses.

    {"data": {"sh514321": {"day": [["2026-03-02", "4.000", "4.040", "4.050", "3.990", "1200.0"]]}}}

The object under the instrument's compact code is the payload's *entry*. Its array `day`, `qfqday`
or `hfqday` is the *series* for `fq_type` '' (unadjusted), 'qfq' (forward-adjusted) or 'hfq'
(backward-adjusted). An invalid payload yields no bars and never fails a job.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import with_pushdown_barrier
from fundlake.functions.dates import parse_date
from fundlake.functions.numbers import parse_number, whole_units
from fundlake.functions.prices import PRICE_COLUMNS
from fundlake.functions.symbols import compact_code
from fundlake.sources.spreading import repartition_if_small

FQ_TYPES = ("", "qfq", "hfq")

# Field order within a bar. Note that close comes before high.
_BAR_FIELDS = ("date", "open", "close", "high", "low", "volume")

_SERIES_SCHEMA = "array<array<string>>"
_DATA_SCHEMA = f"map<string, struct<day: {_SERIES_SCHEMA}, qfqday: {_SERIES_SCHEMA}, hfqday: {_SERIES_SCHEMA}>>"
_BODY_SCHEMA = f"array<struct<seal: bigint, data: {_DATA_SCHEMA}>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


class Fallback(Enum):
    """When an adjusted request falls back to the `day` series, where the vendor often returns its data."""

    NEVER = "false"
    IF_ABSENT = "{own} IS NULL"
    IF_ABSENT_OR_EMPTY = "{own} IS NULL OR size({own}) = 0"


def filter_unadjusted(payloads: DataFrame) -> DataFrame:
    return payloads.filter("fq_type = ''")


def with_parsed_entry(payloads: DataFrame) -> DataFrame:
    """Add `entry`, a struct of the three series; null if the payload is invalid or has no entry."""
    # Spark's parsers ignore trailing content after the first value. To detect it, wrap the payload in an
    # array between two sentinels and accept it only if it is the sole element between them.
    payload_hash = F.xxhash64("payload")
    sentinel = F.concat(F.lit('{"seal":'), payload_hash.cast("string"), F.lit("}"))
    envelope = F.concat(
        F.lit('{"body":['),
        sentinel,
        F.lit(","),
        "payload",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        envelope, f"body {_BODY_SCHEMA}, misfit string", _STRICT_JSON_OPTIONS
    )
    # The typed parser is three times faster, but a single schema mismatch discards the whole payload.
    # The variant parser drops only the mismatched part, so use it as a fallback for corrupt records.
    fallback_body = F.try_variant_get(
        F.try_parse_json(F.col("parsed.misfit")), "$.body", _BODY_SCHEMA
    )
    body = F.when(F.isnull("parsed.misfit"), F.col("parsed.body")).otherwise(
        fallback_body
    )
    is_valid_envelope = F.expr(
        "array_size(body) = 3 AND get(body, 0).seal = get(body, 2).seal"
    )
    data = F.when(
        is_valid_envelope & (F.expr("get(body, 0).seal") == payload_hash),
        F.expr("get(body, 1).data"),
    )
    entry = F.try_element_at(data, compact_code("code"))
    parsed_df = payloads.withColumn("parsed", parsed).withColumn("body", body)
    return parsed_df.withColumn("entry", with_pushdown_barrier(entry)).drop(
        "parsed", "body"
    )


def select_series(fallback: Fallback = Fallback.IF_ABSENT_OR_EMPTY) -> Column:
    """Select the series in `entry` for the request's `fq_type`; null for an unknown type."""

    def build_adjusted_expr(series_col: str) -> str:
        return f"if({fallback.value.format(own=series_col)}, entry.day, {series_col})"

    return F.expr(f"""CASE fq_type
            WHEN '' THEN entry.day
            WHEN 'qfq' THEN {build_adjusted_expr("entry.qfqday")}
            WHEN 'hfq' THEN {build_adjusted_expr("entry.hfqday")}
        END""")


def decode_bars(
    payloads: DataFrame, fallback: Fallback = Fallback.IF_ABSENT_OR_EMPTY
) -> DataFrame:
    """Return one row per bar with the request columns and the bar's position `pos`, date and numeric fields.

    An unparseable field becomes null without affecting other fields.
    """
    bars = with_parsed_entry(repartition_if_small(payloads)).select(
        "*", F.posexplode(select_series(fallback)).alias("pos", "cells")
    )
    return _parse_bar_fields(bars).withColumn(
        "date", with_pushdown_barrier(parse_date("date_text"))
    )


def decode_first_bars(
    payloads: DataFrame, fallback: Fallback = Fallback.IF_ABSENT
) -> DataFrame:
    """Decode the first bar of each daily response, using the requested trade date instead of the bar's own date."""
    first_bar = F.slice(select_series(fallback), 1, 1)
    bars = with_parsed_entry(payloads).select(
        "*", F.posexplode(first_bar).alias("pos", "cells")
    )
    return (
        _parse_bar_fields(bars)
        .drop("date_text")
        .withColumnRenamed("start_date", "date")
    )


def _parse_bar_fields(bars: DataFrame) -> DataFrame:
    fields = {
        name: F.expr(f"get(cells, {position})")
        for position, name in enumerate(_BAR_FIELDS)
    }
    parsed_cols = {price: parse_number(fields[price]) for price in PRICE_COLUMNS}
    parsed_cols.update(
        volume=whole_units(parse_number(fields["volume"])), date_text=fields["date"]
    )
    return bars.withColumns(parsed_cols).drop("payload", "entry", "cells")
