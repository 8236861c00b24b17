"""Configuration of the instrument universe loaded by the entry points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from fundlake.functions.prices import WIDE_BAND_PREFIXES
from fundlake.sources.listings import FUND_CODE_PREFIXES


@dataclass(frozen=True)
class Scope:
    """Instrument selection and load options.

    fund_prefixes: code prefixes that identify a listed security as a fund.
    tracked_indices: dotted index codes to load; None loads every index in the landing data.
    start_from_listings: whether daily jobs fall back to the listed funds when the bar table is empty.
    reload_bars: whether the daily job also reloads existing bars to pick up corrections.
    wide_band_prefixes: code prefixes of funds with a 20% daily price limit.
    validate_history: whether the backfill also drops bars that close outside their price limits.
    """

    fund_prefixes: Sequence[str] = FUND_CODE_PREFIXES
    tracked_indices: Sequence[str] | None = None
    start_from_listings: bool = False
    reload_bars: bool = False
    wide_band_prefixes: Sequence[str] = WIDE_BAND_PREFIXES
    validate_history: bool = False


DEFAULT_SCOPE = Scope()
