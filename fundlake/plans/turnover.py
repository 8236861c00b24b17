"""Turnover repair: backfill the quote vendor's zero amounts from the turnover vendor's history."""

from __future__ import annotations

import logging
import time
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.counting import materialize_with_counts
from fundlake.functions.symbols import code_of_symbol, fund_symbol
from fundlake.operators.amounts import fill_zero_amounts
from fundlake.operators.worklists import distinct_codes
from fundlake.plans.outcome import JobReport, log_run
from fundlake.scratch import ScratchDir
from fundlake.sources.landing import Landing
from fundlake.sources.turnover import deduplicate_amounts
from fundlake.warehouse.store import Warehouse
from fundlake.warehouse.tables import WriteCounts

log = logging.getLogger(__name__)

STAGING_JOB = "amount_fetch"


class RepairError(RuntimeError):
    """Raised when the repair fails. The error is also recorded in the run log."""


@dataclass(frozen=True)
class RepairResult:
    """The repaired bars, their row counts per date, and the number of amounts that are still 0."""

    rows: DataFrame
    written: WriteCounts
    zero_amounts_left: int

    @property
    def repaired(self) -> int:
        return self.written.total()

    def __str__(self) -> str:
        return f"{self.repaired} amounts repaired, {self.zero_amounts_left} still 0"


def run_amount_backfill(
    warehouse: Warehouse, landing: Landing, resume: bool = False
) -> RepairResult:
    """Stage the turnover history, then repair the bar table. Both steps are idempotent.

    Unless `resume` is set, every fund is restaged to pick up newly landed pages.
    """
    start_time = time.monotonic()

    def log_outcome(**report_fields: object) -> None:
        report = JobReport(
            warehouse.bars.name,
            elapsed_seconds=time.monotonic() - start_time,
            **report_fields,
        )
        log_run(warehouse, "amount_backfill", start_time, [report])

    with warehouse.exclusive():
        try:
            warehouse.replay_staged()
            stage_amounts(
                warehouse, landing, distinct_codes(warehouse.bars.read()), resume
            )
            result = repair_amounts(warehouse)
        except Exception as error:
            log_outcome(error=f"{type(error).__name__}: {error}")
            raise RepairError(str(error)) from error
        log_outcome(written=result.written)
    return result


def stage_amounts(
    warehouse: Warehouse, landing: Landing, codes: DataFrame, resume: bool = True
) -> None:
    """Deduplicate the overlapping pages for the given fund `codes` and stage one amount per fund and date."""
    completed_codes = warehouse.ledger.finished(STAGING_JOB)
    with ScratchDir(warehouse.spark) as scratch:
        pending_codes = scratch.save(
            codes.join(completed_codes, "code", "left_anti") if resume else codes
        )
        amounts = deduplicate_amounts(landing.amount_bars).join(
            pending_codes, "code", "left_semi"
        )
        warehouse.staged_amounts.write(
            amounts.withColumn("symbol", fund_symbol("code"))
        )
        staged_codes = distinct_codes(warehouse.staged_amounts.read()).join(
            pending_codes, "code", "left_semi"
        )
        warehouse.ledger.record(
            STAGING_JOB, staged_codes.join(completed_codes, "code", "left_anti")
        )


def repair_amounts(warehouse: Warehouse) -> RepairResult:
    """Replace each zero amount in the bar table with its staged amount, if that is positive.

    All months are joined at once, and only those with repairs are rewritten. Months are not tracked in
    the ledger: reloading history resets amounts to 0, and a ledger entry would then block their repair.
    """
    amounts = warehouse.staged_amounts.read().select(
        code_of_symbol("symbol").alias("code"), "date", "amount"
    )
    filled = fill_zero_amounts(warehouse.bars.read(), amounts)
    group_by = [F.col("date"), F.col("amount") > 0]
    candidates, counts, _ = materialize_with_counts(
        filled, ScratchDir(warehouse.spark), group_by
    )
    written = Counter(
        {day: count for (day, is_repaired), count in counts.items() if is_repaired}
    )
    updates = candidates.filter("amount > 0")
    result = RepairResult(
        updates,
        warehouse.bars.upsert(updates, written, all_differ=True),
        counts.total() - written.total(),
    )
    log.info("%s", result)
    return result
