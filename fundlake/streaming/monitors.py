"""Streaming jobs that monitor data quality and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.files import read_if_present
from fundlake.functions.dates import month_key, format_month_key, utc_date
from fundlake.functions.symbols import is_dotted
from fundlake.operators.quality import rejection, validate_fund_bars
from fundlake.schemas import ETF_DAILY, TableSpec
from fundlake.scratch import ScratchDir
from fundlake.sources.quotes import with_parsed_entry
from fundlake.sources.tabular import parse_bars
from fundlake.streaming.runner import Stream
from fundlake.warehouse.tables import FactTable

BURST_GAP = "30 minutes"
MIN_BURST_FAILURES = 3


class QualityGate(Stream):
    """Validates the string-typed tabular feed and records row counts per outcome.

    Rows are routed to `rows/route=accepted` or `rows/route=quarantine`. Each micro-batch writes its own
    partitions, so a retry overwrites the previous attempt.
    """

    name = "quality_gate"
    _ROWS = f"seq bigint, kind string, fetched_at timestamp, {ETF_DAILY.schema}, rule string, detail string"
    _COUNTS = "fetch_date date, kind string, outcome string, row_count bigint"

    def source(self) -> DataFrame:
        validated = validate_fund_bars(parse_bars(self._feed("tabular_bars")))
        route = F.expr("if(rule IS NULL, 'accepted', 'quarantine') AS route")
        detail = rejection(validated)["detail"].alias("detail")
        return validated.select(
            "seq", "kind", "fetched_at", *ETF_DAILY.columns, "rule", detail, route
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        writer = batch.withColumn("batch", F.lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self.folder}/rows", "overwrite", ["route", "batch"])
        accepted, quarantined = (
            self._read(f"route={route}/batch={batch_id}")
            for route in ("accepted", "quarantine")
        )
        keys = [
            utc_date("fetched_at").alias("fetch_date"),
            "kind",
            F.expr("coalesce(rule, 'OK') AS outcome"),
        ]
        counts = (
            accepted.union(quarantined)
            .groupBy(*keys)
            .agg(F.expr("count(*) AS row_count"))
        )
        counts.write.parquet(f"{self.folder}/counts/batch={batch_id}", "overwrite")

    def result(self) -> DataFrame:
        """Return cumulative row counts per UTC fetch date, kind and outcome (the failed rule or 'OK')."""
        counts = read_if_present(self.spark, f"{self.folder}/counts", self._COUNTS)
        return counts.groupBy("fetch_date", "kind", "outcome").agg(
            F.expr("sum(row_count) AS row_count")
        )

    def accepted(self) -> DataFrame:
        return self._read("route=accepted")

    def quarantined(self) -> DataFrame:
        return self._read("route=quarantine")

    def _read(self, partition_path: str) -> DataFrame:
        return read_if_present(
            self.spark, f"{self.folder}/rows/{partition_path}", self._ROWS
        )


class FeedHealth(Stream):
    """Counts total, unusable and empty quote responses per feed and UTC hour.

    State grows by only two rows per hour, so no watermark is needed and late responses are still counted.
    """

    name = "feed_health"
    output_mode = "update"
    HOURS = TableSpec(
        "hours",
        "date date, feed string, hour_start timestamp, payloads bigint, unusable bigint, without_bars bigint",
        keys=("date", "feed", "hour_start"),
    )

    def source(self) -> DataFrame:
        responses = with_parsed_entry(self._feed("kline_payloads")).select(
            F.when(is_dotted("code"), "index").otherwise("fund").alias("feed"),
            "fetched_at",
            F.expr("entry IS NOT NULL AS usable"),
            F.expr(
                "greatest(array_size(entry.day), array_size(entry.qfqday), array_size(entry.hfqday), 0) AS bars"
            ),
        )
        hourly = responses.groupBy("feed", F.window("fetched_at", "1 hour")).agg(
            F.expr("count(*) AS payloads"),
            F.expr("count_if(NOT usable) AS unusable"),
            F.expr("count_if(usable AND bars = 0) AS without_bars"),
        )
        return hourly.withColumns(
            {"hour_start": F.col("window.start"), "date": utc_date("window.start")}
        ).drop("window")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            self._table_to_write(self.HOURS).upsert(scratch.save(batch))

    def result(self) -> DataFrame:
        return self._table(self.HOURS).read().drop("date")


class FailureBursts(Stream):
    """Maintains one alert per burst of closely spaced failed quote requests for an instrument.

    A late-arriving failure can extend a burst or merge two, so alerts are recomputed for the codes in each
    micro-batch, across all months spanned by its failures and their bursts.
    """

    name = "failure_bursts"
    _SPAN = "code string, first_at timestamp, last_at timestamp, failures bigint"
    SLOTS = TableSpec(
        "slots",
        f"date date, batch bigint, {_SPAN}",
        keys=("date", "code", "first_at", "batch"),
    )
    ALERTS = TableSpec(
        "alerts", f"date date, {_SPAN}", keys=("date", "code", "first_at")
    )

    def source(self) -> DataFrame:
        failed = with_parsed_entry(self._feed("kline_payloads")).filter("entry IS NULL")
        return failed.selectExpr(
            "code", "fetched_at AS first_at", "fetched_at AS last_at", "1 AS failures"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        slots = self._table_to_write(self.SLOTS)
        alerts = self._table_to_write(self.ALERTS)
        with ScratchDir(self.spark) as scratch:
            batch_slots = scratch.save(
                _slots(batch).withColumns(
                    {"date": utc_date("first_at"), "batch": F.lit(batch_id)}
                )
            )
            codes = batch_slots.select("code").distinct()
            months = _expand_burst_months(
                slots,
                codes,
                {format_month_key(day) for day in slots.upsert(batch_slots)},
            )
            affected_slots = slots.read_months(months).join(codes, "code", "left_semi")
            recomputed = detect_bursts(affected_slots).withColumns(
                {"date": utc_date("first_at"), "stands": F.lit(True)}
            )
            existing = (
                alerts.read_months(months)
                .join(codes, "code", "left_semi")
                .withColumn("stood", F.lit(True))
            )
            joined = recomputed.join(existing, self.ALERTS.columns, "full")
            changes = scratch.save(joined.filter("stands IS NULL OR stood IS NULL"))
            alerts.revise(changes.filter("stands"), changes.filter("stood"))

    def result(self) -> DataFrame:
        return self._table(self.ALERTS).read().drop("date")


def detect_bursts(spans: DataFrame) -> DataFrame:
    """Sessionize failure spans and return the bursts with at least `MIN_BURST_FAILURES` failures.

    Each input row (code, first_at, last_at, failures) must fall within a single time slot.
    """
    window = Window.partitionBy("code").orderBy("first_at")
    slots = _slots(spans).withColumn("last_before", F.lag("last_at").over(window))
    is_new_burst = F.expr(f"first_at > last_before + INTERVAL {BURST_GAP}")
    sessionized = slots.withColumn("burst", F.count_if(is_new_burst).over(window))
    return _merge_spans(sessionized, "burst").filter(
        F.col("failures") >= MIN_BURST_FAILURES
    )


def _expand_burst_months(
    slots: FactTable, codes: DataFrame, months: set[str]
) -> set[str]:
    """Repeatedly expand `months` with adjacent months that are within `BURST_GAP` of a failure for any of `codes`."""
    bounds = F.array(
        F.expr(f"first_at - INTERVAL {BURST_GAP}"),
        F.expr(f"last_at + INTERVAL {BURST_GAP}"),
    )
    pending = months
    while pending:
        bounds_df = (
            slots.read_months(pending)
            .join(codes, "code", "left_semi")
            .select(F.explode(bounds).alias("edge"))
        )
        pending = {
            month
            for (month,) in bounds_df.select(month_key(utc_date("edge")))
            .distinct()
            .collect()
        } - months
        months = months | pending
    return months


def _slots(spans: DataFrame) -> DataFrame:
    """Pre-aggregate failures to one row per code and slot, a tumbling window of length `BURST_GAP`.

    This is safe because a code's failures within one slot always belong to the same burst.
    """
    return _merge_spans(
        spans.withColumn("slot", F.window("first_at", BURST_GAP).start), "slot"
    )


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    agg_exprs = [
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "sum(failures) AS failures",
    ]
    return spans.groupBy("code", group_col).agg(*map(F.expr, agg_exprs)).drop(group_col)
