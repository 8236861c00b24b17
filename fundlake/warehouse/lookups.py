"""Small lookup tables derived from large ones, so that a nightly run does not scan the full history.

Each is refreshed incrementally on demand, from the source files added since its last refresh. Writers therefore
need not know about them, and an interruption at any point only makes the next call reprocess the same files.
"""

from __future__ import annotations

import threading
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.counting import materialize_with_metrics
from fundlake.files import StoragePath
from fundlake.functions.dates import month_key
from fundlake.operators.versions import earliest
from fundlake.schemas import TableSpec
from fundlake.scratch import ScratchDir
from fundlake.sources.landing import Landing
from fundlake.sources.turnover import decode_amounts
from fundlake.warehouse.journals import Journal
from fundlake.warehouse.tables import FactTable


class SymbolIndex:
    """An index of a fact table's symbols. Each entry's `witness` is the version of a month containing the symbol.

    Only months written since the last call are scanned. The others are rescanned only if a symbol
    no longer has an entry with a current version, for example because its first bar was deleted.
    """

    def __init__(self, table: FactTable, path: str) -> None:
        self._table = table
        self._entries = Journal(
            table.spark, f"{path}/entries", "symbol string, witness string"
        )
        self._searched = StoragePath(table.spark, f"{path}/searched.txt")
        self._turn = threading.Lock()

    def symbols(self) -> DataFrame:
        """Return the symbols currently in the table. The result may contain duplicates."""
        with self._turn:
            month_versions = self._table.month_versions()
            current_versions = set(month_versions.values())
            scanned_versions = self._searched_versions()
            if scanned_versions != current_versions:
                unchanged_months = {
                    month
                    for month, version in month_versions.items()
                    if version in scanned_versions
                }
                self._enter(month_versions.keys() - unchanged_months, month_versions)
                if (
                    unchanged_months
                    and not self._witnessed(scanned_versions)
                    .subtract(self._witnessed(current_versions))
                    .isEmpty()
                ):
                    self._enter(unchanged_months, month_versions)
                self._searched.write_text("\n".join([*sorted(current_versions), "end"]))
            return self._witnessed(current_versions)

    def _searched_versions(self) -> set[str]:
        """Return the month versions already scanned. A partially written list is treated as empty."""
        lines = self._searched.read_text().split() if self._searched.exists() else []
        return set(lines[:-1]) if lines[-1:] == ["end"] else set()

    def _witnessed(self, versions: Collection[str]) -> DataFrame:
        return (
            self._entries.read()
            .filter(F.col("witness").isin(sorted(versions)))
            .select("symbol")
        )

    def _enter(self, months: set[str], month_versions: Mapping[str, str]) -> None:
        """Index each missing symbol under the version of its earliest month, which is the least likely to change."""
        if not months:
            return
        version_by_month = F.map_from_arrays(
            F.lit(list(month_versions)), F.lit(list(month_versions.values()))
        )
        first_month_version = version_by_month[month_key(F.min("date"))].alias(
            "witness"
        )
        symbols_df = (
            self._table.read_months(months).groupBy("symbol").agg(first_month_version)
        )
        self._entries.append(
            symbols_df.join(
                self._witnessed(month_versions.values()), "symbol", "left_anti"
            )
        )


class FeedAmounts:
    """The turnover feed, decoded and partitioned by month.

    A raw page spans years, so the feed itself cannot be pruned to one day. Here a day's amounts are in
    one partition, and they are retained when old pages are purged from the landing directory.
    """

    _KEY = ["code", "date"]
    _SPEC = TableSpec(
        "feed_amounts",
        "date date, code string, seq bigint, pos int, amount double",
        keys=tuple(_KEY),
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = FactTable(spark, self._SPEC, f"{path}/amounts")
        self._decoded_files = Journal(
            spark,
            f"{path}/files",
            "path string, length bigint, modified bigint, since date",
        )
        self._turn = threading.Lock()

    def catch_up(self, landing: Landing, since: date = date.min) -> None:
        """Decode amounts from the month of `since` onward, for files not yet decoded that far back.

        A new warehouse thus avoids storing ten years for one nightly run, and a new month needs no second read.
        """
        start_date_sql = f"DATE '{since.replace(day=1).isoformat()}'"
        with self._turn, ScratchDir(self._table.spark) as scratch:
            files_df = landing.files("amount_bars")
            decoded_df = self._decoded_files.read().filter(
                f"since IS NULL OR since <= {start_date_sql}"
            )
            pending_df = files_df.join(
                decoded_df, files_df.columns, "left_anti"
            ).withColumn("since", F.expr(start_date_sql))
            pending_df, metrics = materialize_with_metrics(
                pending_df, scratch, F.expr("min(modified) AS oldest")
            )
            if metrics["oldest"] is None:
                return
            # Spark evaluates this predicate on the file listing, so older files are never opened.
            mtime_filter = f"_metadata.file_modification_time >= timestamp_micros({metrics['oldest']})"
            amounts_df = decode_amounts(
                landing.amount_bars.filter(mtime_filter), since.replace(day=1)
            )
            self._add(earliest(amounts_df, self._KEY, values=["seq", "pos", "amount"]))
            self._decoded_files.append(pending_df)

    def on(self, days: Collection[date]) -> DataFrame:
        """Return the first delivered amount per code on each of `days`, as of the last `catch_up` covering them."""
        return earliest(self._table.read_days(days), self._KEY, values=["amount"])

    def take_over(self, source: FeedAmounts) -> None:
        """Copy the decoded data from `source`, since its raw pages may no longer be in the landing directory."""
        if source._decoded_files.exists():
            self._table.insert(source._table.read().exceptAll(self._table.read()))
            self._decoded_files.take_over(source._decoded_files)

    def _add(self, incoming_df: DataFrame) -> None:
        """Append without rewriting. An existing key gets another row only if an earlier delivery arrives late."""
        if not self._decoded_files.exists():
            self._table.insert(incoming_df)
            return
        with ScratchDir(self._table.spark) as scratch:
            incoming_df, days = self._table.save_batch(incoming_df, scratch)
            existing_df = self._table.read_around(days).selectExpr("struct(*) AS known")
            is_duplicate = "code = known.code AND date = known.date AND struct(known.seq, known.pos) <= struct(seq, pos)"
            self._table.insert(
                incoming_df.join(existing_df, F.expr(is_duplicate), "left_anti")
            )
