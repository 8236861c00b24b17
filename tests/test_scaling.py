"""Test the query plan and file layout properties that let jobs scale to large, skewed data."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from fundlake import Landing, Warehouse, catalog
from fundlake.operators.calendar import TradeDays
from fundlake.operators.quality import accepted
from fundlake.operators.worklists import fetchable_codes
from fundlake.plans.daily import validate_new_bars
from fundlake.session import get_file_task_count
from tests.feeds import MON, TUE
from tests.support import list_data_files, explain_plan, setting


def test_reports_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, odd_market
):
    queries = catalog.queries("reports", "analytics")
    with ThreadPoolExecutor(6) as pool:
        report_dfs = dict(
            zip(
                queries,
                pool.map(lambda query: query(spark, odd_market), queries.values()),
            )
        )
    for name, df in report_dfs.items():
        plan = explain_plan(df)
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
        ), name
        assert not re.search(
            r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)", plan
        ), name


def test_daily_job_pushes_down_filters_parses_json_once_and_aggregates_before_shuffle(
    spark, sample
):
    landing = Landing(spark, sample)
    bars_df = validate_new_bars(
        landing.quotes,
        landing.stored_bars,
        TradeDays({TUE: MON}),
        fetchable_codes(landing.stored_bars),
    )
    plan = explain_plan(accepted(bars_df))
    assert re.search(
        r"PushedFilters: .*In\(start_date, \[2026-03-02,2026-03-03\]\)", plan
    )
    assert plan.count("from_json(") == 1
    assert "partial_min_by" in plan
    assert not re.search(r"\) Exchange\nInput .*payload", plan)


def test_daily_turnover_lookup_reads_single_month_partition(spark, warehouse, sample):
    warehouse.feed_amounts.catch_up(Landing(spark, sample))
    assert {
        file.split("/")[-2] for file in warehouse.feed_amounts.on([TUE]).inputFiles()
    } == {"month=2026-03"}


def test_skewed_month_partition_is_written_by_multiple_tasks(spark, warehouse):
    skewed_date = F.when(F.col("id") % 100 > 0, MON).otherwise(MON.replace(month=1))
    navs_df = spark.range(0, 50_000, 1, 8).select(
        skewed_date.alias("date"), F.md5(F.col("id").cast("string")).alias("symbol")
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        warehouse.navs.upsert(
            navs_df.withColumns({"nav": F.lit(1.0), "acc_nav": F.lit(1.0)})
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list_data_files(f"{warehouse.navs.path}/month=2026-03")) >= 4
    assert len(list_data_files(f"{warehouse.navs.path}/month=2026-01")) == 1


def test_partition_discovery_parallelism_is_capped_unless_overridden(spark, tmp_path):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session = spark.newSession()
    Warehouse(session, str(tmp_path))
    assert int(session.conf.get(conf_key)) == max(
        spark.sparkContext.defaultParallelism, 16
    )
    session.conf.set(conf_key, "500")
    Warehouse(session, str(tmp_path))
    assert session.conf.get(conf_key) == "500"


def test_read_task_count_does_not_grow_with_staged_fund_count(spark, warehouse):
    num_tasks = get_file_task_count(spark)
    funds_df = spark.range(3 * num_tasks).selectExpr(
        "concat(id, '.SH') AS symbol", "1D AS amount"
    )
    warehouse.staged_amounts.write(funds_df.withColumn("date", F.lit(MON)))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        staged_df = warehouse.staged_amounts.read()
        assert (staged_df.rdd.getNumPartitions(), staged_df.count()) == (
            num_tasks,
            3 * num_tasks,
        )
