"""Shared fixtures: a single Spark session for all tests, and sample data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fundlake import Warehouse, build_session
from tests.feeds import FRI, MON, THU, TUE, WED, Feeds
from tests.odd_market import EdgeCaseMarket

# For a handful of rows, generating and compiling code takes longer than the query itself.
NO_CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Tests run thousands of tiny jobs, which finish faster with only the JVM's C1 compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {"spark.driver.memory": "4g", "spark.driver.extraJavaOptions": jvm_options},
    )
    session.sparkContext.setLogLevel("ERROR")
    for name, value in NO_CODEGEN_SETTINGS.items():
        session.conf.set(name, value)
    yield session
    session.stop()


@pytest.fixture(scope="module")
def compiled(spark: SparkSession) -> Iterator[None]:
    """Enable code generation, as in production, for one test module."""
    for name in NO_CODEGEN_SETTINGS:
        spark.conf.unset(name)
    yield
    for name, value in NO_CODEGEN_SETTINGS.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def feeds(spark: SparkSession, tmp_path: Path) -> Feeds:
    """Create empty feeds with a trading calendar covering Monday to Friday of one week."""
    empty_feeds = Feeds(spark, tmp_path / "landing")
    empty_feeds.trade_on([MON, TUE, WED, THU, FRI])
    return empty_feeds


@pytest.fixture(scope="session")
def odd_market(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    market_feeds = Feeds(spark, tmp_path_factory.mktemp("odd_market"))
    EdgeCaseMarket(seed=1).land_in(market_feeds)
    return market_feeds.folder
