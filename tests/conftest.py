"""Spark session and export dataset fixtures shared by all tests."""

from __future__ import annotations

import pytest

from marketmile.session import build_session
from tests.messy import messy_tables
from tests.support import sample_dir, settings, write_csv_exports, write_exports
from tests.worked_example import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session that rejects cartesian products and uses a time zone with DST."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # A larger codegen cache and less JIT optimisation speed up the many short jobs.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Prevent asynchronous eviction of old stages while a test reads their metrics.
            "spark.appStateStore.asyncTracking.enable": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("worked-example"), **TABLES)


@pytest.fixture(scope="session")
def example_csv(spark, worked_example, tmp_path_factory):
    return write_csv_exports(spark, worked_example, tmp_path_factory.mktemp("csv"))


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, messy and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing so tiny inputs use all shuffle partitions, like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
