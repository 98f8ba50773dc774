import pytest
from pyspark.sql import functions as F

from marketmile.operators.merging import upsert
from marketmile.sources.snapshots import SnapshotTable
from tests.support import assert_rows_equal

SCHEMA = "key string, month string, version int"
STORED_ROWS = [("a", "jan", 1), ("b", "feb", 1), ("c", "mar", None)]


@pytest.fixture
def table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), F.col("month"))
    table.overwrite(spark.createDataFrame(STORED_ROWS, SCHEMA))
    return table


def merge(table, rows):
    return upsert(table, table.spark.createDataFrame(rows, SCHEMA), "key", ["version"])


def test_upsert_rewrites_only_affected_partitions(table):
    original_jan_files = table.read({"jan"}).inputFiles()
    assert merge(table, [("c", "feb", 1), ("d", "apr", 1)]) == {"feb", "mar", "apr"}
    assert_rows_equal(
        table.read(), [*STORED_ROWS[:2], ("c", "feb", 1), ("d", "apr", 1)]
    )
    assert table.partitions() == {"jan", "feb", "apr"}
    assert table.read({"jan"}).inputFiles() == original_jan_files


def test_upsert_ignores_stale_and_duplicate_versions(table):
    assert merge(table, [("a", "may", 0), ("b", "may", 1)]) == set()
    assert_rows_equal(table.read(), STORED_ROWS)
