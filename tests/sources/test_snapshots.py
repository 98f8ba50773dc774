import pytest
from pyspark.sql import functions as F

from marketmile.sources.folders import Folder
from marketmile.sources.snapshots import SnapshotTable
from marketmile.sources.stores import MissingTableError
from tests.support import assert_rows_equal, failing_rows


@pytest.fixture
def table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), F.col("id") % 2)
    table.overwrite(spark.range(2), batch_id=4)
    return table


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(failing_rows(spark), batch_id=5)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.includes_batch(4) and not table.includes_batch(5)


def test_reader_snapshot_is_isolated_from_later_overwrites(spark, table):
    snapshot_df = table.read()
    for value in range(10, 15):
        table.overwrite(spark.range(value, value + 1))
        assert_rows_equal(SnapshotTable(spark, table.path).read(), [(value,)])
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert len(table.superseded_folders()) == 5
    assert not any(
        folder in table.read().inputFiles()[0] for folder in table.superseded_folders()
    )


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(spark.range(4), {"0"})
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "first"
