from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marketmile.sources.stores import REPLACED_FOLDER, ParquetStore
from tests.support import assert_rows_equal, settings

SCHEMA = "Name string, amount decimal(12,2), at timestamp_ntz"
ROWS = [(" a\tB ", Decimal("9999999999.99"), datetime(2023, 3, 12, 2, 30, 0, 1))] * 150
ROWS += [("", Decimal("0.01"), None), (None, None, None)]


def test_self_overwrite_succeeds_and_retains_previous_version(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.write("things", spark.range(2))
    store.write("things", store.read("things").where("id > 0"))
    assert_rows_equal(store.read("things"), [(1,)])
    assert_rows_equal(
        spark.read.parquet(str(*(tmp_path / REPLACED_FOLDER).iterdir())), [(0,), (1,)]
    )


def test_write_removes_stale_partitions_even_in_dynamic_overwrite_mode(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for month in ("jan", "feb"):
            store.write(
                "things", spark.range(1).withColumn("month", F.lit(month)), "month"
            )
    assert_rows_equal(store.read("things"), [(0, "feb")])
