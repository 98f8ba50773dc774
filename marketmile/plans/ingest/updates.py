"""Upsert re-exported orders and build their status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.times import month_of
from marketmile.operators.merging import upsert
from marketmile.operators.ordering import latest_per_key, scan_slices, sort_into_slices
from marketmile.operators.reshape import union_tables
from marketmile.plans.cleaning.orders import is_kept, kept_orders
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import LONG, ORDER_COLUMNS, PURCHASED_AT, TIME
from marketmile.sources.scratch import new_scratch_path
from marketmile.sources.snapshots import SnapshotTable

# Sort key for the versions of an order; greater values are more recent.
VERSION_COLUMNS = ("exported_at", "update_id")

_TOMBSTONE_PARTITION = "removed"


class StagedOrders:
    """Cleaned orders, partitioned by purchase month and updated from later exports.

    An order whose update fails cleaning moves to a tombstone partition that ``read`` excludes.
    The tombstone retains its version, so a late-arriving older update cannot restore the order.
    """

    def __init__(self, spark: SparkSession, path: str):
        month = month_of(PURCHASED_AT).cast("string")
        self.table = SnapshotTable(
            spark, path, F.when(is_kept(), month).otherwise(_TOMBSTONE_PARTITION)
        )

    def stage(self, orders: DataFrame) -> None:
        """Overwrite the table with the valid orders from a full export."""
        null_version = {
            "exported_at": F.lit(None).cast(TIME),
            "update_id": F.lit(None).cast(LONG),
        }
        self.table.overwrite(kept_orders(orders).withColumns(null_version))

    def merge(self, updates: DataFrame) -> set[str]:
        """Apply inserts, updates and deletes in one step, and return the rewritten partitions."""
        latest_updates = latest_per_key(
            updates.select(*ORDER_COLUMNS, *VERSION_COLUMNS),
            "order_id",
            VERSION_COLUMNS,
        )
        return upsert(self.table, latest_updates, "order_id", VERSION_COLUMNS)

    def read(self) -> DataFrame:
        """Return the current version of each order, excluding tombstones."""
        return self.table.read(self.table.partitions() - {_TOMBSTONE_PARTITION}).select(
            *ORDER_COLUMNS
        )


def build_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order status, using export times as validity bounds.

    Consecutive versions with the same status form one interval. Orders with no updates have a
    single interval and skip the sort.
    """
    originals = orders.select("order_id", "order_status")
    status_updates = updates.select(
        "order_id", "order_status", *VERSION_COLUMNS
    ).distinct()
    updated_ids = updates.select("order_id").distinct()
    unchanged = originals.join(updated_ids, "order_id", "anti").withColumn(
        "spell_no", F.lit(1)
    )

    # The original row has a null version, which sorts first.
    versions = union_tables(
        [status_updates, originals.join(updated_ids, "order_id", "semi")]
    )
    sorted_versions = sort_into_slices(versions, "order_id", *VERSION_COLUMNS)
    status = F.struct("order_status")
    interval_starts = scan_slices(
        sorted_versions, ["order_id"], previous={"before": status}
    ).where(~F.col("before").eqNullSafe(status))
    intervals = scan_slices(
        interval_starts,
        ["order_id"],
        running_sums={"spell_no": F.lit(1)},
        following={"valid_to": F.col("exported_at")},
    )
    return union_tables([intervals, unchanged]).select(
        "order_id",
        F.col("spell_no").cast("int"),
        "order_status",
        F.col("exported_at").alias("valid_from"),
        "valid_to",
    )


def orders_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert order updates into the staged orders, running the initial load first if needed."""
    raw = read_exports(spark, data_dir)
    staged = StagedOrders(spark, work_dir or new_scratch_path(spark, "staged-orders"))
    if not staged.table.exists():
        staged.stage(raw.market_orders)
    staged.merge(raw.order_updates)
    return staged.read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history across exports, with validity intervals."""
    raw = read_exports(spark, data_dir)
    return build_status_history(raw.market_orders, raw.order_updates)
