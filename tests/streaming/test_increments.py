"""Check that small incremental batches avoid large-table shuffles and full scans of stored data."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketmile.catalog import jobs
from marketmile.plans.ingest.monthly_revenue import MonthlyRevenue
from marketmile.plans.reports.distance import sum_distances_by_state
from marketmile.plans.reports.located import ItemLocator
from marketmile.plans.reports.staged import cleaned
from marketmile.sources.exports import read_exports
from marketmile.streaming.orders import daily_orders
from marketmile.streaming.runtime import StreamRun
from tests.support import (
    arrow_table,
    assert_rows_equal,
    executed_plans,
    settings,
    count_shuffled_rows,
    write_exports,
)
from tests.worked_example import TABLES

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
JANUARY, JUNE = "2023-01-02", "2023-06-05"


@pytest.fixture
def feed(tmp_path):
    """Create exports with two orders in different weeks and empty streaming source directories."""
    orders = [("jan", "c1", "shipped", JANUARY), ("jun", "c1", "shipped", JUNE)]
    static_dir = Path(
        write_exports(tmp_path / "static", **{**TABLES, "market_orders": orders})
    )
    for table in ("order_items", "order_payments", "order_updates"):
        (tmp_path / "feed" / f"{table}.parquet").mkdir(parents=True)
    for path in static_dir.iterdir():
        if not (tmp_path / "feed" / path.name).exists():
            (tmp_path / "feed" / path.name).write_bytes(path.read_bytes())
    return tmp_path / "feed"


def deliver(feed, table, *rows):
    table_dir = feed / f"{table}.parquet"
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def update(update_id, order_id, purchased_at):
    return (
        update_id,
        order_id,
        "c1",
        f"step {update_id}",
        purchased_at,
        None,
        None,
        None,
        None,
        "2024-01-01",
    )


def run_and_get_scanned_weeks(spark, job_name, feed, work_dir):
    full_path_conf = {"spark.sql.maxMetadataStringLength": "5000"}
    with settings(spark, full_path_conf), executed_plans(spark) as plans:
        result = jobs()[job_name](spark, str(feed), StreamRun(spark, str(work_dir)))
    return result, set(re.findall(r"part=([\d-]+)", "\n".join(plans)))


def test_small_batches_shuffle_only_their_own_rows(spark, sample, tmp_path):
    raw = read_exports(spark, sample)
    report = MonthlyRevenue(spark, str(tmp_path))
    report.build(raw.market_orders, raw.order_payments)
    items, orders, updates = (
        spark.createDataFrame(df.limit(1).toArrow(), df.schema)
        for df in (raw.order_items, raw.market_orders, raw.order_updates)
    )
    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        located_items = ItemLocator(cleaned(raw)).increment(items)
        assert (
            count_shuffled_rows(spark, sum_distances_by_state(located_items).collect)
            < 20
        )
        assert (
            count_shuffled_rows(
                spark, lambda: daily_orders(orders, raw.customers).collect()
            )
            < 20
        )
        shuffled_row_count = count_shuffled_rows(
            spark,
            lambda: report.refresh(raw.market_orders, updates, raw.order_payments),
        )
    assert shuffled_row_count < raw.order_payments.count() / 3


def test_run_without_new_files_does_not_scan_exports(spark, feed, tmp_path):
    deliver(feed, "order_items", ("jan", 1, "p1", "s1"))
    for has_new_files in (True, False):
        with executed_plans(spark) as plans:
            run = StreamRun(spark, str(tmp_path / "work"))
            jobs()["stream_seller_state_distance"](spark, str(feed), run)
        assert (
            bool(re.search(r"(customers|geolocation)\.parquet", str(plans)))
            == has_new_files
        )


def test_revenue_stream_scans_only_affected_ledger_partitions(spark, feed, tmp_path):
    job_name = "stream_revenue_by_state_category"
    deliver(feed, "order_items", ("jan", 1, "p1", "s1"), *[("jun", 1, "p1", "s1")] * 2)
    deliver(feed, "order_payments", ("jan", 1, "card", 1, 100))
    run_and_get_scanned_weeks(spark, job_name, feed, tmp_path / "work")
    deliver(feed, "order_payments", ("jun", 1, "card", 1, 7))
    revenue, scanned_weeks = run_and_get_scanned_weeks(
        spark, job_name, feed, tmp_path / "work"
    )
    assert_rows_equal(revenue, [("SP", "toys", 114.0)])
    assert scanned_weeks == {JUNE}


def test_revenue_stream_merges_existing_partitions_and_adds_new_ones(
    spark, feed, tmp_path
):
    job = jobs()["stream_revenue_by_state_category"]
    run = StreamRun(spark, str(tmp_path / "work"))
    deliver(feed, "order_items", ("jan", 1, "p1", "s1"))
    deliver(feed, "order_payments", ("jan", 1, "card", 1, 100))
    job(spark, str(feed), run)
    deliver(feed, "order_items", ("jan", 2, "p1", "s1"), ("jun", 1, "p1", "s1"))
    deliver(feed, "order_payments", ("jan", 2, "card", 1, 10), ("jun", 1, "card", 1, 7))
    assert_rows_equal(job(spark, str(feed), run), [("SP", "toys", 227.0)])
    assert_rows_equal(
        run.table("ledger").read().select("order_id", "items", "paid"),
        [("jan", 2, None), ("jan", None, 110.0), ("jun", 1, None), ("jun", None, 7.0)],
    )


@pytest.mark.parametrize("other_orders", [0, 100])
def test_revenue_stream_semi_joins_on_order_keys_only_when_selective(
    spark, tmp_path, other_orders
):
    # The null keys, missing purchase timestamp and duplicate rows are synthetic test data.
    extra_rows = {
        "market_orders": [("undated", "c1", "shipped"), TABLES["market_orders"][0]]
        + [
            (f"other {number}", "c1", "shipped", JUNE) for number in range(other_orders)
        ],
        "products": TABLES["products"][:1],
        "order_items": [
            ("undated", 1, "p1", "s1"),
            (None, 1, "p1", "s1"),
            ("o1", 3, None, "s1"),
        ],
        "order_payments": [("undated", 1, "card", 1, 5), (None, 1, "card", 1, 9)] * 2,
    }
    tables = {name: rows + extra_rows.get(name, []) for name, rows in TABLES.items()}
    data_dir = write_exports(tmp_path, **tables)
    with executed_plans(spark) as plans:
        revenue = jobs()["stream_revenue_by_state_category"](spark, data_dir)
    # Join fan-out: the duplicate product doubles its items; the duplicate order doubles its items and payments.
    assert_rows_equal(
        revenue,
        [
            ("SP", "toys", 940.0),
            ("SP", "drinks", 30.0),
            ("RJ", "drinks", 400.0),
            ("MG", "toys", 0),
        ],
    )
    semi_join_keys = set(
        re.findall(r"Right keys.*: \[(\w+_id)#.*\n.*LeftSemi", "\n".join(plans))
    )
    selective_keys = {"order_id", "customer_id", "seller_id"} if other_orders else set()
    assert semi_join_keys == {"product_id", *selective_keys}


def test_order_state_stream_scans_only_partitions_of_updated_orders(
    spark, feed, tmp_path
):
    job_name = "stream_latest_order_state"
    deliver(
        feed, "order_updates", update(1, "stays", JANUARY), update(2, "moves", JUNE)
    )
    run_and_get_scanned_weeks(spark, job_name, feed, tmp_path / "work")
    deliver(feed, "order_updates", update(3, "moves", "2023-09-04"))
    states, scanned_weeks = run_and_get_scanned_weeks(
        spark, job_name, feed, tmp_path / "work"
    )
    assert_rows_equal(
        states["order_id", "order_status"], [("stays", "step 1"), ("moves", "step 3")]
    )
    assert scanned_weeks == {JUNE}


def test_expiry_deletes_only_snapshots_written_and_superseded_by_same_run(
    spark, feed, tmp_path
):
    for update_ids in ([1], [2, 3, 4, 5]):
        for update_id in update_ids:
            deliver(feed, "order_updates", update(update_id, "o", JUNE))
        run = StreamRun(
            spark, str(tmp_path / "work"), files_per_batch=1, expire_after=1
        )
        jobs()["stream_latest_order_state"](spark, str(feed), run)
    snapshot_files = (tmp_path / "work" / "order_states").rglob("*.parquet")
    update_counts = [
        pq.read_table(path)["update_count"][0].as_py() for path in snapshot_files
    ]
    assert sorted(update_counts) == [1, 4, 5]
