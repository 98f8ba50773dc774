from datetime import date

import pytest

from marketmile.definitions import load_sql_definition
from marketmile.plans.ingest.deliveries import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    csv_item_validation,
)
from marketmile.plans.ingest.monthly_revenue import (
    MonthlyRevenue,
    monthly_revenue_refresh,
)
from marketmile.plans.ingest.updates import StagedOrders, orders_upsert
from marketmile.sources.stores import ParquetStore
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    make_table_df,
    stop_at_commit,
)


def order(order_id, month, status="shipped"):
    return (order_id, "c", status, f"2023-{month:02d}-15", None, None, None, None)


def update(update_id, *order_fields):
    return (update_id, *order(*order_fields), "2024-01-01")


def test_quarantine_records_source_location_raw_text_and_reason(spark, messy, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    csv_item_validation(spark, messy, store)
    quarantined = {row.line_text: row for row in store.read(QUARANTINE_TABLE).collect()}
    assert quarantined["o"][1:] == (
        "order_items.csv",
        24,
        "o",
        "expected 7 fields, found 1",
    )
    assert quarantined[",1,p,s,,,"].reason == "order_id is empty"
    assert quarantined['o,1,p,s,,"19,90",'].reason == "price is malformed"
    assert ("price", "decimal(12,2)") in store.read(ACCEPTED_TABLE).dtypes
    accepted = store.read(ACCEPTED_TABLE).select("order_id", "order_item_id")
    assert_rows_equal(accepted, [("o", 1), ("o,1", -2), ("o", 1), (" o ", 2**31 - 1)])


def test_late_updates_do_not_overwrite_newer_updates_or_restore_deleted_orders(
    spark, tmp_path
):
    staged = StagedOrders(spark, str(tmp_path))
    initial_orders = [
        order("kept", 1),
        order("moved", 2),
        order("gone", 3),
        order("back", 3, None),
    ]
    staged.stage(make_table_df(spark, "market_orders", initial_orders))
    newer_updates = [
        update(11, "moved", 4),
        update(12, "gone", 3, "unavailable"),
        update(13, "back", 3),
    ]
    late_updates = [update(1, "moved", 5), update(2, "gone", 3), update(3, "new", 6)]
    assert "2023-01-01" not in staged.merge(
        make_table_df(spark, "order_updates", newer_updates)
    )
    assert staged.merge(make_table_df(spark, "order_updates", late_updates)) == {
        "2023-06-01"
    }
    assert_rows_equal(
        staged.read().selectExpr("order_id", "month(order_purchase_timestamp)"),
        [("kept", 1), ("moved", 4), ("back", 3), ("new", 6)],
    )


def test_upsert_recovers_from_crash_without_data_loss(spark, messy, tmp_path):
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        orders_upsert(spark, messy, str(tmp_path))
    assert_matches_sql(
        StagedOrders(spark, str(tmp_path)).read(),
        messy,
        load_sql_definition("clean_orders"),
    )
    for _ in range(2):
        merged = orders_upsert(spark, messy, str(tmp_path))
        assert_matches_sql(merged, messy, load_sql_definition("orders_upsert"))


def test_refresh_rewrites_affected_months_and_drops_empty_partitions(spark, tmp_path):
    orders = make_table_df(spark, "market_orders", [order("a", 1), order("b", 2)])
    payments = make_table_df(spark, "order_payments", [("b", 1, "card", 1, 12.5)])
    report = MonthlyRevenue(spark, str(tmp_path))
    report.build(orders, payments)
    january_files = report.table.read({"2023-01-01"}).inputFiles()

    updates = []
    for month in (3, 4):
        updates.append(update(month, "b", month))
        report.refresh(orders, make_table_df(spark, "order_updates", updates), payments)
        expected = [
            (date(2023, 1, 1), 1, 0.0, False),
            (date(2023, month, 1), 1, 12.5, True),
        ]
        assert_rows_equal(report.table.read(), expected)
    assert report.table.read({"2023-01-01"}).inputFiles() == january_files


def test_refresh_recovers_from_crash_on_rerun(spark, messy, tmp_path):
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        monthly_revenue_refresh(spark, messy, str(tmp_path))
    report = monthly_revenue_refresh(spark, messy, str(tmp_path))
    assert_matches_sql(report, messy, load_sql_definition("monthly_revenue_refresh"))
