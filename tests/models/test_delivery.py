import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmile.models.delivery import (
    delivery_days_model,
    late_delivery_model,
    build_order_features,
    predict_days,
    predict_lateness,
)
from marketmile.sources.exports import Exports, read_exports
from marketmile.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
)
from tests.models.scores import area_under_roc
from tests.support import assert_rows_equal, fetch_sql_rows, write_exports

DELIVERED_ORDERS_SQL = """(
    SELECT
        order_id,
        order_purchase_timestamp >= '2023-09-01' AS is_scored,
        epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM market_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)"""


def test_every_held_out_order_has_prediction_in_valid_range(spark, data_dir):
    days = delivery_days_model(spark, data_dir).collect()
    expected = fetch_sql_rows(
        data_dir, f"SELECT order_id, days FROM {DELIVERED_ORDERS_SQL} WHERE is_scored"
    )
    assert_rows_equal([row[:2] for row in days], expected)
    assert all(0 <= row.predicted_days < 1000 for row in days)

    risks = late_delivery_model(spark, data_dir).collect()
    late_labels_sql = f"SELECT order_id, is_late FROM {DELIVERED_ORDERS_SQL} WHERE is_scored AND is_late NOTNULL"
    assert_rows_equal(
        [row[:2] for row in risks], fetch_sql_rows(data_dir, late_labels_sql)
    )
    assert all(0 <= row.late_risk <= 1 for row in risks)


def test_models_outperform_baselines_on_held_out_orders(spark, sample):
    features = build_order_features(read_exports(spark, sample))
    days = predict_days(features).toPandas()
    risks = predict_lateness(features).toPandas()
    [(train_median,)] = fetch_sql_rows(
        sample, f"SELECT median(days) FROM {DELIVERED_ORDERS_SQL} WHERE NOT is_scored"
    )
    mae = np.abs(days.predicted_days - days.actual_days).mean()
    assert mae <= 0.7 * np.abs(train_median - days.actual_days).mean()
    assert area_under_roc(risks.is_late, risks.late_risk) >= 0.8
    assert risks.late_risk.mean() == pytest.approx(risks.is_late.mean(), rel=0.5)


def test_held_out_outcomes_do_not_leak_into_predictions(spark, messy):
    raw = read_exports(spark, messy)
    is_scored = F.year(PURCHASED_AT) * 100 + F.month(PURCHASED_AT) >= 202309
    delay = F.make_dt_interval(F.when(is_scored, 50).otherwise(0))
    shifted_columns = {
        name: F.col(name) + delay
        for name in (APPROVED_AT, HANDED_OVER_AT, DELIVERED_AT)
    }
    orders = raw.market_orders.withColumns(shifted_columns)
    delayed = Exports(lambda name: orders if name == "market_orders" else raw[name])
    before, after = (
        predict_days(build_order_features(tables)) for tables in (raw, delayed)
    )
    assert_rows_equal(after.drop("actual_days"), before.drop("actual_days").collect())


@pytest.mark.parametrize("years", [["2024"], ["2022", "2024"]])
def test_predicts_with_zero_or_one_training_order(spark, tmp_path, years):
    orders = [
        (
            year,
            "c",
            "delivered",
            f"{year}-01-01",
            None,
            None,
            f"{year}-01-05",
            f"{year}-01-04",
        )
        for year in years
    ]
    features = build_order_features(
        read_exports(spark, write_exports(tmp_path, market_orders=orders))
    )
    assert_rows_equal(predict_days(features), [("2024", 4.0, 4.0)])
    assert_rows_equal(predict_lateness(features), [("2024", True, 0.5)])


def test_learns_effect_of_rarest_states_at_high_cardinality(spark, tmp_path):
    states = [f"s{i}" for i in range(70)] + [None]
    customers = [(str(state), "b", None, None, state) for state in states]
    orders = []
    for state in states:
        train_count, delivery_day = (20, 21) if state in ("s69", None) else (21, 3)
        for i, year in enumerate([2024] + [2022] * train_count):
            timestamps = f"{year}-01-01", None, None, f"{year}-01-{delivery_day:02d}"
            orders.append((f"{state} {i}", str(state), "delivered", *timestamps))
    raw = read_exports(
        spark, write_exports(tmp_path, market_orders=orders, customers=customers)
    )
    days = dict(predict_days(build_order_features(raw)).drop("actual_days").collect())
    assert days["s68 0"] < 3 and days["s69 0"] > 12 and days["None 0"] > 12
