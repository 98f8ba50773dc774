import math
from datetime import date, timedelta

import numpy as np
import pytest

from marketmile.models.demand import forecast_orders, state_demand_forecast
from tests.support import assert_rows_equal, make_table_df, fetch_sql_rows

# Actual order count per state and forecast date, with the state's historical daily mean.
OUTCOMES_SQL = """
    WITH orders AS (
        SELECT customer_state, order_purchase_timestamp::DATE AS bought_on
        FROM market_orders JOIN customers USING (customer_id)
        WHERE customer_state IS NOT NULL
    ),
    days AS (
        SELECT
            customer_state,
            DATE '2023-12-04' + unnest(range(28))::INT AS forecast_date,
            count(*) / (DATE '2023-12-04' - (SELECT min(bought_on) FROM orders)) AS flat
        FROM orders WHERE bought_on < '2023-12-04' GROUP BY customer_state
    )
    SELECT days.customer_state, forecast_date, count(bought_on), flat
    FROM days LEFT JOIN orders
        ON days.customer_state = orders.customer_state AND bought_on = forecast_date
    GROUP BY ALL ORDER BY ALL
"""


def forecast(spark, orders_per_day):
    start = date(2023, 12, 4)
    orders = [
        (f"{day}-{i}", "c", None, str(start + timedelta(day)))
        for day, count in orders_per_day.items()
        for i in range(count)
    ]
    customers = make_table_df(spark, "customers", [("c", "b", None, None, "SP")])
    rows = forecast_orders(
        make_table_df(spark, "market_orders", orders), customers, start, 7
    ).collect()
    return [row.predicted_orders for row in sorted(rows)]


def test_forecast_covers_full_horizon_for_states_with_history(spark, data_dir):
    actual = state_demand_forecast(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [row[:3] for row in fetch_sql_rows(data_dir, OUTCOMES_SQL)],
    )
    assert all(0 <= row.predicted_orders < math.inf for row in actual)


def test_forecast_outperforms_historical_mean_baseline(spark, large_sample):
    actual, baseline = np.array(
        [row[2:] for row in fetch_sql_rows(large_sample, OUTCOMES_SQL)]
    ).T
    predicted = [
        row[3] for row in sorted(state_demand_forecast(spark, large_sample).collect())
    ]
    assert np.linalg.norm(predicted - actual) <= 0.8 * np.linalg.norm(baseline - actual)


def test_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    weekly_pattern = [12, 12, 12, 12, 12, 6, 6]
    history = {day: weekly_pattern[day % 7] for day in range(-210, 0)}
    assert forecast(spark, {**history, -10: 150, 1: 900}) == pytest.approx(
        weekly_pattern, rel=0.05
    )


@pytest.mark.parametrize(
    "history", [{-1: 1}, {-20: 500}, {-40_000: 1}, {-15: 1, -1: 500}]
)
def test_forecast_handles_sparse_history(spark, history):
    assert all(0 <= orders < math.inf for orders in forecast(spark, history))
