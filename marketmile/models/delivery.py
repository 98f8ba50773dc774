"""Predict an order's delivery time and late-delivery risk at the time of purchase.

A ridge regression predicts log delivery days from the farthest seller's distance, the slowest
seller's historical handling time and the promised days. A per-state effect is then estimated from
the residuals in each customer state. Late-delivery risk is a logistic function of the gap between
the predicted and promised log days.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.geo import great_circle_km
from marketmile.functions.numbers import clamped_log1p, null_to_zero, total
from marketmile.functions.times import day_of, days_between
from marketmile.models import TRAINING_END
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.plans.cleaning.geolocation import zip_positions
from marketmile.plans.logistics.punctuality import delay_days, filter_delivered_orders
from marketmile.sources.exports import Exports, read_exports
from marketmile.sources.schemas import (
    CUSTOMER_ZIP,
    DELIVERED_AT,
    ESTIMATED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
    SELLER_ZIP,
    TIME,
)
from marketmile.sources.scratch import checkpoint

RIDGE_PENALTY = 0.001
# Pseudo-count for shrinking seller and state effects toward the mean, so that small samples carry
# little weight.
PRIOR_ORDERS = 5


def build_order_features(raw: Exports, training_end: date = TRAINING_END) -> DataFrame:
    """Return one row per delivered order, with its labels and the features known at purchase."""
    positions = materialize_lookup_table(zip_positions(raw.geolocation))
    is_training = day_of(PURCHASED_AT) < F.lit(training_end)
    deadline = F.date_add(day_of(ESTIMATED_AT), 1).cast(TIME)
    order_cols = {
        "is_training": is_training,
        "actual_days": days_between(PURCHASED_AT, DELIVERED_AT),
        "is_late": delay_days() > 0,
        "promised_days": days_between(PURCHASED_AT, deadline),
    }
    handling = F.when(
        is_training, clamped_log1p(days_between(PURCHASED_AT, HANDED_OVER_AT))
    )
    orders = filter_delivered_orders(raw.market_orders).withColumns(
        {**order_cols, "handling": handling}
    )
    orders = checkpoint(
        orders.join(raw.customers, "customer_id", "left")
        .join(positions.toDF(CUSTOMER_ZIP, "lat", "lng"), CUSTOMER_ZIP, "left")
        .select("order_id", "customer_state", *order_cols, "handling", "lat", "lng")
    )
    order_sellers = raw.order_items.select("order_id", "seller_id").dropna().distinct()
    shipments = checkpoint(
        skew_join(order_sellers, orders, "order_id")
        .join(raw.sellers, "seller_id", "left")
        .join(
            positions.toDF(SELLER_ZIP, "seller_lat", "seller_lng"), SELLER_ZIP, "left"
        )
        .withColumn("km", great_circle_km("lat", "lng", "seller_lat", "seller_lng"))
        .select("order_id", "seller_id", "handling", "km")
    )
    shipment_features = (
        _with_seller_handover_delay(shipments)
        .groupBy("order_id")
        .agg(F.max("km").alias("km"), F.max("slowness").alias("slowness"))
    )
    return checkpoint(
        orders.drop("handling", "lat", "lng").join(
            shipment_features, "order_id", "left"
        )
    )


def predict_days(features: DataFrame) -> DataFrame:
    """Return actual and predicted delivery days for the held-out orders."""
    days = F.greatest(F.expm1("log_days"), F.lit(0.0))
    scored = _with_log_days(features).where(~F.col("is_training"))
    return scored.select("order_id", "actual_days", days.alias("predicted_days"))


def predict_lateness(features: DataFrame) -> DataFrame:
    """Return the outcome and late-delivery risk for held-out orders with an estimated date."""
    labelled = _with_log_days(features.where(F.isnotnull("is_late")))
    log_overrun = F.col("log_days") - clamped_log1p("promised_days")
    training = labelled.where("is_training")
    log_odds = log_overrun
    if training.select("is_late").distinct().count() == 2:
        classifier = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
        log_odds = _fit_linear(classifier, training, [log_overrun], F.col("is_late"))
    risk = 1 / (1 + F.exp(-log_odds))
    scored = labelled.where(~F.col("is_training"))
    return scored.select("order_id", "is_late", risk.alias("late_risk"))


def _with_seller_handover_delay(shipments: DataFrame) -> DataFrame:
    """Add ``slowness``, the seller's leave-one-out mean excess handling time on training orders."""
    overall_mean = shipments.agg(F.avg("handling")).scalar()
    shipments = shipments.withColumn("excess", F.col("handling") - overall_mean)
    seller_stats = shipments.groupBy("seller_id").agg(
        total("excess").alias("excess_sum"), F.count("excess").alias("orders")
    )
    other_excess_sum = F.col("excess_sum") - null_to_zero("excess")
    other_order_count = F.col("orders") - F.isnotnull("excess").cast("int")
    delay = other_excess_sum / (other_order_count + PRIOR_ORDERS)
    return skew_join(shipments, seller_stats, "seller_id", "left").withColumn(
        "slowness", delay
    )


def _with_log_days(features: DataFrame) -> DataFrame:
    """Add ``log_days``, the predicted ln(1 + days). Without training data, use promised days."""
    training = features.where("is_training")
    actual = clamped_log1p("actual_days")
    if training.isEmpty():
        return features.withColumn(
            "log_days", null_to_zero(clamped_log1p("promised_days"))
        )
    terms = [
        F.sqrt("km"),
        clamped_log1p("km"),
        F.isnull("km"),
        clamped_log1p("promised_days"),
        F.isnull("promised_days"),
        F.col("slowness"),
    ]
    ridge = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    base_prediction = _fit_linear(ridge, training, terms, actual)

    # Wrap the join key in a struct to make the join null-safe.
    state = F.struct("customer_state").alias("state")
    effect = F.sum(actual - base_prediction) / (F.count("*") + PRIOR_ORDERS)
    state_effects = materialize_lookup_table(
        training.groupBy(state).agg(effect.alias("effect"))
    )
    joined = skew_join(features.select("*", state), state_effects, "state", "left")
    return joined.withColumn("log_days", base_prediction + null_to_zero("effect"))


def _fit_linear(
    estimator: LinearRegression | LogisticRegression,
    training: DataFrame,
    terms: list[Column],
    label: Column,
) -> Column:
    """Fit ``estimator`` and return its linear predictor as a column, so scoring needs no vectors."""
    terms = [null_to_zero(term.cast("double")) for term in terms]
    examples = training.select(array_to_vector(F.array(*terms)), label.cast("double"))
    model = estimator.fit(examples.toDF("features", "label"))
    weights = model.coefficients.toArray().tolist()
    return sum(
        (term * weight for term, weight in zip(terms, weights)), F.lit(model.intercept)
    )


def delivery_days_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Return predicted and actual delivery days for orders placed after the training period."""
    return predict_days(
        build_order_features(read_exports(spark, data_dir), training_end)
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the late-delivery risk for orders placed after the training period."""
    return predict_lateness(
        build_order_features(read_exports(spark, data_dir), training_end)
    )
