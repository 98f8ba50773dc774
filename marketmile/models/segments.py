"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import clamped_log1p
from marketmile.operators.clustering import (
    fit_k_means,
    nearest_centre,
    standardise_features,
)
from marketmile.operators.reshape import money_as_double
from marketmile.plans.buyers.activity import profile_buyers
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import BUYER
from marketmile.sources.scratch import checkpoint

NUM_SEGMENTS = 5
# Maximum distance between a segment's centre and the mean of its buyers, in standard deviations.
CENTRE_TOLERANCE = 0.005


def segment_buyers(profiles: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Segment buyers using k-means on standardised recency, log order count and log spend."""
    columns = (BUYER, "recency_days", "order_count", "paid_total")
    features = {
        "recency": F.col("recency_days"),
        "frequency": F.log("order_count"),
        "spend": clamped_log1p("paid_total"),
    }
    feature_cols = list(features)
    buyers = standardise_features(
        checkpoint(profiles.select(*columns).withColumns(features)), feature_cols
    )
    centres = fit_k_means(buyers, feature_cols, segments, CENTRE_TOLERANCE)
    return buyers.select(
        *columns, nearest_centre(feature_cols, centres).alias("segment")
    )


def buyer_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend, into five segments by default."""
    raw = read_exports(spark, data_dir)
    profiles = profile_buyers(raw.market_orders, raw.order_payments, raw.customers)
    return money_as_double(segment_buyers(profiles, segments))
