"""Recommended Spark session settings. They do not affect job results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let adaptive query execution split skewed join partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when all partitions fit this threshold, to avoid sorting long IDs.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep sketches per state and month in hash aggregation; the fallback would sort all rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Compress checkpoints and clean them up once they are no longer referenced.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides`` applied."""
    settings = {
        "spark.app.name": "marketmile",
        **RECOMMENDED_SETTINGS,
        **(overrides or {}),
    }
    return SparkSession.builder.config(map=settings).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
