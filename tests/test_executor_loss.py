"""Check that results are recomputed correctly after executor loss."""

import pytest

from marketmile.catalog import jobs
from marketmile.definitions import load_sql_definition
from tests.support import assert_matches_sql

# These jobs assign row numbers, sample range bounds, iterate or cache, so recomputation could change their results.
RECOMPUTE_SENSITIVE_JOBS = [
    "csv_item_validation",
    "delivery_zones",
    "order_status_history",
    "robust_zip_centroids",
    "seller_sales_concentration",
    "zip_city_names",
]


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and remove all cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", RECOMPUTE_SENSITIVE_JOBS)
def test_recomputed_result_matches_sql_after_executor_loss(
    spark, messy, many_tasks, name
):
    result = jobs()[name](spark, messy)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, messy, load_sql_definition(name))
