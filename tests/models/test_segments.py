import numpy as np

from marketmile.definitions import load_sql_definition
from marketmile.models.segments import buyer_segments
from tests.support import assert_matches_sql


def test_buyers_are_assigned_to_nearest_centroid(spark, data_dir):
    segments = buyer_segments(spark, data_dir)
    rfm_sql = (
        f"SELECT * EXCLUDE (avg_gap_days) FROM ({load_sql_definition('buyer_rfm')})"
    )
    assert_matches_sql(segments.drop("segment"), data_dir, rfm_sql)
    buyers = segments.toPandas()
    if buyers.empty:
        return

    log_spend = np.log1p(buyers.paid_total.clip(0))
    features = np.column_stack(
        [buyers.recency_days, np.log(buyers.order_count), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = buyers.segment.to_numpy() - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.square(features[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert (
        np.square(features - centroids[labels]).sum() <= 0.4 * np.square(features).sum()
    )
