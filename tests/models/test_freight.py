import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmile.models.freight import fit_tariff
from marketmile.plans.reports.located import CUSTOMER_POINT, SELLER_POINT
from tests.support import assert_rows_equal


def fit_tariff_from_rows(spark, rows):
    charges_df = spark.createDataFrame(
        rows, ["distance_km", "product_id", "freight_value"]
    )
    geocoded_df = charges_df.withColumns(
        dict.fromkeys((*CUSTOMER_POINT, *SELLER_POINT), F.lit(0.0))
    )
    weights = [(grams, grams) for grams in {row[1] for row in rows}]
    return fit_tariff(
        geocoded_df, spark.createDataFrame(weights, ["product_id", "product_weight_g"])
    )


def test_fit_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(4)
    km = rng.uniform(0, 3000, 50)
    grams = rng.integers(0, 9000, 50)
    fees = 7 + 0.01 * km + 0.002 * grams + rng.normal(size=50)
    coefficients, residuals, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(50), km, grams / 1000]), fees
    )
    fitted = fit_tariff_from_rows(
        spark, list(zip(km.tolist(), grams.tolist(), fees.tolist()))
    )
    assert_rows_equal(fitted, [(50, *coefficients, np.sqrt(residuals[0] / 50))])


@pytest.mark.parametrize(
    "km, grams",
    [
        ((0.1, 0.1, 0.1), (1, 2, 4)),
        ((1.0, 2.0, 4.0), (300,) * 3),
        ((0.1, 0.2, 0.4), (1, 2, 4)),
    ],
)
def test_rank_deficient_fit_returns_nulls(spark, km, grams):
    assert_rows_equal(
        fit_tariff_from_rows(spark, list(zip(km, grams, (5.0, 6.0, 9.0)))),
        [(3, None, None, None, None)],
    )
