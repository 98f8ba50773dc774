"""Predict a product's category from its measurements and the size of its listing.

The model is Gaussian naive Bayes on log-transformed features and skips missing values. It needs
only counts, sums and sums of squares, so a single pass fits the models for all cross-validation
folds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import is_finite, clamped_log1p, total
from marketmile.plans.cleaning.products import (
    ENGLISH_NAME,
    MEASURE_COLUMNS,
    with_english_name,
)
from marketmile.sources.exports import read_exports

FEATURES = (
    *MEASURE_COLUMNS,
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)
NUM_FOLDS = 10
MIN_LABELLED = 10
# Pseudo-count for shrinking each category's variance toward the pooled variance.
PRIOR_PRODUCTS = 10
_MIN_VARIANCE = 1e-4


def suggest_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return each product's known category and its out-of-fold prediction."""
    features = {name: F.when(is_finite(name), clamped_log1p(name)) for name in FEATURES}
    examples = with_english_name(products, translation).withColumns(
        {
            "known_category": F.col(ENGLISH_NAME),
            "fold": F.pmod(F.xxhash64("product_id"), NUM_FOLDS),
            **features,
        }
    )
    categories, class_counts, moments = _compute_class_statistics(examples)
    predicted = F.lit(None).cast("string")
    if class_counts.sum() >= MIN_LABELLED:
        predicted = _make_classifier(categories, class_counts, moments)(
            F.struct("fold", *FEATURES)
        )
    return examples.select(
        "product_id", "known_category", predicted.alias("predicted_category")
    )


def _compute_class_statistics(
    examples: DataFrame,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return category names, plus product counts and feature moments per fold and category.

    The moments are each feature's count, sum and sum of squares. The lookup table bounds the number
    of categories, and therefore the amount of data collected to the driver.
    """
    power_sums = [
        [total(F.col(name) ** power) for name in FEATURES] for power in range(3)
    ]
    rows = (
        examples.where(F.isnotnull("known_category"))
        .groupBy("fold", "known_category")
        .agg(F.count("*"), F.array(*map(F.array, power_sums)))
        .collect()
    )
    categories = sorted({row.known_category for row in rows})
    category_index = {category: index for index, category in enumerate(categories)}
    class_counts = np.zeros((NUM_FOLDS, len(categories)))
    moments = np.zeros((NUM_FOLDS, 3, len(categories), len(FEATURES)))
    for fold, category, count, sums in rows:
        class_counts[fold, category_index[category]] = count
        moments[fold, :, category_index[category]] = sums
    return categories, class_counts, moments


def _fit_naive_bayes(
    class_counts: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log prior per category, and the mean and variance per category and feature."""
    count, sums, sum_squares = moments
    overall_mean = sums.sum(axis=0) / np.maximum(count.sum(axis=0), 1)
    mean = np.where(count > 0, sums / np.maximum(count, 1), overall_mean)
    scatter = np.maximum(sum_squares - count * mean**2, 0)
    pooled_variance = scatter.sum(axis=0) / np.maximum(count.sum(axis=0), 1)
    variance = (scatter + PRIOR_PRODUCTS * pooled_variance) / (count + PRIOR_PRODUCTS)
    log_prior = np.where(class_counts > 0, np.log(np.maximum(class_counts, 1)), -np.inf)
    return log_prior, mean, variance + _MIN_VARIANCE


def _make_classifier(
    categories: list[str], class_counts: np.ndarray, moments: np.ndarray
) -> Callable[[Column], Column]:
    models = [
        _fit_naive_bayes(
            *(
                np.delete(stats, fold, axis=0).sum(axis=0)
                for stats in (class_counts, moments)
            )
        )
        for fold in range(NUM_FOLDS)
    ]

    @F.pandas_udf("string")
    def classify(batch: pd.DataFrame) -> pd.Series:
        predictions = pd.Series(None, index=batch.index, dtype=object)
        for fold, rows in batch.groupby("fold"):
            log_prior, mean, variance = models[fold]
            values = rows.drop(columns="fold").to_numpy(dtype=float)[:, None, :]
            deviance = np.nansum(
                (values - mean) ** 2 / variance + np.log(variance), axis=2
            )
            predictions[rows.index] = np.take(
                categories, (log_prior - deviance / 2).argmax(axis=1)
            )
        return predictions

    return classify


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product, including those excluded from the reports."""
    raw = read_exports(spark, data_dir)
    return suggest_categories(raw.products, raw.category_translation)
