"""Product category translation, filtering, data quality counts and measure imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import nan_to_null
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.operators.profiling import is_missing
from marketmile.operators.reshape import aggregate_rows
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import CATEGORY

ENGLISH_NAME = "product_category_name_english"
WEIGHT = "product_weight_g"
MEASURE_COLUMNS = (WEIGHT, "product_length_cm", "product_height_cm", "product_width_cm")


def with_english_name(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name to each product, or null if there is no exact match."""
    return skew_join(products, translation, CATEGORY, "left")


def translate_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return all products with their measures and their category translated to English."""
    english_category = F.col(ENGLISH_NAME).alias(CATEGORY)
    return with_english_name(products, translation).select(
        "product_id", *MEASURE_COLUMNS, english_category
    )


def get_valid_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return the translated products that have a category and a weight."""
    return translate_products(products, translation).where(
        _cleaning_step_filters()["with_weight"]
    )


def count_rows_by_cleaning_step(translated: DataFrame) -> DataFrame:
    """Count the products remaining after each cleaning step in a single pass."""
    counts = (
        {"step": F.lit(step), "row_count": F.count_if(predicate)}
        for step, predicate in _cleaning_step_filters().items()
    )
    return aggregate_rows(translated, counts)


def count_missing_values(translated: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column, before and after dropping products without a category."""

    def build_stage_counts(stage: str) -> dict[str, Column]:
        predicate = _cleaning_step_filters()[stage]
        missing_counts = {
            field.name: F.count_if(predicate & is_missing(field))
            for field in translated.schema
        }
        return {"stage": F.lit(stage), **missing_counts}

    return aggregate_rows(
        translated, map(build_stage_counts, ("translated", "with_category"))
    )


def count_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Count products and source names per English category, grouping untranslated ones as null."""
    source_name_counts = products.groupBy(CATEGORY).count()
    return (
        with_english_name(source_name_counts, translation)
        .groupBy(ENGLISH_NAME)
        .agg(
            F.sum("count").alias("product_count"),
            F.count(CATEGORY).alias("source_name_count"),
        )
        .withColumnRenamed(ENGLISH_NAME, CATEGORY)
    )


def impute_measures(products: DataFrame) -> DataFrame:
    """Impute null and NaN measures with the category mean, falling back to the overall mean."""
    normalised = products.withColumns(
        {name: nan_to_null(name) for name in MEASURE_COLUMNS}
    )
    means = materialize_lookup_table(
        normalised.rollup(CATEGORY).agg(
            F.struct(*(F.avg(name).alias(name) for name in MEASURE_COLUMNS)).alias(
                "means"
            ),
            (F.grouping(CATEGORY) == 1).alias("is_overall"),
        )
    )
    overall_means = means.where("is_overall").select("means").scalar()
    # The grand total row and the uncategorised row both have a null join key, so neither matches.
    return normalised.join(means, CATEGORY, "left").select(
        "product_id",
        *(
            F.coalesce(name, f"means.{name}", overall_means[name]).alias(name)
            for name in MEASURE_COLUMNS
        ),
        sum(F.isnull(name).cast("int") for name in MEASURE_COLUMNS).alias(
            "missing_count"
        ),
    )


def _cleaning_step_filters() -> dict[str, Column]:
    has_category = F.col(CATEGORY).isNotNull()
    return {
        "translated": F.lit(True),
        "with_category": has_category,
        "with_weight": has_category & F.col(WEIGHT).isNotNull(),
    }


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products for staging, keeping those with a weight and an English category."""
    raw = read_exports(spark, data_dir)
    return get_valid_products(raw.products, raw.category_translation)


def product_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products remaining after each cleaning step."""
    raw = read_exports(spark, data_dir)
    return count_rows_by_cleaning_step(
        translate_products(raw.products, raw.category_translation)
    )


def product_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per product column, before and after the category filter."""
    raw = read_exports(spark, data_dir)
    return count_missing_values(
        translate_products(raw.products, raw.category_translation)
    )


def product_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per English category, with one group for untranslated categories."""
    raw = read_exports(spark, data_dir)
    return count_categories(raw.products, raw.category_translation)


def impute_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures as an alternative to dropping incomplete products."""
    return impute_measures(read_exports(spark, data_dir).products)
