"""Test star schema contents and surrogate key stability across reloads."""

from marketmile.definitions import load_sql_definition
from marketmile.plans.sales.star import (
    BUYER_DIMENSION,
    FACT_TABLE,
    PRODUCT_DIMENSION,
    SELLER_DIMENSION,
    sales_star_schema,
)
from marketmile.sources.stores import ParquetStore
from tests.support import assert_matches_sql, assert_rows_equal, write_exports
from tests.worked_example import TABLES

DIMENSIONS = (BUYER_DIMENSION, SELLER_DIMENSION, PRODUCT_DIMENSION)


def test_sales_match_sql_and_surrogate_keys_map_one_to_one_to_natural_keys(
    spark, data_dir
):
    sales = sales_star_schema(spark, data_dir)
    sales_without_keys = sales.drop(*(dimension.key for dimension in DIMENSIONS))
    assert_matches_sql(
        sales_without_keys, data_dir, load_sql_definition("described_sales")
    )
    rows = sales.collect()
    for _, surrogate_key_col, natural_key_col in DIMENSIONS:
        key_pairs = {(row[surrogate_key_col], row[natural_key_col]) for row in rows}
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )
        assert all(
            key == 0 if natural_key is None else key > 0
            for key, natural_key in key_pairs
        )


def test_reload_preserves_surrogate_keys_and_never_reuses_them(
    spark, worked_example, tmp_path
):
    store = ParquetStore(spark, str(tmp_path / "store"))
    sales_star_schema(spark, worked_example, store)
    sellers = [("s2", 1, None, "BA"), ("s0", 1, None, "PE"), TABLES["sellers"][0]]
    updated_dir = write_exports(tmp_path / "changed", **{**TABLES, "sellers": sellers})
    sales = sales_star_schema(spark, updated_dir, store)
    assert_rows_equal(
        store.read(SELLER_DIMENSION.table),
        [
            (0, None, None),
            (1, "s1", "SP"),
            (2, "s2", "BA"),
            (3, "s3", "MG"),
            (4, "s0", "PE"),
        ],
    )
    assert_rows_equal(
        sales.where("order_id = 'o5'")["order_item_id", "seller_key"], [(1, 0), (2, 2)]
    )
    assert ("price", "decimal(12,2)") in store.read(FACT_TABLE).dtypes
