import pytest

from marketmile.definitions import load_sql_definition
from marketmile.models.categories import product_category_model, suggest_categories
from tests.support import assert_rows_equal, make_table_df, fetch_sql_rows


def test_every_product_gets_a_known_category(spark, data_dir):
    actual = product_category_model(spark, data_dir).collect()
    expected_sql = f"SELECT product_id, product_category_name FROM ({load_sql_definition('translated_products')})"
    assert_rows_equal(
        [row[:2] for row in actual], fetch_sql_rows(data_dir, expected_sql)
    )
    known_categories = {row.known_category for row in actual} - {None}
    assert {row.predicted_category for row in actual} <= known_categories


def test_held_out_accuracy(spark, sample):
    labelled = product_category_model(spark, sample).toPandas().dropna()
    assert (labelled.known_category == labelled.predicted_category).mean() >= 0.6


@pytest.mark.parametrize("count", [9, 30])
def test_predictions_are_out_of_sample(spark, count):
    """Each product has a unique category, so a correct prediction would indicate label leakage."""
    names = [f"n{i}" for i in range(count)]
    products = [(name, name, 1, 1, 1, 2**i) for i, name in enumerate(names)]
    lookup = make_table_df(spark, "category_translation", zip(names, names))
    for row in suggest_categories(
        make_table_df(spark, "products", products), lookup
    ).collect():
        assert row.predicted_category != row.known_category
        assert (row.predicted_category is None) == (count < 10)
