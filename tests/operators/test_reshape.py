from marketmile.operators.reshape import cross_tab, get_column_label
from marketmile.sources.stores import publish
from tests.support import assert_rows_equal


def make_cross_tab(spark, rows, labels=None):
    df = spark.createDataFrame(rows, "line string, label string, amount int")
    return cross_tab(df, "line", "label", "amount", labels)


def test_inferred_labels_are_sorted_nulls_first_and_empty_cells_are_zero(spark):
    pivot = make_cross_tab(
        spark, [("x", "B", 1), ("x", "B", 2), ("y", None, 4), ("y", "A", None)]
    )
    assert pivot.wide.columns == ["line", "null", "A", "B"]
    assert_rows_equal(pivot.wide, [("x", 0.0, 0.0, 3.0), ("y", 4.0, 0.0, 0.0)])


def test_explicit_labels_define_columns_without_dropping_rows(spark):
    pivot = make_cross_tab(spark, [("x", "B", 1), ("y", "C", 4)], ["Z", "B"])
    assert pivot.wide.columns == ["line", "Z", "B"]
    assert_rows_equal(pivot.wide, [("x", 0.0, 1.0), ("y", 0.0, 0.0)])


def test_colliding_and_special_character_labels_round_trip_as_column_names(spark):
    labels = ["SP", "sp", "sp~2", "x~7", "", " ", "a.b", "`", "line"]
    rows = [("x", label, amount) for amount, label in enumerate(labels)]
    expected = [(row_key, label, float(amount)) for row_key, label, amount in rows]
    pivot = make_cross_tab(spark, rows)
    stored_df = publish("wide", pivot.wide)
    assert_rows_equal(pivot.cells(stored_df), expected)
    assert [get_column_label(name) for name in stored_df.columns[1:]] == sorted(labels)
