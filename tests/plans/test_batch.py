import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketmile.definitions import load_sql_definition
from marketmile.plans.reports import batch
from marketmile.plans.reports.batch import (
    REPORT_TABLES,
    run_batch,
    run_staging,
    write_reports,
)
from marketmile.plans.reports.distance import ITEM_DISTANCE_TABLE, STATE_DISTANCE_TABLE
from marketmile.plans.reports.gate import check_exports
from marketmile.plans.reports.revenue import REVENUE_TABLE, SHARE_TABLE
from marketmile.plans.reports.staged import ITEMS, REVIEWS, SOURCE_TABLES
from marketmile.plans.reports.staging import stage_tables
from marketmile.sources.csv_files import InputError, csv_path
from marketmile.sources.exports import Exports, read_exports
from marketmile.sources.schemas import SCHEMAS
from marketmile.sources.stores import REPLACED_FOLDER, MissingTableError, ParquetStore
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    failing_rows,
    fetch_sql_rows,
    write_csv_exports,
    write_exports,
)
from tests.worked_example import KM_PER_DEGREE, TABLES

EXPECTED_SUMMARY = [
    ("customer_df", 3, None),
    ("order_item_df", 9, None),
    ("order_payment_df", 5, None),
    ("seller_df", 3, None),
    ("orders_df", 4, None),
    ("product_df", 2, None),
    ("geolocation_df", 5, None),
    (ITEM_DISTANCE_TABLE, 7, 8 * KM_PER_DEGREE),
    (STATE_DISTANCE_TABLE, 3, None),
    (REVENUE_TABLE, 2, 290.0),
    (SHARE_TABLE, 3, None),
]


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store"))


def list_store_files(store):
    return sorted(Path(store.root).rglob("*"))


def write_item_files(directory, contents):
    directory.mkdir()
    for index, content in enumerate(contents):
        (directory / f"{index}.csv").write_text(content)
    return {"order_items": str(directory)}


def test_batch_reports_match_standalone_job_definitions(spark, sample, store, tmp_path):
    run_batch(spark, write_csv_exports(spark, sample, tmp_path / "csv"), store)
    for table, job in (
        (ITEM_DISTANCE_TABLE, "seller_customer_distance"),
        (STATE_DISTANCE_TABLE, "seller_state_distance"),
    ):
        assert_matches_sql(store.read(table), sample, load_sql_definition(job))
    for table, job in (
        (REVENUE_TABLE, "revenue_pivot"),
        (SHARE_TABLE, "revenue_share_pivot"),
    ):
        wide_df = store.read(table)
        cells = [
            (row[0], name, row[name])
            for row in wide_df.collect()
            for name in wide_df.columns[1:]
        ]
        assert_rows_equal(cells, fetch_sql_rows(sample, load_sql_definition(job)))


def test_all_input_errors_are_reported_before_any_write(
    spark, example_csv, store, tmp_path
):
    paths = {
        "products": str(tmp_path / "absent"),
        "sellers": csv_path(example_csv, "customers"),
    }
    with pytest.raises(
        InputError, match="lacks the columns seller_id.*absent holds no CSV"
    ):
        run_batch(spark, example_csv, store, paths=paths)
    assert not (tmp_path / "store").exists()


def test_rerun_after_failure_leaves_only_expected_tables(
    spark, example_csv, store, tmp_path
):
    class FailingStore(ParquetStore):
        def write(self, name, df):
            super().write(name, failing_rows(spark) if name == REVENUE_TABLE else df)

    with pytest.raises(Exception, match="stopped"):
        run_batch(spark, example_csv, FailingStore(spark, store.root))
    assert_rows_equal(run_batch(spark, example_csv, store), EXPECTED_SUMMARY)
    entry_names = {path.name for path in (tmp_path / "store").iterdir()}
    assert entry_names == {*SOURCE_TABLES, *REPORT_TABLES, REPLACED_FOLDER}


def test_staging_and_reporting_run_separately_without_reviews(
    spark, example_csv, store, tmp_path
):
    with pytest.raises(MissingTableError):
        write_reports(store)

    diagnostics = ParquetStore(spark, str(tmp_path / "diagnostics"))
    missing_review_paths = {"order_reviews": str(tmp_path / "absent")}
    staging_summary_df = run_staging(
        spark, example_csv, store, paths=missing_review_paths, diagnostics=diagnostics
    )
    assert_rows_equal(
        staging_summary_df.where("rows_read > rows_written"),
        [("orders_df", 7, 4, 8), ("product_df", 5, 2, 6), ("geolocation_df", 8, 5, 3)],
    )
    cleaning_counts_df = diagnostics.read("product_cleaning_counts")
    assert_rows_equal(
        cleaning_counts_df,
        [("translated", 5), ("with_category", 3), ("with_weight", 2)],
    )
    assert {
        path.name for path in (tmp_path / "store").iterdir()
    } == SOURCE_TABLES.keys()

    reopened_store = ParquetStore(spark, store.root)
    assert_rows_equal(
        write_reports(reopened_store, distinct_units=True, item_report=False),
        [
            ("SP", 3, KM_PER_DEGREE * 2 / 3, 160.0),
            ("RJ", 2, 2.5 * KM_PER_DEGREE, 100.0),
            ("MG", 1, 111.0, 0.0),
        ],
    )
    assert_rows_equal(
        reopened_store.read(SHARE_TABLE).where("seller_state = 'SP'"),
        [("SP", 18.75, 81.25)],
    )
    assert not (tmp_path / "store" / ITEM_DISTANCE_TABLE).exists()


def test_single_invalid_file_leaves_existing_tables_intact(
    spark, example_csv, store, tmp_path
):
    run_staging(spark, example_csv, store)
    files_before = list_store_files(store)
    # Both errors (a missing column and a malformed price) are synthetic.
    valid_csv = ",".join(SCHEMAS["order_items"].names) + "\no1,1,p1,s1,,1.00,2.00\n"
    missing_column_csv = valid_csv.replace(",freight_value", "").replace(",2.00", "")
    malformed_csv = valid_csv.replace("1.00", "one")

    paths = write_item_files(
        tmp_path / "short",
        [valid_csv, valid_csv, missing_column_csv, valid_csv, valid_csv],
    )
    with pytest.raises(InputError, match="2.csv lacks the columns freight_value"):
        run_batch(spark, example_csv, store, paths=paths)
    assert list_store_files(store) == files_before

    with pytest.raises(Exception, match="price is no decimal"):
        run_batch(
            spark,
            example_csv,
            store,
            paths=write_item_files(tmp_path / "bad", [valid_csv, malformed_csv]),
        )
    assert store.read(ITEMS).count() == 9


def test_batch_with_undeclared_columns_reviews_and_diagnostics(
    spark, example_csv, store, tmp_path
):
    header = ["seller_state", *SCHEMAS["order_items"].names]
    paths = write_item_files(
        tmp_path / "items", [",".join(header) + "\n 007 ,o1,1,p1,s1,,,\n"]
    )
    diagnostics = ParquetStore(spark, str(tmp_path / "diagnostics"))
    run_batch(
        spark,
        example_csv,
        store,
        paths=paths,
        with_reviews=True,
        diagnostics=diagnostics,
    )
    assert_rows_equal(
        store.read(ITEMS), [(" 007 ", "o1", 1, "p1", "s1", None, None, None)]
    )
    assert_rows_equal(store.read(STATE_DISTANCE_TABLE), [("SP", 0.0, 1)])
    assert store.read(REVIEWS).columns == SCHEMAS["order_reviews"].names
    expected_sample_counts = [(1000, 2), (2000, 1), (3000, 3), (4000, 1), (None, 0)]
    assert_rows_equal(diagnostics.read("zip_sample_counts"), expected_sample_counts)


def test_staging_scans_each_export_once(spark, worked_example, store, tmp_path):
    raw_exports = read_exports(spark, worked_example)
    row_counter = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    diagnostics = ParquetStore(spark, str(tmp_path / "diagnostics"))
    instrumented_exports = Exports(
        lambda name: raw_exports[name].where(count_row_udf())
    )
    rows_read = stage_tables(instrumented_exports, store, diagnostics=diagnostics)
    assert rows_read == {
        name: len(TABLES[source]) for name, source in SOURCE_TABLES.items()
    }
    assert row_counter.value == sum(map(len, TABLES.values()))


def test_rejected_batch_returns_checks_and_leaves_store_unchanged(
    spark, example_csv, store, tmp_path
):
    # Products have the highest failure rate of any input: 3 of 5 rows (60%).
    assert run_batch(spark, example_csv, store, limit_percent=60).first().published
    files_before = list_store_files(store)
    diagnostics = ParquetStore(spark, str(tmp_path / "diagnostics"))
    checks_df = run_batch(
        spark, example_csv, store, limit_percent=59, diagnostics=diagnostics
    )
    assert_rows_equal(
        checks_df.drop("limit_percent"),
        [
            ("customers", 3, 1, True, False, 3),
            ("sellers", 3, 0, True, False, 3),
            ("products", 5, 3, False, False, 2),
            ("geolocation", 8, 2, True, False, 5),
            ("market_orders", 7, 3, True, False, 4),
            ("order_items", 9, 0, True, False, 9),
            ("order_payments", 5, 0, True, False, 5),
        ],
    )
    assert list_store_files(store) == files_before
    assert diagnostics.read("product_missing_profile").count() == 2


@pytest.mark.parametrize(
    "limit_percent, read_again",
    [
        (59, []),
        (
            60,
            ["customers", "sellers", "market_orders", "order_items", "order_payments"],
        ),
    ],
)
def test_batch_with_quality_gate_rescans_exports_only_for_staging(
    spark, worked_example, store, monkeypatch, limit_percent, read_again
):
    raw_exports = read_exports(spark, worked_example)
    initial_cached_rdd_count = spark._jsc.getPersistentRDDs().size()
    row_counters = {name: spark.sparkContext.accumulator(0) for name in TABLES}

    def read_instrumented_export(name):
        row_counter = row_counters[name]
        return raw_exports[name].where(
            F.udf(lambda: row_counter.add(1) or True, "boolean").asNondeterministic()()
        )

    monkeypatch.setattr(
        batch, "read_csv_exports", lambda *_: Exports(read_instrumented_export)
    )
    run_batch(spark, worked_example, store, limit_percent=limit_percent)
    scan_counts = {
        name: row_counters[name].value / len(rows) for name, rows in TABLES.items()
    }
    assert scan_counts == {name: 2 if name in read_again else 1 for name in TABLES}
    assert spark._jsc.getPersistentRDDs().size() <= initial_cached_rdd_count


def test_checks_count_null_keys_duplicates_and_invalid_coordinates(spark, tmp_path):
    # The invalid rows are synthetic.
    invalid_points = [
        (1, math.nan, 0.0),
        (2, 0.0, -math.inf),
        (3, None, 0.0),
        (None, 0.0, 0.0),
        (None,),
    ]
    exports = write_exports(
        tmp_path,
        geolocation=[(1, 0.0, 0.0), (1, 0.0, 0.0), *invalid_points],
        customers=[
            ("c1", "b", 1),
            ("c1", "b", 1),
            ("c2", "b", 3),
            ("c3", "b", 4),
            ("c4", "b"),
        ],
        market_orders=[
            *[("o1", "c1", "shipped")] * 2,
            ("o2", "c1"),
            (None, "c1", "shipped"),
        ],
        order_items=[("o1", 1), ("o1", 1), ("o2", 1), ("o3", 1), (None, 1)],
        products=[("p1", None, 1, 1, 1, 100)],
    )
    assert check_exports(read_exports(spark, exports), 40) == [
        ("market_orders", 4, 1, True),
        ("products", 1, 1, False),
        ("geolocation", 7, 5, False),
        ("customers", 5, 2, True),
        ("sellers", 0, 0, False),
        ("order_items", 5, 2, True),
        ("order_payments", 0, 0, False),
    ]


def test_empty_exports_fail_every_check(spark, empty):
    checks = check_exports(read_exports(spark, empty), 100)
    assert_rows_equal(checks, [(name, 0, 0, False) for name in SOURCE_TABLES.values()])
