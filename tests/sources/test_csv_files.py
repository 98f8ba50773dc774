"""Test CSV reading and writing with synthetic malformed files and edge-case strings."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketmile.sources.csv_files import (
    InputError,
    read_csv,
    read_csv_as_text,
    write_csv,
)
from marketmile.sources.schemas import DOUBLE, INT, MONEY, TEXT, TIME, build_schema
from tests.support import assert_rows_equal, count_scanned_rows, settings

SELLER_SCHEMA = build_schema(seller_id=TEXT, seller_zip_code_prefix=INT)


def test_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        "end\\",
        '\\"',
        '""',
        " pad ",
        "#",
        "null",
        "\ufeffa",
        "📦",
        None,
    ]
    texts.append("long, " * 200_000)
    numbers = [math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2, None]
    dst_gap_timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    rows = [
        (text, numbers[index % 6], Decimal("-9999999999.99"), dst_gap_timestamp, text)
        for index, text in enumerate(texts)
    ] + [(None,) * 5]
    schema = build_schema(first=TEXT, number=DOUBLE, money=MONEY, time=TIME, last=TEXT)
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "out"), schema), rows)


def test_zips_are_zero_padded_to_five_digits_without_truncation(spark, tmp_path):
    rows = [("a", 1037), ("b", 1234567), ("c", None)]
    write_csv(spark.createDataFrame(rows, SELLER_SCHEMA), str(tmp_path / "out"))
    text_df = read_csv_as_text(spark, str(tmp_path / "out"))
    assert_rows_equal(text_df, [("a", "01037"), ("b", "1234567"), ("c", None)])
    assert_rows_equal(
        read_csv_as_text(spark, str(tmp_path / "out"), inferSchema=True), rows
    )


@pytest.mark.parametrize("options", [{}, {"multiLine": False}])
def test_spreadsheet_export_columns_are_resolved_by_name(spark, tmp_path, options):
    path = tmp_path / "sellers.csv"
    path.write_bytes(
        '\ufeffSeller_Zip_Code_Prefix,note,seller_id\r\n01037,"x,y",s1\r\n'.encode()
    )
    assert_rows_equal(
        read_csv(spark, str(path), SELLER_SCHEMA, **options), [("s1", 1037)]
    )


@pytest.mark.parametrize("task_bytes", ["1000", "128m"])
def test_parsing_is_independent_of_partition_size(spark, tmp_path, task_bytes):
    (tmp_path / "tvs.csv").write_text("a,b,c\n" + '5" tv,"one\ntwo",7" tab\n' * 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        df = read_csv_as_text(spark, str(tmp_path / "tvs.csv"))
        assert_rows_equal(df, [('5" tv', "one\ntwo", '7" tab')] * 500)


@pytest.mark.parametrize("may_span_lines", [True, False])
def test_file_is_split_only_without_multiline_and_blank_lines_are_skipped(
    spark, tmp_path, may_span_lines
):
    lines = [f'"s,{number}",{number}\n\n   \n\t\n' for number in range(300)]
    (tmp_path / "s.csv").write_text(
        ",".join(SELLER_SCHEMA.names) + "\n" + "".join(lines) + " ,\n  "
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(
            spark, str(tmp_path / "s.csv"), SELLER_SCHEMA, multiLine=may_span_lines
        )
        assert_rows_equal(
            df, [(f"s,{number}", number) for number in range(300)] + [(" ", None)]
        )
        assert df.count() == 301
        assert (
            df.select(F.spark_partition_id()).distinct().count() == 1
        ) == may_span_lines


@pytest.mark.parametrize("may_span_lines", [True, False])
@pytest.mark.parametrize("record", ["s1", "s1,1,more"])
def test_wrong_field_count_raises(spark, tmp_path, record, may_span_lines):
    (tmp_path / "s.csv").write_text(",".join(SELLER_SCHEMA.names) + f"\n \n{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(
            spark, str(tmp_path / "s.csv"), SELLER_SCHEMA, multiLine=may_span_lines
        ).count()


def test_missing_files_and_columns_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(InputError, match="no CSV file"):
        read_csv(spark, str(tmp_path / "absent.csv"), SELLER_SCHEMA)
    (tmp_path / "short.csv").write_text("seller_id\ns1\n")
    with pytest.raises(InputError, match="seller_zip_code_prefix"):
        read_csv(spark, str(tmp_path / "short.csv"), SELLER_SCHEMA)


def test_type_mismatch_raises_instead_of_returning_null(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("seller_id,seller_zip_code_prefix\ns1,none\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path / "bad.csv"), SELLER_SCHEMA).collect()


def test_decimal_comma_is_rejected_instead_of_parsed_as_thousands_separator(
    spark, tmp_path
):
    (tmp_path / "bad.csv").write_text('price\n"19,90"\n')
    with pytest.raises(Exception, match="price is no decimal.*19,90"):
        read_csv(spark, str(tmp_path / "bad.csv"), build_schema(price=MONEY)).collect()


def test_alternative_nan_and_infinity_spellings_are_parsed(spark, tmp_path):
    (tmp_path / "sides.csv").write_text("Side\nnan\ninf\n-Inf\n")
    df = read_csv(spark, str(tmp_path / "sides.csv"), build_schema(side=DOUBLE))
    assert_rows_equal(df, [(math.nan,), (math.inf,), (-math.inf,)])


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("seller_id,seller_zip_code_prefix\n1,2\n")
    (tmp_path / "two 50%.csv").write_text(
        "seller_zip_code_prefix,a.b,Seller_Id\n4, 007,3\n"
    )
    (tmp_path / "void.csv").write_text("")
    assert_rows_equal(
        read_csv(spark, str(tmp_path), SELLER_SCHEMA), [("1", 2), ("3", 4)]
    )
    all_columns_df = read_csv(spark, str(tmp_path), SELLER_SCHEMA, keep_undeclared=True)
    assert all_columns_df.columns == [*SELLER_SCHEMA.names, "a.b"]
    assert_rows_equal(all_columns_df, [("1", 2, None), ("3", 4, " 007")])


def test_header_validation_scans_one_line_per_file(spark, tmp_path):
    for number in range(5):
        (tmp_path / f"{number}.csv").write_text(
            ",".join(SELLER_SCHEMA.names) + "\n" + "s,1\n" * 1000
        )
    # Spark reads one extra line to infer the column names.
    assert (
        5
        <= count_scanned_rows(
            spark, lambda: read_csv(spark, str(tmp_path), SELLER_SCHEMA)
        )
        <= 6
    )


def test_invalid_header_is_detected_in_last_and_smallest_file(spark, tmp_path):
    for number in range(30):
        (tmp_path / f"{number}.csv").write_text(
            ",".join(SELLER_SCHEMA.names) + "\ns,1\n"
        )
    (tmp_path / "last.csv").write_text("\nseller_id\n")
    with pytest.raises(
        InputError, match="last.csv lacks the columns seller_zip_code_prefix"
    ):
        read_csv(spark, str(tmp_path), SELLER_SCHEMA)


def test_handles_empty_header_only_and_duplicate_files(spark, tmp_path):
    for name in ("void", "void too"):
        (tmp_path / f"{name}.csv").write_text("")
    with pytest.raises(InputError):
        read_csv(spark, str(tmp_path), SELLER_SCHEMA)

    header = ",".join(SELLER_SCHEMA.names) + "\n"
    (tmp_path / "bare.csv").write_text(header)
    for name in ("rows", "copy"):
        (tmp_path / f"{name}.csv").write_text(f"\n{header},1\ns,\n")
    assert_rows_equal(
        read_csv(spark, str(tmp_path), SELLER_SCHEMA), [(None, 1), ("s", None)] * 2
    )
