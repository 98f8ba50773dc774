"""Parse and validate newly delivered CSV files from raw, possibly malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.csv_fields import (
    get_field_text,
    is_record,
    parse_int,
    parse_money,
    parse_time,
    parse_zip,
    split_fields,
    strip_line_marks,
)
from marketmile.operators.joins import materialize_lookup_table
from marketmile.operators.reshape import money_as_double, union_tables
from marketmile.plans.cleaning.geolocation import mean_points
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import INT, MONEY, SAMPLE_ZIP, SCHEMAS, SELLER_ZIP, TIME
from marketmile.sources.scratch import cached
from marketmile.sources.stores import TableStore, publish, create_scratch_store

ACCEPTED_TABLE = "delivered_order_items"
QUARANTINE_TABLE = "quarantined_order_items"

_REQUIRED_ITEM_FIELDS = ("order_id", "order_item_id")
_PARSERS = {INT: parse_int, MONEY: parse_money, TIME: parse_time}


def extract_record_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """Split a table's lines into a ``fields`` column, skipping headers and empty lines."""
    records = lines.where(F.col("source_table") == table_name)
    records = records.where(is_record("line_text", SCHEMAS[table_name].names[0]))
    stripped = records.withColumn("fields", strip_line_marks("line_text"))
    return stripped.withColumn("fields", split_fields("fields"))


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse order item lines into typed columns and a rejection ``reason`` (null if valid)."""
    schema = SCHEMAS["order_items"]
    text_columns = {
        f"{name}_text": get_field_text("fields", index)
        for index, name in enumerate(schema.names)
    }
    field_count_error = F.format_string(
        f"expected {len(schema)} fields, found %d", F.size("fields")
    )

    typed_columns = {}
    errors = [F.when(F.size("fields") != len(schema), field_count_error)]
    for field in schema:
        text = F.col(f"{field.name}_text")
        typed_columns[field.name] = (
            _PARSERS[field.dataType](text) if field.dataType in _PARSERS else text
        )
        if field.name in _REQUIRED_ITEM_FIELDS:
            errors.append(F.when(text.isNull(), f"{field.name} is empty"))
        errors.append(
            F.when(
                text.isNotNull() & F.isnull(field.name), f"{field.name} is malformed"
            )
        )

    parsed = (
        extract_record_lines(lines, "order_items")
        .withColumns(text_columns)
        .withColumns(typed_columns)
    )
    return parsed.select(
        *lines.columns, *schema.names, F.coalesce(*errors).alias("reason")
    )


def load_item_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Publish valid records, quarantine invalid lines, and return each line's validation result."""
    item_columns = SCHEMAS["order_items"].names
    quarantine_columns = ("file_name", "line_no", "line_text", "reason")
    with cached(parse_item_lines(lines)) as parsed:
        valid_rows = parsed.where(F.isnull("reason")).select("line_id", *item_columns)
        invalid_rows = parsed.where(F.isnotnull("reason")).select(
            "line_id", *quarantine_columns
        )
        accepted = publish(ACCEPTED_TABLE, valid_rows, store).withColumn(
            "is_valid", F.lit(True)
        )
        quarantined = publish(QUARANTINE_TABLE, invalid_rows, store).withColumn(
            "is_valid", F.lit(False)
        )
    return union_tables([accepted, quarantined]).select(
        "line_id", "is_valid", *item_columns
    )


def locate_seller_lines(lines: DataFrame, centroids: DataFrame) -> DataFrame:
    """Join seller lines to their zip centroids, dropping malformed or unknown zips."""
    sellers = extract_record_lines(lines, "sellers").select(
        "line_id",
        get_field_text("fields", 0).alias("seller_id"),
        parse_zip(get_field_text("fields", 1)).alias(SELLER_ZIP),
    )
    join_condition = F.col(SELLER_ZIP) == F.col(SAMPLE_ZIP)
    return sellers.join(materialize_lookup_table(centroids), join_condition).drop(
        SAMPLE_ZIP
    )


def csv_item_validation(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Load CSV order items that match the schema and quarantine invalid lines."""
    lines = read_exports(spark, data_dir).csv_lines
    return money_as_double(
        load_item_lines(lines, store or create_scratch_store(spark, "deliveries"))
    )


def csv_seller_text_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode CSV seller records by zip, skipping malformed or unknown zips."""
    raw = read_exports(spark, data_dir)
    return locate_seller_lines(raw.csv_lines, mean_points(raw.geolocation))
