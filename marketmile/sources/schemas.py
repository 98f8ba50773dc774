"""Explicit schemas for the marketplace exports, which avoid a schema inference pass."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_COLUMNS = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    "order_purchase_timestamp": TIME,
    "order_approved_at": TIME,
    "order_delivered_carrier_date": TIME,
    "order_delivered_customer_date": TIME,
    "order_estimated_delivery_date": TIME,
}

SCHEMAS: dict[str, StructType] = {
    "customers": build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=INT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "sellers": build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=INT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    # The "lenght" misspelling matches the source column names.
    "products": build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
    ),
    "category_translation": build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
    "geolocation": build_schema(
        geolocation_zip_code_prefix=INT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "market_orders": build_schema(**_ORDER_COLUMNS),
    "order_items": build_schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=MONEY,
        freight_value=MONEY,
    ),
    "order_payments": build_schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    "order_reviews": build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    "order_updates": build_schema(update_id=LONG, **_ORDER_COLUMNS, exported_at=TIME),
    "csv_lines": build_schema(
        line_id=LONG,
        source_table=TEXT,
        file_name=TEXT,
        line_no=INT,
        line_text=TEXT,
    ),
}

# The nine tables of a full export. Updates and unparsed lines are delivered separately.
EXPORTED_TABLES = tuple(
    name for name in SCHEMAS if name not in ("order_updates", "csv_lines")
)

ORDER_COLUMNS = tuple(_ORDER_COLUMNS)
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
HANDED_OVER_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"

BUYER = "customer_unique_id"
CATEGORY = "product_category_name"
CUSTOMER_ZIP = "customer_zip_code_prefix"
SELLER_ZIP = "seller_zip_code_prefix"
SAMPLE_ZIP = "geolocation_zip_code_prefix"
SAMPLE_LAT = "geolocation_lat"
SAMPLE_LNG = "geolocation_lng"
