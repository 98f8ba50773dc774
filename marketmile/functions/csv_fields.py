"""Strict parsing of raw CSV lines.

Spark's casts and ``from_csv`` are lenient: they trim, accept several date formats, drop extra
decimals and parse ``19,90`` as 1990. These parsers return null for such input and never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName, as_column
from marketmile.functions.text import is_full_match

BYTE_ORDER_MARK = "\ufeff"

INTEGER_PATTERN = r"[+-]?\d+"
MONEY_PATTERN = r"-?\d{1,10}(?:\.\d{1,2})?"
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
ZIP_PATTERN = r"[ \t]*\d{1,5}[ \t]*"

# Matches a comma and the following field. An unterminated quote extends to the end of the line.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def strip_line_marks(line: ColumnOrName) -> Column:
    """Strip a leading byte-order mark (BOM) and a trailing carriage return (CR)."""
    line = as_column(line)
    bom_length = line.startswith(BYTE_ORDER_MARK).cast("int")
    cr_length = line.endswith("\r").cast("int")
    return line.substr(bom_length + 1, F.length(line) - bom_length - cr_length)


def is_record(line: ColumnOrName, first_column: str) -> Column:
    """Check that the line is neither empty nor a header, ignoring any BOM or trailing CR."""
    line = as_column(line)
    prefixes = ("", BYTE_ORDER_MARK)
    is_empty = line.isin(
        [prefix + suffix for prefix in prefixes for suffix in ("", "\r")]
    )
    is_header, is_bom_header = (
        line.startswith(f"{prefix}{first_column},") for prefix in prefixes
    )
    return ~(is_empty | is_header | is_bom_header)


def split_fields(line: ColumnOrName) -> Column:
    """Split the line on commas outside double quotes and strip each field's enclosing quotes."""
    line = as_column(line)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def get_field_text(fields: ColumnOrName, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount with up to ten integer digits and two decimal places."""
    return _cast_if_matches(text, MONEY_PATTERN, "decimal(12,2)")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(text, TIME_PATTERN, "timestamp_ntz")


def parse_zip(text: ColumnOrName) -> Column:
    """Parse a zip prefix of one to five digits, allowing surrounding spaces and tabs."""
    return _cast_if_matches(text, ZIP_PATTERN, "int")


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(
        field
    )


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(is_full_match(text, pattern), as_column(text).try_cast(data_type))
