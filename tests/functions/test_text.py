"""Tests for text and CSV expressions. All unusual spellings and malformed fields are synthetic."""

from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import product

import pytest

from marketmile.functions import csv_fields, text

CASES = {
    "collapse": (
        text.collapse_whitespace,
        {" a \t\n\x0b\f\rb  ": " a b ", "\t": " ", "a\xa0\xa0b": "a\xa0\xa0b"},
    ),
    "trim": (
        partial(text.collapse_whitespace, trim=True),
        {"\ta  b\n": "a b", " \r": ""},
    ),
    "blank": (text.is_blank, {"": True, " \n": True, "\xa0": False, " a": False}),
    "name": (
        text.normalise_name,
        {
            " SÃO  Tê ": "sao te",
            "Sa\u0303o": "sao",
            "Øﬁ": "øﬁ",
            "\u0301": "",
            "a\u20dd": "a",
        },
    ),
    "words": (
        text.words,
        {
            "Ótimo, ÓTIMO!": ["otimo", "otimo"],
            "Straße ﬁm": ["strasse", "fim"],
            "📦": [],
        },
    ),
    "marks": (
        csv_fields.strip_line_marks,
        {"\ufeffa\r": "a", "a\r\r": "a\r", "\r": "", "": ""},
    ),
    "fields": (
        csv_fields.split_fields,
        {
            "a,,b,": ["a", "", "b", ""],
            '"a,b", c ,""': ["a,b", " c ", ""],
            'a"b,c"d,e': ['a"b,c"d', "e"],
            'a,"b,c': ["a", '"b,c'],
            '"': ['"'],
        },
    ),
    "int": (
        csv_fields.parse_int,
        {"-07": -7, " 7": None, "7\n": None, "2147483648": None},
    ),
    "money": (
        csv_fields.parse_money,
        {
            "-4.5": Decimal("-4.50"),
            "19,90": None,
            "1.234": None,
            "1e2": None,
            ".5": None,
        },
    ),
    "time": (
        csv_fields.parse_time,
        {
            "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
            "2023-02-29 00:00:00": None,
            "2023-01-01 23:59:60": None,
            "2023-1-1 0:0:0": None,
        },
    ),
    "zip": (
        csv_fields.parse_zip,
        {"\t01037 ": 1037, "1037.0": None, "010370": None, "-1": None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression_returns_expected_values_and_preserves_null(spark, case):
    expression, expected = CASES[case]
    expected = {**expected, None: None}
    df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert dict(df.select("value", expression("value")).collect()) == expected


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    def parse_line(line):
        fields, in_quotes = [""], False
        for character in line:
            in_quotes ^= character == '"'
            if character == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += character
        return [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]

    lines = [
        "".join(line)
        for length in range(7)
        for line in product('📦,"\n', repeat=length)
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    actual = dict(df.select("line", csv_fields.split_fields("line")).collect())
    assert actual == {line: parse_line(line) for line in lines}
