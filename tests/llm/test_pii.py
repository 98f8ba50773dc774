"""Test PII detection against reference regular expressions. All names and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from marketmile.llm.pii import (
    BASE_KINDS,
    PersonalDataFinder,
    mask_personal_data,
    personal_data_report,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    random_text,
    sample_rows,
    write_corpus,
)
from tests.support import assert_rows_equal

find_pii = PersonalDataFinder()


def find_with_regex(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_anchor_expansion_matches_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"@@...  --+()aZé\U0001f600٣\n0189",
        "25",
        "256",
        "1.2",
        "4111",
        "+49",
        "x.y",
        "0000",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        expected = find_with_regex(text)
        assert [
            span for span in find_pii(text) if span.kind in BASE_KINDS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "to jo.doe [at] mail [dot] example.",
            "spelled_email",
            "jo.doe [at] mail [dot] example",
        ),
        ("see ftp://jo:pw123@files/x", "url_login", "jo:pw123"),
        ("from 2001:DB8::8a2e:370:7334, twice", "ipv6", "2001:DB8::8a2e:370:7334"),
        ("Tel.: (030) 555-0100 today", "local_phone", "(030) 555-0100"),
        (
            "IBAN DE89 3704 0044 0532 0130 00 is mine",
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("IBAN BE68 5390 0754 7034 2024 was paid", "iban", "BE68 5390 0754 7034"),
        (
            "iban: MT84MALT011000012345MTLCAST001S.",
            "iban",
            "MT84MALT011000012345MTLCAST001S",
        ),
        ("Account no. 0012-3456-78.", "account", "0012-3456-78"),
        ("SSN: 123-45-6789", "ssn", "123-45-6789"),
        ("at 221b Old Mill Road, upstairs", "street_address", "221b Old Mill Road"),
    ],
)
def test_detects_pii_from_context_keywords_and_formats(text, kind, value):
    assert [(span.kind, text[span.start : span.end]) for span in find_pii(text)] == [
        (kind, value)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "IBAN DE88 3704 0044 0532 0130 00",
        "SSN: 000-45-6789",
        "hotel 5550100 at 12:30:45, std::abc, 3 big roadsters, https://example.org/@jo",
        "9" * 50_000 + ".1.1.1 " + "a" * 50_000 + "@ " + ":" * 50_000,
        random_text(1, 500),
    ],
    ids=range(5),
)
def test_no_false_positives_on_near_matches(text):
    assert find_pii(text) == []


def test_report_handles_edge_cases_and_scans_full_text(spark, sample, tmp_path):
    rows = (
        EDGE_CASE_ROWS
        + sample_rows(sample, 300)
        + make_document_rows([random_text(2, 30_000) + " \U0001f600 a@b.cd"])
    )
    expected = []
    for doc_id, text, _ in rows:
        spans = find_with_regex(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert_rows_equal(
        personal_data_report(spark, write_corpus(tmp_path, rows)), expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert personal_data_report(spark, write_corpus(tmp_path, [])).collect() == []


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(
        spark,
        make_document_rows(["é jo@10.0.0.1 or +1 555 010 0100.", "clean", "", None]),
    )
    expected = [("é [EMAIL] or [PHONE].",), ("clean",), ("",), (None,)]
    assert_rows_equal(docs.select(mask_personal_data("text")), expected)
