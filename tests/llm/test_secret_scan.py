"""Test secret detection and masking. All passwords, keys and tokens here are fake."""

import random
import re
from hashlib import sha256

import pytest

from marketmile.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    mask_secrets,
    secret_report,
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


def find_with_regex(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_additional_secrets(text):
    spans = [span for span in find_secrets(text) if span.kind not in BASE_KINDS]
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_base_spans_match_regex_reference():
    rng = random.Random(1)
    fragments = [
        *"==::\"' \n+é(${}<>",
        "Token",
        "api_key",
        "\u017fecret",
        "AKIA",
        "A1B2C3",
        "0f" * 8,
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 20)))
        spans = find_secrets(text)
        assert [span for span in spans if span.kind in BASE_KINDS] == find_with_regex(
            text
        ), text
        assert all(0 <= start < end <= len(text) for _, start, end in spans)


@pytest.mark.parametrize(
    "text, value",
    [
        ('db_password: str = "blue horse! 7"', "blue horse! 7"),
        ('{"clientSecret": "a#b#c#d#e#"}', "a#b#c#d#e#"),
        ("db:\n  pwd: Zx81!kq0\n", "Zx81!kq0"),
        ("export SIGNING_KEY=k3yk3yk3y", "k3yk3yk3y"),
        ("config['passphrase'] => 'open sesame'", "open sesame"),
        ("<password>tr0ub4dor</password>", "tr0ub4dor"),
        ('dsn = "host=db;Pwd=s3cr3t-x;port=1"', "s3cr3t-x"),
        ("run --access-key=Ab12Cd34 --verbose", "Ab12Cd34"),
        ("Authorization: Bearer abc123def456", "abc123def456"),
        ('private_key = """line 1\nline 2"""', "line 1\nline 2"),
        ("url = https://example.org/a?pwd=Qw12Er34&x=1", "Qw12Er34"),
        ("Note: pwd = Qw12Er34", "Qw12Er34"),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, value):
    assert find_additional_secrets(text) == [("literal", value)]


def test_constants_propagate_through_variables_concatenation_and_interpolation():
    text = (
        'a = "Zq81"\nother = "Pp77Qq88"\nb = a + "kT04"\nc = f"{b}-9x"\ndb_password = c'
    )
    assert find_additional_secrets(text) == [
        ("propagated", "Zq81"),
        ("propagated", "kT04"),
        ("propagated", "-9x"),
    ]
    assert find_additional_secrets("K=old1old1\nK=new2new2\nDB_PWD=${K}") == [
        ("propagated", "new2new2")
    ]


@pytest.mark.parametrize("padding", [10, 5000])
def test_literals_are_checked_without_truncation(padding):
    value = "A" * padding + "q7Zk"
    assert find_additional_secrets(f'salt = "{value}"') == [("literal", value)]
    assert find_additional_secrets(f'a = "{value}"; salt = a') == [
        ("propagated", value)
    ]
    assert find_additional_secrets(f'pwd = "{"Ab1" * padding}-changeme"') == []


@pytest.mark.parametrize(
    "text",
    [
        'password_file = "/run/db.1"; monkey = "Ab12Cd34Ef56Gh78"; pwd = "<yours>"',
        'pwd = os.environ["DB_PWD1"]; auth = read_key2(); passphrase = "${UNSET}"; pwd == "a1b2c"',
        "The secret: never give up. The key: patience.",
        "a = 'x'\n"
        + "a = a + a\n" * 3000
        + "b" * 50_000
        + " x=" * 20_000
        + "a:" * 20_000,
    ],
    ids=range(4),
)
def test_ignores_non_secret_assignments(text):
    assert find_additional_secrets(text) == []


def test_report_handles_edge_cases_and_scans_full_text(spark, sample, tmp_path):
    long_text = random_text(2, 30_000) + " \U0001f600 AKIA" + "TEST" * 4
    rows = EDGE_CASE_ROWS + sample_rows(sample, 300) + make_document_rows([long_text])
    expected = []
    for doc_id, text, _ in rows:
        spans = find_with_regex(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(secret_report(spark, write_corpus(tmp_path, rows)), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert secret_report(spark, write_corpus(tmp_path, [])).collect() == []


def test_masking_changes_only_the_secret_values(spark):
    unmasked = f'é token = "{"ab12" * 10}" ok'
    masked = 'é token = "[SECRET]" ok'
    expected = documents(spark, EDGE_CASE_ROWS + make_document_rows([masked]))
    actual = mask_secrets(
        documents(spark, EDGE_CASE_ROWS + make_document_rows([unmasked]))
    )
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual, expected.collect())
    assert find_secrets(masked) == []
