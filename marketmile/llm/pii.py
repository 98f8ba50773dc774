"""PII detection by anchor matching and span expansion.

A single Aho-Corasick pass finds the anchors where PII can occur: at-signs, digits, URL schemes and
cue words such as "iban". A small parser expands each anchor into a candidate span and validates
it. Text without anchors is never rescanned.

Null or empty texts produce no spans, and long texts are not truncated. Each text is scanned
independently, so duplicate rows produce duplicate results, empty input produces empty output, and
other columns are ignored. Spans of different kinds may overlap.
"""

from __future__ import annotations

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession

from marketmile.functions.numbers import ColumnOrName
from marketmile.llm.corpus import read_table
from marketmile.llm.spans import Span, masked_column, span_column, build_span_report

BASE_KINDS = ("email", "ip", "card", "phone")

Bounds = tuple[int, int]
Parser = Callable[[str, int, int, int], Bounds | None]


class PiiKind(NamedTuple):
    """The anchors, parser and validator for one kind of PII.

    ``parse(text, start, end, floor)`` expands the anchor ``text[start:end]`` into a candidate that
    starts at or after ``floor``. A candidate consumes its text even if ``is_valid`` rejects it, so
    substrings of a long serial number are not retried. Both callables receive ASCII-lowercased text.
    """

    name: str
    anchors: tuple[str, ...]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


def _find_run_start(text: str, pos: int, floor: int, allowed_chars: str) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _make_anchor_parser(
    left_chars: str, right_pattern: str, least_left: int = 0
) -> Parser:
    """Build a parser that expands left over ``left_chars`` and right by ``right_pattern``."""
    right_regex = re.compile(right_pattern)

    def parse(text: str, start: int, end: int, floor: int) -> Bounds | None:
        span_start = _find_run_start(text, start, floor, left_chars)
        match = (
            right_regex.match(text, end) if start - span_start >= least_left else None
        )
        return match and (span_start, match.end())

    return parse


def _make_cue_parser(id_pattern: str) -> Parser:
    """Build a parser for the identifier after a cue word, as in "account no.: 12345678"."""
    regex = re.compile(
        rf"(?:\.? (?:number|no|nr|id))?(?: is)?[ .:#]{{1,4}}({id_pattern})(?!\w)"
    )

    def parse(text: str, start: int, end: int, floor: int) -> Bounds | None:
        match = None if text[start - 1 : start].isalnum() else regex.match(text, end)
        return match and match.span(1)

    return parse


_USER_INFO = re.compile(r"[^\s/?#@]+(?=@)")
_HOUSE_AND_STREET = re.compile(r"(?<![\w.-])[0-9]{1,5}[a-z]?(?: [a-z'-]{2,20}){1,2}\Z")
_MAX_HOUSE_AND_STREET_LENGTH = 48
_parse_iban_groups = _make_cue_parser(
    "[a-z]{2}[0-9]{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?"
)


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> Bounds | None:
    match = _USER_INFO.match(text, end)
    return match and match.span()


def _parse_street_address(text: str, start: int, end: int, floor: int) -> Bounds | None:
    if text[end : end + 1].isalnum():
        return None
    match = _HOUSE_AND_STREET.search(
        text, max(floor, start - _MAX_HOUSE_AND_STREET_LENGTH), start
    )
    return match and (match.start(), end)


def _parse_iban(text: str, start: int, end: int, floor: int) -> Bounds | None:
    """Parse an IBAN, using the checksum to trim short trailing words that resemble its groups."""
    span_start, span_end = _parse_iban_groups(text, start, end, floor) or (end, end)
    while span_end > span_start and not _is_iban(text[span_start:span_end]):
        span_end = text.rfind(" ", span_start, span_end)
    return (span_start, span_end) if span_end > span_start else None


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in digits]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    """Validate an IPv6 address, rejecting valid short forms like ``a::b`` that are usually code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(value) >= 10


def _is_card(value: str) -> bool:
    reversed_digits = _extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    numeric_iban = "".join(
        str(int(character, 36)) for character in compact[4:] + compact[:4]
    )
    return 15 <= len(compact) <= 34 and int(numeric_iban) % 97 == 1


def _is_social_security_number(value: str) -> bool:
    return not re.match(r"000|666|9|.{3}[ -]?00|.*0000$", value)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]+"

KINDS = (
    PiiKind(
        "email",
        ("@",),
        _make_anchor_parser(
            _EMAIL_LOCAL_CHARS,
            rf"{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})+",
            least_left=1,
        ),
    ),
    PiiKind(
        "ip",
        tuple(f"{digit}." for digit in digits),
        _make_anchor_parser(digits, r"[0-9]+\.[0-9]+\.[0-9]+"),
        _is_ipv4,
    ),
    PiiKind(
        "card", tuple(digits), _make_anchor_parser("", "(?:[ -]?[0-9])+"), _is_card
    ),
    PiiKind(
        "phone",
        tuple(f"+{digit}" for digit in digits),
        _make_anchor_parser("", "[ ().0-9-]+[0-9]"),
        _make_digit_count_validator(9, 15),
    ),
    PiiKind(
        "spelled_email",
        ("[at]", "(at)", " [at] ", " (at) "),
        _make_anchor_parser(
            _EMAIL_LOCAL_CHARS,
            rf"{_DOMAIN_LABEL_PATTERN}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL_PATTERN})+",
            least_left=1,
        ),
    ),
    PiiKind("url_login", ("://",), _parse_url_credentials),
    PiiKind(
        "ipv6",
        (":",),
        _make_anchor_parser(hexdigits, r"[0-9a-f:]*[0-9a-f]|:*", least_left=1),
        _is_ipv6,
    ),
    PiiKind(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        _make_cue_parser(r"\(?[0-9][ ().0-9-]{5,18}[0-9]"),
        _make_digit_count_validator(7, 15),
    ),
    PiiKind("iban", ("iban", "account"), _parse_iban),
    PiiKind(
        "account",
        ("account", "acct", "routing", "passport"),
        _make_cue_parser("[a-z]?[0-9](?:[ -]?[0-9]){5,19}"),
    ),
    PiiKind(
        "ssn",
        ("ssn", "social security"),
        _make_cue_parser("[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
        _is_social_security_number,
    ),
    PiiKind(
        "street_address",
        (" street", " avenue", " road", " lane", " boulevard"),
        _parse_street_address,
    ),
)


class PersonalDataFinder:
    """Finds PII spans in a text, sorted by kind and start. Spans of the same kind never overlap."""

    def __init__(self, kinds: tuple[PiiKind, ...] = KINDS):
        self._kinds = kinds
        kind_indices_by_anchor = defaultdict(list)
        for kind_idx, kind in enumerate(kinds):
            for anchor in kind.anchors:
                kind_indices_by_anchor[anchor].append(kind_idx)
        self._anchors = ahocorasick.Automaton()
        for anchor, kind_indices in kind_indices_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), kind_indices))
        self._anchors.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        # Lowercasing bytes only affects A-Z, which preserves code point offsets.
        text = text.encode().lower().decode()
        min_starts = [0] * len(self._kinds)
        matches = []
        for last_pos, (length, kind_indices) in self._anchors.iter(text):
            for kind_idx in kind_indices:
                kind = self._kinds[kind_idx]
                floor = min_starts[kind_idx]
                start = last_pos + 1 - length
                if start >= floor and (
                    bounds := kind.parse(text, start, last_pos + 1, floor)
                ):
                    min_starts[kind_idx] = bounds[1]
                    if kind.is_valid(text[slice(*bounds)]):
                        matches.append((kind_idx, Span(kind.name, *bounds)))
        return [span for _, span in sorted(matches)]


def find_personal_data(
    text: ColumnOrName, kinds: tuple[PiiKind, ...] = KINDS
) -> Column:
    """Return the ``(kind, start, end)`` of each PII span. Null or empty text has no spans."""
    return span_column(PersonalDataFinder(kinds), text)


def mask_personal_data(
    text: ColumnOrName, kinds: tuple[PiiKind, ...] = KINDS
) -> Column:
    """Replace PII with placeholders such as ``[EMAIL]`` and ``[CARD]``. Nulls are preserved."""
    return masked_column(PersonalDataFinder(kinds), text)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts for the four base kinds.

    Returns one row per input row, regardless of its ID or text length.
    """
    return build_span_report(
        read_table(spark, data_dir, "documents"), find_personal_data("text"), BASE_KINDS
    )
