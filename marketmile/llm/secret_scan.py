"""Secret detection in source code, configuration and surrounding prose.

A lexer parses each assignment into a target name and the literals and variables in its value.
Constants are propagated between variables, and each literal is scored by the most sensitive name
it reaches. This detects ``k = "..."; db_password = k``, which a regex around the literal would
miss. Three regex patterns also detect secrets outside well-formed assignments.

Null or empty texts produce no spans, and long texts are not truncated. Each text is scanned
independently, so duplicate rows produce duplicate results, empty input produces empty output, and
other columns are ignored. Spans with the same start offset are ordered by kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName
from marketmile.llm.corpus import read_table
from marketmile.llm.spans import Span, masked_column, span_column, build_span_report

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal", "propagated")
MIN_SCORE = 0.5

_KEYWORD_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

# Confidence that a variable holds a secret when its name contains one of these words.
_SENSITIVE_WORDS = {
    1.0: "password|passwd|pwd|passphrase|secret|(api|access|private|signing|encryption)_?key",
    0.8: "token|credentials?|authorization|bearer",
    0.5: "key|auth|pass|salt",
}
# These suffixes indicate metadata about a secret rather than the secret itself.
_METADATA_SUFFIX = re.compile(
    "_(file|path|dir|url|uri|name|type|id|length|count|field|label|hint)_$"
)
_PLACEHOLDER = re.compile(
    r"(.)\1{3,}$|[<\[{].*[>\]}]$|[~.]?/[a-z]+/"
    r"|(none|null|nil|true|false|undefined|required|string)$"
    r"|.*(example|change.?me|placeholder|redacted|your[_ -]|xxxx)",
    re.IGNORECASE,
)
_MIXED_CHARACTERS = re.compile(r"\d|[a-z][A-Z]|\w[!#%*@^~]+\w")

_NAME_PATTERN = r"[A-Za-z_][\w.-]*"
_ASSIGNMENT_TARGET = re.compile(
    rf"""(?<![\w.])(?<![\w.-]-)-{{0,2}}(?P<name>{_NAME_PATTERN})["']?\]?[ \t]*
         (?: :[ \t]*(?:str|[Ss]tring|bytes)[ \t]*= | := | => | =(?!=) | :(?![:/]) )[ \t]*
      | <(?P<tag>{_NAME_PATTERN})>(?=[^<\s]+</)""",
    re.VERBOSE,
)
_TERM = re.compile(
    r"""(?:\(\s*)?
        (?: [bfru]{0,2}(?:\"{3}(?P<long>[\s\S]*?)\"{3}
                        | "(?P<double>(?:[^"\\\n]|\\.)*)"
                        | '(?P<single>(?:[^'\\\n]|\\.)*)'
                        | `(?P<template>[^`]*)`)
          | (?:(?:Bearer|Basic)[ ])?(?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])+)(?P<call>[(\[])?)
    """,
    re.VERBOSE,
)
_CONCATENATION = re.compile(
    r"""[ \t]*(?:\+|\.(?=[ \t]*["'$])|\\\n)\s*|[ \t]*(?=["'])"""
)
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_]\w*)\}|(?<!\w)\$([A-Za-z_]\w*)")


@dataclass
class Assignment:
    """A target name, the offsets of its literals, and the earlier assignments it references.

    Chained constants can double in length at every step, so the value is never materialized.
    Instead, ``length``, ``quoted`` and ``mixed`` are accumulated from its parts.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)
    length: float = 0.0
    quoted: bool = False
    mixed: bool = False
    inherited_score: float = 0.0

    def add_literal(self, text: str, start: int, end: int) -> None:
        """Append ``text[start:end]`` to the value. Placeholders do not raise its plausibility."""
        if literal := text[start:end]:
            self.literals.append((start, end))
            if not _PLACEHOLDER.match(literal):
                self.length += len(literal)
                self.mixed |= bool(_MIXED_CHARACTERS.search(literal))

    def add_constant(self, source: Assignment) -> None:
        """Append the value of an earlier assignment."""
        self.sources.append(source)
        self.length += source.length
        self.quoted |= source.quoted
        self.mixed |= source.mixed

    def score(self) -> float:
        """Return the name's sensitivity times the value's plausibility as a secret, from 0 to 1."""
        name = re.sub(r"(?<=[a-z])(?=[A-Z])|[\W\d]+", "_", f"_{self.name}_").lower()
        weights = [
            weight
            for weight, pattern in _SENSITIVE_WORDS.items()
            if re.search(f"_({pattern})_", name)
        ]
        if not weights or _METADATA_SUFFIX.search(name) or self.length < 4:
            return 0.0
        plausibility = (
            0.35 * self.quoted + 0.4 * self.mixed + 0.4 * min(self.length / 16, 1)
        )
        return max(weights) * min(plausibility, 1.0)


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in source code, JSON, YAML, INI, XML, shell and URL syntax, in order.

    Includes assignments nested in strings, as in ``dsn = "host=db;pwd=..."``.
    """
    return list(_iter_assignments(text, 0, len(text), {}))


def _iter_assignments(
    text: str, pos: int, end: int, constants: dict[str, Assignment]
) -> Iterator[Assignment]:
    rescan_end = pos
    while target := _ASSIGNMENT_TARGET.search(text, pos, end):
        assignment = Assignment(target["name"] or target["tag"])
        pos = target.end()
        terms = list(_iter_terms(text, pos, end))
        for term in terms:
            bounds = term.span(term.lastgroup)
            pos = term.end()
            if term["bare"] in constants:
                assignment.add_constant(constants[term["bare"]])
            elif not term["call"]:
                _parse_value(text, *bounds, assignment, constants)
            if not term["bare"]:
                assignment.quoted = True
                yield from _iter_assignments(text, *bounds, constants)
        constants[assignment.name] = assignment
        yield assignment
        # An unquoted value may start another assignment, as in "note: pwd = ...". Rescan it at most
        # once to keep the runtime linear.
        if terms and terms[-1]["bare"] and pos > rescan_end:
            pos, rescan_end = terms[-1].start(), pos


def _iter_terms(text: str, pos: int, end: int) -> Iterator[re.Match]:
    """Yield the literals and names concatenated into one value, stopping after a function call."""
    while term := _TERM.match(text, pos, end):
        yield term
        if term["call"] or not (
            concat_match := _CONCATENATION.match(text, term.end(), end)
        ):
            return
        pos = concat_match.end()


def _parse_value(
    text: str,
    pos: int,
    end: int,
    assignment: Assignment,
    constants: dict[str, Assignment],
) -> None:
    for variable in _INTERPOLATION.finditer(text, pos, end):
        assignment.add_literal(text, pos, variable.start())
        if source := constants.get(variable[1] or variable[2]):
            assignment.add_constant(source)
        pos = variable.end()
    assignment.add_literal(text, pos, end)


def _find_secret_literals(text: str, min_score: float) -> Iterator[Span]:
    # Definitions precede their uses, so one reverse pass propagates scores through any chain.
    for assignment in reversed(parse_assignments(text)):
        direct_score = assignment.score()
        score = max(direct_score, assignment.inherited_score)
        for source in assignment.sources:
            source.inherited_score = max(source.inherited_score, score)
        if score >= min_score:
            kind = "literal" if direct_score >= min_score else "propagated"
            yield from (Span(kind, *bounds) for bounds in assignment.literals)


def find_secrets(
    text: str, min_score: float = MIN_SCORE, values_only: bool = False
) -> list[Span]:
    """Return the secret spans in a text, sorted by start offset and then by kind.

    An ``assign`` span covers both the keyword and the value unless ``values_only`` is set. A
    literal with the same bounds as such a value is dropped as a duplicate.
    """
    spans = [
        Span(kind, *match.span())
        for kind in _SECRET_PATTERNS
        for match in _SECRET_PATTERNS[kind].finditer(text)
    ]
    if "=" in text or ":" in text or "</" in text:
        keyword_matches = [
            match for match in _KEYWORD_ASSIGNMENT.finditer(text) if len(match[1]) >= 8
        ]
        spans += [
            Span("assign", *match.span(1 if values_only else 0))
            for match in keyword_matches
        ]
        seen_bounds = {match.span(1) for match in keyword_matches}
        spans += [
            s
            for s in _find_secret_literals(text, min_score)
            if (s.start, s.end) not in seen_bounds
        ]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def find_secret_spans(text: ColumnOrName, min_score: float = MIN_SCORE) -> Column:
    """Return the ``(kind, start, end)`` of each secret. Null or empty text has no spans."""
    return span_column(partial(find_secrets, min_score=min_score), text)


def mask_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each secret value in the ``text`` column with ``[SECRET]``.

    Null texts and texts without secrets are unchanged. ``n_chars``, if present, is recomputed for
    masked rows.
    """

    def find_value_spans(text: str) -> list[Span]:
        return [
            span._replace(kind="secret") for span in find_secrets(text, min_score, True)
        ]

    masked_text = masked_column(find_value_spans, "text")
    updated_columns = {"text": masked_text}
    if "n_chars" in docs.columns:
        is_changed = masked_text != F.col("text")
        updated_columns["n_chars"] = F.when(
            is_changed, F.length(masked_text)
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(updated_columns)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts for the three regex-based kinds.

    Returns one row per input row, regardless of its ID or text length.
    """
    return build_span_report(
        read_table(spark, data_dir, "documents"), find_secret_spans("text"), BASE_KINDS
    )
