"""Quality rules evaluated as a short-circuit cascade of built-in Spark expressions.

A document is kept unless a rule rejects it, so rule order only affects performance. Each rule is
profiled on a sample, and rules with the most rejections per nanosecond run first.

Texts are never truncated, and a text exactly at a rule's threshold is kept. Other columns pass
through unchanged, including nulls, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.llm.corpus import (
    ROW,
    WORD_PATTERN,
    null_to_empty,
    read_table,
    unpack_row,
    pack_row,
    words,
)

WINDOW_WORDS = 8
SAMPLE_ROWS = 1000
_START_BITS = 31

Measures = Mapping[str, Column]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is read in a loop."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def _count_code_points(pieces: Column) -> Column:
    return F.length(F.array_join(pieces, ""))


def _measure_duplicates(
    pieces: Column, size_func: Callable[[Column], Column] = F.size
) -> Column:
    """Return the total size, by ``size_func``, of array elements that duplicate an earlier one."""
    return _evaluate_once(
        pieces, lambda array: size_func(array) - size_func(F.array_distinct(array))
    )


def _find_duplicate_entries(
    entries: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return all entries with a duplicate key. Entries must sort by that key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                key_func(F.get(sorted_entries, i + offset)) for offset in (-1, 1)
            )
            return (key_func(entry) == prev_key) | (key_func(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return _evaluate_once(F.sort_array(entries), filter_adjacent_duplicates)


def _find_candidate_window_starts(all_words: Column) -> Column:
    """Find the starts of windows with duplicate hashes, which is much faster than comparing words."""

    def merge_window_hashes(hashes: Column, width: int) -> Column:
        shifted = F.slice(hashes, width + 1, F.size(hashes))
        return F.zip_with(hashes, shifted, lambda left, right: F.xxhash64(left, right))

    hashes = F.transform(all_words, lambda word: F.xxhash64(word))
    for power in range(WINDOW_WORDS.bit_length() - 1):
        hashes = _evaluate_once(hashes, partial(merge_window_hashes, width=2**power))
    # Pack each start offset into the low bits of its hash, so the sort runs on primitive values.
    full_window_hashes = F.slice(hashes, 1, F.size(all_words) - WINDOW_WORDS + 1)
    packed = F.transform(
        full_window_hashes,
        lambda window_hash, i: F.shiftleft(window_hash, _START_BITS) + i,
    )
    candidates = _find_duplicate_entries(
        packed, lambda entry: F.shiftright(entry, _START_BITS)
    )
    return F.transform(
        candidates, lambda entry: entry.bitwiseAND(2**_START_BITS - 1).cast("int")
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by windows that occur more than once."""
    width = F.lit(WINDOW_WORDS)

    def build_window(start: Column) -> Column:
        window_text = F.concat_ws(" ", F.slice(all_words, start + 1, width))
        return F.struct(window_text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    windows = F.transform(_find_candidate_window_starts(all_words), build_window)
    starts = F.sort_array(
        _find_duplicate_entries(windows, lambda entry: entry["words"])["start"]
    )
    return F.when(
        F.size(all_words) > width, _evaluate_once(starts, count_covered_words)
    ).otherwise(0)


def compute_text_measures(text: Column) -> dict[str, Column]:
    """Return the count expressions available to rules. All are 0 for null or empty text."""
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words(text)),
        "n_distinct_words": F.size(F.array_distinct(words(text))),
        "word_chars": _count_code_points(words(text)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_dup_lines": _measure_duplicates(lines),
        "dup_line_chars": _measure_duplicates(lines, _count_code_points),
        "n_repeat_words": _evaluate_once(words(text), _count_repeated_words),
        "text_chars": F.length(text),
    }
    return {name: count.cast("long") for name, count in counts.items()}


class Rule(NamedTuple):
    """A named predicate on text measures that rejects the text when true."""

    name: str
    rejects: Callable[[Measures], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("capitals", lambda m: 100 * m["n_capitals"] > 40 * m["text_chars"]),
    Rule("repeated_lines", lambda m: 2 * m["dup_line_chars"] > m["text_chars"]),
    # The vocabulary of real prose grows at least with the square root of its length.
    Rule("few_distinct_words", lambda m: m["n_distinct_words"] < F.sqrt(m["n_words"])),
)


class RuleProfile(NamedTuple):
    """Per-rule runtime on a sample, and the number of texts rejected by each rule combination."""

    nanoseconds: Sequence[int]
    outcomes: Mapping[tuple[bool, ...], int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> RuleProfile:
    """Profile all rules in one job on a random sample of about ``sample_rows`` documents.

    Timestamps are taken on the executor between rules, so the timings exclude the scan and job
    startup.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    measures = compute_text_measures(F.col("text"))

    def get_nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    trace_exprs = [get_nano_time()]
    for rule in rules:
        trace_exprs += [
            F.when(rule.rejects(measures), 1).otherwise(0).cast("long"),
            get_nano_time(),
        ]
    # Inside a lambda, the expressions run in order and without subexpression elimination.
    traces = sample.select(
        _evaluate_once(F.col("text"), lambda _: F.array(*trace_exprs)).alias("trace")
    )
    trace = F.col("trace")
    result_indices = range(1, len(trace_exprs), 2)
    totals = (
        traces.groupBy(
            F.array(*(trace[i] == 1 for i in result_indices)).alias("outcome")
        )
        .agg(
            F.count("*").alias("texts"),
            F.array(
                *(F.sum(trace[i + 1] - trace[i - 1]) for i in result_indices)
            ).alias("costs"),
        )
        .collect()
    )
    return RuleProfile(
        [sum(row.costs[rule_idx] for row in totals) for rule_idx in range(len(rules))],
        {tuple(row.outcome): row.texts for row in totals},
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Greedily order rules by how many remaining texts they reject per unit of cost.

    Ties are broken by lower cost, then by input order.
    """
    pending_indices, remaining_outcomes, ordered_rules = (
        list(range(len(rules))),
        dict(profile.outcomes),
        [],
    )

    def compute_priority(rule_idx: int) -> tuple[float, int]:
        cost = max(profile.nanoseconds[rule_idx], 1)
        return (
            sum(
                count
                for outcome, count in remaining_outcomes.items()
                if outcome[rule_idx]
            )
            / cost,
            -cost,
        )

    while pending_indices:
        best_idx = max(pending_indices, key=compute_priority)
        pending_indices.remove(best_idx)
        ordered_rules.append(rules[best_idx])
        remaining_outcomes = {
            outcome: count
            for outcome, count in remaining_outcomes.items()
            if not outcome[best_idx]
        }
    return ordered_rules


def passes(rules: Sequence[Rule], measures: Measures) -> Column:
    """Return whether the text passes all rules, short-circuiting at the first rejection."""
    case_expr = F.when(F.lit(False), False)
    for rule in rules:
        case_expr = case_expr.when(rule.rejects(measures), False)
    return case_expr.otherwise(True)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the measures named in ``report`` and a ``kept`` flag to every row.

    Each row is evaluated independently on its full ``text``, so duplicates get the same result.
    Null text is treated as empty, and so as too short. Sampling affects rule order, not results.
    """
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_rows))
    measures = compute_text_measures(F.col(ROW)["text"])
    measured_docs = docs.select(pack_row(docs)).withColumns(
        {name: measures[name] for name in report}
    )
    passes_rules = passes(
        ordered_rules, measures | {name: F.col(name) for name in report}
    )
    return unpack_row(measured_docs.withColumn("kept", passes_rules), *report, "kept")


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` would flag as ``kept``, unchanged."""
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_rows))
    return docs.where(passes(ordered_rules, compute_text_measures(F.col("text"))))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main measures, whether it fails a base rule and whether it is kept."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_docs = evaluate_quality(
        read_table(spark, data_dir, "documents"), report=report
    )
    base_failed = ~passes(BASE_RULES, {name: F.col(name) for name in report})
    return evaluated_docs.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )
