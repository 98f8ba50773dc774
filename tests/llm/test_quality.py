"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

import random
from collections import Counter

from pyspark.sql import functions as F

from marketmile.llm.quality import (
    RULES,
    Rule,
    RuleProfile,
    evaluate_quality,
    filter_by_quality,
    order_rules,
    passes,
    profile_rules,
    quality_report,
    compute_text_measures,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    random_text,
    split_words,
    write_corpus,
)
from tests.support import assert_rows_equal, get_final_plan

# Synthetic, deliberately corrupted text.
LOW_QUALITY_TEXTS = [
    random_text(1, 19),
    random_text(2, 30) * 3,
    random_text(3, 100).replace(" ", " | "),
    random_text(4, 100).upper(),
    "".join(f"{number}\nclick-here-to-subscribe\n" for number in range(40)),
    " ".join(random.Random(5).choices("abcdefgh", k=100)),
]


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_report_matches_python_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "é# ", "A\t", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    # 18 repeated words out of 60 is exactly at the threshold; 18 out of 59 exceeds it.
    texts += [
        f"{random_text(1, 9)} {random_text(2, filler_count)} {random_text(1, 9)}"
        for filler_count in (42, 41)
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(texts + LOW_QUALITY_TEXTS)
    report = quality_report(spark, write_corpus(tmp_path, rows))
    actual = report.collect()
    assert_rows_equal(
        [row[:-1] for row in actual],
        [(row[0], *expected_metrics(row[1])) for row in rows],
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert "Python" not in get_final_plan(report)


def test_filter_drops_low_quality_rows_and_preserves_clean_rows(spark):
    clean_rows = (
        make_document_rows([random_text(7, 20), random_text(8, 3000)])
        + [(None, random_text(9, 50), None)] * 2
    )
    filtered_df = filter_by_quality(
        documents(
            spark, clean_rows + make_document_rows([*LOW_QUALITY_TEXTS, "", None], 200)
        )
    )
    assert_rows_equal(filtered_df, documents(spark, clean_rows).collect())


def test_rules_separate_documents_by_quality_label(spark, sample):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    labelled_df = (
        quality_report(spark, sample).where("not base_failed").join(labels, "doc_id")
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] == 1 and pass_rates[0] < 0.15


def test_evaluate_quality_overwrites_existing_kept_column(spark):
    docs = documents(spark, make_document_rows([random_text(1, 30)])).withColumn(
        "kept", F.lit("old")
    )
    evaluated_df = evaluate_quality(docs)
    assert evaluated_df.columns == docs.columns
    assert tuple(evaluated_df.first()) == (*docs.first()[:-1], True)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert quality_report(spark, write_corpus(tmp_path, [])).collect() == []


def test_profile_counts_rejections_and_times_each_rule(spark):
    profile = profile_rules(
        documents(spark, make_document_rows(["", "", random_text(1, 20_000)])),
        RULES[:2],
    )
    assert profile.outcomes == {(True, False): 2, (False, False): 1}
    assert min(profile.nanoseconds) > 0


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, bool) for name in ("dear", "cheap", "redundant", "idle")]
    outcomes = {(True, False, False, False): 50, (False, True, True, False): 20}
    ordered = order_rules(rules, RuleProfile([1000, 10, 20, 5], outcomes))
    assert [rule.name for rule in ordered] == ["cheap", "dear", "idle", "redundant"]


def test_rules_short_circuit_on_first_rejection(spark, tmp_path):
    raising_rule = Rule(
        "failing",
        lambda metrics: F.raise_error(metrics["n_words"].cast("string")).isNull(),
    )
    docs = spark.read.parquet(write_corpus(tmp_path, make_document_rows(["too short"])))
    assert (
        docs.where(
            passes([RULES[0], raising_rule], compute_text_measures(F.col("text")))
        ).collect()
        == []
    )
