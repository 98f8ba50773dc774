"""Test URL parsing, rule matching and the boosted-tree classifier on synthetic URLs and labels."""

import random

import pytest
from pyspark.sql import functions as F

from marketmile.llm.url_filter import (
    entropy,
    classify_urls,
    sample_urls,
    train_url_model,
)
from tests.llm.samples import CLASHING_COLUMNS, with_clashing_columns
from tests.support import assert_rows_equal

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/de/": "block",
}
LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(spark, seed, count):
    """Generate URLs, labelled blocked for a digit-heavy host, many query parameters or a .bad TLD."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        domain = "".join(rng.choices("abcdefghij", k=rng.randint(4, 12)))
        tld = rng.choice(["com", "org", "net"])
        query = ""
        variant = rng.randrange(6)
        if variant == 0:
            domain += str(rng.randrange(10**5, 10**7))
        elif variant == 1:
            query = "?" + "&".join(f"{letter}=1" for letter in "abcdef")
        elif variant == 2:
            tld = "bad"
        rows.append(
            (f"https://{domain}.{tld}/{rng.randrange(999)}{query}", variant < 3)
        )
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = spark.createDataFrame(
        [(None, True), ("http://a.org/", None)], LABELLED_SCHEMA
    )
    return train_url_model(
        make_labelled_urls(spark, 1, 1500).union(invalid_df), max_training_urls=1000
    )


def test_held_out_accuracy(spark, model):
    classified_df = classify_urls(make_labelled_urls(spark, 2, 500), model, {})
    is_correct = (F.col("verdict") == "block") == F.col("blocked")
    assert classified_df.agg(F.avg(is_correct.cast("int"))).first()[0] >= 0.98


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/A?x=/en/#f",
            "www.example.org",
            "/es/A",
            "example.org/es/",
        ),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/"),
        ("http://a1234567.org/?a&b&c&d&e&f", "a1234567.org", "/", "org/"),
        ("http://example.org?/es/", "example.org", "", None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("a://É.com/de/\n://org/", "É.com", "/de/\n://org/", "com/de/"),
        ("://org/" + "x" * 100_000, "org", "/" + "x" * 100_000, "org/"),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages = spark.createDataFrame(
        [(case[0], "old") for case in cases], "url string, host string"
    )
    actual = classify_urls(with_clashing_columns(pages), model, RULES).collect()
    assert_rows_equal(
        [(row.url, row.host, row.path, row.rule) for row in actual], cases
    )
    for row in actual:
        assert [row[name] for name in CLASHING_COLUMNS] == CLASHING_COLUMNS
        predicted = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == RULES.get(row.rule, predicted)


def test_entropy(spark):
    texts = spark.createDataFrame(
        [("",), ("aaaa",), ("abab",), ("abcé",)], "text string"
    )
    assert_rows_equal(
        texts.select(entropy(F.col("text"))), [(0.0,), (0.0,), (1.0,), (2.0,)]
    )


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([("http://a.b/", True)], "block")]
)
def test_trains_with_fewer_than_two_classes(spark, labels, verdict):
    model = train_url_model(spark.createDataFrame(labels, LABELLED_SCHEMA))
    assert (
        classify_urls(make_labelled_urls(spark, 3, 1), model, {}).first().verdict
        == verdict
    )


@pytest.mark.parametrize("size", [1, 700, 50_000])
def test_sample_matches_prefix_of_global_hash_sort(spark, size):
    url = F.when(F.col("id") % 3 > 0, F.format_string("http://a.b/%d", "id")).otherwise(
        "hot"
    )
    urls_df = spark.range(30_000).select(
        url.alias("url"), (F.col("id") % 2).alias("label")
    )
    sorted_rows = (
        urls_df.distinct().orderBy(F.xxhash64("url"), "url", "label").collect()
    )
    assert sample_urls(urls_df, size).collect() == sorted_rows[:size]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        classify_urls(spark.createDataFrame([], "url string"), model, RULES).collect()
        == []
    )
