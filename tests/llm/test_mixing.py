"""Test source mixing against iteratively redistributed targets, and check its interleaving."""

from collections import Counter

import pytest

from marketmile.llm.mixing import mix_sources, source_mix
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    split_words,
    write_corpus,
)
from tests.support import assert_rows_equal, get_final_plan

SOURCES = ["hot"] * 6 + ["Z", "a", "src10", "src2", "é", "\U0001f600", "\uff21", None]
ROWS = [
    (n, random_text(n, 5 + n % 20), SOURCES[n % len(SOURCES)]) for n in range(100, 800)
]


def expected_mix_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.mark.parametrize(
    "rows",
    [
        ROWS + [(None, random_text(1, 9), "a")] * 300 + [(1, None, "wordless")],
        EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[:3],
        [],
    ],
    ids=["many", "odd", "wordless", "none"],
)
def test_source_usage_is_within_one_document_of_target(
    spark, many_tasks, tmp_path, rows
):
    usage = source_mix(spark, write_corpus(tmp_path, rows)).collect()
    sizes, targets = expected_mix_targets(rows)
    expected = [
        (n, len(split_words(text)), sizes[s], targets[s]) for n, text, s in rows
    ]
    assert_rows_equal([row[:4] for row in usage], expected)

    assert all(row.taken in (0, row.size, 2 * row.size) for row in usage)
    max_doc_size = max((row.size for row in usage), default=0)
    assert (
        0 <= 1.5 * sum(sizes.values()) - sum(row.taken for row in usage) <= max_doc_size
    )
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_every_prefix_preserves_source_proportions(spark, many_tasks):
    docs = documents(spark, ROWS + ROWS[:50])
    mix = mix_sources(docs, {"hot": 3, None: 1}, budget_share=0.4)
    mixed = mix.documents().collect()
    assert mix.documents().dtypes == docs.dtypes and set(mixed) <= set(docs.collect())

    words_by_source = Counter()
    words_by_doc = Counter()
    for row in mixed:
        words_by_source[row.source] += len(split_words(row.text))
        words_by_doc[row.doc_id] += len(split_words(row.text))
        assert abs(words_by_source["hot"] / 3 - words_by_source[None]) <= 25
    assert words_by_source.keys() == {"hot", None}
    for row in mix.usage().collect():
        words_by_doc[row.doc_id] -= row.taken
    assert not any(words_by_doc.values())
    assert "Python" not in get_final_plan(mix.usage())


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ROWS)
    baseline = sorted(mix_sources(docs).usage().collect())
    assert sorted(mix_sources(docs.repartition(5)).usage().collect()) == baseline
    assert sorted(mix_sources(docs, seed=1).usage().collect()) != baseline
