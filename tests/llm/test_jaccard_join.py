"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from hashlib import md5
from itertools import combinations

import pyarrow as pa
import pytest

from marketmile.llm.jaccard_join import (
    JoinOptions,
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
    near_duplicates,
    find_similar_pairs,
)
from marketmile.llm.shingles import Cell, Similarity, iter_shingle_sets
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_words,
    make_document_rows,
    random_text,
    sample_rows,
    write_corpus,
)
from tests.support import assert_rows_equal

SMALL_JOIN_OPTIONS = JoinOptions(counters=4096, tile_shingles=3000)


def shingles(text, width=5):
    words = lowercase_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(texts, similarity=Similarity()):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(set_a & set_b)
        union_size = len(set_a) + len(set_b) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            yield a, b, intersection_size / union_size


def expected_groups(rows):
    groups = list(range(len(rows)))
    for a, b, _ in brute_force_similar_pairs([text for _, text, _ in rows]):
        groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, text, _), doc_group in zip(rows, groups):
        ids = [
            row[0]
            for row, group in zip(rows, groups)
            if group == doc_group and row[0] is not None
        ]
        yield doc_id, len(shingles(text)), min(ids, default=None)


def near_duplicate_texts():
    """Generate texts on both sides of the threshold, a transitive chain, and partial overlaps."""
    rng, texts = random.Random(0), []
    for seed, n_copies in ((20, 80), (21, 6), (22, 2)):
        for _ in range(n_copies):
            words = random_text(seed, 120).split()
            for i in rng.sample(range(120), rng.randint(0, 4)):
                words[i] = rng.choice(["x", "y", f"w{rng.random()}"])
            texts.append(" ".join(words))
    chain_words = random_text(23, 400).split()
    texts += [
        " ".join(chain_words[start : start + 94]) for start in (0, 10, 20, 30, 41, 51)
    ]
    texts += [" ".join(chain_words[200 : 200 + length]) for length in (104, 84, 67)]
    texts += [
        f"{random_text(24, 70)} {random_text(seed, 30)}" for seed in range(30, 60)
    ]
    return texts + [
        "a b c",
        "A\tB  c\n",
        "a b",
        "a b c d e",
        "É",
        "é",
        "z " * 9,
        "z " * 90,
    ]


@pytest.mark.parametrize(
    "options", [JoinOptions(), SMALL_JOIN_OPTIONS], ids=["whole", "tiled"]
)
def test_groups_match_brute_force(spark, options):
    rows = EDGE_CASE_ROWS + make_document_rows(near_duplicate_texts())
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows), options),
        expected_groups(rows),
    )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(words=2, percent=50)])
def test_pairs_match_brute_force(spark, similarity):
    texts = sorted(
        set(near_duplicate_texts()), key=lambda text: md5(text.encode()).hexdigest()
    )
    hashes = [md5(text.encode()).hexdigest() for text in texts]
    expected = [
        (hashes[a], hashes[b], score)
        for a, b, score in brute_force_similar_pairs(texts, similarity)
    ]
    options = JoinOptions(similarity, 4096, 6000)
    assert_rows_equal(
        find_similar_pairs(documents(spark, make_document_rows(texts * 2)), options),
        expected,
    )


def test_link_counts_include_exact_duplicates(spark):
    rows = EDGE_CASE_ROWS + make_document_rows(near_duplicate_texts() * 2)
    degrees = Counter(
        node
        for a, b, _ in brute_force_similar_pairs([row[1] for row in rows])
        for node in (a, b)
    )
    docs = documents(spark, rows)
    link_counts = count_links(docs, find_similar_pairs(docs)).drop("fingerprint")
    assert_rows_equal(link_counts, [(row[0], degrees[i]) for i, row in enumerate(rows)])


def test_texts_at_similarity_threshold_match_at_any_length(spark):
    # Pair each text with its shortest prefix that still meets the similarity threshold.
    texts = []
    for n_shingles in range(1, 400):
        words = [f"{n_shingles}-{i}" for i in range(n_shingles + 4)]
        texts += [" ".join(words), " ".join(words[: len(words) - n_shingles // 5])]
    groups = find_near_duplicate_groups(
        documents(spark, make_document_rows(texts))
    ).drop("n_shingles")
    assert_rows_equal(
        groups,
        [(doc_id, doc_id - doc_id % 2) for doc_id, _, _ in make_document_rows(texts)],
    )


@pytest.mark.parametrize("count", [0, 500])
def test_sample_corpus_groups_match_brute_force(spark, sample, tmp_path, count):
    rows = sample_rows(sample, count)
    assert_rows_equal(
        near_duplicates(spark, write_corpus(tmp_path, rows)), expected_groups(rows)
    )


def test_extra_orderings_prune_candidates_without_false_negatives():
    texts = near_duplicate_texts()
    similarity = Similarity()
    shingle_sets = list(iter_shingle_sets(pa.array(texts), similarity.words))
    prefixes = [
        set(tokens[: similarity.prefix_length(len(tokens))]) for tokens in shingle_sets
    ]
    pairs = combinations(range(len(shingle_sets)), 2)
    prefix_candidates = {(a, b) for a, b in pairs if prefixes[a] & prefixes[b]}
    pruned_candidates = set(zip(*Cell(shingle_sets, similarity).candidates().nonzero()))
    assert (
        {(a, b) for a, b, _ in brute_force_similar_pairs(texts)}
        < pruned_candidates
        < prefix_candidates
    )
    assert not any(
        texts[a].startswith(random_text(24, 70)) for a, _ in pruned_candidates
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = random_text(1, 200)
    unique_rows = [
        (3, text + " more", "b"),
        (4, None, None),
        (5, "", "a"),
        (None, random_text(2, 30), "a"),
    ]
    duplicate_rows = [
        (7, text, "a"),
        (None, text, "a"),
        (9, text.title(), None),
        unique_rows[0],
        unique_rows[3],
    ]
    deduplicated = drop_near_duplicates(documents(spark, duplicate_rows + unique_rows))
    assert_rows_equal(
        deduplicated, documents(spark, unique_rows + [duplicate_rows[2]]).collect()
    )
