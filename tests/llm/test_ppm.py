"""Test PPM and unigram scores against a reference model that applies exclusion per context."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from marketmile.llm.ppm import document_scores, score_documents, train_ppm
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_words,
    make_document_rows,
    random_text,
    write_corpus,
)
from tests.support import assert_rows_equal

END_TOKEN = None


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.tokens = Counter()
        for text in texts:
            self.tokens.update([*lowercase_words(text), END_TOKEN])
            for contexts, byte in self.steps(text):
                for context in contexts:
                    self.followers[context][byte] += 1

    def steps(self, text):
        data = b"\xff" * self.order + " ".join(lowercase_words(text)).encode() + b"\xff"
        for pos in range(self.order, len(data)):
            yield [
                data[pos - length : pos] for length in range(self.order, -1, -1)
            ], data[pos]

    def probability(self, contexts, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(self.followers.get, contexts)):
            denominator = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                return escape_prob * counts[byte] / denominator
            escape_prob *= len(counts) / denominator
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def scores(self, text):
        counts = [self.tokens[token] for token in (*lowercase_words(text), END_TOKEN)]
        denominator = self.tokens.total() + len(self.tokens) + 1
        unigram_score = sum(math.log10((count + 1) / denominator) for count in counts)
        ppm_score = sum(
            math.log10(self.probability(*step)) for step in self.steps(text)
        )
        return len(counts), sum(count > 0 for count in counts), unigram_score, ppm_score


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel([random_text(1, 200)], 3)
    for contexts, _ in model.steps(random_text(2, 5) + " qx"):
        assert sum(
            model.probability(contexts, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_training_and_held_out_scores_match_reference(spark, tmp_path):
    rows = EDGE_CASE_ROWS + make_document_rows(
        [random_text(seed, 60).title() + f" q{seed}€" for seed in range(40)]
    )
    held_out_ids = {
        doc_id
        for doc_id, _, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceModel(
        [text for doc_id, text, _ in rows if doc_id not in held_out_ids], 4
    )
    train_tokens = model.tokens.total()
    expected = [
        (doc_id, doc_id in held_out_ids, train_tokens, *model.scores(text))
        for doc_id, text, _ in rows
    ]
    scores = document_scores(spark, write_corpus(tmp_path, rows))
    columns = "doc_id held_out train_tokens n_tokens n_known base_score score".split()
    assert held_out_ids
    assert_rows_equal(scores.select(*columns), expected)


@pytest.mark.parametrize("order, training", [(0, 3), (6, 3), (2, 0)])
def test_scores_match_reference_for_other_orders_and_empty_training_set(
    spark, order, training
):
    texts = [random_text(seed, 80) for seed in range(training)]
    rows = EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[7:]
    reference = ReferenceModel(texts, order)
    model = train_ppm(documents(spark, make_document_rows(texts)), order)
    scores = score_documents(documents(spark, rows), model, block_bytes=100)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text, _ in rows]
    assert_rows_equal(
        scores.select("doc_id", "n_tokens", "n_known", "base_score", "score"), expected
    )


def test_unseen_text_compresses_better_than_reversed_text(spark):
    model = train_ppm(documents(spark, make_document_rows([random_text(1, 5000)])))
    scores = score_documents(
        documents(
            spark, make_document_rows([random_text(2, 99), random_text(2, 99)[::-1]])
        ),
        model,
    )
    original_bpb, reversed_bpb = (
        row.bits_per_byte for row in scores.orderBy("doc_id").collect()
    )
    assert original_bpb < 2.5 < 5 < reversed_bpb


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert document_scores(spark, write_corpus(tmp_path, [])).collect() == []
