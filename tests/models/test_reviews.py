"""Test the review sentiment and topic models. The review texts in this file are synthetic."""

import unicodedata
from random import Random

import pytest

from marketmile.models.sentiment import review_sentiment_model, score_sentiment
from marketmile.models.topics import assign_topics, review_topics
from tests.models.scores import area_under_roc
from tests.support import assert_rows_equal, make_table_df, fetch_sql_rows


def make_reviews(spark, training, held_out):
    rows = [
        (str(index), "o", *review, "2023-01-01")
        for index, review in enumerate(training)
    ]
    rows += [
        (review_id, "o", 1, None, text, "2023-09-01")
        for review_id, text in held_out.items()
    ]
    return make_table_df(spark, "order_reviews", rows)


def test_every_held_out_review_is_scored(spark, data_dir):
    actual = review_sentiment_model(spark, data_dir).collect()
    expected_sql = """SELECT DISTINCT review_id, order_id, review_score <= 2 FROM order_reviews
        WHERE review_comment_message NOTNULL AND review_score <> 3
            AND review_creation_date >= '2023-09-01'"""
    assert_rows_equal(
        [row[:3] for row in actual], fetch_sql_rows(data_dir, expected_sql)
    )
    assert all(0 <= row.negative_risk <= 1 for row in actual)


def test_sentiment_auc_meets_threshold(spark, sample):
    predictions = review_sentiment_model(spark, sample).toPandas()
    assert area_under_roc(predictions.is_negative, predictions.negative_risk) >= 0.85


def test_sentiment_uses_full_text_and_normalizes_case_and_unicode(spark):
    held_out = {
        "plain": "péssimo",
        "shouted": unicodedata.normalize("NFD", "PÉSSIMO"),
        "at the very end": "unseen " * 50_000 + "péssimo",
        "blank": " ",
    }
    training = [(1, "péssimo", ""), (5, None, "ótimo")] * 4
    risks = score_sentiment(make_reviews(spark, training, held_out)).select(
        "review_id", "negative_risk"
    )
    assert_rows_equal(
        risks,
        [(review_id, 0.5 if review_id == "blank" else 5 / 6) for review_id in held_out],
    )


def test_rare_predictive_words_are_retained_in_large_vocabulary(spark):
    filler = " ".join(f"w{i}" for i in range(140_000))
    training = [(1, None, filler), (5, None, filler)] * 2
    training += [(1, None, "awful"), (5, None, "great")] * 3
    risks = score_sentiment(make_reviews(spark, training, {"a": "awful", "g": "great"}))
    assert_rows_equal(
        risks.select("review_id", "negative_risk"), [("a", 0.8), ("g", 0.2)]
    )


@pytest.mark.parametrize(
    "training, risk",
    [([], 0.5), ([(1, None, "bad")], 1.0), ([(1, None, ""), (5, "!", "")], 0.5)],
)
def test_degenerate_training_data_falls_back_to_base_rate(spark, training, risk):
    assert (
        score_sentiment(make_reviews(spark, training, {"r": "bad"}))
        .first()
        .negative_risk
        == risk
    )


def test_every_review_with_words_gets_one_topic(spark, data_dir):
    actual = review_topics(spark, data_dir).collect()
    expected_sql = r"""SELECT DISTINCT review_id, order_id FROM order_reviews
        WHERE regexp_matches(concat(review_comment_title, review_comment_message), '[\pL\pN]')"""
    assert_rows_equal(
        [row[:2] for row in actual], fetch_sql_rows(data_dir, expected_sql)
    )
    assert all(1 <= row.topic <= 6 and 0 < row.topic_probability <= 1 for row in actual)


def test_recovers_synthetic_topics(spark):
    rng = Random(7)
    filler = [f"filler{i}" for i in range(20)]
    texts = {
        f"{topic} {i}": " ".join(
            [f"{topic}{word_id}" for word_id in rng.sample(range(10), 4)]
            + rng.sample(filler, 4)
        )
        for topic in ("late", "broken", "refund")
        for i in range(80)
    }
    actual = assign_topics(make_reviews(spark, [], texts), topics=3).collect()
    for row in actual:
        topic = row.review_id.split()[0]
        assert all(word.startswith(topic) for word in row.topic_words.split())
    assert {row.topic for row in actual} == {1, 2, 3}


@pytest.mark.parametrize("texts", [["one"], ["one", "two"]])
def test_reviews_that_share_no_words_have_no_topic(spark, texts):
    actual = assign_topics(make_reviews(spark, [], {text: text for text in texts}))
    assert_rows_equal(actual, [(text, "o", None, None, None) for text in texts])
