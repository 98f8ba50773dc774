"""Sentiment classification of review text."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import total
from marketmile.functions.times import day_of
from marketmile.models import TRAINING_END
from marketmile.models.review_text import MESSAGE, extract_review_words
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.sources.exports import read_exports

NEGATIVE_SCORES, POSITIVE_SCORES = (1, 2), (4, 5)


def score_sentiment(reviews: DataFrame, training_end: date = TRAINING_END) -> DataFrame:
    """Predict the probability that each held-out review is negative, using naive Bayes on words."""
    score = F.col("review_score")
    labelled = reviews.where(
        F.isnotnull(MESSAGE) & score.isin(*NEGATIVE_SCORES, *POSITIVE_SCORES)
    )
    flags = {
        "is_negative": score.isin(*NEGATIVE_SCORES),
        "is_training": day_of("review_creation_date") < F.lit(training_end),
    }
    documents = extract_review_words(labelled.withColumns(flags), *flags)
    training = documents.where("is_training")
    holdout = documents.where(~F.col("is_training"))
    review_cols = ("review_id", "order_id", "is_negative")

    base_rate = training.agg(F.avg(F.col("is_negative").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        risk = F.lit(0.5 if base_rate is None else base_rate)
        return holdout.select(*review_cols, risk.alias("negative_risk"))
    tokens = holdout.select(*review_cols, F.explode_outer("words").alias("word"))
    log_odds = math.log(base_rate / (1 - base_rate)) + total("evidence")
    return (
        skew_join(tokens, _compute_word_log_ratios(training), "word", "left")
        .groupBy(*review_cols)
        .agg((1 / (1 + F.exp(-log_odds))).alias("negative_risk"))
    )


def _compute_word_log_ratios(training: DataFrame) -> DataFrame:
    """Compute each word's log-likelihood ratio between negative and positive reviews."""
    tokens = training.select("is_negative", F.explode("words").alias("word"))
    counts = materialize_lookup_table(
        tokens.groupBy("word").agg(
            (F.count_if("is_negative") + 1).alias("negative"),
            (F.count_if(~F.col("is_negative")) + 1).alias("positive"),
        )
    )
    class_total_ratio = counts.agg(F.sum("positive") / F.sum("negative")).scalar()
    log_ratio = F.log(F.col("negative") / F.col("positive") * class_total_ratio)
    return counts.select("word", log_ratio.alias("evidence"))


def review_sentiment_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the probability that each held-out review is negative from its text alone."""
    return score_sentiment(read_exports(spark, data_dir).order_reviews, training_end)
