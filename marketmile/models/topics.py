"""Topic modelling of review text.

Reviews are short, so each is assumed to have a single topic: the model is a mixture of unigrams.
Random initialisation takes dozens of iterations and often ends in a poor local optimum, so the
model is initialised from groups of correlated words and refined with hard EM (assign, then refit).
Feature hashing keeps the model size fixed without dropping any words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.models.review_text import MESSAGE, TITLE, extract_review_words
from marketmile.operators.joins import materialize_lookup_table
from marketmile.operators.ordering import top_per_group
from marketmile.sources.exports import read_exports
from marketmile.sources.scratch import checkpoint

NUM_TOPICS = 6
NUM_TOP_WORDS = 8
WORD_HASH_BUCKETS = 1 << 18
# Number of coarse hash buckets whose correlations initialise the model.
SEED_HASHES = 512
# The fit has converged when an iteration reassigns at most this fraction of the reviews.
CONVERGENCE_THRESHOLD = 0.01
# Most hash buckets are empty, so the additive smoothing is kept small.
_SMOOTHING = 0.001


def assign_topics(
    reviews: DataFrame, topics: int = NUM_TOPICS, seed: int = 0
) -> DataFrame:
    """Return the main topic, its probability and its top words for each review that has words.

    Topics are numbered from 1. Empty topics are dropped, so there may be fewer than requested. All
    three values are null if no two reviews share a word.
    """
    documents = extract_review_words(
        reviews.where(F.isnotnull(TITLE) | F.isnotnull(MESSAGE))
    )
    documents = documents.where(F.size("words") > 0)
    word_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    if word_counts.where(F.col("count") > 1).isEmpty():
        unassigned = _with_main_topic(documents, F.lit(None).cast("array<double>"))
        return unassigned.drop("words").withColumn(
            "topic_words", F.lit(None).cast("string")
        )

    vectors = documents
    for name, size in (("coarse", SEED_HASHES), ("features", WORD_HASH_BUCKETS)):
        vectors = HashingTF(
            numFeatures=size, inputCol="words", outputCol=name
        ).transform(vectors)
    model = NaiveBayes(featuresCol="coarse").fit(
        _build_seed_documents(vectors, topics, seed)
    )
    # Each iteration increases the likelihood of the assignment, so the loop terminates.
    reassignment_rate = 1.0
    while reassignment_rate > CONVERGENCE_THRESHOLD:
        assigned = model.transform(vectors).select(
            "features", F.col("prediction").alias("label")
        )
        assigned, num_active_topics = _drop_empty_topics(checkpoint(assigned))
        model = NaiveBayes(smoothing=_SMOOTHING).fit(assigned)
        is_reassigned = (F.col("prediction") != F.col("label")).cast("int")
        reassignment_rate = (
            model.transform(assigned).agg(F.avg(is_reassigned)).first()[0]
            if num_active_topics > 1
            else 0
        )

    predictions = checkpoint(
        _with_main_topic(model.transform(vectors), vector_to_array("probability"))
    )
    with_top_words = predictions.join(
        materialize_lookup_table(_get_top_words(predictions)), "topic"
    )
    return with_top_words.select(
        "review_id", "order_id", "topic", "topic_probability", "topic_words"
    )


def _drop_empty_topics(assigned: DataFrame) -> tuple[DataFrame, int]:
    """Reindex labels contiguously, as a fitted model does, and return the rows and label count."""
    labels = sorted(row.label for row in assigned.select("label").distinct().collect())
    label_index = F.array_position(F.lit(labels), F.col("label")) - 1
    return assigned.withColumn("label", label_index.cast("double")), len(labels)


def _build_seed_documents(vectors: DataFrame, topics: int, seed: int) -> DataFrame:
    """Build one synthetic document per topic, weighted towards a group of co-occurring words."""
    # Normalise to unit length so that a very long review does not make all words look correlated.
    normalised = Normalizer(inputCol="coarse", outputCol="scaled").transform(vectors)
    affinity = np.nan_to_num(
        Correlation.corr(normalised, "scaled").first()[0].toArray()
    ).clip(0)
    np.fill_diagonal(affinity, 0)

    topic_weights = (
        _factorise_word_affinity(affinity, topics, np.random.default_rng(seed)).T
        + 1e-12
    )
    counts = SEED_HASHES * topic_weights / topic_weights.sum(axis=1, keepdims=True)
    seed_table = pa.table(
        {"label": np.arange(topics, dtype=float), "counts": list(counts)}
    )
    seed_df = vectors.sparkSession.createDataFrame(seed_table)
    return seed_df.select("label", array_to_vector("counts").alias("coarse"))


def _factorise_word_affinity(
    affinity: np.ndarray, topics: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute word-topic weights by symmetric non-negative factorisation (NMF) of ``affinity``."""

    def factorise() -> np.ndarray:
        weights = rng.random((len(affinity), topics)) * np.sqrt(
            affinity.mean() / topics
        )
        for _ in range(100):
            fitted = weights @ (weights.T @ weights)
            weights *= 0.5 + 0.5 * (affinity @ weights) / (fitted + 1e-12)
        return weights

    trials = [factorise() for _ in range(8)]
    return min(
        trials, key=lambda weights: np.linalg.norm(affinity - weights @ weights.T)
    )


def _get_top_words(predictions: DataFrame) -> DataFrame:
    """Return each topic's top words, favouring those both frequent and overrepresented in it."""
    topic_sizes = predictions.groupBy("topic").agg(F.sum(F.size("words")).alias("size"))
    counts = (
        predictions.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    topic_freq = F.col("count") / F.col("size")
    corpus_freq = (
        F.sum("count").over(Window.partitionBy("word"))
        / topic_sizes.agg(F.sum("size")).scalar()
    )
    word_scores = counts.join(
        materialize_lookup_table(topic_sizes), "topic"
    ).withColumn("merit", topic_freq * F.log(topic_freq / corpus_freq))
    top_words = top_per_group(
        word_scores, ["topic"], [F.desc("merit"), "word"], NUM_TOP_WORDS, "place"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("topic_words")
    )


def _with_main_topic(documents: DataFrame, probabilities: Column) -> DataFrame:
    return documents.withColumn("chances", probabilities).select(
        "review_id",
        "order_id",
        "words",
        F.array_position("chances", F.array_max("chances")).cast("int").alias("topic"),
        F.array_max("chances").alias("topic_probability"),
    )


def review_topics(
    spark: SparkSession, data_dir: str, topics: int = NUM_TOPICS
) -> DataFrame:
    """Return the main topic of each review, along with that topic's top words."""
    return assign_topics(read_exports(spark, data_dir).order_reviews, topics)
