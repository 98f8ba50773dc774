"""Bag-of-words representation of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmile.functions.text import words
from marketmile.sources.scratch import checkpoint

TITLE = "review_comment_title"
MESSAGE = "review_comment_message"


def extract_review_words(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return distinct reviews with ``columns`` and the unique ``words`` of title and message."""
    deduplicated = reviews.select(
        "review_id", "order_id", *columns, TITLE, MESSAGE
    ).distinct()
    unique_words = F.array_distinct(words(F.concat_ws(" ", TITLE, MESSAGE)))
    return checkpoint(
        deduplicated.withColumn("words", unique_words).drop(TITLE, MESSAGE)
    )
