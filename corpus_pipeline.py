"""Build a tokenized training mix from raw documents.

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns, regardless of name. Texts are never truncated. The first stage drops null and empty texts
and the second drops duplicate rows. Null ids and sources are safe. Empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketmile.llm.bpe import WORD_TOKENIZER, BpeTokenizer, tokenize_documents
from marketmile.llm.corpus import read_table
from marketmile.llm.jaccard_join import drop_near_duplicates
from marketmile.llm.mixing import mix_sources
from marketmile.llm.pieces import get_tokenizer_path
from marketmile.llm.quality import filter_by_quality
from marketmile.llm.secret_scan import mask_secrets
from marketmile.session import build_session
from marketmile.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts fail as too short."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every document. Null texts and texts without secrets are unchanged."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in the default mix order, with one row each time a document is sampled."""
    return mix_sources(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and digests of the ids and the decoded text."""
    return tokenize_documents(
        docs, BpeTokenizer(get_tokenizer_path(WORD_TOKENIZER))
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized mix, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
