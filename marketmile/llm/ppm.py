"""Document scoring with prediction by partial matching (PPM) and a word unigram baseline.

The model is a trie of byte contexts counted over all training texts. Each byte is encoded in the
longest context in which it was observed. Each longer context first encodes an escape, whose count
is its number of distinct bytes (method C), and those bytes are excluded from the shorter context.

The trie and vocabulary are unbounded, so they are stored in a DataFrame with integer keys.
Documents are scored in blocks: each block requests the keys it needs from the model's shards and
is scored from the lookup results. Each key is requested once per block, regardless of frequency.

A null or empty text is scored as just the end-of-text marker, and long texts are not truncated.
Columns other than the ID and text are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.functions.numbers import total
from marketmile.llm.arrays import (
    get_bytes_and_offsets,
    sum_segments,
    iter_text_slices,
    hash_words,
)
from marketmile.llm.corpus import (
    ROW_KEY,
    null_to_empty,
    read_table,
    row_key,
    deduplicate_by_row_key,
)
from marketmile.operators.joins import skew_join
from marketmile.sources.scratch import checkpoint

CONTEXT_ORDER = 4
BLOCK_BYTES = 16 << 20
_KEYS_PER_SHARD = 1 << 20

# A trie node's key is a 1 followed by the bytes of its path. Setting this bit gives its escape key.
# A word's key is its hash with the sign bit set.
_ESCAPE_FLAG = 1 << 62
_WORD_FLAG = -(1 << 63)
_MAX_PATH_LENGTH = 7
# This byte never occurs in UTF-8. It pads the initial contexts and is the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"

_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, n_bytes long, score double"
)


@dataclass(frozen=True)
class PpmModel:
    """A trained model. Each ``key`` maps to a ``value``: a word count or log10 node/escape factor."""

    table: DataFrame
    order: int
    n_tokens: int
    n_distinct_tokens: int


def train_ppm(docs: DataFrame, order: int = CONTEXT_ORDER) -> PpmModel:
    """Train on the full ``text`` of all rows, duplicates included, with contexts up to ``order`` bytes.

    Texts are ASCII-lowercased, normalized to single spaces between words, and given an end-of-text
    marker. A null text contributes only the marker. Empty input gives a uniform byte distribution.
    """
    if not 0 <= order < _MAX_PATH_LENGTH:
        raise ValueError(f"the order must be from 0 to {_MAX_PATH_LENGTH - 1}")

    def count_batch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_keys(
                pa.chunked_array([batch["text"]]), order
            ).to_batches()

    partial_counts = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        count_batch_keys, "key long, count long"
    )
    counts = checkpoint(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    word_counts = counts.where(F.col("key") < 0)
    n_tokens, n_distinct = word_counts.agg(total("count"), F.count("*")).first()
    trie = checkpoint(_build_trie(counts.where(F.col("key") > 0), order))
    table = trie.union(word_counts.select("key", F.col("count").cast("double")))
    return PpmModel(table, order, n_tokens, n_distinct)


def _build_trie(leaf_counts: DataFrame, order: int) -> DataFrame:
    """Compute each node's conditional byte probability and each context's escape factor, in log10.

    The bytes observed in a context are a subset of those in the next shorter context. Excluding
    them rescales the remaining probabilities by a constant, which is included in the escape factor.
    """
    key, count = F.col("key"), F.col("count")
    paths = [
        F.struct(
            _get_suffix_key(key, length).alias("key"),
            _get_suffix_key(key, length - 1).alias("shorter"),
        )
        for length in range(1, order + 2)
    ]
    context_window = Window.partitionBy("context")
    nodes = (
        leaf_counts.select(F.inline(F.array(*paths)), count)
        .groupBy("key", "shorter")
        .agg(F.sum(count).alias("count"))
        .withColumn("context", F.shiftright(key, 8))
        .withColumn("weight", F.sum(count + 1).over(context_window))
    )
    lower_order_probs = nodes.select(
        key.alias("shorter"), (count / F.col("weight")).alias("below")
    )
    excluded_prob = F.sum(F.coalesce("below", F.lit(1 / 256)))
    escapes = (
        nodes.join(lower_order_probs, "shorter", "left")
        .groupBy(F.col("context").bitwiseOR(_ESCAPE_FLAG))
        .agg(F.log10(F.count("*") / F.max("weight") / (1 - excluded_prob)))
    )
    return nodes.select(key, F.log10(count / F.col("weight")).alias("value")).union(
        escapes
    )


def score_documents(
    docs: DataFrame, model: PpmModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and full-text scores for each row, including null and duplicate IDs.

    ``score`` is the text's log10 probability under PPM over ``n_bytes`` encoded bytes, and
    ``bits_per_byte`` is the mean code length. ``base_score`` is the log10 probability of its
    ``n_tokens`` tokens (words plus the end-of-text marker) under a unigram model with add-one
    smoothing. ``n_known`` counts the tokens that were seen in training.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    row_metadata = checkpoint(
        texts.select("doc_id", row_key(texts), F.octet_length("text").alias("bytes"))
    )
    total_bytes = row_metadata.agg(total(F.col("bytes") + F.length(ROW_KEY))).first()[0]
    n_blocks = max(
        total_bytes // block_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = F.pmod(F.xxhash64(ROW_KEY), F.lit(n_blocks)).alias("block")
    blocks = deduplicate_by_row_key(texts, row_metadata).select(
        block_id, ROW_KEY, "row.text"
    )

    order = model.order
    log_total = math.log10(model.n_tokens + model.n_distinct_tokens + 1)

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        lookup = _make_lookup(
            *(pc.list_flatten(lookup_results[name]) for name in ("keys", "values"))
        )
        scores = [
            _score_texts(text_slice, lookup, order, log_total)
            for text_slice in _iter_chunk_slices(block["text"])
        ]
        return pa.concat_tables(scores).append_column(ROW_KEY, block[ROW_KEY])

    cogrouped = blocks.groupBy("block").cogroup(
        _lookup_block_values(blocks, n_blocks, model).groupBy("block")
    )
    scores = cogrouped.applyInArrow(score_block, f"{_SCORE_SCHEMA}, {ROW_KEY} string")
    bits_per_byte = -F.col("score") * math.log2(10) / F.col("n_bytes")
    scored_docs = skew_join(row_metadata, scores, ROW_KEY).drop(ROW_KEY, "bytes")
    return scored_docs.withColumn("bits_per_byte", bits_per_byte)


def _lookup_block_values(
    blocks: DataFrame, n_blocks: int, model: PpmModel
) -> DataFrame:
    """Return the required ``keys`` and their ``values`` (NaN if missing) per block and shard."""
    order = model.order
    n_shards = max(n_blocks, model.table.count() // _KEYS_PER_SHARD) | 1

    def build_requests(block: pa.Table) -> pa.Table:
        keys = _count_keys(block["text"], order)["key"].to_numpy()
        required_keys = [keys[keys < 0]]
        path_keys = keys[keys > 0]
        for length in range(order + 1, 0, -1):
            path_keys = pd.unique(_get_suffix_key(path_keys, length))
            required_keys += [path_keys, pd.unique(path_keys >> 8) | _ESCAPE_FLAG]
        keys = np.sort(np.concatenate(required_keys))
        by_shard = pa.table({"shard": keys % n_shards, "key": keys}).group_by(
            "shard", False
        )
        requests = by_shard.aggregate([("key", "list")]).rename_columns(
            ["shard", "keys"]
        )
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def resolve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys = requests["keys"].combine_chunks()
        values = _make_lookup(shard["key"], shard["value"])(keys.flatten().to_numpy())
        values = pa.ListArray.from_arrays(keys.offsets, values)
        return pa.table({"block": requests["block"], "keys": keys, "values": values})

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard long, keys array<long>, block long"
    )
    shards = model.table.withColumn("shard", F.pmod("key", F.lit(n_shards)))
    cogrouped = requests.groupBy("shard").cogroup(shards.groupBy("shard"))
    return cogrouped.applyInArrow(
        resolve_requests, "block long, keys array<long>, values array<double>"
    )


def _get_suffix_key(key: Column | np.ndarray, length: int) -> Column | np.ndarray:
    return key % 256**length + 256**length


def _iter_chunk_slices(texts: pa.ChunkedArray) -> Iterator[pa.Array]:
    return (
        text_slice for chunk in texts.chunks for text_slice in iter_text_slices(chunk)
    )


def _compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all words and end-of-text markers, and the key count per text."""
    hashes, counts = hash_words(texts)
    return (
        np.insert(hashes.view(np.int64), np.cumsum(counts), 0) | _WORD_FLAG,
        counts + 1,
    )


def _compute_leaf_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return longest-context keys for all bytes and end-of-text markers, and the count per text."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    normalized = pc.binary_join(words, " ").cast(pa.binary())
    padded = pc.binary_join_element_wise(
        _BOUNDARY_BYTE * _MAX_PATH_LENGTH, normalized, _BOUNDARY_BYTE, b""
    )
    data, offsets = get_bytes_and_offsets(padded)

    windows = np.ndarray(len(data) - _MAX_PATH_LENGTH, ">i8", data, strides=(1,))
    keys = windows & (256 ** (order + 1) - 1) | 256 ** (order + 1)
    padding_indices = (offsets[1:-1, None] - 1 - np.arange(_MAX_PATH_LENGTH)).ravel()
    return (
        np.delete(keys, padding_indices),
        np.diff(offsets).astype(np.int64) - _MAX_PATH_LENGTH,
    )


def _count_keys(texts: pa.ChunkedArray, order: int) -> pa.Table:
    """Return the ``count`` of each word and leaf ``key``."""
    key_counts = pa.schema({"key": pa.int64(), "count": pa.int64()}).empty_table()
    for text_slice in _iter_chunk_slices(texts):
        key_arrays = (
            _compute_word_keys(text_slice)[0],
            _compute_leaf_keys(text_slice, order)[0],
        )
        slice_counts = [
            pa.table(pc.value_counts(keys).flatten(), schema=key_counts.schema)
            for keys in key_arrays
        ]
        by_key = pa.concat_tables([key_counts, *slice_counts]).group_by(
            "key", use_threads=False
        )
        key_counts = by_key.aggregate([("count", "sum")]).rename_columns(
            ["key", "count"]
        )
    return key_counts


def _make_lookup(keys: pa.ChunkedArray, values: pa.ChunkedArray) -> Callable:
    """Build a vectorized key-to-value lookup that returns NaN for missing keys."""
    index, values = pd.Index(keys.to_numpy()), np.append(values.to_numpy(), np.nan)
    return lambda query_keys: values[index.get_indexer(query_keys)]


def _score_texts(
    texts: pa.Array, lookup: Callable, order: int, log_total: float
) -> pa.Table:
    word_keys, n_tokens = _compute_word_keys(texts)
    counts = np.nan_to_num(lookup(word_keys))
    leaf_keys, n_bytes = _compute_leaf_keys(texts, order)
    leaf_keys = pa.array(leaf_keys).dictionary_encode()
    log_probs = _compute_leaf_log_probs(leaf_keys.dictionary.to_numpy(), lookup, order)[
        leaf_keys.indices.to_numpy()
    ]
    return pa.table(
        {
            "n_tokens": n_tokens,
            "n_known": sum_segments(counts > 0, n_tokens),
            "base_score": sum_segments(np.log10(counts + 1) - log_total, n_tokens),
            "n_bytes": n_bytes,
            "score": sum_segments(log_probs, n_bytes),
        }
    )


def _compute_leaf_log_probs(
    leaf_keys: np.ndarray, lookup: Callable, order: int
) -> np.ndarray:
    """Compute the log10 probability of each leaf's last byte, backing off until a context has it."""
    log_probs = np.zeros(len(leaf_keys))
    unresolved = np.arange(len(leaf_keys))
    for length in range(order + 1, 0, -1):
        path_keys = _get_suffix_key(leaf_keys[unresolved], length)
        log_factors = lookup(path_keys)
        is_unseen = np.isnan(log_factors)
        # An unseen context adds no escape penalty.
        log_factors[is_unseen] = np.nan_to_num(
            lookup(path_keys[is_unseen] >> 8 | _ESCAPE_FLAG)
        )
        log_probs[unresolved] += log_factors
        unresolved = unresolved[is_unseen]
    log_probs[unresolved] += math.log10(1 / 256)
    return log_probs


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on about six sevenths of them.

    The rest are selected by ID checksum and flagged ``held_out``. Null IDs are never held out.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_ppm(docs.where(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )
