"""Compact binary storage for a tokenized corpus.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte,
and are then encoded with ``varbyte``. A store is a directory containing:

``shards/part-N*``
    Records in ascending ``doc_id`` order. Each is a ``RECORD_HEADER``, the control bytes, the data
    bytes and a line feed. Spark's text writer passes them through unchanged, so they are committed
    like any other table, on any storage that Spark supports.
``index/``
    A Parquet table mapping each ``shard`` number to ``shard_start``, its global token offset.
``ids_by_rank.json``
    The token id for each rank. It is written last, so only a complete store can be read.

Each document is one record, regardless of length. Only the id and text columns are stored.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from marketmile.functions.numbers import total
from marketmile.llm import varbyte
from marketmile.llm.arrays import get_bytes_and_offsets, lengths_to_offsets
from marketmile.llm.corpus import null_to_empty, read_table
from marketmile.llm.pieces import (
    PieceEncoder,
    encode_by_pieces,
    load_tokenizer,
    get_tokenizer_path,
    find_word_boundaries,
)
from marketmile.operators.joins import broadcast_if_small
from marketmile.operators.ordering import scan_slices, sort_into_slices
from marketmile.session import shuffle_partitions
from marketmile.sources.folders import Folder
from marketmile.sources.scratch import checkpoint, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHARD_TOKENS = 16_000_000
# Fields: doc_id presence flag, doc_id, token count and payload size in bytes.
RECORD_HEADER = "<?qII"
RANKS_FILE = "ids_by_rank.json"
_BATCH_TOKENS = 1 << 20
_PIECES_PER_CALL = 128


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each full ``text`` once, append ``end_id``, and write a new store at ``path``.

    Every row becomes a record. Null or empty text produces only ``end_id``, and empty input
    produces an empty store. Null ``doc_id`` values sort last; duplicates are ordered
    deterministically by their tokens.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_file)
    scratch_path = new_scratch_path(spark, "token-ids")
    blocks = _tokenize(docs, tokenizer, end_id).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks.write.parquet(f"{scratch_path}/blocks", compression="zstd")
    blocks = spark.read.parquet(f"{scratch_path}/blocks")

    block_counts = blocks.select(F.inline(F.arrays_zip("ids", "counts")))
    counts = np.zeros(max(end_id, *tokenizer.get_vocab().values()) + 1, np.int64)
    for token_id, count in block_counts.groupBy("ids").agg(total("counts")).collect():
        counts[token_id] = count
    ids_by_rank = np.argsort(-counts, kind="stable")

    records = _encode_records(blocks, np.argsort(ids_by_rank).astype(np.uint32))
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("record"), "block"
    num_shards = max(int(counts.sum()) // shard_tokens + 1, shuffle_partitions(spark))
    sorted_df = records.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.select(F.col("record").cast("string")).write.text(
        f"{path}/shards", "none", "\n"
    )
    Folder(spark, scratch_path).discard("blocks")

    _build_shard_index(_read_shard_files(spark, path)).write.parquet(f"{path}/index")
    Folder(spark, path).create_text(RANKS_FILE, json.dumps(ids_by_rank.tolist()))


def read_token_store(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read each record's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``token_ids``.

    ``start`` is the number of tokens in all preceding records. The checksum covers the decoded ids
    as little-endian 32-bit integers. If ``with_ids`` is false, ids are decoded but not returned.
    """
    ids_by_rank = np.array(json.loads(Folder(spark, path).read_text(RANKS_FILE)), "<i4")
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    schema = ", ".join(
        [f"{name} long" for name in names] + ["token_ids array<int>"] * with_ids
    )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        *scalar_cols, ids = zip(*rows)
        batch = pa.record_batch(
            [pa.array(column, pa.int64()) for column in scalar_cols], names
        )
        return batch.append_column("token_ids", pa.array(ids)) if with_ids else batch

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(
                batch["content"], batch["shard_start"].to_pylist()
            ):
                rows = []
                for doc_id, ids in read_shard(content.as_buffer(), ids_by_rank):
                    if rows and start - rows[0][1] > _BATCH_TOKENS:
                        yield to_record_batch(rows)
                        rows = []
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids), ids))
                    start += len(ids)
                if rows:
                    yield to_record_batch(rows)

    index = broadcast_if_small(spark.read.parquet(f"{path}/index"))
    return (
        _read_shard_files(spark, path).join(index, "shard").mapInArrow(decode, schema)
    )


def read_shard(
    content: bytes, ids_by_rank: np.ndarray
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the ``doc_id`` and token ids of each record in a shard. Does not require Spark."""
    for doc_id, count, payload in _split_records(content):
        yield doc_id, ids_by_rank.take(varbyte.unpack(payload, count))


def _split_records(content: bytes) -> Iterator[tuple[int | None, int, memoryview]]:
    content, offset = memoryview(content), 0
    while offset < len(content):
        has_id, doc_id, count, payload_size = struct.unpack_from(
            RECORD_HEADER, content, offset
        )
        offset += struct.calcsize(RECORD_HEADER) + payload_size + 1
        if bytes(content[offset - 1 : offset]) != b"\n":
            raise ValueError("a shard is cut short or damaged")
        yield doc_id if has_id else None, count, content[
            offset - 1 - payload_size : offset - 1
        ]


def make_piece_encoder(tokenizer: Tokenizer) -> PieceEncoder:
    """Build an encoder for text pieces, backed by the ``tokenizers`` package.

    Per-call overhead exceeds the cost of encoding a piece. A plain byte-level tokenizer preserves
    every input byte, so its pieces are batched into one call and split again by token byte length.
    """
    is_byte_level = isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
    pieces_per_call = (
        _PIECES_PER_CALL if is_byte_level and tokenizer.normalizer is None else 1
    )
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, token_id in vocabulary.items():
        byte_lengths[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )

    def encode_text(text: np.ndarray) -> list[int]:
        return tokenizer.encode_batch_fast(
            [str(text, "utf-8")], add_special_tokens=False
        )[0].ids

    def encode(pieces: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(pieces)
        is_batch_start = ~find_word_boundaries(data)[offsets] | (
            np.arange(len(offsets)) % pieces_per_call == 0
        )
        id_lists = [
            encode_text(data[start:end])
            for start, end in pairwise(offsets[is_batch_start])
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        if pieces_per_call == 1:
            token_offsets = lengths_to_offsets(
                [len(piece_ids) for piece_ids in id_lists]
            )
        else:
            token_offsets = np.searchsorted(
                lengths_to_offsets(byte_lengths[ids]), offsets
            )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    return encode


def _tokenize(docs: DataFrame, tokenizer: Tokenizer, end_id: int) -> DataFrame:
    """Tokenize documents into blocks encoded by block-local frequency rank.

    ``coded`` holds the packed ranks; ``ids`` and ``counts`` hold each rank's token id and frequency.
    """
    encode = make_piece_encoder(tokenizer)
    array_cols = ("doc_ids", "sizes", "ids", "counts")
    schema = pa.schema(
        dict.fromkeys(array_cols, pa.list_(pa.int64())) | {"coded": pa.binary()}
    )

    def build_block(
        doc_ids: list[int | None], id_lists: pa.ListArray
    ) -> pa.RecordBatch:
        offsets = id_lists.offsets.to_numpy()
        tokens = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
        counts = np.bincount(tokens)
        ids_by_rank = np.argsort(-counts, kind="stable")
        payload = varbyte.pack(np.argsort(ids_by_rank).astype(np.uint32).take(tokens))
        ids = ids_by_rank[: np.count_nonzero(counts)]
        columns = [doc_ids, np.diff(offsets) + 1, ids, counts[ids], payload]
        return pa.record_batch([[value] for value in columns], schema=schema)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for id_lists in encode_by_pieces(batch["text"], encode):
                yield build_block(doc_ids[: len(id_lists)], id_lists)
                doc_ids = doc_ids[len(id_lists) :]

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(tokenize, from_arrow_schema(schema))


def _encode_records(blocks: DataFrame, ranks_by_id: np.ndarray) -> DataFrame:
    def pack_record(doc_id: int | None, count: int, payload: bytes) -> bytes:
        return (
            struct.pack(
                RECORD_HEADER, doc_id is not None, doc_id or 0, count, len(payload)
            )
            + payload
        )

    def reencode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
            doc_ids = block["doc_ids"].values
            sizes = block["sizes"].values.to_numpy()
            local_ranks = varbyte.unpack(block["coded"].as_py(), sizes.sum())
            ranks = ranks_by_id[block["ids"].values.to_numpy()].take(local_ranks)
            records = list(
                map(
                    pack_record,
                    doc_ids.to_pylist(),
                    sizes,
                    varbyte.pack_runs(ranks, sizes),
                )
            )
            block_ids = pa.repeat(block["block"], len(records))
            yield pa.record_batch(
                {"doc_id": doc_ids, "block": block_ids, "record": records}
            )

    return blocks.drop("counts").mapInArrow(
        reencode, "doc_id long, block long, record binary"
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    shard_id = (
        F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("int").alias("shard")
    )
    return (
        spark.read.format("binaryFile")
        .load(f"{path}/shards")
        .select(shard_id, "content")
    )


def _build_shard_index(files: DataFrame) -> DataFrame:
    """Compute shard token offsets from the written files, which also validates record framing."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = (
                _split_records(content.as_buffer()) for content in batch["content"]
            )
            sizes = [sum(count for _, count, _ in records) for records in shards]
            yield pa.record_batch(
                {"shard": batch["shard"], "size": pa.array(sizes, pa.int64())}
            )

    sizes = checkpoint(files.mapInArrow(count_tokens, "shard int, size long"))
    end_offsets = scan_slices(
        sort_into_slices(sizes, "shard"), running_sums={"end": F.col("size")}
    )
    return end_offsets.select(
        "shard", (F.col("end") - F.col("size")).alias("shard_start")
    )


def token_store_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new store and read back their offsets, lengths and checksums."""
    path = new_scratch_path(spark, "token-store")
    docs = read_table(spark, data_dir, "documents")
    write_token_store(
        docs, path, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID
    )
    return read_token_store(spark, path, with_ids=False)
