"""Byte-pair encoding and decoding.

Each word is a contiguous array of tokens, with a parallel array of merge ranks for adjacent pairs.
Each step scans for the lowest rank, merges that pair and recomputes the two neighbouring ranks.
Words with the same token count are stacked so that numpy can vectorise each step across them.

Only normalisation and pre-tokenization are delegated to the ``tokenizers`` package, because the
ids depend on the exact Unicode tables it was built with.

Rank ties merge leftmost first. There is no limit on text or word length. Texts are encoded
independently, so empty input yields empty output, and nulls in other columns pass through.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName, as_column
from marketmile.llm.arrays import lengths_to_offsets
from marketmile.llm.corpus import null_to_empty, read_table
from marketmile.llm.pieces import encode_by_pieces, load_tokenizer, get_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
# Scanning is quadratic in word length, so longer words keep their ranks in a heap instead.
SHORT_WORD_LENGTH = 64

_NO_PART = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class MergeTable:
    """Applies ranked BPE merge rules, given as ``(left, right, merged)`` ids, to words."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._no_merge = len(merges)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each word of ``lengths`` symbols, preserving word offsets. Freed slots hold -1."""
        starts = lengths_to_offsets(lengths)[:-1]
        is_short = lengths <= SHORT_WORD_LENGTH
        merged = self._merge_short(symbols, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            merged[start : start + length] = self._merge_long(
                symbols[start : start + length]
            )
        return merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, self._no_merge, ranks)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        merged = np.full(len(symbols), _NO_PART, np.int32)
        max_len = lengths.max(initial=0)
        # Pad both ends of each row with a sentinel that never merges.
        offsets = np.empty(0, np.int64)
        tokens = np.empty((0, max_len + 2), np.int32)
        ranks = np.empty((0, max_len + 1), np.int32)
        for width in range(max_len, 0, -1):
            # Batch words of this length with the longer words already merged down to this width.
            new_offsets = starts[lengths == width]
            padded = np.full((len(new_offsets), width + 2), _NO_PART, np.int32)
            padded[:, 1:-1] = symbols[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            tokens = np.concatenate([tokens, padded])
            ranks = np.concatenate([ranks, self._ranks(padded[:, :-1], padded[:, 1:])])

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            done = min_ranks == self._no_merge
            merged[offsets[done, None] + np.arange(width)] = tokens[done, 1:-1]

            offsets = offsets[~done]
            pos = pos[~done]
            rows = np.arange((~done).sum())
            tokens = tokens[~done][np.arange(width + 2) != pos[:, None] + 1].reshape(
                -1, width + 1
            )
            ranks = ranks[~done][np.arange(width + 1) != pos[:, None]].reshape(
                -1, width
            )
            tokens[rows, pos] = self._merged[min_ranks[~done]]
            ranks[rows, pos - 1] = self._ranks(tokens[rows, pos - 1], tokens[rows, pos])
            ranks[rows, pos] = self._ranks(tokens[rows, pos], tokens[rows, pos + 1])
        return merged

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        tokens = [_NO_PART, *symbols.tolist(), _NO_PART]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int:
            pair = tokens[pos] << 32 | tokens[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else self._no_merge

        heap = sorted(
            zip(self._ranks(symbols[:-1], symbols[1:]).tolist(), range(1, len(tokens)))
        )
        while heap and heap[0][0] < self._no_merge:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), _NO_PART
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for pair_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(pair_pos), pair_pos))
        return tokens[1:-1]


class BpeTokenizer:
    """BPE tokenizer loaded from a ``tokenizer.json`` file. Does not add special tokens."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        definition = json.loads(tokenizer.to_str())
        _validate_tokenizer_definition(definition)
        model = definition["model"]
        self._is_byte_level = definition["decoder"] is not None
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )
        chars = [
            *map(chr, range(max(ord(token) for token in vocab if len(token) == 1) + 2))
        ]
        self._inner = np.array([vocab.get(c, _NO_PART) for c in chars], np.int32)
        self._final = np.array(
            [vocab.get(c + word_suffix, _NO_PART) for c in chars], np.int32
        )

        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        self._spellings = pa.array(
            _decode_byte_level_tokens(tokens) if self._is_byte_level else tokens
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece of text as a list of token ids."""
        words, piece_ends, added_ids = [], [], {}
        for piece in pieces.to_pylist():
            for i, part in enumerate(self._added_pattern.split(piece)):
                if i % 2:
                    # Represent an added token as a single-symbol placeholder word.
                    added_ids[len(words)] = self._added[part]
                    words.append(part[0])
                else:
                    normalised = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    words += [
                        word
                        for word, _ in self._splitter.pre_tokenize_str(normalised)
                        if word
                    ]
            piece_ends.append(len(words))

        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        symbols = self._inner.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(added_ids)]] = list(added_ids.values())

        symbols, offsets = _compact_ids(symbols, offsets)
        ids, offsets = _compact_ids(
            self._merges.apply(symbols, np.diff(offsets)), offsets
        )
        return pa.ListArray.from_arrays(offsets[[0, *piece_ends]].astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, keeping special tokens and skipping unknown and null ids.

        If the tokenizer file defines no decoder, tokens are joined with a single space.
        """
        flat_ids = pc.fill_null(ids.flatten(), _NO_PART).to_numpy()
        offsets = lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        flat_ids, offsets = _compact_ids(
            np.where(flat_ids < len(self._spellings), flat_ids, _NO_PART), offsets
        )
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._spellings.take(flat_ids)
        )
        if not self._is_byte_level:
            return pc.binary_join(tokens, " ")
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _compact_ids(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]


def _decode_byte_level_tokens(tokens: list[str]) -> list[bytes]:
    """Convert tokens to bytes, undoing the mapping of space and non-printables to U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    return [token.translate(unicode_to_byte).encode("latin-1") for token in tokens]


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        unsupported += [
            f"{option} {t['content']}" for t in definition["added_tokens"] if t[option]
        ]
    if model["type"] != "BPE" or definition["pre_tokenizer"] is None:
        unsupported.append("a model other than BPE on words")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the {decoder['type']} decoder")
    if unsupported:
        raise ValueError(f"not supported: {', '.join(unsupported)}")


def encode(text: ColumnOrName, tokenizer: BpeTokenizer) -> Column:
    """Encode the full text as token ids. Null or empty text yields an empty array."""

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from encode_by_pieces(batch, tokenizer.encode_pieces)

    return bpe_encode(null_to_empty(text))


def decode(ids: ColumnOrName, tokenizer: BpeTokenizer) -> Column:
    """Decode an array of token ids to text. A null or empty array yields an empty string."""

    @F.arrow_udf("string")
    def bpe_decode(batch: pa.Array) -> pa.Array:
        return tokenizer.decode(batch)

    return bpe_decode(as_column(ids).cast("array<int>"))


def tokenize_documents(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``decoded`` and digests of the ids and decoded text.

    Encoding and decoding run in one pass. Null text is treated as empty; duplicate rows are kept.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in encode_by_pieces(batch, tokenizer.encode_pieces):
                yield pa.StructArray.from_arrays(
                    [ids, tokenizer.decode(ids)], ["ids", "decoded"]
                )

    round_trip = bpe_round_trip(null_to_empty("text"))
    return docs.withColumns(
        {
            "token_ids": round_trip["ids"],
            "n_tokens": F.size(round_trip["ids"]).cast("long"),
            "decoded": round_trip["decoded"],
            "ids_sha256": F.sha2(
                F.concat_ws(" ", round_trip["ids"].cast("array<string>")), 256
            ),
            "decoded_sha256": F.sha2(round_trip["decoded"], 256),
        }
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    tokenized_df = tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return tokenized_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
