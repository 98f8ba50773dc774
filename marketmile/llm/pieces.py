"""Tokenize texts by splitting them into pieces and encoding only the distinct ones.

A piece is a word with its leading whitespace, or the punctuation that follows a word. The supported
tokenizers never produce a token that crosses a piece boundary, so each distinct piece in a batch
only needs to be encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketmile.llm.arrays import get_bytes_and_offsets, is_whitespace, iter_text_slices

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAY_END_IN_SPACE = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PROBE_TEXT = "It's a probe,  with\tgaps.\n\n 12 lines!\r\nÉt  e.g., end "
_PIECE_BATCH_BYTES = 256 << 10

PieceEncoder = Callable[[pa.Array], pa.ListArray]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding; raise if tokens cross piece boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe = _PROBE_TEXT + "".join(
        map(str, tokenizer.get_added_tokens_decoder().values())
    )
    pieces, _ = _split_into_pieces(pa.array([probe]))
    if encode(probe) != [
        token for piece in pieces.to_pylist() for token in encode(piece)
    ]:
        raise ValueError(f"the tokens of {path} reach across the ends of words")
    return tokenizer


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed piece boundaries over UTF-8 byte offsets, including the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(is_whitespace(data[2:]) & (data[1:-1] > 0x20))
    is_boundary[candidates[~np.isin(data[candidates], _MAY_END_IN_SPACE)] + 2] = True
    is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return is_boundary


def encode_by_pieces(texts: pa.Array, encode: PieceEncoder) -> Iterator[pa.ListArray]:
    """Yield the token ids of the texts in batches. Null texts are treated as empty."""
    slices = [_split_into_pieces(batch) for batch in iter_text_slices(texts)]
    dict_array = pa.chunked_array(
        [pieces for pieces, _ in slices], pa.string()
    ).dictionary_encode()
    dict_array = dict_array.combine_chunks()
    encoded = [
        encode(batch)
        for batch in iter_text_slices(dict_array.dictionary, _PIECE_BATCH_BYTES)
    ]
    ids_by_piece = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    start = 0
    for pieces, text_offsets in slices:
        token_ids = ids_by_piece.take(dict_array.indices[start : start + len(pieces)])
        yield pa.ListArray.from_arrays(
            token_ids.offsets.take(text_offsets), token_ids.values
        )
        start += len(pieces)


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pieces, and each text's start offset in it plus a final end offset."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = find_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)
