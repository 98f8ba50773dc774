"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, null being empty, that keep working memory small."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
    for start, end in pairwise([0, *cuts, len(texts)]):
        if end > start:
            yield texts[start:end].cast(pa.string())


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets at which each begins and the last one ends."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of values, 0 for an empty one. No sum depends on another run."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    starts = lengths_to_offsets(lengths)[:-1]
    sums[lengths > 0] = np.add.reduceat(values, starts[lengths > 0], dtype=sums.dtype)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A random-looking permutation of the 64-bit integers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word with A-Z lower-cased, and the number of words in each text."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " " * 8)
    )
    edges = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    # Short words are hashed all at once, eight bytes at a time; the spaces above pad the last.
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64(lengths.astype(np.uint64))
    unread = np.flatnonzero(lengths <= _SHORT_WORD_BYTES)
    for done in range(0, _SHORT_WORD_BYTES, 8):
        left = lengths[unread] - done
        piece = eights[starts[unread] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[unread] = splitmix64(hashes[unread] ^ piece)
        unread = unread[left > 8]
    for word in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[word] = xxhash.xxh3_64_intdigest(
            data[starts[word] : starts[word] + lengths[word]]
        )
    return hashes, np.diff(np.searchsorted(starts, offsets))
