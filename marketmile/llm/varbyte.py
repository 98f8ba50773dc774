"""Byte-aligned variable-length integer encoding with separate control bytes.

This is the Stream VByte layout of Lemire, Kurz and Rupp (2018). Each control byte holds the lengths
of four values, two bits each, with the first value in the lowest bits. All control bytes come
first, followed by one to four little-endian bytes per value. The last group of four is zero-padded.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from marketmile.llm.arrays import lengths_to_offsets, sum_segments

# Lookup tables indexed by control byte: the byte lengths of its four values and their bit masks.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_MASKS = (256**_LENGTHS - 1).astype("<u4")


def pack(values: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit integers."""
    return pack_runs(values, np.array([len(values)]))[0]


def pack_runs(values: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Split ``values`` into runs of the given ``lengths`` and encode each independently."""
    padding = -lengths % 4
    padded = np.insert(values.astype("<u4"), np.repeat(lengths.cumsum(), padding), 0)
    extra_bytes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    first, second, third, fourth = extra_bytes.reshape(-1, 4).T
    control = first | second << 2 | third << 4 | fourth << 6
    data = padded.view(np.uint8).compress(
        _MASKS.take(control, axis=0).view(np.uint8).ravel() > 0
    )

    def split(stream: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        buffer = stream.tobytes()
        return [
            buffer[start:end]
            for start, end in pairwise(lengths_to_offsets(sizes).tolist())
        ]

    lengths = lengths + padding
    parts = split(control, lengths // 4), split(
        data, lengths + sum_segments(extra_bytes, lengths)
    )
    return list(map(bytes.__add__, *parts))


def unpack(encoded: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers, using lookup tables to find each value's offset and bit mask."""
    control, data = np.split(
        np.frombuffer(bytes(encoded) + bytes(3), np.uint8), [-(-count // 4)]
    )
    lengths = _LENGTHS.take(control, axis=0).ravel()
    uint32_view = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    values = (
        uint32_view.take(lengths.cumsum() - lengths)
        & _MASKS.take(control, axis=0).ravel()
    )
    return values[:count]
