"""Word shingling and prefix filtering for comparing a bounded number of shingle sets.

If two sets sorted by the same token ordering have a Jaccard similarity of at least t, their
prefixes of ``n - ceil(t * n) + 1`` tokens share a token. This holds for any ordering, so the
candidates from several orderings can be intersected without false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketmile.llm.arrays import (
    lengths_to_offsets,
    sum_segments,
    splitmix64,
    iter_text_slices,
    hash_words,
)

HASH_BITS = 58
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """The shingle width (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int = 5
    percent: int = 80

    def links(self, overlap, size, other_size):
        """Return whether the overlap meets the Jaccard threshold, for scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to share a token with any matching set's prefix."""
        return np.minimum(size * (100 - self.percent) // 100 + 1, size)


def iter_shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield the distinct shingles of each ASCII-lowercased text as sorted integer tokens.

    A text with fewer than ``width`` words has one shingle, or none if it has no words. Each token
    is a ``HASH_BITS``-bit hash. ``levels`` is an optional lookup table indexed by hash bucket,
    whose values are packed into the high bits to change the sort order.
    """
    for text_slice in iter_text_slices(texts):
        word_hashes, counts = hash_words(text_slice)
        padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        word_hashes = np.insert(word_hashes, np.repeat(np.cumsum(counts), padding), 0)
        counts = counts + padding

        window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            window_hashes = (
                window_hashes * _HASH_MULTIPLIER
                + word_hashes[offset : offset + len(window_hashes)]
            )
        tokens = (splitmix64(window_hashes) >> np.uint64(64 - HASH_BITS)).view(np.int64)
        if levels is not None:
            tokens |= levels[tokens % len(levels)].astype(np.int64) << HASH_BITS

        for start, count in zip(
            lengths_to_offsets(counts), np.maximum(counts - width + 1, 0)
        ):
            sorted_tokens = np.sort(tokens[start : start + count])
            yield np.concatenate(
                [
                    sorted_tokens[:1],
                    sorted_tokens[1:][sorted_tokens[1:] != sorted_tokens[:-1]],
                ]
            )


def compute_frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Map shingle counts per hash bucket to log-scale levels, with 0 for counts within noise.

    Most buckets contain only rare shingles, so ranking them by count would not favor rarer ones.
    """
    median_count = np.median(counts)
    noise_threshold = 4 * max(
        np.sqrt(median_count + 1), 1.5 * np.median(np.abs(counts - median_count))
    )
    return (
        np.ceil(np.log2(np.maximum((counts - median_count) / noise_threshold, 1)))
        .clip(max=31)
        .astype(np.uint8)
    )


class Cell:
    """A bounded collection of non-empty shingle sets, each sorted by the corpus-wide token order."""

    def __init__(self, shingle_sets: list[np.ndarray], similarity: Similarity):
        self._similarity = similarity
        self._sizes = np.array([len(tokens) for tokens in shingle_sets])
        self._distinct, self._tokens, self._frequency = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        self._sets = np.split(self._tokens, np.cumsum(self._sizes)[:-1])

    def candidates(self) -> np.ndarray:
        """Return a boolean matrix of pairs that pass the overlap bound and all prefix filters."""
        shared_counts = sum_segments(self._frequency[self._tokens] > 1, self._sizes)
        max_overlap = np.minimum.outer(shared_counts, shared_counts)
        is_candidate = np.triu(
            self._similarity.links(max_overlap, self._sizes[:, None], self._sizes), 1
        )
        for order in self._orders():
            if is_candidate.any():
                is_candidate &= self._share_a_prefix(order)
        return is_candidate

    def links(
        self, component_ids: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the candidate pairs that meet the threshold, with their Jaccard similarity.

        If ``component_ids`` is given, yield only pairs that merge two connected components.
        """
        in_left_set = np.zeros(len(self._distinct), bool)
        for left_idx, row in enumerate(self.candidates()):
            right_indices = np.flatnonzero(
                row
                if component_ids is None
                else row & (component_ids != component_ids[left_idx])
            )
            if not len(right_indices):
                continue
            in_left_set[self._sets[left_idx]] = True
            right_tokens = np.concatenate(
                [self._sets[right_idx] for right_idx in right_indices]
            )
            overlaps = sum_segments(
                in_left_set[right_tokens], self._sizes[right_indices]
            )
            in_left_set[self._sets[left_idx]] = False

            is_match = self._similarity.links(
                overlaps, self._sizes[left_idx], self._sizes[right_indices]
            )
            for right_idx, overlap in zip(right_indices[is_match], overlaps[is_match]):
                if component_ids is not None:
                    if component_ids[right_idx] == component_ids[left_idx]:
                        continue
                    component_ids = np.where(
                        component_ids == component_ids[right_idx],
                        component_ids[left_idx],
                        component_ids,
                    )
                yield left_idx, right_idx, overlap / (
                    self._sizes[left_idx] + self._sizes[right_idx] - overlap
                )

    def _orders(self) -> Iterator[np.ndarray]:
        """Yield token orderings: ascending corpus frequency, ascending cell frequency, and by hash."""
        hash_order = np.argsort(splitmix64(self._distinct.view(np.uint64)))
        yield np.arange(len(self._distinct))
        yield hash_order[np.argsort(self._frequency[hash_order], kind="stable")]
        yield hash_order[::-1]

    def _share_a_prefix(self, order: np.ndarray) -> np.ndarray:
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        lengths = self._similarity.prefix_length(self._sizes)
        prefixes = [
            np.partition(rank[token_set], n - 1)[:n]
            for token_set, n in zip(self._sets, lengths)
        ]
        distinct, tokens = np.unique(np.concatenate(prefixes), return_inverse=True)

        # Build an inverted index from each prefix token to a bitmap with one bit per set.
        set_ids = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
        inverted_index = np.zeros((len(distinct), len(lengths) // 64 + 1), "<u8")
        np.bitwise_or.at(
            inverted_index, (tokens, set_ids // 64), np.uint64(1) << set_ids % 64
        )
        prefixes = np.split(tokens, lengths.cumsum()[:-1])
        match_bitmaps = [
            np.bitwise_or.reduce(inverted_index[prefix]) for prefix in prefixes
        ]
        return np.unpackbits(
            np.array(match_bitmaps).view(np.uint8), 1, len(lengths), "little"
        ).view(bool)
