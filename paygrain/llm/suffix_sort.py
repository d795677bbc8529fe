"""Suffix sorting by bucket-pointer refinement, to a bounded depth.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (ALENEX 2005). Suffixes
start in buckets of equal q-grams, and each has a pointer to its bucket. A bucket whose suffixes share a d-byte prefix
is refined by sorting them on the pointers of the suffixes d bytes later. Pointers are updated in place, so later
refinements reuse all earlier work, and most buckets need only a single sort.
"""

from itertools import pairwise

import numpy as np

from paygrain.llm import arrays

Q = 8
SUFFIXES_PER_STEP = 16_384


class SuffixArray:
    """A suffix array over `data`; `order` holds the suffixes sorted by at least their first `depth` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        size = len(data)
        self.depth = depth
        self._grams = arrays.sliding_uint64(data, ">")
        self.order = np.argsort(self._grams.astype(np.uint64)).astype(np.int32)
        # The starting rank of each suffix's bucket. Negative sentinels past the end make shorter suffixes sort first.
        self._pointers = np.concatenate(
            [np.zeros(size, np.int32), -1 - np.arange(depth, dtype=np.int32)]
        )
        # The length in bytes of the prefix each suffix shares with the rest of its bucket.
        self._agreed = np.full(
            size + depth, depth, np.min_scalar_type(2 * max(depth, Q))
        )

        is_first = arrays.run_start_mask(self._grams[self.order])
        unsorted_ranks = self._split(
            np.arange(size, dtype=np.int32),
            self.order,
            is_first,
            self._agreed.dtype.type(Q),
        )
        batch_starts = np.searchsorted(
            unsorted_ranks,
            self._pointers[self.order[unsorted_ranks[::SUFFIXES_PER_STEP]]],
        )
        for start, end in pairwise([*batch_starts, len(unsorted_ranks)]):
            self._refine(unsorted_ranks[start:end].astype(np.int64))

    def equal_prefixes(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted suffixes selected by `mask`, and the offsets of groups sharing a `depth`-byte prefix.

        Selected suffixes must be at least `depth` bytes long. Reused pointers can separate suffixes that differ only
        beyond `depth`, so adjacent buckets are compared.
        """
        suffixes = self.order[mask[self.order]]
        is_first = arrays.run_start_mask(self._pointers[suffixes])
        matches = np.flatnonzero(is_first)[1:]
        for offset in range(0, self.depth, Q):
            differences = (
                self._grams[suffixes[matches] + offset]
                ^ self._grams[suffixes[matches - 1] + offset]
            )
            matches = matches[differences >> 8 * max(0, offset + Q - self.depth) == 0]
        is_first[matches] = False
        return suffixes, arrays.run_offsets(is_first)

    def _refine(self, ranks: np.ndarray) -> None:
        """Refine whole buckets, then their sub-buckets, until each holds one suffix or is sorted to `depth` bytes."""
        while len(ranks):
            suffixes = self.order.take(ranks).astype(np.int64)
            prefix_lengths = self._agreed.take(suffixes)
            next_suffixes = suffixes + prefix_lengths
            keys = (
                self._pointers.take(suffixes).astype(np.int64) << 32
            ) + self._pointers.take(next_suffixes)
            prefix_lengths += self._agreed.take(next_suffixes)
            order = np.argsort(keys, kind="stable")
            self.order[ranks] = suffixes = suffixes.take(order)
            ranks = self._split(
                ranks,
                suffixes,
                arrays.run_start_mask(keys.take(order)),
                prefix_lengths.take(order),
            )

    def _split(
        self,
        ranks: np.ndarray,
        suffixes: np.ndarray,
        is_first: np.ndarray,
        prefix_lengths: np.ndarray,
    ) -> np.ndarray:
        """Start a new bucket wherever `is_first` is true, and return the ranks that need further refinement."""
        is_unsorted = ~(is_first & np.roll(is_first, -1)) & (
            prefix_lengths < self.depth
        )
        self._pointers[suffixes] = np.maximum.accumulate(ranks * is_first)
        self._agreed[suffixes] = np.where(is_unsorted, prefix_lengths, self.depth)
        return ranks[is_unsorted]
