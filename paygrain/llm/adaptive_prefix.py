"""Adaptive prefix filtering for set similarity joins within a single task.

Based on Wang, Li and Feng, "Can we beat the prefix filtering?" (SIGMOD 2012). Tokens are sorted by ascending
frequency. A set's prefix at a given level is its first `size - ceil(threshold * size) + level` tokens, and the
prefixes of two similar sets share at least `level` tokens. A higher level scans more posting lists but leaves fewer
candidates to verify, so each set uses the level with the lowest estimated cost, and a pair's required prefix overlap
is the lower of its two levels.

Tokens unique to one set sort first and can never match. They count toward a set's `size` but are not stored, so
`tokens` and all prefix lengths here cover only shared tokens.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from paygrain.llm import arrays

MAX_LEVEL = 8
FIRST_VERIFIED = 4


def min_overlap(sizes: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the minimum number of tokens a set must share with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def choose_prefix_level(frequencies: np.ndarray, basic_prefix: int) -> int:
    """Return the lowest-cost prefix level for a set, given its shared tokens' ascending corpus `frequencies`.

    Filtering cost is the total length of the prefix's posting lists, and verification cost is the set's token count
    per candidate. A candidate appears in at least `level` lists, and so in at least `level - k` after excluding the
    k longest. The tightest of the resulting bounds is used as the estimated candidate count.
    """
    filter_costs = np.cumsum(frequencies[: basic_prefix + MAX_LEVEL - 1] - 1.0)[
        basic_prefix - 1 :
    ]
    candidate_counts = np.minimum.accumulate(
        filter_costs / np.arange(1, len(filter_costs) + 1)
    )
    return int(np.argmin(filter_costs + candidate_counts * len(frequencies))) + 1


class PrefixIndex:
    """Inverted index over the prefixes of the indexed sets in a (size, tokens, prefix, level, is_indexed) table."""

    def __init__(self, sets: pa.Table, threshold: Fraction):
        self._threshold = threshold
        self._sizes, self._prefixes, self._levels = arrays.columns_to_numpy(
            sets, "size", "prefix", "level"
        )
        tokens, offsets = arrays.unpack(sets["tokens"], np.uint64)
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._is_marked = np.zeros(len(vocabulary), bool)

        indexed_lengths = self._prefixes * sets["is_indexed"].to_numpy()
        prefix_tokens = self._tokens[
            arrays.concat_ranges(self._starts, indexed_lengths)
        ]
        self._holders = arrays.parent_indices(indexed_lengths)[
            np.argsort(prefix_tokens)
        ]
        self._list_lengths = np.bincount(prefix_tokens, minlength=len(vocabulary))
        self._list_starts = arrays.lengths_to_offsets(self._list_lengths)

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indexed sets that share enough prefix tokens with `probe`, by descending prefix overlap."""
        prefix = self._tokens[self._starts[probe] :][: self._prefixes[probe]]
        overlaps = np.bincount(
            self._holders[
                arrays.concat_ranges(
                    self._list_starts[prefix], self._list_lengths[prefix]
                )
            ]
        )
        set_ids = np.flatnonzero(
            overlaps >= np.minimum(self._levels[: len(overlaps)], self._levels[probe])
        )
        # Any other shared token must come after the prefix that ends first.
        max_suffix = np.maximum(
            self._lengths[set_ids] - self._prefixes[set_ids],
            self._lengths[probe] - self._prefixes[probe],
        )
        max_overlaps = np.minimum(
            overlaps[set_ids] + max_suffix,
            np.minimum(self._lengths[set_ids], self._lengths[probe]),
        )
        set_ids = set_ids[self._is_enough(max_overlaps, probe, set_ids)]
        return set_ids[np.argsort(-overlaps[set_ids], kind="stable")]

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity with `probe` meets the threshold."""
        probe_tokens = self._tokens[self._starts[probe] :][: self._lengths[probe]]
        lengths = self._lengths[candidates]
        self._is_marked[probe_tokens] = True
        is_shared = self._is_marked[
            self._tokens[arrays.concat_ranges(self._starts[candidates], lengths)]
        ]
        self._is_marked[probe_tokens] = False
        return candidates[
            self._is_enough(
                arrays.segment_sums(is_shared, arrays.lengths_to_offsets(lengths)),
                probe,
                candidates,
            )
        ]

    def _is_enough(
        self, overlaps: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlaps >= min_overlap(
            self._sizes[probe] + self._sizes[candidates] - overlaps, self._threshold
        )


def all_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a `node` edge (a, b), with a < b, for every similar pair of a probe set and an indexed set."""
    index, (nodes, is_probe) = PrefixIndex(tile, threshold), arrays.columns_to_numpy(
        tile, "node", "is_probe"
    )
    neighbours = {}
    for probe in np.flatnonzero(is_probe):
        candidates = index.candidates(probe)
        neighbours[probe] = index.verified(
            probe, candidates[nodes[candidates] > nodes[probe]]
        )
    return _to_edge_table(nodes, neighbours)


def spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the tile's similarity graph as edges (a, b) between `root` values.

    Pairs already in the same component skip verification, so a cluster of near duplicates needs few checks per set.
    """
    index, (roots, is_probe) = PrefixIndex(tile, threshold), arrays.columns_to_numpy(
        tile, "root", "is_probe"
    )
    components = np.unique(roots, return_inverse=True)[1]
    neighbours = {}
    for probe in np.flatnonzero(is_probe):
        pending, batch_size, neighbours[probe] = (
            index.candidates(probe),
            FIRST_VERIFIED,
            [],
        )
        while len(pending := pending[components[pending] != components[probe]]):
            for neighbour in index.verified(probe, pending[:batch_size]):
                if components[neighbour] != components[probe]:
                    components[components == components[neighbour]] = components[probe]
                    neighbours[probe].append(neighbour)
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
    return _to_edge_table(roots, neighbours)


def _to_edge_table(node_ids: np.ndarray, neighbours: dict) -> pa.Table:
    probes = np.repeat(
        np.fromiter(neighbours, np.int64), arrays.value_lengths(neighbours.values())
    )
    return pa.table(
        {
            "a": node_ids[probes],
            "b": node_ids[np.concatenate([[], *neighbours.values()]).astype(np.int64)],
        }
    )
