"""Cross-polytope locality-sensitive hashing (LSH) for angular distance.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance"
(NIPS 2015): a vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the
nearest signed axis. A table's bucket id combines several such hashes, the last of which may use only some of the axes.
"""

import math

import numpy as np

ROTATION_ROUNDS = 3


class CrossPolytopeHash:
    """LSH with `tables` independent hash tables, each with about `buckets` buckets but at least one full polytope."""

    def __init__(self, dimensions: int, tables: int, buckets: int, seed: int = 0):
        self.width = 1 << (dimensions - 1).bit_length()
        self.tables = tables
        self._axes = [self.width]
        while (remaining_factor := buckets / self.buckets) >= 2:
            self._axes.append(min(self.width, int(remaining_factor / 2)))
        shape = (tables, len(self._axes), ROTATION_ROUNDS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    @property
    def buckets(self) -> int:
        """Number of buckets per table."""
        return math.prod(2 * num_axes for num_axes in self._axes)

    def nearest(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` nearest buckets per non-zero vector and table, with ids unique across tables."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        bucket_ids = [
            self._rank(columns, table, num_probes) + table * self.buckets
            for table in range(self.tables)
        ]
        return np.stack(bucket_ids, axis=1)

    def _rank(self, columns: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Return the `num_probes` highest-scoring buckets of one table for each column vector.

        A bucket's score is the sum of the coordinates along its signed axes, so only the top prefixes need extending.
        """
        num_vectors = columns.shape[1]
        bucket_ids = np.zeros((num_vectors, 1), np.int64)
        scores = np.zeros((num_vectors, 1), np.float32)
        for signs, num_axes in zip(self._signs[table], self._axes):
            coordinates = rotate(columns, signs)[:num_axes].T
            vertices, projections = _top_k(
                np.concatenate([coordinates, -coordinates], axis=1), num_probes
            )
            candidates = (
                2 * num_axes * bucket_ids[:, :, None] + vertices[:, None, :]
            ).reshape(num_vectors, -1)
            top_indices, scores = _top_k(
                (scores[:, :, None] + projections[:, None, :]).reshape(num_vectors, -1),
                num_probes,
            )
            bucket_ids = np.take_along_axis(candidates, top_indices, axis=1)
        return bucket_ids


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-rotate each column by alternating sign flips and Hadamard transforms. Its length must be a power of 2."""
    width = len(columns)
    for round_signs in signs:
        columns = columns * (round_signs / np.float32(math.sqrt(width)))
        for level in range(width.bit_length() - 1):
            upper, lower = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return columns


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        values.argmax(axis=1, keepdims=True)
        if k == 1
        else np.argsort(-values, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)
