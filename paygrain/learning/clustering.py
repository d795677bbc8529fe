"""Deterministic weighted k-means using cosine similarity.

Centroids are initialised by merging the highest-weight rows instead of sampling, and all sums use integer arithmetic.
Cluster assignments are therefore independent of core count, row order and partitioning.

Vectors are sparse, so they are normalised once and only their non-zero entries are stored and read in each iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paygrain.operators.sizing import arrow_batches_of
from paygrain.operators.staging import stage_to_parquet
from paygrain.operators.workers import ship_library

SEED_ROWS_PER_CLUSTER = 8
MAX_ITERATIONS = 20
DENSE_BATCH_BYTES = 4 * 2**20
_QUANTISATION_SCALE = 2**12
_SPARSE_COLUMN_TYPES = {
    "width": "int",
    "places": "array<int>",
    "amounts": "array<bigint>",
}


def cluster(rows: DataFrame, k: int, name: str) -> DataFrame:
    """Replace `vector` with a `cluster` ID in [0, k). Requires an integer `weight` and a unique key column `name`."""
    ship_library(rows.sparkSession)
    schema = StructType(
        [
            *rows.drop("vector").schema,
            *StructType.fromDDL(", ".join(map(" ".join, _SPARSE_COLUMN_TYPES.items()))),
        ]
    )
    with arrow_batches_of(rows.sparkSession, DENSE_BATCH_BYTES):
        sparse = stage_to_parquet(rows.mapInArrow(_to_sparse_batches, schema))
    seeds = (
        sparse.orderBy(F.desc("weight"), name)
        .limit(SEED_ROWS_PER_CLUSTER * k)
        .toArrow()
    )
    if not len(seeds):
        return sparse.drop(*_SPARSE_COLUMN_TYPES).withColumn("cluster", F.lit(0))
    centres = _merge_clusters(_to_dense(seeds.combine_chunks().to_batches()[0]), k)
    for _ in range(MAX_ITERATIONS):
        previous_centres, centres = centres, _moved(sparse, centres)
        if np.array_equal(previous_centres, centres):
            break

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster_ids = _nearest_centroids(*_weighted_entries(batch), centres)
            yield batch.drop_columns(list(_SPARSE_COLUMN_TYPES)).append_column(
                "cluster", pa.array(cluster_ids)
            )

    return sparse.mapInArrow(
        assign_clusters,
        sparse.drop(*_SPARSE_COLUMN_TYPES)
        .withColumn("cluster", F.lit(None).cast("bigint"))
        .schema,
    )


def _to_sparse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert `vector` to a sparse quantised unit vector: size (`width`), indices (`places`) and values (`amounts`)."""
    for batch in filter(len, batches):
        unit_vectors = _quantised_unit_vectors(
            batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        )
        rows, places = np.nonzero(unit_vectors)
        offsets = pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)), pa.int32())
        yield (
            batch.drop_columns(["vector"])
            .append_column(
                "width", pa.array(np.full(len(batch), unit_vectors.shape[1], np.int32))
            )
            .append_column(
                "places", pa.ListArray.from_arrays(offsets, places.astype(np.int32))
            )
            .append_column(
                "amounts", pa.ListArray.from_arrays(offsets, unit_vectors[rows, places])
            )
        )


def _weighted_entries(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, column indices and weighted values in COO format. Every row has at least one entry."""
    rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths().to_numpy())
    places, amounts = (
        batch[column].flatten().to_numpy() for column in ("places", "amounts")
    )
    return rows, places, amounts * batch["weight"].to_numpy()[rows]


def _to_dense(batch: pa.RecordBatch) -> np.ndarray:
    vectors = np.zeros((len(batch), batch["width"][0].as_py()), np.int64)
    rows, places, amounts = _weighted_entries(batch)
    vectors[rows, places] = amounts
    return vectors


def _quantised_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each vector, scale it by `_QUANTISATION_SCALE` and round to integers."""
    return np.rint(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * _QUANTISATION_SCALE
    ).astype(np.int64)


def _nearest_centroids(
    rows: np.ndarray, places: np.ndarray, amounts: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    offsets = np.flatnonzero(np.diff(rows, prepend=-1))
    return np.add.reduceat(
        centres.take(places, axis=1) * amounts, offsets, axis=1
    ).argmax(axis=0)


def _merge_clusters(cluster_sums: np.ndarray, k: int) -> np.ndarray:
    """Return at most `k` centroids by greedily merging the cluster pair with the smallest loss in total similarity."""
    while len(cluster_sums) > k:
        dot_products = cluster_sums.astype(float) @ cluster_sums.T
        norms = np.sqrt(np.diag(dot_products))
        losses = np.add.outer(norms, norms) - np.sqrt(
            np.add.outer(norms**2, norms**2) + 2 * dot_products
        )
        np.fill_diagonal(losses, np.inf)
        target_idx, source_idx = np.unravel_index(losses.argmin(), losses.shape)
        cluster_sums[target_idx] += cluster_sums[source_idx]
        cluster_sums = np.delete(cluster_sums, source_idx, axis=0)
    return _quantised_unit_vectors(cluster_sums)


def _moved(sparse: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Assign each row to its nearest centroid and recompute the centroids, dropping empty clusters."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros_like(centres)
        for batch in filter(len, batches):
            rows, places, amounts = _weighted_entries(batch)
            np.add.at(
                partial_sums,
                (_nearest_centroids(rows, places, amounts, centres)[rows], places),
                amounts,
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_sums),
                "amount": partial_sums[partial_sums != 0],
            }
        )

    grouped = (
        sparse.select(*_SPARSE_COLUMN_TYPES, "weight")
        .mapInArrow(compute_partial_sums, "cell bigint, amount bigint")
        .groupBy("cell")
    )
    totals = grouped.agg(F.sum("amount").alias("amount")).toArrow()
    cluster_sums = np.zeros_like(centres)
    cluster_sums.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return _quantised_unit_vectors(cluster_sums[cluster_sums.any(axis=1)])
