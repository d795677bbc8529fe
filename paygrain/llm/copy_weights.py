"""Sample weights that make each cluster of near-duplicate labelled examples count as one example.

Examples with the same label are linked if their MinHash signatures match in any band. A link to any one member is
enough to join a cluster, so larger clusters are more likely to be detected in full. No examples are dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.llm import arrays
from paygrain.llm.voters import BATCH_BYTES, TokenizedTexts

SHINGLE_WORDS = 3
BANDS, BAND_HASHES = 16, 4


def with_weights(examples_df: DataFrame) -> DataFrame:
    """Add a `weight` column equal to the inverse of each example's cluster size.

    `examples_df` must be a materialised table of distinct (text, toxic) rows, bounded in size.
    """
    keyed_df = examples_df.withColumn("example", F.xxhash64("text"))
    signatures = keyed_df.mapInArrow(
        _compute_signatures, "example bigint, bands binary"
    ).toArrow()
    cluster_ids = _group_by_shared_bands(
        arrays.unpack(signatures["bands"], np.uint64)[0].reshape(-1, BANDS)
    )
    weights = pa.table(
        {
            "example": signatures["example"],
            "weight": 1 / np.bincount(cluster_ids)[cluster_ids],
        }
    )
    return keyed_df.join(
        F.broadcast(examples_df.sparkSession.createDataFrame(weights)), "example"
    ).drop("example")


def _compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    multipliers = arrays.mix64(np.arange(BANDS * BAND_HASHES)) | 1
    for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
        words, (is_toxic,) = TokenizedTexts(batch["text"]), arrays.columns_to_numpy(
            batch, "toxic"
        )
        has_words = words.counts > 0
        text_starts = arrays.lengths_to_offsets(words.counts)[:-1][has_words]
        shingles = words.hashes
        for _ in range(SHINGLE_WORDS - 1):
            prefix_hashes = np.roll(shingles, 1)
            prefix_hashes[text_starts] = 0
            shingles = arrays.mix64(prefix_hashes) + words.hashes
        bands = arrays.mix64(is_toxic[:, None] * BANDS + np.arange(BANDS))
        for hash_index, multiplier in enumerate(multipliers):
            bands[has_words, hash_index // BAND_HASHES] += np.minimum.reduceat(
                shingles * multiplier, text_starts
            )
        packed_bands = arrays.pack(bands.ravel(), np.arange(len(batch) + 1) * BANDS)
        yield pa.record_batch({"example": batch["example"], "bands": packed_bands})


def _group_by_shared_bands(bands: np.ndarray) -> np.ndarray:
    """Label each row with the lowest row index in its connected component, linking rows that share a band."""
    unique_bands, band_ids = np.unique(bands, return_inverse=True)
    labels = np.arange(len(bands))
    while True:
        min_label_by_band = np.full(len(unique_bands), len(bands))
        np.minimum.at(min_label_by_band, band_ids.ravel(), np.repeat(labels, BANDS))
        new_labels = min_label_by_band[band_ids].min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
