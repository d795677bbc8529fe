"""Partition a corpus into blocks of a few megabytes and count each block's fingerprints across the corpus.

There are too many shingles and anchors to store one per row. Each block therefore sends its distinct fingerprints,
packed and pre-aggregated, to the buckets that own them, and each bucket responds only for those that occur more than
once. Even a fingerprint found in a third of all documents costs its bucket only one entry per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paygrain.llm import arrays
from paygrain.operators.sizing import shuffle_partitions
from paygrain.operators.workers import ship_library

BLOCK_BYTES_SETTING = "spark.paygrain.blockBytes"
DEFAULT_BLOCK_BYTES = 8 * 2**20
BLOCKS_PER_TASK = 3

# Returns a block's fingerprints and the subset to isolate, i.e. that must not share a co-occurrence hash with others.
Fingerprinter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Blocks:
    """Rows of (doc_id, text, ...) with a `row_hash`, grouped by `block`, which is a range of row hashes."""

    rows: GroupedData
    schema: StructType
    count: int
    tasks: int

    @classmethod
    def deal(cls, df: DataFrame) -> Self:
        """Partition rows into enough blocks, based on text size, to fit in memory and give every task a few."""
        spark = df.sparkSession
        ship_library(spark)
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
        size_in_blocks = (
            df.agg(F.sum(_estimate_row_bytes())).first()[0] or 1
        ) / block_bytes
        blocks_for_parallelism = min(
            BLOCKS_PER_TASK * shuffle_partitions(spark), math.ceil(16 * size_in_blocks)
        )
        num_blocks = max(math.ceil(size_in_blocks), blocks_for_parallelism)
        num_tasks = min(num_blocks, shuffle_partitions(spark))
        hashed_df = df.withColumn(
            "row_hash", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
        )
        hashed_df = hashed_df.withColumn(
            "block", F.shiftright(F.shiftright("row_hash", 31) * num_blocks, 31)
        )
        return cls(
            hashed_df.repartition(num_tasks, "block").groupBy("block"),
            hashed_df.schema,
            num_blocks,
            num_tasks,
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block, with its rows sorted in a deterministic order."""
        return self.rows.applyInArrow(lambda block: func(_sort_block(block)), schema)

    def map_with(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with `messages_df` on `block` and apply `func` to each block and its messages."""
        # Pass-through timestamps arrive in the session time zone but must be returned in UTC.
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        cogrouped = self.rows.cogroup(self._by_block(messages_df))
        return cogrouped.applyInArrow(
            lambda block, messages: func(_sort_block(block), messages).cast(
                arrow_schema
            ),
            schema,
        )

    def count_fingerprints(self, fingerprints_of: Fingerprinter) -> DataFrame:
        """Return per-block messages with corpus-wide counts of repeated fingerprints, read by `FingerprintCounts`."""
        requests_df = self.map(
            partial(_build_count_requests, fingerprints_of, self.count),
            "block bigint, sender bigint, remainders binary, counts binary",
        )
        response_schema = "block bigint, sender bigint, remainders binary, counts binary, companies binary"
        return self._by_block(requests_df).applyInArrow(
            _build_count_responses, response_schema
        )

    def _by_block(self, messages_df: DataFrame) -> GroupedData:
        return messages_df.repartition(self.tasks, "block").groupBy("block")


class FingerprintCounts:
    """Lookup table of corpus-wide counts for one block's fingerprints.

    Fingerprints are keyed by their bucket and their low 32 bits. A collision can only increase a count, and does so
    equally for all blocks, so a count of one still guarantees that a fingerprint is unique.
    """

    def __init__(self, responses: pa.Table, buckets: int):
        responses = responses.sort_by("sender")
        remainders, offsets = arrays.unpack(responses["remainders"], np.uint32)
        senders = np.repeat(
            responses["sender"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        self._buckets = buckets
        self._keys = np.append((senders << 32) | remainders, np.uint64(2**64 - 1))
        self._counts = np.append(
            arrays.unpack(responses["counts"], np.uint32)[0], np.uint32(1)
        )
        self._companies = np.append(
            arrays.unpack(responses["companies"], np.uint32)[0], np.uint32(0)
        )

    def look_up(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's count and co-occurrence hash (the `companies` column).

        The hash is equal for fingerprints that occur in the same blocks.
        """
        keys = _keys(fingerprints, self._buckets)
        # Most fingerprints are unique, so prefilter with a bitmap of the known low bits to skip the binary search.
        low_mask = np.uint64(2 ** (8 * len(self._keys)).bit_length() - 1)
        bitmap = np.zeros(low_mask + 1, bool)
        bitmap[self._keys & low_mask] = True
        candidates = np.flatnonzero(bitmap[(keys & low_mask).view(np.int64)])
        positions = np.searchsorted(self._keys, keys[candidates])
        match_indices = np.full(len(keys), -1)
        match_indices[candidates] = np.where(
            self._keys[positions] == keys[candidates], positions, -1
        )
        return self._counts[match_indices], self._companies[match_indices]


def _estimate_row_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 64


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by(
        [("row_hash", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]
    )


def _keys(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Build keys with the bucket in the high 32 bits and the fingerprint remainder in the low 32 bits."""
    return ((fingerprints >> 32) * np.uint64(buckets) >> 32 << 32) | (
        fingerprints & 0xFFFFFFFF
    )


def _build_count_requests(
    fingerprints_of: Fingerprinter, buckets: int, block: pa.Table
) -> pa.Table:
    """Build a block's per-bucket requests. Counts are doubled so the lowest bit can flag an isolated fingerprint."""
    fingerprints, isolated_fingerprints = fingerprints_of(block)
    keys = np.sort(_keys(fingerprints, buckets))
    run_offsets = arrays.run_offsets(arrays.run_start_mask(keys))
    keys = keys[run_offsets[:-1]]
    counts = 2 * np.diff(run_offsets)
    counts[np.searchsorted(keys, _keys(isolated_fingerprints, buckets))] |= 1
    return _pack_messages(
        block, (keys >> 32).view(np.int64), remainders=keys, counts=counts
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    remainders, offsets = arrays.unpack(questions["remainders"], np.uint32)
    counts, is_isolated = np.divmod(arrays.unpack(questions["counts"], np.uint32)[0], 2)
    sorted_keys = np.sort(
        (remainders.astype(np.uint64) << 32)
        | np.arange(len(remainders), dtype=np.uint64)
    )
    indices = sorted_keys.astype(np.uint32)
    is_run_start = arrays.run_start_mask(sorted_keys >> 32)
    is_repeated = ~is_run_start | ~np.roll(is_run_start, -1) | (counts[indices] > 1)
    indices = indices[is_repeated]
    run_offsets = arrays.run_offsets(is_run_start[is_repeated])

    requesters = questions["sender"].to_numpy()[
        np.searchsorted(offsets, indices, "right") - 1
    ]
    totals = np.minimum(arrays.segment_sums(counts[indices], run_offsets), 2**32 - 1)
    cooccurrence_hashes = arrays.segment_sums(
        arrays.mix64((requesters << 32) + counts[indices]), run_offsets
    )
    cooccurrence_hashes += np.where(
        arrays.segment_sums(is_isolated[indices], run_offsets),
        remainders[indices[run_offsets[:-1]]],
        0,
    )
    request_order = np.argsort(indices)
    run_ids = arrays.parent_indices(np.diff(run_offsets))[request_order]
    payload = {
        "remainders": remainders[indices[request_order]],
        "counts": totals[run_ids],
        "companies": cooccurrence_hashes[run_ids],
    }
    return _pack_messages(questions, requesters[request_order], **payload)


def _pack_messages(
    source: pa.Table, recipients: np.ndarray, **payload: np.ndarray
) -> pa.Table:
    """Build one row per run of equal `recipients`, packing the low 32 bits of its `payload` values."""
    offsets = arrays.run_offsets(arrays.run_start_mask(recipients))
    routing_columns = {
        "block": recipients[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, source["block"][0].as_py()),
    }
    payload_columns = {
        name: arrays.pack(values.astype(np.uint32), offsets)
        for name, values in payload.items()
    }
    return pa.table(routing_columns | payload_columns)
