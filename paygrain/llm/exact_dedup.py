"""Exact text deduplication using counting quotient filters.

Each partition counts its text fingerprints in one small filter per fingerprint range, and the filters for each range
are merged in a single task. A fingerprint with a count of one guarantees that its text is unique. Only the remaining
texts are grouped and compared byte by byte, so fingerprint collisions cost time but never merge different texts. A
heavily duplicated text takes only one counter per filter and one row per task in the comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.llm import arrays
from paygrain.llm.documents import (
    restore_rows,
    select_id_and_text,
    text_or_empty,
    pack_rows,
)
from paygrain.llm.quotient_filter import QuotientFilter
from paygrain.operators.joins import lookup_join
from paygrain.operators.sizing import shuffle_partitions
from paygrain.operators.staging import stage_to_parquet
from paygrain.operators.workers import ship_library

MAX_BUFFERED_FINGERPRINTS = 2_000_000
FILTERS_PER_MERGE = 256


def find_exact_duplicates(
    docs_df: DataFrame, *, fingerprint_bits: int = 64
) -> DataFrame:
    """Return (doc_id, text, keep_id, group_size, kept) for every row. Among identical texts, the largest id is kept.

    A null text is treated as empty. A null id sorts below all other ids. Duplicate rows all count towards
    `group_size`, and exactly one row per group is kept. Empty input returns no rows.
    """
    return _with_duplicate_groups(select_id_and_text(docs_df), fingerprint_bits)


def drop_exact_duplicates(
    docs_df: DataFrame, *, fingerprint_bits: int = 64
) -> DataFrame:
    """Return the rows of `docs_df` that `find_exact_duplicates` marks as kept, with all their columns."""
    return restore_rows(
        _with_duplicate_groups(pack_rows(docs_df), fingerprint_bits).filter("kept"),
        docs_df,
    )


def _with_duplicate_groups(df: DataFrame, bits: int) -> DataFrame:
    if not 1 <= bits <= 64:
        raise ValueError("fingerprints have between 1 and 64 bits")
    fingerprinted_df = df.withColumn(
        "fingerprint", F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - bits)
    )
    duplicate_fingerprints_df = stage_to_parquet(
        find_duplicate_fingerprints(fingerprinted_df, bits)
    )
    unique_df = lookup_join(
        fingerprinted_df, duplicate_fingerprints_df, ["fingerprint"], "left_anti"
    ).select(
        *df.columns,
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
    )

    # Materialised row ids distinguish identical rows and stay stable when a downstream task is retried.
    candidates_df = lookup_join(
        fingerprinted_df, duplicate_fingerprints_df, ["fingerprint"], "left_semi"
    )
    candidates_df = stage_to_parquet(
        candidates_df.withColumn("row", F.monotonically_increasing_id())
    ).withColumn("bytes", text_or_empty())
    groups_df = candidates_df.groupBy("fingerprint", "bytes").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    verified_df = lookup_join(
        candidates_df, stage_to_parquet(groups_df), ["fingerprint", "bytes"]
    ).select(
        *df.columns,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
    )
    return unique_df.unionByName(verified_df)


def find_duplicate_fingerprints(df: DataFrame, bits: int) -> DataFrame:
    """Return the `fingerprint` values that occur more than once. `bits` is the fingerprint width."""
    ship_library(df.sparkSession)
    num_partitions = shuffle_partitions(df.sparkSession)
    filter_bits = max(1, bits - (4 * num_partitions).bit_length())
    return (
        df.select("fingerprint")
        .mapInArrow(
            partial(_build_filters, bits=filter_bits), "range bigint, filter binary"
        )
        .repartition(num_partitions, "range")
        .sortWithinPartitions("range")
        .mapInArrow(partial(_merge_filters, bits=filter_bits), "fingerprint bigint")
    )


def _build_filters(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Build a partition's filters. A fingerprint's high bits select the filter that stores its low `bits` bits."""
    for fingerprints in _buffer_fingerprints(batches):
        high, low = np.divmod(np.sort(fingerprints.view(np.uint64)), np.uint64(2**bits))
        offsets = arrays.run_offsets(arrays.run_start_mask(high))
        filters = (
            QuotientFilter.of(low[start:end], np.ones(end - start, np.int64), bits)
            for start, end in pairwise(offsets)
        )
        yield pa.record_batch(
            {
                "range": high[offsets[:-1]].view(np.int64),
                "filter": [f.to_bytes() for f in filters],
            }
        )


def _buffer_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        num_buffered += len(batch)
        if num_buffered >= MAX_BUFFERED_FINGERPRINTS:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _merge_filters(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for high, range_rows in groupby(rows, itemgetter("range")):
        filters = []
        for range_row in range_rows:
            filters.append(QuotientFilter.from_bytes(range_row["filter"]))
            if len(filters) == FILTERS_PER_MERGE:
                filters = [QuotientFilter.merged(filters, bits)]
        low, counts = QuotientFilter.merged(filters, bits).entries()
        yield pa.record_batch(
            {"fingerprint": (low[counts > 1] | np.uint64(high << bits)).view(np.int64)}
        )
