"""Approximate maximum inner product search using multiprobe cross-polytope LSH.

Every vector is hashed to one bucket per table (`cross_polytope`), and each query probes its nearest few buckets in
each table. A shuffle co-locates a bucket's vectors and queries for exact scoring. The probe count is tuned against
brute-force results for a sample of the queries, choosing the smallest count that meets the target recall. Skewed
buckets are split into tiles, never truncated. Each table adds another copy of all vectors to the shuffle, so tables
can be searched in batches (waves), retaining only each query's running top k between waves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from paygrain.llm import arrays
from paygrain.llm.cross_polytope import CrossPolytopeHash
from paygrain.llm.documents import select_typed_columns
from paygrain.operators.joins import lookup_join
from paygrain.operators.sizing import shuffle_partitions
from paygrain.operators.staging import (
    drop_staged_tables,
    releasing_shuffles,
    stage_to_parquet,
)
from paygrain.operators.workers import ship_library

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROWS_PER_STEP = 512


@dataclass(frozen=True)
class IndexConfig:
    """LSH index settings. `sample_queries` limits the sample used to tune the bucket and probe counts.

    `wave_tables` tables are searched at a time. Lower values reduce peak disk usage but increase total shuffle
    volume, without changing the results.
    """

    tables: int = 12
    wave_tables: int = 12
    bucket_rows: int = 256
    max_probes: int = 32
    tile_rows: int = 2048
    target_recall: float = 0.95
    sample_queries: int = 200
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` matches, or all candidates if there are fewer.

    Both inputs have (vec_id, embedding). The score is the exact inner product in double precision, ties go to the
    smaller id, and a query never matches its own id. Rows without an id are ignored, as are vectors that are null,
    empty or zero, or contain a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows count
    once, and queries with the same id share one result list. If either input is empty, no rows are returned.
    """
    ship_library(vectors.sparkSession)
    items, queries = stage_to_parquet(
        _drop_excess_duplicates(_filter_valid_vectors(vectors), k)
    ), stage_to_parquet(_filter_valid_vectors(queries).distinct())
    (item_count, item_width), (query_count, query_width) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (items, queries)
    )
    if not item_count or not query_count:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _SCORED_SCHEMA), k)

    dimensions = max(item_width, query_width)
    hasher, probes = fit_index(
        *_sample_ground_truth(items, queries, dimensions, k, config.sample_queries),
        item_count,
        config,
    )
    results = _search(items, queries, hasher, probes, k, config)

    # Queries in sparse regions with fewer than k results fall back to probing every bucket of one coarse table.
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = stage_to_parquet(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if not incomplete_queries.isEmpty():
        coarse_hasher = CrossPolytopeHash(dimensions, tables=1, buckets=1)
        fallback_results = _search(
            items, incomplete_queries, coarse_hasher, coarse_hasher.buckets, k, config
        )
        results = results.join(complete_ids, "query_id", "left_semi").unionByName(
            fallback_results
        )
    drop_staged_tables(items, queries, incomplete_queries)
    return results


def fit_index(
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    item_count: int,
    config: IndexConfig,
) -> tuple[CrossPolytopeHash, int]:
    """Return a hasher and the fewest probes per table that meet the target recall.

    `neighbours` holds the true neighbours of `queries[query_indices]`. Each probe adds another copy of the query to
    the shuffle, so the bucket count is reduced if too many probes would be needed.
    """
    buckets = item_count // config.bucket_rows
    while True:
        hasher = CrossPolytopeHash(
            queries.shape[1], config.tables, buckets, config.seed
        )
        if not len(query_indices):
            return hasher, 1
        max_probes = (
            config.max_probes if hasher.buckets > 2 * hasher.width else hasher.buckets
        )
        probed_buckets, neighbour_buckets = hasher.nearest(
            queries, max_probes
        ), hasher.nearest(neighbours, 1)
        is_hit = np.array(
            [
                (probed_buckets[query_idx] == target).any(axis=0)
                for query_idx, target in zip(query_indices, neighbour_buckets)
            ]
        )
        meets_recall = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0) >= min(
            config.target_recall, 1
        )
        if meets_recall.any():
            return hasher, int(meets_recall.argmax()) + 1
        buckets = hasher.buckets // 4


def _sample_ground_truth(
    items: DataFrame, queries: DataFrame, dimensions: int, k: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return up to `sample_size` query vectors, plus the query index and vector of each of their exact neighbours."""
    sample = (
        queries.orderBy(F.xxhash64("vec_id"), "embedding").limit(sample_size).toArrow()
    )
    query_matrix = _to_matrix(sample, dimensions)
    broadcast_sample = items.sparkSession.sparkContext.broadcast(
        (sample["vec_id"].to_numpy(), query_matrix)
    )
    schema = f"{_SCORED_SCHEMA}, embedding {dict(items.dtypes)['embedding']}"
    ground_truth = _rank_top_k(
        items.mapInArrow(partial(_score_sample, broadcast_sample, k), schema), k
    ).toArrow()
    return (
        query_matrix,
        ground_truth["query_id"].to_numpy(),
        _to_matrix(ground_truth, dimensions),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Keep single precision input as is: it halves the shuffle size and upcasts losslessly inside the tasks.
    embedding_type = (
        "array<float>"
        if ("embedding", "array<float>") in vectors.dtypes
        else "array<double>"
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    typed_df = select_typed_columns(vectors, vec_id="bigint", embedding=embedding_type)
    return typed_df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _drop_excess_duplicates(items: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per embedding. Identical vectors tie, so no others can reach a query's top k."""
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        items.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _with_buckets(df: DataFrame, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, max(1, _ROWS_PER_STEP // probes)):
            buckets = hasher.nearest(_to_matrix(batch, hasher.width), probes).reshape(
                len(batch), -1
            )
            offsets = buckets.shape[1] * np.arange(len(batch) + 1)
            yield batch.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )

    return df.mapInArrow(
        add_buckets, df.withColumn("buckets", F.lit(None).cast("array<bigint>")).schema
    )


def _search(
    items: DataFrame,
    queries: DataFrame,
    hasher: CrossPolytopeHash,
    probes: int,
    k: int,
    config: IndexConfig,
) -> DataFrame:
    """Find each query's top `k` items in the buckets it probes, and return the staged result."""
    hashed_items = stage_to_parquet(_with_buckets(items, hasher, 1))
    hashed_queries = stage_to_parquet(_with_buckets(queries, hasher, probes))
    entries = hashed_items.withColumn("is_query", F.lit(False)).unionByName(
        hashed_queries.withColumn("is_query", F.lit(True))
    )
    entries = entries.select(
        "vec_id", "embedding", "is_query", F.explode("buckets").alias("bucket")
    )
    slice_counts = (
        F.ceil(F.count_if(is_side) / config.tile_rows).alias(f"{side}_slices")
        for side, is_side in _side_filters()
    )
    skewed_buckets = stage_to_parquet(
        entries.groupBy("bucket")
        .agg(*slice_counts)
        .filter(F.greatest("query_slices", "item_slices") > 1)
    )

    top_k = []
    wave_buckets = config.wave_tables * hasher.buckets
    with releasing_shuffles(items.sparkSession):
        for start in range(0, hasher.tables * hasher.buckets, wave_buckets):
            tiles = _group_into_tiles(
                entries.filter(
                    F.col("bucket").between(start, start + wave_buckets - 1)
                ),
                skewed_buckets,
            )
            scored = tiles.applyInArrow(
                lambda tile: _score_tile(tile, hasher.width, k), _SCORED_SCHEMA
            )
            merged = stage_to_parquet(
                _rank_top_k(
                    scored.unionByName(top_k[0].drop("rank")) if top_k else scored, k
                )
            )
            drop_staged_tables(*top_k)
            top_k = [merged]
    drop_staged_tables(hashed_items, hashed_queries, skewed_buckets)
    return merged


def _group_into_tiles(entries: DataFrame, skewed_buckets: DataFrame) -> GroupedData:
    """Group entries by bucket, salting skewed buckets into one group per (query slice, item slice) pair."""
    salted = lookup_join(entries, skewed_buckets, ["bucket"], "left")
    for side, is_side in _side_filters():
        slices = F.greatest(f"{side}_slices", F.lit(1))
        hashed_slice = F.array(F.pmod(F.xxhash64("vec_id"), slices))
        all_slices = F.sequence(F.lit(0), slices - 1)
        salted = salted.withColumn(
            f"{side}_slice",
            F.explode(F.when(is_side, hashed_slice).otherwise(all_slices)),
        )

    tile_keys = ("bucket", "query_slice", "item_slice")
    tiles = salted.select(*tile_keys, "vec_id", "embedding", "is_query")
    return tiles.repartition(
        shuffle_partitions(entries.sparkSession), *tile_keys
    ).groupBy(*tile_keys)


def _side_filters() -> list[tuple[str, Column]]:
    return [("query", F.col("is_query")), ("item", ~F.col("is_query"))]


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Rank and deduplicate the top `k` matches per query.

    A pair found in several tables has the same score in each. Spark applies the rank limit before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        scored.select("query_id", rank.alias("rank"), *scored.columns[1:])
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _score_tile(tile: pa.Table, width: int, k: int) -> pa.Table:
    (ids, is_query), matrix = arrays.columns_to_numpy(
        tile, "vec_id", "is_query"
    ), _to_matrix(tile, width)
    query_indices, item_indices, scores = _top_k_pairs(
        ids[is_query], matrix[is_query], ids[~is_query], matrix[~is_query], k
    )
    return pa.table(
        {
            "query_id": ids[is_query][query_indices],
            "vec_id": ids[~is_query][item_indices],
            "score": scores,
        }
    )


def _score_sample(
    sample: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top `k` items for each sampled query, using its index in the sample as `query_id`."""
    (query_ids, queries), top_items = sample.value, []
    for batch in _slice_batches(batches, 16 * _ROWS_PER_STEP):
        items = pa.concat_batches([*top_items, batch])
        item_ids = items["vec_id"].to_numpy()
        query_indices, item_indices, scores = _top_k_pairs(
            query_ids, queries, item_ids, _to_matrix(items, queries.shape[1]), k
        )
        top_items = [items.take(np.unique(item_indices))]
    if top_items:
        columns = [
            query_indices,
            item_ids[item_indices],
            scores,
            items["embedding"].take(item_indices),
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score", "embedding"])


def _top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    item_ids: np.ndarray,
    items: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, item indices and scores of each query's top `k` matches.

    Matrix product rounding varies between tiles, so the product is only used to select candidates within a tolerance.
    """
    approx_scores = queries @ items.T
    is_candidate = query_ids[:, None] != item_ids
    if len(items) > k:
        approx_scores[~is_candidate] = -np.inf
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(items).max()
        is_candidate &= ~(
            approx_scores
            < (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    query_indices, item_indices = np.nonzero(is_candidate)
    scores = np.zeros(len(query_indices))
    for query_component, item_component in zip(queries.T, items.T):
        scores += query_component[query_indices] * item_component[item_indices]
    order = np.lexsort((item_ids[item_indices], -scores, query_indices))
    top_k = order[arrays.concat_ranges(0, np.bincount(query_indices)) < k]
    return query_indices[top_k], item_indices[top_k], scores[top_k]


def _to_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    vectors = pa.chunked_array(rows["embedding"]).combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, max_rows)
        for batch in batches
        for offset in range(0, len(batch), max_rows)
    )
