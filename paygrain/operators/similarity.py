"""Exact nearest neighbours by cosine within groups of sparse vectors.

Nearly all vectors share their heaviest feature, so a join on features would shuffle every pair in a group
many times over. Instead a group is cut into blocks of bounded size, and two blocks meet in one *tile*, a
small matrix product. Only each item's best `k` leave a tile. Most groups are a single tile; a large one
becomes many tiles that run in parallel.

Exactness has a price in a large group: the arithmetic is quadratic in its size, and each item is shuffled once per
block. So an item travels as a single row, with its norm and only the features that another item of the group has.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrain.operators.joins import lookup_join
from paygrain.operators.sizing import shuffle_partitions
from paygrain.operators.staging import stage_to_parquet

BLOCK_ITEMS = 1024
FEATURES_PER_PRODUCT = 2048
TIE_DECIMALS = 9


def nearest_by_cosine(
    vectors: DataFrame, members: DataFrame, k: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """(item, place, peer, shared, similarity): each item's `k` nearest among its group's other items.

    `vectors` is (item, feature, weight) with positive weights, and `members` is (item, group). Only peers
    that share a feature count. Similarities equal to nine decimals tie, and the smaller peer wins.
    """
    packed = stage_to_parquet(_pack_vectors(vectors, members))
    sizes = packed.groupBy("group").agg(
        F.ceil(F.count("*") / block_items).alias("blocks")
    )
    tile = ["group", "first_block", "second_block"]
    tiles = (
        lookup_join(packed, sizes, ["group"])
        .withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "first_block": F.least("block", "other"),
                "second_block": F.greatest("block", "other"),
            }
        )
        .select(*tile, "block", "item", "norm", "entries")
        .repartition(shuffle_partitions(vectors.sparkSession), *tile)
    )
    candidates = tiles.groupBy(*tile).applyInArrow(
        _make_tile_search(k),
        "item bigint, peer bigint, shared bigint, similarity double, score double",
    )
    place = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), "peer")
    )
    return candidates.select(
        "item", place.alias("place"), "peer", "shared", "similarity"
    ).filter(F.col("place") <= k)


def _pack_vectors(vectors: DataFrame, members: DataFrame) -> DataFrame:
    """(group, item, norm, entries) for each item that shares a feature with another of its group."""
    entries = stage_to_parquet(lookup_join(vectors, members, ["item"]))
    shared = entries.groupBy("group", "feature").count().filter(F.col("count") > 1)
    return (
        lookup_join(entries, shared, ["group", "feature"], "left")
        .groupBy("group", "item")
        .agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
            F.collect_list(
                F.when(F.col("count").isNotNull(), F.struct("feature", "weight"))
            ).alias("entries"),
        )
        .filter(F.size("entries") > 0)
    )


def _make_tile_search(k: int) -> Callable[[pa.Table], pa.Table]:
    """The work of one tile, as closures so that executors need not have this package installed."""

    def dense(height: int, start: int, width: int, row, column, weight) -> np.ndarray:
        matrix = np.zeros((height, width))
        here = (column >= start) & (column < start + width)
        matrix[row[here], column[here] - start] = weight[here]
        return matrix

    def best_of_rows(items, peers, shared, similarity) -> list[pa.Table]:
        """Peers are in ascending order, and argmax takes the first of equal scores."""
        scores = np.where(shared > 0, similarity.round(TIE_DECIMALS), -1)
        found = []
        for _ in range(k):
            own = np.flatnonzero(scores.max(axis=1) >= 0)
            pair = own, scores.argmax(axis=1)[own]
            columns = (
                items[own],
                peers[pair[1]],
                shared[pair].astype(np.int64),
                similarity[pair],
                scores[pair],
            )
            found.append(
                pa.table(
                    list(columns),
                    names=["item", "peer", "shared", "similarity", "score"],
                )
            )
            scores[pair] = -1
        return found

    def search(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("item")
        item, block, norm = (
            tile[name].to_numpy() for name in ("item", "block", "norm")
        )
        entries = tile["entries"].combine_chunks()
        owner, (features, weights) = (
            entries.value_parent_indices().to_numpy(),
            entries.flatten().flatten(),
        )
        feature = features.dictionary_encode().indices.to_numpy()
        weight = weights.to_numpy() / norm[owner]
        first = tile["first_block"][0].as_py()
        second = tile["second_block"][0].as_py()
        in_common = np.bincount(feature) > 1
        column = np.where(in_common, np.cumsum(in_common) - 1, -1)[feature]
        width = int(in_common.sum())

        def unit_vectors(number: int) -> tuple:
            is_member = block == number
            here = is_member[owner]
            return item[is_member], (
                (np.cumsum(is_member) - 1)[owner[here]],
                column[here],
                weight[here],
            )

        (left, left_entries), (right, right_entries) = unit_vectors(
            first
        ), unit_vectors(second)
        if not len(left) or not len(right):
            return pa.table({})
        similarity, shared = np.zeros((2, len(left), len(right)))
        for start in range(0, width, FEATURES_PER_PRODUCT):
            span = min(FEATURES_PER_PRODUCT, width - start)
            a = dense(len(left), start, span, *left_entries)
            b = dense(len(right), start, span, *right_entries)
            similarity += a @ b.T
            shared += (a > 0).astype(np.float32) @ (b > 0).astype(np.float32).T

        if first == second:
            np.fill_diagonal(shared, 0)
            return pa.concat_tables(best_of_rows(left, right, shared, similarity))
        return pa.concat_tables(
            best_of_rows(left, right, shared, similarity)
            + best_of_rows(right, left, shared.T, similarity.T)
        )

    return search
