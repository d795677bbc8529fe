"""Row numbering and lead/lag for groups of any size, including the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrain.operators.skew import ALL_GROUPS_HOT, HotGroups
from paygrain.operators.staging import COMPACT_PARQUET_OPTIONS, stage_to_parquet


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    hot_groups: HotGroups = ALL_GROUPS_HOT,
    size_name: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1, as the bigint column `output_col`.

    `keys` must not be null. If `size_name` is given, the group size is added under that name. Rows that tie on
    `order_by` get consecutive numbers, so the result is deterministic as long as tied rows are identical.
    """
    numbered_df = hot_groups.route(
        df,
        small=lambda subset_df: _number_by_window(subset_df, keys, order_by),
        hot=lambda subset_df: _number_by_ranges(subset_df, keys, order_by),
    )
    size_cols = [F.col("_size").alias(size_name)] if size_name else []
    return numbered_df.select(
        *df.columns, F.col("_number").alias(output_col), *size_cols
    )


def _number_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "_number": F.row_number().over(window).cast("bigint"),
            "_size": F.count("*").over(unbounded_window),
        }
    )


def _number_by_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and number the rows, then offset by each group's row count in the preceding partitions.

    The source partition id is the partitioning tiebreaker. It spreads duplicate rows across partitions
    and, unlike a random salt, is stable across task retries. Range bounds are sampled, so the sorted
    rows are materialized to ensure that counting and numbering use the same partitions.
    """
    sorted_df = stage_to_parquet(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_slot"),
        ),
        **COMPACT_PARQUET_OPTIONS,
    )
    window = Window.partitionBy(*keys).orderBy("_range")
    running_count = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_size = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offsets_df = (
        sorted_df.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_slot").alias("_last_slot"))
        .select(
            *keys,
            "_range",
            (running_count - F.col("_last_slot")).alias("_shift"),
            group_size.alias("_size"),
        )
    )
    # Without keys there is one offset per partition, which is always small enough to broadcast.
    joined_df = sorted_df.join(
        stage_to_parquet(offsets_df) if keys else F.broadcast(offsets_df),
        [*keys, "_range"],
    )
    return joined_df.select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias("_number"), "_size"
    )


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    offset: int,
    output_col: str,
    hot_groups: HotGroups = ALL_GROUPS_HOT,
) -> DataFrame:
    """Add `lead(value_col, offset)` within each group as `output_col`. A negative `offset` acts as a lag."""

    def lead_by_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumn(
            output_col,
            F.lead(value_col, offset).over(
                Window.partitionBy(*keys).orderBy(*order_by)
            ),
        )

    def lead_by_self_join(subset_df: DataFrame) -> DataFrame:
        numbered_df = number_rows(subset_df, keys, order_by, "_place")
        lead_df = numbered_df.select(
            *keys,
            (F.col("_place") - offset).alias("_place"),
            F.col(value_col).alias(output_col),
        )
        return numbered_df.join(lead_df, [*keys, "_place"], "left").select(
            *subset_df.columns, output_col
        )

    return hot_groups.route(df, small=lead_by_window, hot=lead_by_self_join)
