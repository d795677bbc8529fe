"""Many-to-one joins for skewed data, where one join key may account for a third of the rows.

Adaptive query execution (AQE) splits a skewed partition only if its compressed size is large and no downstream
operator relies on the join's partitioning. Duplicate rows compress too well to reach that threshold, so these
joins do their own size checks and salting.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.operators.skew import MAX_LISTED_GROUPS, max_group_rows
from paygrain.operators.sizing import fits_broadcast, shuffle_partitions

SAMPLED_ROWS_PER_HOT_KEY = 50


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that has one or a few rows per join key.

    A small lookup table is broadcast; pass an aggregate through `stage_to_parquet` so its actual size is used.
    Otherwise, hot keys are salted across several tasks and their lookup rows are replicated for each salt.
    The salt is derived from the source partition id, so it is stable across task retries.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    join_keys = list(join_keys)
    if how != "right" and fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    if (
        fits_broadcast(df)
        or not (hot_keys := _estimate_salt_counts(df, join_keys)).num_rows
    ):
        return df.join(lookup_df, join_keys, how)

    salts_df = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = (
        df.join(salts_df, join_keys, "left")
        .withColumn("_salt", F.spark_partition_id() % salt_count)
        .drop("_salts")
    )
    replicated_df = lookup_df.join(salts_df, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    joined_df = salted_df.withColumn("_matched", F.lit(True)).join(
        replicated_df, [*join_keys, "_salt"], how
    )
    if how == "right":
        # A hot key always has rows on the left side, so drop its unmatched lookup replicas.
        joined_df = joined_df.filter(F.col("_matched") | F.col("_salts").isNull())
    return joined_df.drop("_salt", "_salts", "_matched")


def lookup_endpoints(
    pairs_df: DataFrame, lookup_df: DataFrame, **output_cols: str
) -> DataFrame:
    """Join a (key, value) lookup on each endpoint, given as `endpoint_col=output_col`. Hot keys are salted."""
    for endpoint_col, output_col in output_cols.items():
        pairs_df = lookup_join(
            pairs_df, lookup_df.toDF(endpoint_col, output_col), [endpoint_col]
        )
    return pairs_df


def _estimate_salt_counts(df: DataFrame, join_keys: list[str]) -> pa.Table:
    """Estimate salt counts for the hottest keys from a sample. Sampling error affects only load balancing."""
    spark = df.sparkSession
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / max_group_rows(spark))
    task_count = F.ceil(F.count("*") / (fraction * max_group_rows(spark)))
    sample_df = df.select(*join_keys).sample(fraction, seed=0)
    salts_df = sample_df.groupBy(*join_keys).agg(
        F.least(task_count, F.lit(shuffle_partitions(spark))).alias("_salts")
    )
    return (
        salts_df.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_LISTED_GROUPS)
        .toArrow()
    )
