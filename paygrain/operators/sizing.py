"""Size-based heuristics for partitioning, broadcasting and batching."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MIN_FILE_ROWS = 50_000
MAX_FILE_ROWS = 20_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _estimated_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table, this is the total size of its files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for steps that are expensive relative to their input size."""
    return _get_sql_conf(spark).numShufflePartitions()


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum bytes per partition when reading files."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def target_file_count(spark: SparkSession, row_count: int) -> int:
    """Return the output file count for narrow rows: one per core, unless the files would be too small or large."""
    min_files = math.ceil(row_count / MAX_FILE_ROWS)
    max_files = math.ceil(row_count / MIN_FILE_ROWS)
    return max(1, min_files, min(spark.sparkContext.defaultParallelism, max_files))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold."""
    return (
        _estimated_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def is_small_scan(df: DataFrame) -> bool:
    """Return whether scanning `df` would leave some cores idle."""
    spark = df.sparkSession
    return _estimated_size_bytes(
        df
    ) < spark.sparkContext.defaultParallelism * max_partition_bytes(spark)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to spread expensive parsing across all cores, unless the scan is large enough to use them all.

    Thousands of whole documents fit into one Parquet row group, which only one task can read. Streaming
    DataFrames have no size estimate and keep their source's partitioning.
    """
    if df.isStreaming or not is_small_scan(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def arrow_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about `size` bytes. A larger row is still sent whole."""
    previous_value = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, str(size))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_value)
