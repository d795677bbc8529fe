"""Streaming jobs that each read a table from the data directory and return the materialized result.

A job stops after processing all available data unless `every` sets a trigger interval. Rerunning with the same
`output` resumes from its checkpoint. Without `output`, it starts from scratch in the shared checkpoint directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paygrain.grains import RELEASE_KEYS
from paygrain.operators.staging import new_scratch_path
from paygrain.sources.keyed_store import KeyedStore
from paygrain.sources.tables import stream_deliveries, stream_table
from paygrain.streaming import aggregates, sinks
from paygrain.streaming.file_builds import FileBuildStore


def _materialize_aggregate(
    agg_df: DataFrame, keys: Sequence[str], output: str | None, every: str | None
) -> DataFrame:
    spark = agg_df.sparkSession
    store = KeyedStore(spark, output or new_scratch_path(spark, "stream"), keys)
    sinks.start_upsert_stream(agg_df, store, every).awaitTermination()
    return store.index().select(*agg_df.columns)


def stream_build_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process each delivered file exactly once, rejecting invalid files, and return the stored roles."""
    build_store = FileBuildStore(spark, output or new_scratch_path(spark, "stream"))
    build_store.follow(
        stream_table(spark, data_dir, "source_files"), every
    ).awaitTermination()
    return build_store.read("roles")


def stream_current_releases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each release's latest valid file and summary metrics as new versions arrive."""
    deliveries_df = stream_deliveries(spark, data_dir)
    return _materialize_aggregate(
        aggregates.current_releases(deliveries_df), RELEASE_KEYS, output, every
    )


def stream_weekly_arrivals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly counts of received and valid files to track the annual refresh."""
    deliveries_df = stream_deliveries(spark, data_dir)
    return _materialize_aggregate(
        aggregates.weekly_arrivals(deliveries_df),
        ["week_start", "pay_year"],
        output,
        every,
    )


def stream_primary_role_payroll(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running headcount and payroll totals by year and primary role as listing rows arrive."""
    listing_df = stream_table(spark, data_dir, "payroll_listing")
    return _materialize_aggregate(
        aggregates.primary_role_payroll(listing_df),
        ["pay_year", "primary_role"],
        output,
        every,
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running data quality error counts per release as listing rows arrive."""
    listing_df = stream_table(spark, data_dir, "payroll_listing")
    return _materialize_aggregate(
        aggregates.count_release_errors(listing_df), RELEASE_KEYS, output, every
    )
