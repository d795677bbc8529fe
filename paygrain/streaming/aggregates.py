"""Streaming aggregations over payroll listing rows and delivered files.

No watermarks are used because corrections can arrive years late and must still be counted. State is one small
row per release, role or file. Each function returns the same result on a batch DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.functions.money import cut_to_cents
from paygrain.functions.roles import has_multiple_roles
from paygrain.grains import RELEASE_KEYS, get_employees, role_holders
from paygrain.operators.frames import with_materialized_columns
from paygrain.quality.rules import LISTING_FAULTS, with_faults
from paygrain.sources import deliveries as delivered

_DAY_MICROS = 86_400_000_000
# 1970-01-05, the first Monday after the Unix epoch.
_FIRST_MONDAY_MICROS = 4 * _DAY_MICROS


def primary_role_payroll(listing_df: DataFrame) -> DataFrame:
    """Aggregate headcount and payroll by year and primary role, skipping rows with malformed pay."""
    return (
        role_holders(get_employees(listing_df))
        .groupBy("pay_year", "primary_role")
        .agg(
            F.count("*").alias("employees"),
            F.count_if(has_multiple_roles(F.col("positions"))).alias("multi_role"),
            F.sum("gross_pay").alias("total_pay"),
            F.max("gross_pay").alias("max_pay"),
        )
    )


def count_release_errors(listing_df: DataFrame) -> DataFrame:
    """Count rows and each type of data quality error per release."""
    error_counts = (F.sum(error_col).alias(error_col) for error_col in LISTING_FAULTS)
    return (
        with_faults(listing_df)
        .groupBy(*RELEASE_KEYS)
        .agg(F.count("*").alias("row_count"), *error_counts)
    )


def current_releases(deliveries_df: DataFrame) -> DataFrame:
    """Return each release's latest valid file with summary metrics. Only the summary is kept in streaming state."""
    pays = F.col("pays")
    middle_pair_sum = F.get(pays, F.shiftright(F.size(pays) - 1, 1)) + F.get(
        pays, F.shiftright(F.size(pays), 1)
    )
    valid_df = with_materialized_columns(
        delivered.get_valid_files(deliveries_df),
        pays=F.sort_array(F.array_compact("people.gross_pay")),
    )
    metrics_df = valid_df.select(
        *RELEASE_KEYS,
        "file_id",
        "received_at",
        F.col("record_count").alias("employees"),
        delivered.total_pay(F.col("people")).alias("total_pay"),
        cut_to_cents(middle_pair_sum / 2).alias("median_pay"),
        F.array_max(pays).alias("max_pay"),
    )
    return delivered.latest_per_release(metrics_df)


def week_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its week (Monday 00:00 UTC), regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros - _FIRST_MONDAY_MICROS, F.lit(7 * _DAY_MICROS))
    )


def weekly_arrivals(deliveries_df: DataFrame) -> DataFrame:
    """Count files, valid files and their records by week received and pay year, after deduplicating files."""
    is_valid = F.col("status") == delivered.VALID_STATUS
    arrivals_df = delivered.parse_files(deliveries_df).select(
        "file_id",
        week_start(F.col("received_at")).alias("week_start"),
        "pay_year",
        F.when(is_valid, F.col("record_count")).alias("sound_records"),
    )
    return (
        delivered.deduplicate_files(arrivals_df)
        .groupBy("week_start", "pay_year")
        .agg(
            F.count("*").alias("files"),
            F.count("sound_records").alias("sound_files"),
            F.zeroifnull(F.sum("sound_records")).alias("sound_records"),
        )
    )
