"""Release-over-release trends. No key links employees across releases, so only aggregates are compared."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrain.functions.money import TOTAL_PAY_TYPE, percent
from paygrain.grains import RELEASE_KEYS, get_employees, role_holders
from paygrain.operators.joins import lookup_join
from paygrain.operators.quantiles import summarise
from paygrain.operators.skew import find_hot_groups
from paygrain.operators.staging import checkpoint, stage_to_parquet
from paygrain.sources.deliveries import latest_per_release, get_valid_files

GROWTH_BINS_PER_LOG_UNIT = 1000


def _previous_year_value(column: str, *partition_cols: str) -> Column:
    """Return the previous year's value, or null if that year is missing. Assumes one row per key and year."""
    window = Window.partitionBy(*partition_cols).orderBy("pay_year")
    return F.when(
        F.lag("pay_year").over(window) + 1 == F.col("pay_year"),
        F.lag(column).over(window),
    )


def payroll_year_over_year(employees: DataFrame) -> DataFrame:
    """Compute headcount and total pay per release, with each district's year-over-year change."""
    releases = employees.groupBy(*RELEASE_KEYS).agg(
        F.count("*").alias("employees"),
        F.zeroifnull(F.sum("gross_pay")).cast(TOTAL_PAY_TYPE).alias("total_pay"),
    )
    prior_pay = _previous_year_value("total_pay", "district_id")
    pay_change = F.col("total_pay") - prior_pay
    return releases.withColumns(
        {
            "headcount_change": F.col("employees")
            - _previous_year_value("employees", "district_id"),
            "pay_change": pay_change.cast(TOTAL_PAY_TYPE),
            "pay_change_pct": F.when(prior_pay > 0, percent(pay_change, prior_pay)),
        }
    )


def role_pay_trend(listing: DataFrame) -> DataFrame:
    """Compute annual pay growth per primary role as the median across districts of the growth in median pay.

    Growth is computed within each district, so districts entering or leaving the data are not mistaken for a raise.
    """
    employees = role_holders(get_employees(listing).filter(F.col("gross_pay") > 0))
    role_stats = summarise(
        employees,
        [*RELEASE_KEYS, "primary_role"],
        "gross_pay",
        hot_groups=find_hot_groups(listing, RELEASE_KEYS),
    )
    district_growth = checkpoint(
        role_stats.withColumn("level", F.col("median").cast("double"))
        .withColumn(
            "growth",
            F.col("level")
            / _previous_year_value("level", "district_id", "primary_role"),
        )
        .filter(F.col("growth").isNotNull())
        .select("primary_role", "pay_year", "growth", "n")
    )
    trends = summarise(
        district_growth,
        ["primary_role", "pay_year"],
        "growth",
        counts={"employees": F.col("n")},
        hot_groups=find_hot_groups(district_growth, ["primary_role", "pay_year"]),
        banding=lambda growth: F.floor(F.log(growth) * GROWTH_BINS_PER_LOG_UNIT),
    )
    return trends.select(
        "primary_role",
        "pay_year",
        F.col("n").alias("districts"),
        "employees",
        F.col("median").alias("median_growth"),
    )


def release_version_diff(listing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Diff each release's latest valid file against the listing, comparing row counts by positions and pay.

    IDs are not stable across versions, so a corrected amount appears as one removed row and one added row.
    """
    latest_files = stage_to_parquet(latest_per_release(get_valid_files(deliveries)))
    new_employees = latest_files.select(
        *RELEASE_KEYS, F.inline("people"), F.lit(True).alias("is_new")
    )
    resubmitted = lookup_join(
        listing, latest_files.select(*RELEASE_KEYS), RELEASE_KEYS, "left_semi"
    )
    old_employees = get_employees(resubmitted).withColumn("is_new", F.lit(False))
    return (
        old_employees.unionByName(new_employees)
        .groupBy(*RELEASE_KEYS, "positions", "gross_pay")
        .agg(
            F.count_if(~F.col("is_new")).alias("old_count"),
            F.count_if("is_new").alias("new_count"),
        )
        .withColumn("delta", F.col("new_count") - F.col("old_count"))
        .filter(F.col("delta") != 0)
    )


def change_summary(diff: DataFrame) -> DataFrame:
    """Summarise rows added, rows removed and net changes per changed release, for use in version notes."""
    delta = F.col("delta")
    return diff.groupBy(*RELEASE_KEYS).agg(
        F.sum(F.greatest(delta, F.lit(0))).alias("rows_gained"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("rows_lost"),
        F.sum(delta).alias("headcount_change"),
        F.zeroifnull(F.sum(delta * F.col("gross_pay")))
        .cast(TOTAL_PAY_TYPE)
        .alias("pay_change"),
    )
