"""Query entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrain import grains
from paygrain.analysis import (
    approximate,
    concentration,
    distribution,
    districts,
    pay_by_role,
    payroll_shares,
    trends,
)
from paygrain.functions.roles import SEPARATOR, contract_days
from paygrain.grains import get_employees, get_paid_employees
from paygrain.operators.staging import checkpoint, new_scratch_path, stage_to_parquet
from paygrain.sources.tables import read_listing, read_released, read_table


def _multi_role_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read multi-role employees.

    Filtering on the raw text allows predicate pushdown to the Parquet scan and avoids parsing pay for other rows.
    """
    return get_employees(
        read_listing(spark, data_dir).filter(F.col("position_text").contains(SEPARATOR))
    )


def payroll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headcount and total, median and maximum pay a build should report, directly from the listing."""
    return distribution.payroll_summary(get_employees(read_listing(spark, data_dir)))


def pay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 70-bin pay histogram from `released_employees`, clipping the sparse upper tail."""
    return distribution.pay_histogram(read_table(spark, data_dir, "released_employees"))


def pay_thresholds_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of low and high earners, with the median and unclipped maximum pay."""
    return distribution.pay_thresholds_and_tail(
        read_table(spark, data_dir, "released_employees")
    )


def sole_role_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select single-role teachers from the released tables."""
    return distribution.sole_role_cohort(*read_released(spark, data_dir))


def cohort_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an unclipped 55-bin pay histogram for single-role teachers."""
    return distribution.cohort_histogram(checkpoint(sole_role_cohort(spark, data_dir)))


def cohort_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay statistics for single-role teachers, along with the median for all employees."""
    employees, roles = read_released(spark, data_dir)
    teachers = checkpoint(distribution.sole_role_cohort(employees, roles))
    return distribution.round_to_dollars(
        distribution.cohort_statistics(teachers, employees)
    )


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten earners in the full listing as the first rows of the gold table."""
    return distribution.top_earners(get_employees(read_listing(spark, data_dir)))


def table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column of the listing's gold table."""
    employees = get_employees(read_listing(spark, data_dir))
    numeric_values = employees.select(
        contract_days(F.col("positions")).alias("contract_days"), "gross_pay"
    )
    return distribution.describe_gold(stage_to_parquet(numeric_values))


def concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative payroll share against headcount share, one point per row of `released_employees`."""
    return concentration.concentration_curve(
        read_table(spark, data_dir, "released_employees")
    )


def concentration_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payroll share of the top 25% and top 50% of earners."""
    return concentration.concentration_marks(
        read_table(spark, data_dir, "released_employees")
    )


def district_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-earner payroll shares and the Gini coefficient for each release."""
    return concentration.district_concentration(read_listing(spark, data_dir))


def payroll_by_primary_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 primary roles by total pay, with their headcount and share of total payroll."""
    return payroll_shares.largest_shares(
        payroll_shares.primary_role_shares(*read_released(spark, data_dir))
    )


def district_top_primary_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's top 12 primary roles by total pay."""
    return payroll_shares.district_top_primary_roles(
        get_employees(read_listing(spark, data_dir))
    )


def payroll_by_job_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payroll by year and analyst-defined job family."""
    employees = get_employees(read_listing(spark, data_dir))
    return payroll_shares.payroll_by_job_family(
        employees, read_table(spark, data_dir, "role_families")
    )


def role_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each released role row to the employee's full gross pay."""
    return grains.role_pay(*read_released(spark, data_dir))


def pay_by_role_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and median pay by number of roles."""
    return pay_by_role.pay_by_role_count(*read_released(spark, data_dir))


def contract_day_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median daily rate by contract length and base role, flagging guidance staff."""
    return pay_by_role.contract_day_rate(*read_released(spark, data_dir))


def role_pay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pay quantiles and the p99-to-median ratio for each primary role."""
    return pay_by_role.role_pay_distribution(
        get_paid_employees(read_listing(spark, data_dir))
    )


def workforce_split_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise supplemental and full-time staff separately for each primary role."""
    return pay_by_role.workforce_split_by_role(
        get_paid_employees(read_listing(spark, data_dir))
    )


def supplemental_role_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median pay premium for each extra role, relative to the primary role alone."""
    return pay_by_role.supplemental_role_premium(*read_released(spark, data_dir))


def suffix_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much '-0' suffix rows lower each role's mean and median pay."""
    return pay_by_role.suffix_sensitivity(*read_released(spark, data_dir))


def pay_rank_within_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's pay rank and percentile within their primary role."""
    return pay_by_role.pay_rank_within_role(*read_released(spark, data_dir))


def pay_outliers_within_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pay outliers within each primary role, to be verified with the district."""
    return pay_by_role.pay_outliers_within_role(*read_released(spark, data_dir))


def flat_rate_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flat-rate stipends (identical amounts paid to many employees) per primary role and year."""
    return pay_by_role.flat_rate_pay(get_paid_employees(read_listing(spark, data_dir)))


def district_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for each release, ranked by median pay within each year."""
    return districts.district_comparison(
        read_listing(spark, data_dir), read_table(spark, data_dir, "districts")
    )


def neighbour_teacher_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's median single-role teacher pay with the rest of its county in the same year."""
    return districts.neighbour_pay_gap(
        read_listing(spark, data_dir), read_table(spark, data_dir, "districts")
    )


def similar_neighbour_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's benchmark peers: the three districts in its county with the most similar role mix."""
    employees = get_employees(read_listing(spark, data_dir))
    return districts.similar_neighbour_districts(
        employees, read_table(spark, data_dir, "districts")
    )


def payroll_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's headcount and payroll year over year."""
    return trends.payroll_year_over_year(get_employees(read_listing(spark, data_dir)))


def role_pay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical annual raise for each role, using only within-district comparisons."""
    return trends.role_pay_trend(read_listing(spark, data_dir))


def release_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each resubmitted file against the corresponding release in the listing."""
    return trends.release_version_diff(
        read_listing(spark, data_dir), read_table(spark, data_dir, "source_files")
    )


def release_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rows added, rows removed and the payroll change for each resubmitted release's version note."""
    return trends.change_summary(release_version_diff(spark, data_dir))


def approx_role_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of pay per primary role and year in a single pass."""
    return approximate.role_pay_quantiles(
        get_paid_employees(read_listing(spark, data_dir))
    )


def approx_distinct_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of roles and role combinations per year, plus cumulative distinct roles."""
    return approximate.estimate_distinct_roles(
        get_employees(read_listing(spark, data_dir)),
        new_scratch_path(spark, "sketches"),
    )


def approx_frequent_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent role combinations and their estimated counts, excluding the long tail of rare ones."""
    return approximate.frequent_combinations(_multi_role_employees(spark, data_dir))


def approx_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 100-point concentration curve for each year without ranking individual rows."""
    return approximate.concentration_curve(get_employees(read_listing(spark, data_dir)))
