"""Payroll share breakdowns. Each employee's full pay is attributed to their primary role to avoid double counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrain.functions.money import TOTAL_PAY_TYPE, percent
from paygrain.grains import RELEASE_KEYS, role_pay, with_primary_role
from paygrain.operators.frames import top_k, union_all, with_summary

UNASSIGNED = "unassigned"


def primary_role_shares(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Compute headcount, total pay and share of total payroll for each primary (first-listed) base role."""
    by_role = (
        role_pay(employees, roles.filter(F.col("role_seq") == 1))
        .groupBy(F.col("role_base").alias("role"))
        .agg(F.count("*").alias("employees"), F.sum("gross_pay").alias("total_pay"))
    )
    return with_summary(
        by_role, employees.agg(F.sum("gross_pay").alias("payroll"))
    ).select(
        *by_role.columns,
        percent(F.col("total_pay"), F.col("payroll")).alias("pct_payroll")
    )


def largest_shares(shares: DataFrame, k: int = 12) -> DataFrame:
    """Return the top `k` rows of `primary_role_shares` by total pay."""
    return top_k(shares, k, F.desc_nulls_last("total_pay"), F.asc_nulls_last("role"))


def district_top_primary_roles(employees: DataFrame, k: int = 12) -> DataFrame:
    """Return each release's top `k` primary roles by total pay, with their share of the release's payroll.

    The release total is added as a separate row that sorts first. This lets Spark limit each task to k + 1 rows
    per release before the window shuffle, regardless of how many roles a release has.
    """
    by_role = (
        with_primary_role(employees)
        .groupBy(*RELEASE_KEYS, "primary_role")
        .agg(F.count("*").alias("employees"), F.sum("gross_pay").alias("total_pay"))
    )
    release_totals = by_role.groupBy(*RELEASE_KEYS).agg(
        F.sum("employees").alias("employees"),
        F.sum("total_pay").cast(TOTAL_PAY_TYPE).alias("total_pay"),
        F.lit(True).alias("is_total"),
    )
    role = F.col("primary_role")
    release_window = Window.partitionBy(*RELEASE_KEYS).orderBy(
        F.desc_nulls_last("is_total"),
        role.isNull(),
        F.desc_nulls_last("total_pay"),
        role,
    )
    return (
        union_all([by_role, release_totals])
        .withColumn("row", F.row_number().over(release_window))
        .filter(F.col("row") <= k + 1)
        .withColumn(
            "pct_payroll",
            percent(F.col("total_pay"), F.first("total_pay").over(release_window)),
        )
        .filter(role.isNotNull())
        .select(
            *RELEASE_KEYS,
            (F.col("row") - 1).alias("place"),
            "primary_role",
            "employees",
            "total_pay",
            "pct_payroll"
        )
    )


def payroll_by_job_family(employees: DataFrame, role_families: DataFrame) -> DataFrame:
    """Aggregate payroll by year and the primary role's job family. Unmatched rows are grouped as 'unassigned'."""
    by_family = (
        with_primary_role(employees)
        .groupBy("pay_year", F.col("primary_role").alias("role_base"))
        .agg(F.count("*").alias("employees"), F.sum("gross_pay").alias("total_pay"))
        .join(role_families, "role_base", "left")
        .groupBy(
            "pay_year", F.coalesce("job_family", F.lit(UNASSIGNED)).alias("job_family")
        )
        .agg(
            F.sum("employees").alias("employees"),
            F.count("role_base").alias("distinct_roles"),
            F.zeroifnull(F.sum("total_pay")).cast(TOTAL_PAY_TYPE).alias("total_pay"),
        )
    )
    year_total = F.sum("total_pay").over(Window.partitionBy("pay_year"))
    return by_family.withColumn("pct_payroll", percent(F.col("total_pay"), year_total))
