"""Reconciliation of published tables against each other and against the districts' stated headcounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.functions.roles import SEPARATOR
from paygrain.functions.text import trim
from paygrain.operators.frames import union_all


def reconcile_headcounts(employees: DataFrame, districts: DataFrame) -> DataFrame:
    """Compare each district's published row count with its stated headcount."""
    published_counts = employees.groupBy("district_id").agg(
        F.count("*").alias("employees")
    )
    stated_counts = districts.select(
        "district_id", "stated_headcount", F.lit(True).alias("registered")
    )
    difference = F.zeroifnull("employees") - F.col("stated_headcount")
    status = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("stated_headcount").isNull(), "not_stated")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return published_counts.join(stated_counts, "district_id", "full").select(
        "district_id",
        F.zeroifnull("employees").alias("employees"),
        "stated_headcount",
        difference.alias("difference"),
        status.alias("status"),
    )


def reconcile_grains(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Find employee ids whose role rows are orphaned or do not match their `positions` or `contract_days`.

    Both sides are aggregated by employee, role sequence and role, then rolled up by employee. This avoids
    collecting rows into arrays and lets partial aggregation combine heavily duplicated rows before the shuffle.
    """
    exploded_positions = F.posexplode_outer(F.split("positions", SEPARATOR)).alias(
        "index", "piece"
    )
    expected_roles = employees.select(
        "employee_id", "contract_days", exploded_positions
    ).select(
        "employee_id",
        (F.col("index") + 1).alias("role_seq"),
        trim(F.col("piece")).alias("role"),
        F.col("index").isNotNull().cast("bigint").alias("listed_roles"),
        F.col("contract_days").alias("own_days"),
    )
    actual_roles = roles.select(
        "employee_id",
        "role_seq",
        F.coalesce("role", F.lit("")).alias("role"),
        F.lit(1).alias("role_rows"),
        F.col("contract_days").alias("role_days"),
    )
    aggregations = (
        F.sum("listed_roles").alias("listed_roles"),
        F.zeroifnull(F.sum("role_rows")).alias("role_rows"),
        F.max("own_days").alias("own_days"),
        F.max("role_days").alias("role_days"),
    )
    by_employee = (
        union_all([expected_roles, actual_roles])
        .groupBy("employee_id", "role_seq", "role")
        .agg(*aggregations)
        .groupBy("employee_id")
        .agg(
            F.bool_or(F.zeroifnull("listed_roles") != F.col("role_rows")).alias(
                "roles_differ"
            ),
            *aggregations
        )
    )
    is_employee = F.col("listed_roles").isNotNull()
    problems = F.array(
        F.when(~is_employee, "orphan_roles"),
        F.when(is_employee & F.col("roles_differ"), "roles_differ"),
        F.when(
            is_employee & ~F.col("own_days").eqNullSafe(F.col("role_days")),
            "days_differ",
        ),
    )
    findings = by_employee.select(
        "employee_id", F.explode(problems).alias("problem"), "listed_roles", "role_rows"
    )
    return findings.filter(F.col("problem").isNotNull())
