"""Pay attribution by role, for payrolls that report only each employee's total across all roles.

Each employee's pay is allocated to their roles in proportion to the role rates, which avoids double counting. A role's
rate is in turn its mean allocation, smoothed with one pseudo-observation at the global mean. The two steps are
iterated to convergence. The number of rates grows with the data, so they stay in a DataFrame throughout.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrain.errors import PayrollError
from paygrain.learning.role_graph import get_employee_role_pairs
from paygrain.operators.joins import lookup_join
from paygrain.operators.skew import HotGroups, find_hot_groups
from paygrain.operators.staging import drop_staged_tables, stage_to_parquet

MAX_ITERATIONS = 300
# Fraction of a rate's previous step added to its next update when both have the same sign.
MOMENTUM = 0.6


def role_pay_attribution(
    employees: DataFrame, roles: DataFrame, tolerance: float = 0.004
) -> DataFrame:
    """Compute (role_base, holders, rate, attributed_pay) over employees with positive pay and a non-blank role.

    The fit converges when every rate is within the relative `tolerance` of its smoothed mean allocation.
    """
    role_sets = stage_to_parquet(_role_sets(employees, roles))
    hot_groups = find_hot_groups(role_sets, ["role_set"])
    equal_split_pay = F.sum(F.col("pay") / F.col("roles"))
    global_mean = role_sets.agg(
        F.zeroifnull(equal_split_pay / F.sum("people"))
    ).first()[0]
    initial_rates = role_sets.groupBy("role_base").agg(
        ((equal_split_pay + global_mean) / (F.sum("people") + 1)).alias("rate")
    )

    rates = initial_rates.withColumn("move", F.lit(0.0))
    staged_tables = []
    log_residual = F.log(
        (F.col("attributed_pay") + global_mean) / (F.col("holders") + 1) / F.col("rate")
    )
    step = log_residual + F.when(
        log_residual * F.col("move") > 0, MOMENTUM * F.col("move")
    ).otherwise(0)
    for _ in range(MAX_ITERATIONS):
        allocation = stage_to_parquet(_allocate_pay(role_sets, rates, hot_groups))
        drop_staged_tables(*staged_tables)
        if (
            allocation.agg(F.zeroifnull(F.max(F.abs(log_residual)))).first()[0]
            <= tolerance
        ):
            return allocation.drop("move")
        rates = allocation.select(
            "role_base", (F.col("rate") * F.exp(step)).alias("rate"), step.alias("move")
        )
        staged_tables = [allocation]
    raise PayrollError(
        f"the rates of the roles have not settled after {MAX_ITERATIONS} passes"
    )


def _role_sets(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Aggregate employees by a 128-bit hash of their roles into (role_set, role_base, roles, people, pay)."""
    paid_employees = employees.filter(F.col("gross_pay") > 0).select(
        "employee_id", "gross_pay"
    )
    employee_roles = get_employee_role_pairs(roles)
    role_set_hash = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "role_base")).alias(half)
            for half in ("high", "low")
        )
    )
    employee_role_sets = employee_roles.groupBy("employee_id").agg(
        role_set_hash.alias("role_set"), F.count("*").alias("roles")
    )
    return (
        lookup_join(
            employee_roles,
            employee_role_sets.join(paid_employees, "employee_id"),
            ["employee_id"],
        )
        .groupBy("role_set", "role_base", "roles")
        .agg(
            F.count("*").alias("people"), F.sum("gross_pay").cast("double").alias("pay")
        )
    )


def _allocate_pay(
    role_sets: DataFrame, rates: DataFrame, hot_groups: HotGroups
) -> DataFrame:
    def sum_rates_with_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "set_rate", F.sum("rate").over(Window.partitionBy("role_set"))
        )

    def sum_rates_with_join(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy("role_set").agg(F.sum("rate").alias("set_rate")),
            ["role_set"],
        )

    with_set_rates = hot_groups.route(
        lookup_join(role_sets, rates, ["role_base"]),
        small=sum_rates_with_window,
        hot=sum_rates_with_join,
    )
    return with_set_rates.groupBy("role_base").agg(
        F.sum("people").alias("holders"),
        F.max("rate").alias("rate"),
        F.sum(F.col("pay") * F.col("rate") / F.col("set_rate")).alias("attributed_pay"),
        F.max("move").alias("move"),
    )
