"""Pay analyses by role: distributions, effects of second jobs and contract length, and rankings within a role."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrain.analysis.distribution import FULL_TIME_PAY
from paygrain.functions.money import TOTAL_PAY_TYPE, percent
from paygrain.functions.roles import SUFFIX, has_multiple_roles
from paygrain.grains import primary_role_pay, role_holders, role_pay, roles_per_employee
from paygrain.operators.joins import lookup_join
from paygrain.operators.quantiles import QUARTILES, summarise
from paygrain.operators.runs import Ranking
from paygrain.operators.skew import find_hot_groups
from paygrain.operators.staging import stage_to_parquet


def _median_as(name: str) -> Column:
    return F.col("median").cast("double").alias(name)


def _summarise_joined(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute pay statistics on a join result, staging only the required columns to avoid recomputing the join."""
    staged = stage_to_parquet(joined.select(*keys, "gross_pay"))
    return summarise(
        staged, keys, "gross_pay", hot_groups=find_hot_groups(staged, keys)
    )


def pay_by_role_count(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Compute headcount and median pay by number of roles. More roles tend to mean part-time work and lower pay."""
    with_role_counts = employees.join(roles_per_employee(roles), "employee_id")
    return _summarise_joined(with_role_counts, ["n_roles"]).select(
        "n_roles", F.col("row_count").alias("employees"), _median_as("median_pay")
    )


def contract_day_rate(
    employees: DataFrame, roles: DataFrame, guidance_prefix: str = "GUIDANCE"
) -> DataFrame:
    """Compute median gross pay and the corresponding daily rate for each contract length and base role."""
    keys = ["contract_days", "role_base"]
    contract_pay = role_pay(employees, roles.filter(F.col("contract_days").isNotNull()))
    return _summarise_joined(contract_pay, keys).select(
        *keys,
        F.col("row_count").alias("employees"),
        _median_as("median_pay"),
        F.try_divide(F.col("median").cast("double"), "contract_days").alias("per_day"),
        F.col("role_base")
        .startswith(guidance_prefix)
        .eqNullSafe(True)
        .alias("is_guidance"),
    )


def role_pay_distribution(paid_employees: DataFrame) -> DataFrame:
    """Compute exact pay quantiles per primary role. `tail_ratio` is the 99th percentile divided by the median."""
    quantiles = QUARTILES | {"p99": 0.99}
    employee_pay = stage_to_parquet(
        role_holders(paid_employees).select("primary_role", "gross_pay")
    )
    return (
        summarise(employee_pay, ["primary_role"], "gross_pay", quantiles)
        .select(
            "primary_role",
            F.col("n").alias("employees"),
            *(F.col(name).cast("double") for name in quantiles),
            F.col("max_value").alias("max_pay"),
        )
        .withColumn("tail_ratio", F.when(F.col("p50") > 0, F.col("p99") / F.col("p50")))
    )


def workforce_split_by_role(
    paid_employees: DataFrame, threshold: int = FULL_TIME_PAY
) -> DataFrame:
    """Summarise supplemental (paid below `threshold`) and full-time staff separately for each primary role."""
    keys = ["primary_role", "population"]
    classified = role_holders(paid_employees).select(
        "primary_role",
        F.when(F.col("gross_pay") < threshold, "supplemental")
        .otherwise("full_time")
        .alias("population"),
        "gross_pay",
        has_multiple_roles(F.col("positions")).alias("has_several"),
    )
    pay_stats = summarise(
        stage_to_parquet(classified),
        keys,
        "gross_pay",
        counts={"multi_role": F.col("has_several")},
    )
    return pay_stats.select(
        *keys,
        F.col("n").alias("employees"),
        "multi_role",
        F.col("total").cast(TOTAL_PAY_TYPE).alias("total_pay"),
        _median_as("median_pay"),
        percent(F.col("n"), F.sum("n").over(Window.partitionBy("primary_role"))).alias(
            "pct_of_role"
        ),
    )


def supplemental_role_premium(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Compare median pay for each (primary role, extra role) pair with the baseline for that primary role alone."""
    non_empty_roles = roles.filter(F.col("role_base") != "")
    base_roles = non_empty_roles.select(
        F.col("employee_id").alias("holder"), F.col("role_base").alias("extra_role")
    ).distinct()
    is_extra_role = (F.col("employee_id") == F.col("holder")) & (
        F.col("primary_role") != F.col("extra_role")
    )
    with_extra_roles = primary_role_pay(employees, roles).join(
        base_roles, is_extra_role, "left"
    )
    pay_stats = stage_to_parquet(
        _summarise_joined(with_extra_roles, ["primary_role", "extra_role"])
    )
    baselines = pay_stats.filter(F.col("extra_role").isNull()).select(
        "primary_role",
        F.col("n").alias("baseline_n"),
        F.col("median").alias("baseline"),
    )
    return lookup_join(
        pay_stats.filter(F.col("extra_role").isNotNull()),
        baselines,
        ["primary_role"],
        "left",
    ).select(
        "primary_role",
        "extra_role",
        F.col("n").alias("holders"),
        _median_as("holder_median"),
        F.zeroifnull("baseline_n").alias("baseline_employees"),
        F.col("baseline").cast("double").alias("baseline_median"),
        (F.col("median") - F.col("baseline")).cast("double").alias("premium"),
    )


def suffix_sensitivity(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Compare mean and median pay with and without '-0' suffix rows, for each base role that has them.

    The median of the suffixed rows alone is also reported.
    """
    paid_roles = role_pay(employees, roles).filter(
        F.col("gross_pay").isNotNull() & F.col("role_base").isNotNull()
    )
    row_kind = F.when(F.col("role_suffix") == SUFFIX, "suffix").otherwise("plain")
    exploded = paid_roles.withColumn("kind", F.explode(F.array(row_kind, F.lit("all"))))
    stats_by_kind = _summarise_joined(exploded, ["role_base", "kind"])
    mean = F.col("total").cast("double") / F.col("n")
    median = F.col("median").cast("double")

    def pivot_metric(kind: str, metric: Column) -> Column:
        return F.max(F.when(F.col("kind") == kind, metric))

    return (
        stats_by_kind.groupBy("role_base")
        .agg(
            *(
                F.zeroifnull(pivot_metric(kind, F.col("n"))).alias(f"{kind}_rows")
                for kind in ("suffix", "plain")
            ),
            *(
                pivot_metric(kind, mean).alias(f"mean_{kind}")
                for kind in ("all", "plain")
            ),
            *(
                pivot_metric(kind, median).alias(f"median_{kind}")
                for kind in ("all", "plain", "suffix")
            ),
        )
        .filter(F.col("suffix_rows") > 0)
    )


def pay_rank_within_role(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Compute each employee's pay rank and percentile within their primary role. Ties share a rank."""
    employee_pay = stage_to_parquet(
        primary_role_pay(employees, roles).select(
            "employee_id", "primary_role", "gross_pay"
        )
    )
    runs = Ranking(employee_pay, ["primary_role"], "gross_pay", descending=True).runs()
    rank_lookup = runs.select(
        "primary_role",
        F.col("value").alias("gross_pay"),
        F.col("n").alias("peers"),
        (F.col("before") + 1).alias("pay_rank"),
        percent(F.col("n") - F.col("before"), F.col("n")).alias("pct_at_or_below"),
    )
    ranked = lookup_join(employee_pay, rank_lookup, ["primary_role", "gross_pay"])
    return ranked.select(*employee_pay.columns, "peers", "pay_rank", "pct_at_or_below")


def pay_outliers_within_role(
    employees: DataFrame, roles: DataFrame, min_peers: int = 20, iqr_factor: int = 3
) -> DataFrame:
    """Find employees paid more than `iqr_factor` interquartile ranges below Q1 or above Q3 of their primary role."""
    columns = ("employee_id", "district_id", "primary_role", "gross_pay")
    employee_pay = stage_to_parquet(primary_role_pay(employees, roles).select(*columns))
    keys = ["primary_role"]
    quartiles = summarise(
        employee_pay,
        keys,
        "gross_pay",
        QUARTILES,
        hot_groups=find_hot_groups(employee_pay, keys),
    )
    pay = F.col("gross_pay")
    p25 = F.col("p25")
    p75 = F.col("p75")
    bounds = quartiles.filter(F.col("n") >= min_peers).select(
        "primary_role",
        p25.cast("double"),
        p75.cast("double"),
        (p25 - iqr_factor * (p75 - p25)).alias("low"),
        (p75 + iqr_factor * (p75 - p25)).alias("high"),
    )
    side = F.when(pay < F.col("low"), "low").when(pay > F.col("high"), "high")
    flagged = lookup_join(employee_pay, stage_to_parquet(bounds), keys).select(
        *columns, "p25", "p75", side.alias("side")
    )
    return flagged.filter(F.col("side").isNotNull())


def flat_rate_pay(
    paid_employees: DataFrame, min_employees: int = 5, min_pct: int = 5
) -> DataFrame:
    """Find exact pay amounts shared by at least `min_employees` and `min_pct` percent of a primary role in a year.

    These amounts are stipends or placeholders rather than wages, so a median equal to one is not informative.
    """
    keys = ["pay_year", "primary_role"]
    amount_counts = (
        role_holders(paid_employees)
        .groupBy(*keys, "gross_pay")
        .agg(F.count("*").alias("employees"))
    )
    frequent_amount = F.when(
        F.col("employees") >= min_employees, F.col("gross_pay")
    ).alias("gross_pay")
    frequencies = stage_to_parquet(
        amount_counts.groupBy(*keys, frequent_amount).agg(
            F.sum("employees").alias("employees")
        )
    )
    role_headcounts = stage_to_parquet(
        frequencies.groupBy(*keys).agg(F.sum("employees").alias("peers"))
    )
    return (
        lookup_join(frequencies, role_headcounts, keys)
        .filter(
            F.col("gross_pay").isNotNull()
            & (100 * F.col("employees") >= min_pct * F.col("peers"))
        )
        .select(
            *frequencies.columns,
            percent(F.col("employees"), F.col("peers")).alias("pct_of_role"),
        )
    )
