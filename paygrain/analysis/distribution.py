"""Pay distribution analyses: headline metrics, histograms and summary statistics.

Pay is bimodal, with supplemental staff near zero and full-time staff much higher, so the overall median is
not representative. These analyses show that split and isolate cohorts with meaningful pay statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.functions.money import TOTAL_PAY_TYPE, cut_to_cents, whole_dollars
from paygrain.functions.roles import contract_days
from paygrain.grains import GOLD_COLUMNS, id_order
from paygrain.operators.frames import combine_summaries, top_k, union_all
from paygrain.operators.histogram import histogram
from paygrain.operators.quantiles import (
    QUARTILES,
    describe,
    standard_deviations,
    summarise,
)

# Thresholds in dollars: the start of the sparse upper tail, and the typical supplemental/full-time cutoff.
PAY_CAP = 165_000
FULL_TIME_PAY = 25_000

TEACHER = "TEACHER"

STATISTICS = ("mean", "std", "min_value", "p25", "p50", "p75", "max_value")


def clipped_pay(cap: int = PAY_CAP) -> Column:
    """Clip `gross_pay` at `cap`, so outliers are still counted but do not distort the scale."""
    return F.when(F.col("gross_pay") > cap, cap).otherwise(F.col("gross_pay"))


def payroll_summary(employees: DataFrame) -> DataFrame:
    """Return one row with headcount and total, median (truncated to cents) and maximum pay."""
    return summarise(employees, [], "gross_pay").select(*published_pay_columns())


def published_pay_columns() -> list[Column]:
    """Return column expressions that map the pay statistics from `summarise` to the published schema."""
    return [
        F.col("row_count").alias("employees"),
        F.col("total").cast(TOTAL_PAY_TYPE).alias("total_payroll"),
        cut_to_cents(F.col("median")).alias("median_pay"),
        F.col("max_value").alias("max_pay"),
    ]


def pay_histogram(
    employees: DataFrame, bins: int = 70, cap: int = PAY_CAP
) -> DataFrame:
    """Build a pay histogram for all employees, counting pay above `cap` in the last bin."""
    return histogram(employees, clipped_pay(cap), bins)


def pay_thresholds_and_tail(employees: DataFrame, cap: int = PAY_CAP) -> DataFrame:
    """Return one row with overlapping low- and high-earner counts, the count above `cap`, and max and median pay."""
    pay = F.col("gross_pay")
    conditions = {
        "under_5k": pay < 5_000,
        "under_25k": pay < 25_000,
        "over_100k": pay >= 100_000,
        "above_cap": pay > cap,
    }
    return summarise(employees, [], "gross_pay", counts=conditions).select(
        *(F.zeroifnull(name).alias(name) for name in conditions),
        F.col("max_value").alias("max_pay"),
        F.col("median").cast("double").alias("median_pay"),
        whole_dollars(F.col("median")).alias("median_dollars"),
    )


def sole_role_cohort(
    employees: DataFrame, roles: DataFrame, role: str = TEACHER
) -> DataFrame:
    """Return (employee_id, gross_pay) for employees whose only role row equals `role`, to exclude second-job pay."""
    single_role_employees = (
        roles.groupBy("employee_id")
        .agg(
            F.count("*").alias("n_roles"),
            F.count_if(F.col("role") == role).alias("matches"),
        )
        .filter((F.col("n_roles") == 1) & (F.col("matches") == 1))
    )
    return employees.join(single_role_employees, "employee_id", "left_semi").select(
        "employee_id", "gross_pay"
    )


def cohort_histogram(cohort: DataFrame, bins: int = 55) -> DataFrame:
    """Build an unclipped histogram of a cohort's pay."""
    return histogram(cohort, F.col("gross_pay"), bins)


def cohort_statistics(cohort: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row with a cohort's unrounded pay statistics and the `overall_median` of all employees."""
    overall_median = summarise(employees, [], "gross_pay").select(
        F.col("median").alias("overall_median")
    )
    return combine_summaries(
        describe(cohort, "gross_pay").select("n", *STATISTICS), overall_median
    )


def round_to_dollars(stats: DataFrame) -> DataFrame:
    """Format `cohort_statistics` output for publication, rounding half to even to whole dollars."""
    aliases = {
        "mean": "mean_pay",
        "std": "std_pay",
        "min_value": "min_pay",
        "max_value": "max_pay",
    }
    pay_columns = (*STATISTICS, "overall_median")
    return stats.select(
        "n",
        *(
            F.bround(name).cast("bigint").alias(aliases.get(name, name))
            for name in pay_columns
        ),
    )


def top_earners(employees: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` earners as the first rows of the gold table, without assigning ids to the remaining rows."""
    top_rows = top_k(employees.select("positions", "gross_pay"), k, *id_order())
    derived_columns = {
        "employee_id": F.col("place").cast("bigint"),
        "contract_days": contract_days(F.col("positions")),
    }
    return top_rows.withColumns(derived_columns).select(*GOLD_COLUMNS)


def describe_gold(gold: DataFrame) -> DataFrame:
    """Compute exact summary statistics for the gold table, one row per numeric column.

    If `employee_id` has not been assigned yet, its statistics are derived from the expected ids 1 to N.
    """
    n = F.col("n")
    id_stats = gold.agg(F.count("*").alias("n")).select(
        "n",
        F.when(n > 1, F.sqrt(n.cast("double") * (n + 1) / 12)).alias("std"),
        *(
            F.when(n > 0, 1 + (n - 1) * quantile).alias(name)
            for name, quantile in {
                "min_value": 0.0,
                "mean": 0.5,
                "max_value": 1.0,
                **QUARTILES,
            }.items()
        ),
    )
    numeric_columns = [
        name
        for name in ("employee_id", "contract_days", "gross_pay")
        if name in gold.columns
    ]
    stats_by_column = {"employee_id": id_stats}
    if numeric_columns:
        stddevs = gold.sparkSession.createDataFrame(
            standard_deviations(gold, *numeric_columns).toArrow()
        )
        stats_by_column |= {
            name: describe(gold, name, stddevs) for name in numeric_columns
        }
    return union_all(
        stats.select(
            F.lit(name).alias("column_name"),
            "n",
            *(F.col(stat).cast("double") for stat in STATISTICS),
        )
        for name, stats in stats_by_column.items()
    )
