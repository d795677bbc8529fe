"""Payroll concentration metrics. Employees are ranked by pay in descending order, nulls last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.functions.money import percent
from paygrain.grains import RELEASE_KEYS, get_paid_employees
from paygrain.operators.runs import Ranking, expand_runs, run_total
from paygrain.operators.skew import find_hot_groups

TOP_PERCENTAGES = (25, 50)


def nearest_rank(pct: Column, headcount: Column) -> Column:
    """Return the 1-based rank nearest to `pct` percent of `headcount`, rounding ties down."""
    return F.greatest(
        F.call_function("div", pct * headcount + 49, F.lit(100)), F.lit(1)
    )


def _pay_up_to_rank(rank: Column) -> Column:
    """Return the amount that a run of equal pay values contributes to the cumulative pay through `rank`."""
    return F.col("value") * F.greatest(
        F.least(rank - F.col("before"), F.col("copies")), F.lit(0)
    )


def concentration_curve(employees: DataFrame) -> DataFrame:
    """Return cumulative headcount and payroll shares as (rn, pct_employees, pct_payroll), one row per employee."""
    runs = Ranking(employees, [], "gross_pay", descending=True).runs()
    points = expand_runs(runs.withColumn("total", F.col("total").cast("double")))
    rank = F.col("before") + F.col("copy")
    cumulative_pay = F.col("sum_before") + F.zeroifnull("value") * F.col("copy")
    return points.select(
        rank.alias("rn"),
        percent(rank, F.col("row_count")).alias("pct_employees"),
        percent(cumulative_pay, F.col("total")).alias("pct_payroll"),
    )


def concentration_marks(
    employees: DataFrame, marks: Sequence[int] = TOP_PERCENTAGES
) -> DataFrame:
    """Return the point (mark, rn, pct_payroll) nearest each headcount percentage, without building the full curve."""
    if not all(0 <= pct <= 100 for pct in marks):
        raise ValueError("marks are percentages from 0 to 100")
    rank = F.col("rn")

    def contains_rank(target_rank: Column) -> Column:
        return (F.col("before") < target_rank) & (
            target_rank <= F.col("before") + F.col("copies")
        )

    contains_any_mark = F.exists(
        F.lit(list(marks)),
        lambda pct: contains_rank(nearest_rank(pct, F.col("row_count"))),
    )
    return (
        Ranking(employees, [], "gross_pay", descending=True)
        .runs_in(contains_any_mark, few=True)
        .withColumn("mark", F.explode(F.lit(list(marks))))
        .withColumn("rn", nearest_rank(F.col("mark"), F.col("row_count")))
        .filter(contains_rank(rank))
        .select(
            "mark",
            "rn",
            percent(
                F.col("sum_before") + F.zeroifnull(_pay_up_to_rank(rank)),
                F.col("total"),
            ).alias("pct_payroll"),
        )
    )


def district_concentration(
    listing: DataFrame, marks: Sequence[int] = TOP_PERCENTAGES
) -> DataFrame:
    """Compute top-earner payroll shares and the Gini coefficient for each release.

    The pairwise sum of |a - b| is computed without a self-join: each value is added once per row ranked below it
    and subtracted once per row ranked above it. The shares and Gini are null unless total pay is positive.
    """
    run_columns = [*RELEASE_KEYS, "value", "copies", "before", "n"]

    def rank_small_groups(df: DataFrame) -> DataFrame:
        pay_arrays = df.groupBy(*RELEASE_KEYS).agg(
            F.sort_array(F.collect_list("gross_pay"), asc=False).alias("pays")
        )
        with_counts = pay_arrays.withColumns(
            {"n": F.size("pays").cast("bigint"), "copies": F.lit(1)}
        )
        return with_counts.select(
            "*", F.posexplode("pays").alias("before", "value")
        ).select(run_columns)

    def rank_hot_groups(df: DataFrame) -> DataFrame:
        return (
            Ranking(df, RELEASE_KEYS, "gross_pay", descending=True)
            .runs()
            .select(run_columns)
        )

    runs = find_hot_groups(listing, RELEASE_KEYS).route(
        get_paid_employees(listing), rank_small_groups, rank_hot_groups
    )
    n = F.col("n")
    total_pay = F.when(F.sum(run_total()) > 0, F.sum(run_total())).cast("double")
    gini_weight = n - 2 * F.col("before") - F.col("copies")
    return runs.groupBy(*RELEASE_KEYS).agg(
        F.max(n).alias("employees"),
        *(
            percent(
                F.sum(_pay_up_to_rank(nearest_rank(F.lit(pct), n))), total_pay
            ).alias(f"top_{pct}_pct")
            for pct in marks
        ),
        (F.sum(run_total() * gini_weight) / (F.max(n) * total_pay)).alias("gini"),
    )
