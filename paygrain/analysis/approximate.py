"""Single-pass approximations with documented error bounds, for when the exact analyses are too expensive."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrain.functions.money import PAY_TYPE
from paygrain.functions.roles import has_multiple_roles
from paygrain.grains import role_holders, explode_roles
from paygrain.operators.frames import with_summary
from paygrain.operators.quantiles import QUARTILES
from paygrain.operators.staging import checkpoint
from paygrain.sources.keyed_store import KeyedStore

# 2**15 registers give a standard error of 0.6% with a 32 kB sketch.
HLL_LG_CONFIG_K = 15
# A frequent-items sketch of size k has a count error below 5.25 / k of its input rows, even for unreported items.
FREQUENT_ITEMS_ERROR_FACTOR = 5.25
# Pay values within one bin of the concentration curve differ by at most 0.2%.
BINS_PER_LOG_UNIT = 500


def role_pay_quantiles(
    paid_employees: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of pay per year and primary role.

    Each estimate is an actual value from the group, with a rank error of at most `rank_error` times the group size.
    """
    quantiles = QUARTILES | {"p99": 0.99}
    estimates = F.percentile_approx(
        F.col("gross_pay").cast("double"),
        list(quantiles.values()),
        math.ceil(2 / rank_error),
    )
    return (
        role_holders(paid_employees)
        .groupBy("pay_year", "primary_role")
        .agg(
            F.count("*").alias("employees"),
            *(
                estimates[i].cast(PAY_TYPE).alias(name)
                for i, name in enumerate(quantiles)
            )
        )
    )


def yearly_sketches(employees: DataFrame) -> DataFrame:
    """Return each year's role row count and mergeable HLL sketches of its distinct roles and `positions` values."""

    def hash_non_null(col_name: str) -> Column:
        """Hash non-null values so that empty strings, which the sketch would otherwise skip, are counted."""
        return F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))

    # Employees without roles get an uncounted placeholder role so that their year still appears in the output.
    hashed_positions = employees.select(
        "pay_year",
        hash_non_null("positions").alias("packed"),
        F.coalesce("positions", F.lit("")).alias("positions"),
    )
    return (
        explode_roles(hashed_positions)
        .groupBy("pay_year")
        .agg(
            F.count("packed").alias("role_rows"),
            F.hll_sketch_agg(
                F.when(F.col("packed").isNotNull(), hash_non_null("role")),
                HLL_LG_CONFIG_K,
            ).alias("roles"),
            F.hll_sketch_agg("packed", HLL_LG_CONFIG_K).alias("positions"),
        )
    )


def estimate_distinct_roles(employees: DataFrame, store_path: str) -> DataFrame:
    """Upsert sketches for the years in `employees` and estimate distinct role counts for all stored years.

    Sketches from earlier calls are retained, so a year can be added incrementally without rereading historical rows.
    """
    store = KeyedStore(employees.sparkSession, store_path, ["pay_year"])
    store.upsert(yearly_sketches(employees))
    cumulative_sketch = F.hll_union_agg("roles").over(Window.orderBy("pay_year"))
    return store.index().select(
        "pay_year",
        "role_rows",
        F.hll_sketch_estimate("roles").alias("distinct_roles"),
        F.hll_sketch_estimate("positions").alias("distinct_positions"),
        F.hll_sketch_estimate(cumulative_sketch).alias("roles_to_date"),
    )


def frequent_combinations(
    employees: DataFrame, min_support: float = 0.002, shards: int = 32
) -> DataFrame:
    """Find the role combinations (`positions` values) shared by at least `min_support` of multi-role employees.

    Each task builds one fixed-size frequent-items sketch, so the long tail of rare combinations is never
    shuffled. The sketches are merged in `shards` tasks. The frequency error is below `min_support` / 4:
    every combination that reaches `min_support` is returned, and none below `min_support` / 2.
    """
    max_items_tracked = F.lit(
        math.ceil(FREQUENT_ITEMS_ERROR_FACTOR / (min_support / 4))
    )
    top_combinations = F.call_function(
        "approx_top_k", "positions", max_items_tracked, max_items_tracked
    )
    shard_summaries = checkpoint(
        employees.filter(has_multiple_roles(F.col("positions")))
        .select("positions", (F.spark_partition_id() % shards).alias("shard"))
        .groupBy("shard")
        .agg(F.count("*").alias("people"), top_combinations.alias("lists"))
    )
    candidates = shard_summaries.select(
        F.inline("lists").alias("positions", "estimate")
    )
    estimated_counts = candidates.groupBy("positions").agg(
        F.sum("estimate").alias("employees")
    )
    with_total = with_summary(
        estimated_counts,
        shard_summaries.agg(F.sum("people").alias("multi_role_employees")),
    )
    return with_total.filter(
        F.col("employees") >= 0.75 * min_support * F.col("multi_role_employees")
    )


def concentration_curve(employees: DataFrame) -> DataFrame:
    """Estimate each year's payroll share for the top 1%, 2%, ... 100% of earners, counting only positive pay.

    Employees are grouped into narrow log-scale pay bins, at most 14,000 for any decimal(12,2). Only the bin
    containing a cutoff is approximated, using its mean, which keeps the error below 0.05 percentage points.
    """
    bins = (
        employees.filter(F.col("gross_pay") > 0)
        .groupBy(
            "pay_year", F.floor(F.log("gross_pay") * BINS_PER_LOG_UNIT).alias("slice")
        )
        .agg(F.count("*").alias("people"), F.sum("gross_pay").alias("pay"))
    )
    year_window = Window.partitionBy("pay_year")
    cumulative_window = year_window.orderBy(F.desc("slice"))
    cumulative_bins = bins.withColumns(
        {
            "people_so_far": F.sum("people").over(cumulative_window),
            "pay_so_far": F.sum("pay").over(cumulative_window).cast("double"),
            "employees": F.sum("people").over(year_window),
            "payroll": F.sum("pay").over(year_window).cast("double"),
        }
    )

    def floor_pct(headcount: Column) -> Column:
        return F.call_function("div", 100 * headcount, F.col("employees")).cast("int")

    first_pct = floor_pct(F.col("people_so_far") - F.col("people")) + 1
    last_pct = floor_pct(F.col("people_so_far"))
    cutoff_rank = F.call_function(
        "div", F.col("pct_employees") * F.col("employees") + 99, F.lit(100)
    )
    pay_after_cutoff = (
        (F.col("people_so_far") - cutoff_rank) / F.col("people") * F.col("pay")
    )
    return (
        cumulative_bins.filter(first_pct <= last_pct)
        .withColumn("pct_employees", F.explode(F.sequence(first_pct, last_pct)))
        .select(
            "pay_year",
            "pct_employees",
            "employees",
            ((F.col("pay_so_far") - pay_after_cutoff) / F.col("payroll") * 100).alias(
                "pct_payroll"
            ),
        )
    )
