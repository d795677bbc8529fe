"""Simple linear regressions that show why pay must be modelled within a role.

A single-predictor regression has a closed-form solution, so each fit is one aggregation and needs no solver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.grains import published_primary_role, role_pay
from paygrain.quality.rules import PLAUSIBLE_DAYS


def _moments(x: str, y: str) -> list[Column]:
    """Return the count, means and centred sums of squares. Constant columns get exactly 0 to avoid rounding error."""
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return [
        F.count("*").alias("n"),
        F.avg(F.col(x).cast("double")).alias("mean_x"),
        F.avg(F.col(y).cast("double")).alias("mean_y"),
        F.when(x_varies, F.regr_sxx(y, x)).otherwise(0.0).alias("sxx"),
        F.when(x_varies & y_varies, F.regr_sxy(y, x)).otherwise(0.0).alias("sxy"),
        F.when(y_varies, F.regr_syy(y, x)).otherwise(0.0).alias("syy"),
    ]


def role_count_pay_effect(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Estimate dollars per additional role, both 'pooled' and 'within_role' (one intercept per primary role).

    Employees with many roles are mostly part-time staff, so the pooled slope can have the wrong sign.
    """
    role_summary = roles.groupBy("employee_id").agg(
        published_primary_role(), F.count("*").alias("n_roles")
    )
    observations = employees.join(role_summary, "employee_id").dropna(
        subset=["gross_pay", "primary_role"]
    )
    moments_df = observations.rollup("primary_role").agg(
        *_moments("n_roles", "gross_pay")
    )

    def fit(model_name: str, row_filter: Column) -> Column:
        n, sxx, sxy, syy = (
            F.sum(F.when(row_filter, F.col(name)))
            for name in ("n", "sxx", "sxy", "syy")
        )
        slope = F.try_divide(sxy, sxx)
        rmse = F.sqrt(F.greatest(syy - F.zeroifnull(slope * sxy), F.lit(0.0)) / n)
        return F.struct(
            F.lit(model_name).alias("model"),
            F.zeroifnull(n).alias("employees"),
            slope.alias("slope"),
            rmse.alias("rmse"),
        )

    is_total = F.col("primary_role").isNull()
    fits = F.array(fit("pooled", is_total), fit("within_role", ~is_total))
    return moments_df.agg(fits.alias("fits")).select(F.inline("fits"))


def contract_days_pay_fit(
    employees: DataFrame,
    roles: DataFrame,
    plausible_days: tuple[int, int] = PLAUSIBLE_DAYS,
) -> DataFrame:
    """Regress pay on contract days, per base role (scope 'role') and overall (scope 'all')."""
    observations = role_pay(
        employees, roles.filter(F.col("contract_days").between(*plausible_days))
    ).dropna(subset=["role_base", "gross_pay"])
    moments = _moments("contract_days", "gross_pay")
    per_role = observations.groupBy("role_base").agg(
        F.lit("role").alias("scope"), *moments
    )
    overall = observations.agg(
        F.lit("").alias("role_base"), F.lit("all").alias("scope"), *moments
    )
    slope = F.try_divide("sxy", "sxx")
    return per_role.unionByName(overall).select(
        "scope",
        "role_base",
        F.col("n").alias("points"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.try_divide(slope * F.col("sxy"), "syy").alias("r_squared"),
    )
