"""Estimate district pay effects controlling for role, and role pay effects controlling for district.

Centred log pay is modelled as a district effect plus a role effect, both shrunk toward zero (ridge
regression). Given the district effects, the role effects are regularised means. Substituting them leaves a
linear system in the district effects alone, which the conjugate gradient method solves in a few passes over
the (district, role) aggregates. Both sets of effects grow with the data, so they are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.errors import PayrollError
from paygrain.grains import primary_role_pay
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import drop_staged_tables, stage_to_parquet

MAX_ITERATIONS = 200


def district_pay_index(
    employees: DataFrame,
    roles: DataFrame,
    shrinkage: float = 10,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Return (kind, member, employees, effect) for every district and primary role.

    `shrinkage` is equivalent to adding that many employees with average pay to each district and role. The fit
    converges when refitting any one effect with the others fixed would change it by less than `tolerance`.
    """
    log_pay_sums = stage_to_parquet(
        primary_role_pay(employees.filter(F.col("gross_pay") > 0), roles)
        .groupBy(
            F.col("district_id").alias("district"), F.col("primary_role").alias("role")
        )
        .agg(F.count("*").alias("n"), F.sum(F.log("gross_pay")).alias("y"))
    )
    global_mean = log_pay_sums.agg(F.zeroifnull(F.sum("y") / F.sum("n"))).first()[0]
    stats = _DistrictRoleStats(
        log_pay_sums.withColumn("y", F.col("y") - F.col("n") * global_mean), shrinkage
    )

    districts = _solve_district_effects(stats, tolerance)
    role_effects = stats.role_means(
        F.col("y") - F.col("n") * F.col("effect"),
        districts.select("district", "effect"),
    )

    def format_effects(kind: str, effects: DataFrame, effect_col: str) -> DataFrame:
        member = F.col(kind).cast("string").alias("member")
        return effects.select(
            F.lit(kind).alias("kind"),
            member,
            "employees",
            F.col(effect_col).alias("effect"),
        )

    return format_effects("district", districts, "effect").unionByName(
        format_effects("role", role_effects, "role_mean")
    )


class _DistrictRoleStats:
    """Employee count `n` and sum of centred log pay `y` per (district, role)."""

    def __init__(self, table: DataFrame, shrinkage: float):
        self.table = table
        self.shrinkage = shrinkage

    def role_means(
        self, amount: Column, district_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each role's regularised mean of `amount`, a per-row total that may use `district_df` columns."""
        stats_df = (
            self.table
            if district_df is None
            else lookup_join(self.table, district_df, ["district"])
        )
        return stats_df.groupBy("role").agg(
            F.sum("n").alias("employees"),
            (F.sum(amount) / (F.sum("n") + self.shrinkage)).alias("role_mean"),
        )

    def district_sums(self, role_means: DataFrame) -> DataFrame:
        """Return each district's employee count, sum of `y`, and the total `explained` by the role means.

        `leverage` weights each employee by the district's share of their role, so it is high for districts
        with roles that nobody else uses, such as local codes.
        """
        n = F.col("n")
        return (
            lookup_join(self.table, role_means, ["role"])
            .groupBy("district")
            .agg(
                F.sum(n).alias("employees"),
                F.sum("y").alias("y"),
                F.sum(n * F.col("role_mean")).alias("explained"),
                F.sum(n / (F.col("employees") + self.shrinkage) * n).alias("leverage"),
            )
        )


def _solve_district_effects(stats: _DistrictRoleStats, tolerance: float) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient. An effect's error is `residual / smoothed_count`."""
    smoothed_count = F.col("employees") + stats.shrinkage
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned = residual / (smoothed_count - F.col("leverage"))
    error_metrics = (
        F.zeroifnull(F.max(F.abs(residual) / smoothed_count)),
        F.sum(residual * preconditioned),
    )

    state = staged_state = stage_to_parquet(
        stats.district_sums(stage_to_parquet(stats.role_means(F.col("y"))))
        .withColumns(
            {"effect": F.lit(0.0), "residual": F.col("y") - F.col("explained")}
        )
        .select(
            "district",
            "employees",
            "leverage",
            "effect",
            "residual",
            preconditioned.alias("direction"),
        )
    )
    max_error, norm = state.agg(*error_metrics).first()
    for _ in range(MAX_ITERATIONS):
        if max_error < tolerance:
            return state
        role_means = stage_to_parquet(
            stats.role_means(
                F.col("n") * direction, state.select("district", "direction")
            )
        )
        explained = stats.district_sums(role_means).select("district", "explained")
        matvec_df = state.join(explained, "district").withColumn(
            "image", smoothed_count * direction - F.col("explained")
        )
        state = stage_to_parquet(matvec_df.drop("explained"))
        drop_staged_tables(role_means, staged_state)
        staged_state = state
        step = norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        previous_norm, (max_error, norm) = norm, state.agg(*error_metrics).first()
        state = state.withColumn(
            "direction", preconditioned + norm / previous_norm * direction
        )
    raise PayrollError(
        f"the pay index is still off by {max_error:.2g} after {MAX_ITERATIONS} passes"
    )
