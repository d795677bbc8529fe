"""Standard reports: the published analysis of the CSV exports and an exploratory summary of the warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrain.analysis import (
    concentration,
    distribution,
    pay_by_role,
    payroll_shares,
    role_mix,
)
from paygrain.functions.money import whole_dollars
from paygrain.grains import role_pay
from paygrain.operators.frames import combine_summaries, with_summary
from paygrain.operators.quantiles import QUARTILES, summarise
from paygrain.operators.staging import checkpoint, run_concurrently, stage_to_parquet
from paygrain.plans import layers
from paygrain.sources import files
from paygrain.sources.csv_files import read_export
from paygrain.sources.warehouse import Warehouse


def analyse_exports(spark: SparkSession, export_dir: str, output_dir: str) -> DataFrame:
    """Write the data for the six published charts to `output_dir` and return one row of summary metrics.

    The exports are parsed once and staged as Parquet, since each analysis reads only a few columns.
    """
    employees, roles = run_concurrently(
        spark,
        lambda: stage_to_parquet(
            read_export(spark, export_dir, "employees").select(
                "employee_id", "gross_pay"
            )
        ),
        lambda: stage_to_parquet(read_export(spark, export_dir, "roles")),
    )
    teachers, shares = run_concurrently(
        spark,
        lambda: checkpoint(distribution.sole_role_cohort(employees, roles)),
        lambda: checkpoint(payroll_shares.primary_role_shares(employees, roles)),
    )
    chart_builders: dict[str, Callable[[], DataFrame]] = {
        "pay_histogram": partial(distribution.pay_histogram, employees),
        "pay_thresholds_and_tail": partial(
            distribution.pay_thresholds_and_tail, employees
        ),
        "pay_quartiles": partial(summarise, employees, [], "gross_pay", QUARTILES),
        "concentration_curve": partial(concentration.concentration_curve, employees),
        "concentration_marks": partial(concentration.concentration_marks, employees),
        "payroll_by_primary_role": partial(payroll_shares.largest_shares, shares),
        "teacher_histogram": partial(distribution.cohort_histogram, teachers),
        "teacher_statistics": partial(
            distribution.cohort_statistics, teachers, employees
        ),
        "pay_by_role_count": partial(pay_by_role.pay_by_role_count, employees, roles),
        "top_roles_of_multi_holders": partial(
            role_mix.top_roles_of_multi_holders, roles
        ),
        "contract_day_rate": partial(pay_by_role.contract_day_rate, employees, roles),
    }

    def write_chart_data(name: str) -> DataFrame:
        return files.write_parquet(chart_builders[name](), output_dir, name)

    chart_data = dict(
        zip(
            chart_builders,
            run_concurrently(
                spark, *(partial(write_chart_data, name) for name in chart_builders)
            ),
        )
    )
    files.write_parquet(
        distribution.round_to_dollars(chart_data["teacher_statistics"]),
        output_dir,
        "teacher_summary",
    )
    return _summarise_findings(chart_data, shares, roles)


def _summarise_findings(
    chart_data: dict[str, DataFrame], shares: DataFrame, roles: DataFrame
) -> DataFrame:
    def extract_metric(
        column: str, alias: str, condition: Column = F.lit(True)
    ) -> Column:
        return F.max(F.when(condition, F.col(column))).cast("double").alias(alias)

    return combine_summaries(
        chart_data["pay_quartiles"].select(F.col("row_count").alias("employees")),
        roles.agg(F.count("*").alias("role_rows")),
        chart_data["pay_quartiles"].agg(
            extract_metric("p25", "p25_pay"), extract_metric("p50", "median_pay")
        ),
        chart_data["concentration_marks"].agg(
            extract_metric("pct_payroll", "top_quarter_pct", F.col("mark") == 25)
        ),
        shares.agg(
            extract_metric(
                "pct_payroll", "teacher_pct", F.col("role") == distribution.TEACHER
            )
        ),
        chart_data["teacher_statistics"].agg(
            extract_metric("p50", "sole_teacher_median")
        ),
        chart_data["pay_by_role_count"].agg(
            extract_metric("median_pay", "one_role_median", F.col("n_roles") == 1),
            extract_metric("median_pay", "three_role_median", F.col("n_roles") == 3),
        ),
        chart_data["contract_day_rate"].agg(
            extract_metric("per_day", "top_day_rate", F.col("contract_days") > 0)
        ),
    )


@dataclass(frozen=True)
class ExplorationReport:
    """Exploratory summary of a warehouse build."""

    tables: list[str]
    overview: DataFrame
    combinations: DataFrame
    statistics: DataFrame


def explore_warehouse(warehouse: Warehouse, top_roles: int = 20) -> ExplorationReport:
    """Profile the silver and gold tables without modifying them. Raise an error if they have not been built.

    The overview lists the most common base roles, each with rounded summary metrics for the entire payroll.
    """
    employees, roles, gold = map(
        warehouse.table, (layers.SILVER_EMPLOYEES, layers.SILVER_ROLES, layers.GOLD)
    )
    payroll_summary = summarise(employees, [], "gross_pay").select(
        F.col("row_count").alias("all_employees"),
        whole_dollars(F.col("total")).alias("total_payroll"),
        whole_dollars(F.col("median")).alias("overall_median"),
        F.col("max_value").alias("max_pay"),
    )
    return ExplorationReport(
        tables=warehouse.table_names(),
        overview=with_summary(
            role_mix.top_base_roles(role_pay(employees, roles), top_roles),
            payroll_summary,
        ),
        combinations=role_mix.top_role_combinations(employees),
        statistics=distribution.describe_gold(gold),
    )


def write_exploration(report: ExplorationReport, output_dir: str) -> DataFrame:
    """Write the three report sections to `output_dir` as Parquet and return the stored overview."""
    sections = ("overview", "combinations", "statistics")
    writes = (
        partial(files.write_parquet, getattr(report, section), output_dir, section)
        for section in sections
    )
    return run_concurrently(report.overview.sparkSession, *writes)[0]
