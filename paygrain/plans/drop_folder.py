"""Build bronze, silver and gold from a folder tree of raw district payroll files, and report each file's status.

Files with personal name columns are not rejected here. Those columns are dropped in the task that reads the file, so
names are never shuffled, stored or logged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrain.functions import csv_text
from paygrain.functions.money import TOTAL_PAY_TYPE, is_malformed, parse_pay
from paygrain.functions.roles import contract_days
from paygrain.grains import GOLD_COLUMNS, RELEASE_KEYS
from paygrain.operators.frames import with_materialized_columns
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import run_concurrently, stage_to_parquet
from paygrain.plans import layers
from paygrain.plans.bronze import FILE_KEYS, parse_bronze_records
from paygrain.plans.releases import number_employees_per_release, build_release_roles
from paygrain.sources.csv_lines import file_lines, folder_headers
from paygrain.sources.deliveries import VERSION_ORDER
from paygrain.sources.warehouse import Warehouse

BUILT = "built"
FILE_STATUS = "file_status"

_LAST_NUMBER_IN_NAME = r"((?:(?<![^/_.])-)?[0-9]+)[^/0-9]*\z"


def build_from_drop_folder(
    spark: SparkSession, input_dir: str, delivery_log: DataFrame, output_dir: str
) -> DataFrame:
    """Rebuild bronze, silver and gold in `output_dir` from each release's latest valid file, and report on all files.

    The last number in a file's name is its ID in `delivery_log` (file_id, district_id, pay_year, received_at). Its
    status is the first match among 'absent' (logged but not found), 'unlisted' (found but not logged), 'empty',
    'missing_column', 'broken_line', 'malformed_pay', 'superseded' and 'built'. The report is written to `file_status`
    and, for built files, includes metrics computed from the stored tables. A missing input folder raises an error.
    """
    warehouse = Warehouse(spark, output_dir)
    file_statuses = stage_to_parquet(
        _with_status(folder_headers(spark, input_dir), delivery_log)
    )
    selected_files = file_statuses.filter(F.col("status") == BUILT)
    warehouse.replace(
        layers.BRONZE,
        parse_bronze_records(file_lines(selected_files, *FILE_KEYS, "labels")),
    )
    _build_releases(warehouse)

    report = lookup_join(
        file_statuses,
        _compute_release_metrics(warehouse),
        [*RELEASE_KEYS, "status"],
        "left",
    )
    metric_columns = ("employees", "role_rows", "with_days", "total_pay")
    warehouse.replace(
        FILE_STATUS,
        report.select(*FILE_KEYS, "path", "name_columns", "status", *metric_columns),
    )
    return warehouse.table(FILE_STATUS)


def _with_status(listing: DataFrame, delivery_log: DataFrame) -> DataFrame:
    labels = F.col("labels")
    discovered_files = listing.join(
        _validate_lines(listing), "path", "left"
    ).withColumns(
        {
            "file_id": F.regexp_extract("name", _LAST_NUMBER_IN_NAME, 1).try_cast(
                "bigint"
            ),
            "name_columns": F.zeroifnull(
                F.array_size(
                    F.filter(labels, lambda label: label.isin(*csv_text.NAME_LABELS))
                )
            ),
        }
    )
    logged_files = delivery_log.select(
        *FILE_KEYS, "received_at", F.lit(True).alias("is_logged")
    ).distinct()
    rejection_reason = (
        F.when(F.col("path").isNull(), "absent")
        .when(F.col("is_logged").isNull(), "unlisted")
        .when(F.col("has_broken_line").isNull(), "empty")
        .when(csv_text.lacks_pay_columns(labels), "missing_column")
        .when(F.col("has_broken_line"), "broken_line")
        .when(F.col("has_malformed_pay"), "malformed_pay")
    )
    file_statuses = stage_to_parquet(
        discovered_files.join(logged_files, "file_id", "full").withColumn(
            "status", rejection_reason
        )
    )
    valid_files = file_statuses.filter(F.col("status").isNull())
    latest_files = valid_files.groupBy(*RELEASE_KEYS).agg(
        F.max_by("path", F.struct(*VERSION_ORDER, "path")).alias("latest")
    )
    build_status = F.when(F.col("path") == F.col("latest"), BUILT).otherwise(
        "superseded"
    )
    return lookup_join(file_statuses, latest_files, RELEASE_KEYS, "left").withColumn(
        "status", F.coalesce("status", build_status)
    )


def _validate_lines(listing: DataFrame) -> DataFrame:
    """Return (path, has_broken_line, has_malformed_pay) for each file with at least one record."""
    labels = F.col("labels")
    fields = F.col("fields")
    gross = F.col("gross")
    records = file_lines(listing, "path", "labels").filter(F.col("record_no") > 0)
    records = with_materialized_columns(
        records, fields=csv_text.split_fields(F.col("line"))
    )
    gross_field = F.get(fields, csv_text.label_index(labels, csv_text.GROSS_LABEL))
    return (
        with_materialized_columns(records, gross=csv_text.unquote(gross_field))
        .groupBy("path")
        .agg(
            F.bool_or(csv_text.is_malformed_record(fields, labels)).alias(
                "has_broken_line"
            ),
            F.bool_or(is_malformed(gross, parse_pay(gross))).alias("has_malformed_pay"),
        )
    )


def _build_releases(warehouse: Warehouse) -> None:
    numbered = number_employees_per_release(warehouse.table(layers.BRONZE))
    warehouse.replace(
        layers.SILVER_EMPLOYEES,
        numbered.select(*RELEASE_KEYS, "employee_id", "positions", "gross_pay"),
    )
    employees = warehouse.table(layers.SILVER_EMPLOYEES)
    gold = employees.withColumn(
        "contract_days", contract_days(F.col("positions"))
    ).select(*RELEASE_KEYS, *GOLD_COLUMNS)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(layers.SILVER_ROLES, build_release_roles(employees)),
        lambda: warehouse.replace(layers.GOLD, gold),
    )


def _compute_release_metrics(warehouse: Warehouse) -> DataFrame:
    gold, roles = (
        warehouse.table(name).groupBy(*RELEASE_KEYS)
        for name in (layers.GOLD, layers.SILVER_ROLES)
    )
    employee_metrics = gold.agg(
        F.count("*").alias("employees"),
        F.count("contract_days").alias("with_days"),
        F.sum("gross_pay").cast(TOTAL_PAY_TYPE).alias("total_pay"),
    )
    release_metrics = employee_metrics.join(roles.count(), list(RELEASE_KEYS), "left")
    return release_metrics.withColumns(
        {"role_rows": F.zeroifnull("count"), "status": F.lit(BUILT)}
    )
