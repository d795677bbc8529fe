"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from paygrain.operators.sizing import is_small_scan, shuffle_partitions
from paygrain.sources import files

SCHEMAS = {
    "payroll_listing": "district_id bigint, pay_year int, position_text string, gross_text string",
    "source_files": "file_id bigint, district_id bigint, pay_year int, received_at timestamp, csv_text string",
    "released_employees": (
        "employee_id bigint, positions string, contract_days int, gross_pay decimal(12,2), district_id bigint"
    ),
    "released_roles": (
        "employee_id bigint, role_seq bigint, role_text string, role_base string, contract_days int, role_suffix string"
    ),
    "districts": "district_id bigint, district_name string, county_id bigint, stated_headcount bigint",
    "bundle_manifests": "bundle_id bigint, district_id bigint, manifest_json string",
    "bundle_files": "bundle_id bigint, file_name string, first_line string",
    "column_docs": "resource_name string, field_name string, description string",
    "role_families": "role_base string, job_family string",
}

MICRO_BATCH_BYTES = 64 * 2**30


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path, raising MissingInputError if it does not exist."""
    return files.require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, renaming `role_text` to `role`, the name used downstream."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, data_dir, name))
    return df.withColumnRenamed("role_text", "role")


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payroll listing, which has one row per employee and year."""
    return read_table(spark, data_dir, "payroll_listing")


def read_released(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the published employee and role tables."""
    return read_table(spark, data_dir, "released_employees"), read_table(
        spark, data_dir, "released_roles"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's Parquet files as they are added, splitting any backlog into size-limited micro-batches."""
    table_path(spark, data_dir, name)
    # The file source accepts only directories or globs; a single-name glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path_glob)
    )


def stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files, repartitioning for parallelism only if the table is small at startup."""
    deliveries_df = stream_table(spark, data_dir, "source_files")
    is_small = is_small_scan(read_table(spark, data_dir, "source_files"))
    return (
        deliveries_df.repartition(shuffle_partitions(spark))
        if is_small
        else deliveries_df
    )
