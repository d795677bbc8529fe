"""Write jobs that read the tables in a data directory and return the data they persisted.

Each job writes to `output`, or to a new directory under the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from paygrain.grains import RELEASE_KEYS, ROLE_COLUMNS
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import new_scratch_path
from paygrain.plans import bronze, history, manifest_refresh, releases, reports
from paygrain.sources.tables import read_listing, read_released, read_table, table_path


def land_bronze(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the delivered CSV files as Parquet, keeping every column as a raw string."""
    landing = bronze.ingest_deliveries(
        read_table(spark, data_dir, "source_files"),
        output or new_scratch_path(spark, "bronze"),
        source=table_path(spark, data_dir, "source_files"),
    )
    return landing.records.drop("extra_columns")


def build_district_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the payroll releases for all districts and years in one run, assigning ids per release."""
    store = releases.ReleaseStore(spark, output or new_scratch_path(spark, "releases"))
    store.build(read_listing(spark, data_dir))
    return store.read().drop("file_id")


def annual_refresh_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge corrected and new yearly files into the stored employees, replacing whole releases."""
    store = releases.ReleaseStore(
        spark, output or new_scratch_path(spark, "merged"), employees_only=True
    )
    releases.run_annual_refresh(
        store,
        read_listing(spark, data_dir),
        read_table(spark, data_dir, "source_files"),
    )
    return store.read().select(
        *RELEASE_KEYS, "employee_id", "positions", "gross_pay", "file_id"
    )


def release_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a citable version history for each release, with each version's validity period."""
    deliveries = read_table(spark, data_dir, "source_files")
    return history.write_history(
        deliveries, output or new_scratch_path(spark, "history")
    )


def regenerate_manifests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regenerate the field lists of all pending manifests from file headers and current column descriptions."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("bundle_manifests", "bundle_files", "column_docs")
    )
    return manifest_refresh.regenerate_manifests(
        *tables, output or new_scratch_path(spark, "manifests")
    )
