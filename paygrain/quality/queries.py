"""Data quality checks that run on the tables in a data directory.

Checks that persist results write to `output`, or to a new directory under the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from paygrain.grains import get_employees
from paygrain.operators.staging import checkpoint, new_scratch_path
from paygrain.quality import intake, privacy, reconciliation
from paygrain.sources.tables import read_listing, read_released, read_table

# Default expected headcount for the released tables in the data directory.
RELEASED_HEADCOUNT = 4238


def source_file_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each delivered file's validation status under strict build rules and quarantine invalid files."""
    return intake.run_file_intake(
        read_table(spark, data_dir, "source_files"),
        output or new_scratch_path(spark, "intake"),
    )


def name_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal-name columns in the headers of source and export CSV files."""
    return intake.find_name_columns(
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "bundle_files"),
    )


def malformed_pay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pay strings in each release that would fail a strict build or parse to null."""
    return intake.malformed_pay_report(read_listing(spark, data_dir))


def strip_name_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write redacted copies of files with personal-name columns and return their contents as one row per cell."""
    output_dir = output or new_scratch_path(spark, "name-free")
    privacy.strip_name_columns(read_table(spark, data_dir, "source_files"), output_dir)
    return privacy.explode_csv_cells(privacy.read_copies(spark, output_dir))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees in each release who are uniquely identified by roles, or by roles and pay."""
    return privacy.reidentification_risk(get_employees(read_listing(spark, data_dir)))


def headcount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's published row count with its stated headcount."""
    employees = read_table(spark, data_dir, "released_employees")
    return reconciliation.reconcile_headcounts(
        employees, read_table(spark, data_dir, "districts")
    )


def grain_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the published employee and role tables."""
    return reconciliation.reconcile_grains(*read_released(spark, data_dir))
