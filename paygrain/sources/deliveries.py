"""CSV files delivered by districts, stored as a table with one whole file per row in `csv_text`.

Each file is one version of a release and may be redelivered under the same `file_id`. Because a file is a single
value, it is parsed, validated and sorted within its row, without shuffling its records across partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.functions import csv_text
from paygrain.functions.money import TOTAL_PAY_TYPE, is_malformed, parse_pay
from paygrain.functions.text import trim
from paygrain.grains import RELEASE_KEYS
from paygrain.operators.frames import with_materialized_columns
from paygrain.operators.sizing import repartition_if_small

VALID_STATUS = "sound"
VERSION_ORDER = ("received_at", "file_id")


def deduplicate_files(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by `file_id`. Each task drops its own duplicates before the shuffle."""
    return deliveries.dropDuplicates(["file_id"])


def parse_files(deliveries: DataFrame) -> DataFrame:
    """Add each file's `record_count`, `status` and `people`, an array of (positions, gross_pay).

    Statuses in order of precedence are 'empty', 'name_column', 'missing_column', 'broken_line',
    'malformed_pay' and 'sound' (valid). `people` is only meaningful for valid files.
    """
    lines = F.col("_lines")
    labels = F.col("labels")
    records = F.col("_records")

    def extract_column(index_column: str) -> Column:
        return F.transform(
            F.transform(records, lambda fields: F.get(fields, index_column)),
            csv_text.unquote,
        )

    files = repartition_if_small(deliveries)
    files = with_materialized_columns(
        files, _lines=F.coalesce(csv_text.split_lines(F.col("csv_text")), F.array())
    )
    files = with_materialized_columns(
        files, labels=csv_text.parse_header_labels(F.get(lines, 0))
    )
    files = with_materialized_columns(
        files,
        _records=F.transform(F.slice(lines, 2, F.size(lines)), csv_text.split_fields),
        _position_at=csv_text.label_index(labels, csv_text.POSITION_LABEL),
        _gross_at=csv_text.label_index(labels, csv_text.GROSS_LABEL),
    )
    files = with_materialized_columns(files, _gross=extract_column("_gross_at"))
    files = with_materialized_columns(files, gross_pay=F.transform("_gross", parse_pay))
    status = (
        F.when(F.size(records) == 0, "empty")
        .when(csv_text.has_name_columns(labels), "name_column")
        .when(csv_text.lacks_pay_columns(labels), "missing_column")
        .when(
            F.exists(
                records, lambda fields: csv_text.is_malformed_record(fields, labels)
            ),
            "broken_line",
        )
        .when(
            F.array_contains(F.zip_with("_gross", "gross_pay", is_malformed), True),
            "malformed_pay",
        )
        .otherwise(VALID_STATUS)
    )
    positions = F.transform(extract_column("_position_at"), trim).alias("positions")
    return with_materialized_columns(files, status=status).select(
        *deliveries.columns,
        F.size(records).cast("bigint").alias("record_count"),
        "status",
        F.arrays_zip(positions, "gross_pay").alias("people"),
    )


def get_valid_files(deliveries: DataFrame) -> DataFrame:
    """Return the release keys, version, `record_count` and `people` of deliveries that pass strict validation."""
    valid_files = parse_files(deliveries).filter(F.col("status") == VALID_STATUS)
    return valid_files.select(*RELEASE_KEYS, *VERSION_ORDER, "record_count", "people")


def latest_per_release(files: DataFrame) -> DataFrame:
    """Return each release's latest file by `received_at`, then `file_id`. Supports streaming and ignores duplicates."""
    payload = F.struct(*(name for name in files.columns if name not in RELEASE_KEYS))
    latest = F.max_by(payload, F.struct(*VERSION_ORDER))
    return (
        files.groupBy(*RELEASE_KEYS)
        .agg(latest.alias("_latest"))
        .select(*RELEASE_KEYS, "_latest.*")
    )


def sort_employees(employees: Column) -> Column:
    """Sort a file's employee array by pay descending, then positions, with nulls last in both."""

    def sort_key(employee: Column) -> Column:
        pay = employee["gross_pay"]
        positions = employee["positions"]
        return F.struct(
            pay.isNull(), -pay, positions.isNull(), employee.alias("person")
        )

    return F.sort_array(F.transform(employees, sort_key))["person"]


def total_pay(employees: Column) -> Column:
    """Sum a file's non-null gross pay values, returning null if there are none."""
    return F.aggregate(
        F.array_compact(employees["gross_pay"]),
        F.lit(None).cast(TOTAL_PAY_TYPE),
        lambda total, pay: F.coalesce(total + pay, pay).cast(TOTAL_PAY_TYPE),
    )


def explode_employees(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode parsed files into one row per employee, assigning ids per file and keeping `passthrough_columns`."""
    return files.select(
        *passthrough_columns,
        F.posexplode(sort_employees(F.col("people"))).alias("_index", "_person"),
    ).select(
        *passthrough_columns,
        (F.col("_index") + 1).cast("bigint").alias("employee_id"),
        "_person.*",
    )
