"""Pre-build validation of raw input: delivered files, headers and pay strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.functions import csv_text
from paygrain.functions.money import parse_pay, why_unparsed
from paygrain.grains import RELEASE_KEYS
from paygrain.operators.joins import lookup_join
from paygrain.sources.deliveries import (
    VALID_STATUS,
    deduplicate_files,
    parse_files,
    total_pay,
)
from paygrain.sources.files import write_parquet


def validate_files(deliveries: DataFrame) -> DataFrame:
    """Return one row per file with its delivery count, status, record count and, if valid, total pay.

    Files are deduplicated after validation, so a large table shuffles only the results and not the CSV text.
    """
    validated = parse_files(deliveries).select(
        "file_id",
        *RELEASE_KEYS,
        "status",
        F.col("record_count").alias("records"),
        F.when(F.col("status") == VALID_STATUS, total_pay(F.col("people"))).alias(
            "total_pay"
        ),
    )
    delivery_counts = validated.groupBy(*validated.columns).agg(
        F.count("*").alias("deliveries")
    )
    return delivery_counts.select(
        "file_id", *RELEASE_KEYS, "deliveries", "status", "records", "total_pay"
    )


def run_file_intake(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Write validation results to `<output_dir>/verdicts` and invalid files to `<output_dir>/quarantine`.

    A quarantined file's text is retained only if its header is parseable and has no personal-name columns.
    """
    validation_results = write_parquet(
        validate_files(deliveries), output_dir, "verdicts"
    )
    invalid_files = validation_results.filter(F.col("status") != VALID_STATUS).select(
        "file_id", "status"
    )
    labels = _parse_header_labels(F.col("csv_text"))
    safe_text = F.when(
        (F.size(labels) > 0) & ~csv_text.has_name_columns(labels), F.col("csv_text")
    )
    quarantined = lookup_join(
        deliveries.withColumn("csv_text", safe_text), invalid_files, ["file_id"]
    )
    write_parquet(deduplicate_files(quarantined), output_dir, "quarantine")
    return validation_results


def _parse_header_labels(text: Column) -> Column:
    return csv_text.parse_header_labels(csv_text.header_line(text))


def export_header_labels() -> Column:
    """Return the header labels of a bundle file, or null for non-CSV files."""
    return F.when(
        F.col("file_name").endswith(".csv"), _parse_header_labels(F.col("first_line"))
    )


def find_name_columns(deliveries: DataFrame, bundle_files: DataFrame) -> DataFrame:
    """Return (origin, owner_id, file_name, label) for every personal-name column in a source or export file."""
    sources = deliveries.select(
        F.lit("source").alias("origin"),
        F.col("file_id").alias("owner_id"),
        F.lit("").alias("file_name"),
        F.explode(
            csv_text.find_name_labels(_parse_header_labels(F.col("csv_text")))
        ).alias("label"),
    )
    exports = bundle_files.select(
        F.lit("export").alias("origin"),
        F.col("bundle_id").alias("owner_id"),
        "file_name",
        F.explode(csv_text.find_name_labels(export_header_labels())).alias("label"),
    )
    return sources.distinct().unionByName(exports)


def malformed_pay_report(listing: DataFrame) -> DataFrame:
    """Return the pay strings that parse to null in each release, with the reason and row count."""
    gross_text = F.col("gross_text")
    return (
        listing.filter(parse_pay(gross_text).isNull())
        .groupBy(*RELEASE_KEYS, F.coalesce(gross_text, F.lit("")).alias("gross_text"))
        .agg(F.count("*").alias("row_count"))
        .select(
            *RELEASE_KEYS,
            "gross_text",
            why_unparsed(gross_text).alias("reason"),
            "row_count",
        )
    )
