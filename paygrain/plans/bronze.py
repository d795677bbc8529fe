"""Bronze layer: ingest district CSV files into Parquet as raw, uncleaned strings.

Each file is ingested in full or rejected with a reason. Malformed pay is accepted because bronze does not parse pay.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrain.functions import csv_text
from paygrain.grains import RELEASE_KEYS
from paygrain.operators.frames import with_materialized_columns
from paygrain.operators.sizing import repartition_if_small
from paygrain.operators.staging import run_concurrently, stage_to_parquet
from paygrain.sources import files
from paygrain.sources.csv_lines import file_lines, folder_headers
from paygrain.sources.deliveries import deduplicate_files

FILE_KEYS = ("file_id", *RELEASE_KEYS)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """The result of an ingestion: the stored records, the rejected files with their reasons, and the output size."""

    records: DataFrame
    refused: DataFrame
    rows: int
    bytes: int
    source: str
    target: str


def ingest_folder(spark: SparkSession, source: str, output_dir: str) -> IngestionResult:
    """Ingest or reject every file under `source`, including nested, empty and hidden files.

    `district_id=`, `pay_year=` and `file_id=` partition folders populate those columns. Without them, the release
    keys are null and the ID is a hash of the file path. A file with a rejected header is not read any further.
    A missing source folder raises an error.
    """

    def extract_partition_value(column: str, data_type: str) -> Column:
        return F.regexp_extract("name", f"(?:^|/){column}=([^/]*)/", 1).try_cast(
            data_type
        )

    listing = folder_headers(spark, source).withColumns(
        {
            "file_id": F.coalesce(
                extract_partition_value("file_id", "bigint"), F.xxhash64("path")
            ),
            "district_id": extract_partition_value("district_id", "bigint"),
            "pay_year": extract_partition_value("pay_year", "int"),
            "reason": _header_rejection_reason(),
        }
    )
    lines = file_lines(listing.filter(F.col("reason").isNull()), "path", "labels")
    malformed_files = (
        lines.filter(_is_malformed_line(F.col("line")))
        .select("path", F.lit("broken_line").alias("line_fault"))
        .distinct()
    )
    validated_files = stage_to_parquet(
        listing.join(malformed_files, "path", "left").withColumn(
            "reason", F.coalesce("reason", "line_fault")
        )
    )
    return _write_bronze(
        validated_files,
        file_lines(
            validated_files.filter(F.col("reason").isNull()), *FILE_KEYS, "labels"
        ),
        str(source),
        output_dir,
    )


def ingest_deliveries(
    deliveries: DataFrame, output_dir: str, source: str = "deliveries"
) -> IngestionResult:
    """Deduplicate and ingest the files in a delivery table. `source` identifies their origin in the report."""
    validated_files = stage_to_parquet(
        deduplicate_files(validate_deliveries(deliveries))
    ).withColumn("path", F.lit(None).cast("string"))
    accepted_files = repartition_if_small(
        validated_files.filter(F.col("reason").isNull())
    )
    lines = F.posexplode(csv_text.split_lines(F.col("csv_text"))).alias(
        "record_no", "line"
    )
    return _write_bronze(
        validated_files,
        accepted_files.select(*FILE_KEYS, "labels", lines),
        source,
        output_dir,
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Validate each row independently, adding `labels` and a rejection `reason`. Rejected rows get null `csv_text`."""
    text = F.col("csv_text")
    header = csv_text.header_line(F.col("csv_text"))
    with_labels = with_materialized_columns(
        deliveries, labels=F.when(header != "", csv_text.parse_header_labels(header))
    )
    reason = _header_rejection_reason().when(
        F.exists(csv_text.split_lines(text), _is_malformed_line), "broken_line"
    )
    accepted_text = F.when(F.col("reason").isNull(), text).alias("csv_text")
    return with_materialized_columns(with_labels, reason=reason).select(
        *FILE_KEYS, "labels", "reason", accepted_text
    )


def _header_rejection_reason() -> Column:
    labels = F.col("labels")
    return (
        F.when(labels.isNull(), "empty")
        .when(csv_text.has_name_columns(labels), "name_column")
        .when(csv_text.lacks_pay_columns(labels), "missing_column")
    )


def _is_malformed_line(line: Column) -> Column:
    return csv_text.is_malformed_record(csv_text.split_fields(line), F.col("labels"))


def _write_bronze(
    validated_files: DataFrame, accepted_lines: DataFrame, source: str, output_dir: str
) -> IngestionResult:
    """Overwrite `<output_dir>/bronze` and `<output_dir>/refused_files`."""
    spark = validated_files.sparkSession
    target = f"{output_dir}/bronze"
    rejections = validated_files.filter(F.col("reason").isNotNull()).select(
        *FILE_KEYS, "path", "reason"
    )
    records, rejected_files = run_concurrently(
        spark,
        lambda: files.write_parquet(
            parse_bronze_records(accepted_lines), output_dir, "bronze"
        ),
        lambda: files.write_parquet(rejections, output_dir, "refused_files"),
    )
    row_count = records.count()
    size_bytes = files.size_in_bytes(spark, target)
    log.info(
        "landed %d rows (%d bytes) from %s in %s", row_count, size_bytes, source, target
    )
    return IngestionResult(
        records, rejected_files, row_count, size_bytes, source, target
    )


def parse_bronze_records(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into records. Other columns vary by file and go into `extra_columns`, except personal names."""
    fields, labels = F.col("_fields"), F.col("labels")
    position_idx, gross_idx = (
        csv_text.label_index(labels, label)
        for label in (csv_text.POSITION_LABEL, csv_text.GROSS_LABEL)
    )

    def to_extra_column(field: Column, idx: Column) -> Column:
        entry = F.struct(
            labels[idx].alias("label"), csv_text.unquote(field).alias("text")
        )
        return F.when(
            (idx != position_idx)
            & (idx != gross_idx)
            & ~labels[idx].isin(*csv_text.NAME_LABELS),
            entry,
        )

    records = with_materialized_columns(
        lines.filter(F.col("record_no") > 0),
        _fields=csv_text.split_fields(F.col("line")),
    )
    return records.select(
        "file_id",
        F.col("record_no").cast("bigint"),
        *RELEASE_KEYS,
        csv_text.unquote(F.get(fields, position_idx)).alias("position_text"),
        csv_text.unquote(F.get(fields, gross_idx)).alias("gross_text"),
        F.when(
            F.size(fields) > 2, F.array_compact(F.transform(fields, to_extra_column))
        ).alias("extra_columns"),
    )
