"""Privacy controls for public payroll data: removing name columns and measuring re-identification risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrain.functions import csv_text
from paygrain.functions.money import percent
from paygrain.grains import RELEASE_KEYS
from paygrain.operators.frames import with_materialized_columns
from paygrain.operators.sizing import shuffle_partitions
from paygrain.operators.staging import checkpoint
from paygrain.sources.deliveries import deduplicate_files
from paygrain.sources.files import write_parquet


def without_name_columns(deliveries: DataFrame) -> DataFrame:
    """Return one row per file that has personal-name columns, with those columns removed from `csv_text`.

    The text is null if the file has a malformed line, since a name could then appear in any field. Names are
    removed in the scan stage, so they are never shuffled or checkpointed.
    """
    text = F.col("csv_text")
    labels = F.col("_labels")
    lines = F.col("_lines")
    with_labels = with_materialized_columns(
        deliveries, _labels=csv_text.parse_header_labels(csv_text.header_line(text))
    )
    files_with_names = with_materialized_columns(
        with_labels.filter(csv_text.has_name_columns(labels)),
        _lines=F.transform(csv_text.split_lines(text), csv_text.split_fields),
    )
    redacted_lines = F.transform(
        lines,
        lambda fields: csv_text.join_fields(
            F.filter(fields, lambda _, i: ~labels[i].isin(*csv_text.NAME_LABELS))
        ),
    )
    is_well_formed = ~F.exists(
        lines, lambda fields: csv_text.is_malformed_record(fields, labels)
    )
    redacted_files = files_with_names.withColumn(
        "csv_text", F.when(is_well_formed, F.array_join(redacted_lines, "\n"))
    )
    return deduplicate_files(redacted_files.select(*deliveries.columns))


def strip_name_columns(deliveries: DataFrame, output_dir: str) -> None:
    """Write a redacted CSV copy of each file with personal-name columns to `<output_dir>/copies/file_id=N`.

    Malformed files that cannot be redacted are listed, without their text, in `<output_dir>/too_broken`.
    """
    redacted_files = checkpoint(without_name_columns(deliveries))
    copies = redacted_files.filter(F.col("csv_text").isNotNull()).select(
        "file_id", "csv_text"
    )
    writer = copies.repartition(
        shuffle_partitions(deliveries.sparkSession), "file_id"
    ).write.partitionBy("file_id")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
        f"{output_dir}/copies"
    )
    write_parquet(
        redacted_files.filter(F.col("csv_text").isNull()).drop("csv_text"),
        output_dir,
        "too_broken",
    )


def read_copies(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the redacted copies written by `strip_name_columns` as (file_id, csv_text)."""
    file_id = F.regexp_extract(
        "_metadata.file_path", r"/file_id=(-?[0-9]+)/[^/]*\z", 1
    ).cast("bigint")
    copies = spark.read.text(
        f"{output_dir}/copies", wholetext=True, recursiveFileLookup=True
    )
    return copies.select(file_id.alias("file_id"), F.col("value").alias("csv_text"))


def explode_csv_cells(csv_files: DataFrame) -> DataFrame:
    """Explode each file into one row per cell with its header and value, unquoted but otherwise unchanged."""
    lines = F.col("lines")
    with_lines = with_materialized_columns(
        csv_files, lines=csv_text.split_lines(F.col("csv_text"))
    )
    records = with_materialized_columns(
        with_lines, header=csv_text.split_fields(F.get(lines, 0))
    ).select(
        "file_id",
        "header",
        F.posexplode(F.slice(lines, 2, F.size(lines))).alias("record", "line"),
    )
    cells = records.select(
        "*", F.posexplode(csv_text.split_fields(F.col("line"))).alias("column", "field")
    )
    return cells.select(
        "file_id",
        (F.col("record") + 1).cast("bigint").alias("record_no"),
        (F.col("column") + 1).alias("column_no"),
        csv_text.unquote(F.get("header", "column")).alias("header_text"),
        csv_text.unquote(F.col("field")).alias("field_text"),
    )


def reidentification_risk(employees: DataFrame) -> DataFrame:
    """Count the employees in each release who are uniquely identified by positions, or by positions and pay.

    An employee with a unique role, such as a district's superintendent, is identifiable even without a name.
    """
    by_positions_and_pay = employees.groupBy(
        *RELEASE_KEYS, "positions", "gross_pay"
    ).agg(F.count("*").alias("people"))
    by_positions = by_positions_and_pay.groupBy(*RELEASE_KEYS, "positions").agg(
        F.sum("people").alias("people"),
        F.count_if(F.col("people") == 1).alias("unique_by_pay"),
    )
    by_release = by_positions.groupBy(*RELEASE_KEYS).agg(
        F.sum("people").alias("employees"),
        F.count_if(F.col("people") == 1).alias("unique_by_positions"),
        F.sum("unique_by_pay").alias("unique_by_positions_and_pay"),
    )
    return by_release.withColumn(
        "pct_unique", percent(F.col("unique_by_positions"), F.col("employees"))
    )
