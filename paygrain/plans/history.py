"""Citable version history (SCD Type 2) of each release, with each version's validity period and employee rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrain.grains import RELEASE_KEYS
from paygrain.operators.numbering import number_rows, with_neighbour
from paygrain.operators.skew import find_hot_groups
from paygrain.operators.staging import stage_to_parquet
from paygrain.sources import files
from paygrain.sources.deliveries import (
    VERSION_ORDER,
    deduplicate_files,
    explode_employees,
    get_valid_files,
)

HISTORY = "history"
VERSION_EMPLOYEES = "version_employees"


def with_content_hash(valid_files: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest` of each file's sorted `people`, ignoring record order, padding and amount formatting."""
    return valid_files.withColumn(
        "digest", F.sha2(F.to_json(F.sort_array("people")), 256)
    )


def versions(hashed_files: DataFrame) -> DataFrame:
    """Return one row per version. A file starts a version if its content differs from the release's previous file."""
    hot_groups = find_hot_groups(hashed_files, RELEASE_KEYS)
    file_metadata = hashed_files.select(
        *RELEASE_KEYS, *VERSION_ORDER, "record_count", "digest"
    )
    with_previous = with_neighbour(
        file_metadata,
        RELEASE_KEYS,
        VERSION_ORDER,
        "digest",
        -1,
        "digest_before",
        hot_groups,
    )
    changes = with_previous.filter(~F.col("digest").eqNullSafe(F.col("digest_before")))
    numbered = number_rows(
        changes, RELEASE_KEYS, VERSION_ORDER, "version_no", hot_groups
    )
    return with_neighbour(
        numbered, RELEASE_KEYS, VERSION_ORDER, "received_at", 1, "valid_to", hot_groups
    ).select(
        *RELEASE_KEYS,
        F.col("version_no").cast("int"),
        "file_id",
        F.col("record_count").alias("employees"),
        F.col("received_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def write_history(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the history table and every version's employee rows in `output_dir`, and return the history.

    A late-arriving file can fall between two versions and renumber later ones, so the history is always fully rebuilt.
    """
    hashed_files = stage_to_parquet(
        with_content_hash(get_valid_files(deduplicate_files(deliveries)))
    )
    history = files.write_parquet(versions(hashed_files), output_dir, HISTORY)
    version_files = hashed_files.join(
        history.select("file_id", "version_no"), "file_id"
    ).sortWithinPartitions(*RELEASE_KEYS)
    files.write_parquet(
        explode_employees(version_files, *RELEASE_KEYS, "version_no"),
        output_dir,
        VERSION_EMPLOYEES,
    )
    return history


def read_version(
    spark: SparkSession,
    history_dir: str,
    district_id: int,
    pay_year: int,
    version_no: int,
) -> DataFrame:
    """Read the employee rows of one stored version."""
    df = spark.read.parquet(
        files.require_path(
            spark, f"{history_dir}/{VERSION_EMPLOYEES}", "the version history"
        )
    )
    return df.filter(
        (df.district_id == district_id)
        & (df.pay_year == pay_year)
        & (df.version_no == version_no)
    )
