"""Incremental, exactly-once processing of delivered files into employee and role rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paygrain.grains import RELEASE_KEYS, ROLE_COLUMNS, explode_roles
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import checkpoint, drop_staged_tables, stage_to_parquet
from paygrain.sources.deliveries import (
    VALID_STATUS,
    deduplicate_files,
    explode_employees,
    parse_files,
)
from paygrain.sources.keyed_store import AppendOnlyStore
from paygrain.streaming import sinks


class FileBuildStore:
    """Store for the `employees` and `roles` of each valid file and the status of each processed file.

    The index tracks processed files and is committed atomically with their rows. It therefore deduplicates both
    redelivered files and replayed micro-batches, so the streaming query itself can be stateless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = AppendOnlyStore(spark, folder, ["file_id"])

    def follow(
        self, deliveries_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that ingests delivered files into the store."""
        return sinks.start(deliveries_df, self.store, self.add, trigger_interval)

    def add(self, deliveries_df: DataFrame) -> None:
        """Ingest the unprocessed files in a batch, treating each as a separate payroll."""
        if self.store.is_empty():
            self._build(deduplicate_files(deliveries_df))
            return
        # Broadcast the batch's file IDs if there are few, so the large index is scanned but not shuffled.
        incoming_ids_df = stage_to_parquet(deliveries_df.select("file_id").distinct())
        processed_ids_df = lookup_join(
            self.store.index().select("file_id"),
            incoming_ids_df,
            ["file_id"],
            "left_semi",
        )
        self._build(
            deduplicate_files(deliveries_df).join(
                processed_ids_df, "file_id", "left_anti"
            )
        )
        drop_staged_tables(incoming_ids_df)

    def _build(self, new_files_df: DataFrame) -> None:
        index_columns = ("file_id", *RELEASE_KEYS, "received_at", "status")
        valid_records = F.when(F.col("status") == VALID_STATUS, F.col("people")).alias(
            "people"
        )
        parsed_df = checkpoint(
            parse_files(new_files_df).select(*index_columns, valid_records)
        )
        if not self.store.is_empty() and parsed_df.isEmpty():
            return
        employees_df = explode_employees(parsed_df, "file_id")
        roles_df = explode_roles(employees_df).select(
            "file_id", *ROLE_COLUMNS, "gross_pay"
        )
        self.store.upsert(
            parsed_df.select(*index_columns), employees=employees_df, roles=roles_df
        )

    def read(self, dataset: str) -> DataFrame:
        """Read the stored 'employees' or 'roles' dataset."""
        return self.store.read(dataset)

    def set_aside(self) -> DataFrame:
        """Return the rejected files, with the rejection reason in `status`."""
        return self.store.index().filter(F.col("status") != VALID_STATUS).drop("batch")
