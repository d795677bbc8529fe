"""Storage for all districts' yearly payroll releases. Each release has its own ids and is independently replaceable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrain import grains
from paygrain.functions.roles import contract_days, role_count
from paygrain.grains import RELEASE_KEYS
from paygrain.operators.frames import create_small_dataframe
from paygrain.operators.joins import lookup_join
from paygrain.operators.sizing import fits_broadcast
from paygrain.operators.skew import ALL_GROUPS_HOT, HotGroups, find_hot_groups
from paygrain.operators.staging import checkpoint, run_concurrently
from paygrain.sources import files
from paygrain.sources.deliveries import (
    VERSION_ORDER,
    explode_employees,
    latest_per_release,
    get_valid_files,
)
from paygrain.sources.keyed_store import INDEX, KeyedStore
from paygrain.sources.tables import SCHEMAS


def number_employees_per_release(
    listing: DataFrame,
    only: DataFrame | None = None,
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Assign employee ids starting at 1 in each release, optionally filtering to the release keys in `only`.

    Keys in `only` must be unique. Pass `hot_groups`, if already known, to skip the skew detection pass.
    """
    hot_groups = hot_groups or find_hot_groups(listing, RELEASE_KEYS)
    if only is None:
        return _number_employees(listing, hot_groups)
    selected_keys = only.select(*RELEASE_KEYS)
    if hot_groups.listed is None:
        return _number_employees(
            _filter_to_releases(selected_keys, listing), hot_groups
        )
    selected_hot_groups = HotGroups(hot_groups.split(selected_keys)[1].toArrow())
    if fits_broadcast(selected_keys):
        return _number_employees(
            _filter_to_releases(selected_keys, listing), selected_hot_groups
        )

    # Filter small releases after assigning ids so that the join reuses the same shuffle and sort.
    no_hot_groups = HotGroups(hot_groups.listed.slice(length=0))
    small_release_employees = _number_employees(
        hot_groups.split(listing)[0], no_hot_groups
    ).join(selected_keys, list(RELEASE_KEYS))
    if selected_hot_groups.is_empty:
        return small_release_employees
    hot_rows = _filter_to_releases(
        listing.sparkSession.createDataFrame(selected_hot_groups.listed), listing
    )
    return small_release_employees.unionByName(
        _number_employees(hot_rows, ALL_GROUPS_HOT)
    )


def _number_employees(listing: DataFrame, hot_groups: HotGroups) -> DataFrame:
    return grains.with_employee_ids(
        grains.get_employees(listing), RELEASE_KEYS, hot_groups
    )


def _filter_to_releases(releases: DataFrame, listing: DataFrame) -> DataFrame:
    return lookup_join(listing, releases, RELEASE_KEYS, "left_semi")


def build_release_roles(employees: DataFrame) -> DataFrame:
    """Explode employees with per-release ids into one row per role."""
    return grains.explode_roles(employees).select(*RELEASE_KEYS, *grains.ROLE_COLUMNS)


class ReleaseStore:
    """Store for the `employees`, `roles` and `rejected` datasets of all releases.

    A release is always replaced in full across all datasets at once, because ids are ranks and cannot serve as
    row-level merge keys. With `employees_only`, the store keeps only that dataset and must always use that flag.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, employees_only: bool = False
    ):
        self.spark = spark
        self.store = KeyedStore(spark, store_dir, RELEASE_KEYS)
        self.employees_only = employees_only

    def is_empty(self) -> bool:
        """Return True if nothing has been stored yet."""
        return self.store.is_empty()

    def read(self, dataset: str = "employees") -> DataFrame:
        """Read the current rows of `dataset` for every release."""
        return self.store.read(dataset)

    def build(
        self, listing: DataFrame, only: Sequence[tuple[int, int]] | None = None
    ) -> None:
        """Build the listing's releases, or `only` the given (district_id, pay_year) keys, leaving others unchanged."""
        if only is not None:
            key_rows = (dict(zip(RELEASE_KEYS, key)) for key in only)
            selected_keys = create_small_dataframe(
                self.spark, key_rows, "district_id bigint, pay_year int"
            )
            listing = lookup_join(listing, selected_keys, RELEASE_KEYS, "left_semi")
        null_version_columns = {
            "file_id": F.lit(None).cast("bigint"),
            "received_at": F.lit(None).cast("timestamp"),
        }
        self._replace(
            index=listing.select(*RELEASE_KEYS)
            .distinct()
            .withColumns(null_version_columns),
            numbered=number_employees_per_release(listing).withColumns(
                null_version_columns
            ),
            rejected=grains.get_malformed_rows(listing),
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert each release from its latest valid file, unless that version or a newer one is already stored."""
        latest_files = latest_per_release(get_valid_files(deliveries))
        if not self.is_empty():
            versioned_releases = self.store.index().filter(F.col("file_id").isNotNull())
            stored_versions = versioned_releases.select(
                *RELEASE_KEYS, F.struct(*VERSION_ORDER).alias("stored")
            )
            is_newer = F.col("stored").isNull() | (
                F.struct(*VERSION_ORDER) > F.col("stored")
            )
            latest_files = latest_files.join(
                stored_versions, list(RELEASE_KEYS), "left"
            ).filter(is_newer)
        updates = checkpoint(latest_files)
        if not updates.isEmpty():
            empty_rejected = create_small_dataframe(
                self.spark, [], SCHEMAS["payroll_listing"]
            )
            self._replace(
                updates,
                explode_employees(updates, *RELEASE_KEYS, "file_id"),
                empty_rejected,
            )

    def _replace(
        self, index: DataFrame, numbered: DataFrame, rejected: DataFrame
    ) -> None:
        batch = self.store.begin()
        batch_dir = self.store.batch_folder(batch)
        positions = F.col("positions")
        derived_columns = (
            role_count(positions).alias("n_roles"),
            contract_days(positions).alias("contract_days"),
        )
        employees = numbered.select(
            *RELEASE_KEYS,
            "employee_id",
            "positions",
            *derived_columns,
            "gross_pay",
            "file_id"
        )

        def write_employees_and_roles() -> None:
            stored_employees = files.write_parquet(employees, batch_dir, "employees")
            if not self.employees_only:
                files.write_parquet(
                    build_release_roles(stored_employees), batch_dir, "roles"
                )

        def write_index_and_rejected() -> None:
            files.write_parquet(
                index.select(*RELEASE_KEYS, *VERSION_ORDER), batch_dir, INDEX
            )
            if not self.employees_only:
                files.write_parquet(
                    rejected.select(*RELEASE_KEYS, "position_text", "gross_text"),
                    batch_dir,
                    "rejected",
                )

        run_concurrently(
            self.spark, write_employees_and_roles, write_index_and_rejected
        )
        self.store.commit(batch)


def run_annual_refresh(
    store: ReleaseStore, listing: DataFrame, deliveries: DataFrame
) -> None:
    """Initialize the store from the listing if empty, then merge deliveries. Safe to rerun after an interruption."""
    if store.is_empty():
        store.build(listing)
    store.merge(deliveries)
