"""Tests that releases are replaced, merged, versioned and published atomically across failures and reruns."""

import json

import pytest
from paygrain.plans import history
from paygrain.plans.releases import ReleaseStore, run_annual_refresh
from paygrain.sources.keyed_store import KeyedStore
from tests.tables import day, make_df, collect_sorted_rows

LISTING = [
    (1, 2024, "COOK; AIDE", "$10"),
    (1, 2024, "COOK", "$20"),
    (2, 2024, "NURSE;AIDE", "$30"),
    (2, 2024, "X", "N/A"),
]


def make_delivery(
    file_id: int, district_id: int, received_day: int, csv_rows: str
) -> tuple:
    return file_id, district_id, 2024, day(received_day), f"Position,Gross\n{csv_rows}"


@pytest.fixture
def stop_before_next_commit(monkeypatch):
    def inject_failure():
        def fail_commit(*_):
            monkeypatch.undo()
            raise InterruptedError

        monkeypatch.setattr(KeyedStore, "commit", fail_commit)
        return pytest.raises(InterruptedError)

    return inject_failure


def test_rebuilding_one_release_leaves_others_unchanged(spark, tmp_path):
    releases = ReleaseStore(spark, tmp_path)
    releases.build(make_df(spark, "payroll_listing", LISTING))
    assert collect_sorted_rows(releases.read("rejected")) == [LISTING[3]]

    corrected_df = make_df(
        spark,
        "payroll_listing",
        [(1, 2024, "IGNORED", "$1"), (2, 2024, "DEAN 200", "$5")],
    )
    releases.build(corrected_df, only=[(2, 2024)])
    assert collect_sorted_rows(
        releases.read("roles").select("district_id", "employee_id", "role")
    ) == [
        (1, 1, "COOK"),
        (1, 2, "AIDE"),
        (1, 2, "COOK"),
        (2, 1, "DEAN 200"),
    ]
    assert releases.read().count() == 3 and releases.read("rejected").isEmpty()


def test_merge_is_atomic_idempotent_and_order_independent(
    spark, tmp_path, stop_before_next_commit
):
    listing_df = make_df(spark, "payroll_listing", LISTING)
    releases = ReleaseStore(spark, tmp_path)
    newer_df = make_df(
        spark,
        "source_files",
        [make_delivery(8, 1, 5, "NEW,1\nNEW,1"), make_delivery(9, 2, 9, "BAD,N/A")],
    )
    late_deliveries = [
        make_delivery(7, 1, 5, "TIE,2"),
        make_delivery(20, 1, 1, "OLD,3"),
        make_delivery(3, 3, 1, "A,"),
    ]
    older_df = make_df(spark, "source_files", late_deliveries)

    def read_stored_rows():
        return collect_sorted_rows(
            releases.read().select("district_id", "employee_id", "positions", "file_id")
        )

    releases.build(listing_df)
    initial_rows = read_stored_rows()
    with stop_before_next_commit():
        run_annual_refresh(releases, listing_df, newer_df)
    assert read_stored_rows() == initial_rows

    for deliveries_df in (newer_df, older_df, newer_df):
        run_annual_refresh(releases, listing_df, deliveries_df)
    assert read_stored_rows() == [
        (1, 1, "NEW", 8),
        (1, 2, "NEW", 8),
        (2, 1, "NURSE;AIDE", None),
        (3, 1, "A", 3),
    ]
    assert len(releases.store.batches()) == 3


def test_historical_versions_remain_readable(spark, tmp_path):
    versions = [
        make_delivery(1, 1, 1, "A,1\nB,2"),
        make_delivery(2, 1, 2, " B ,$2.00\nA,1"),
        make_delivery(3, 1, 3, "A,9"),
    ]
    history_df = history.write_history(
        make_df(spark, "source_files", versions), tmp_path
    )
    assert collect_sorted_rows(
        history_df.select("version_no", "file_id", "is_current")
    ) == [(1, 1, False), (2, 3, True)]
    first_version_df = history.read_version(spark, tmp_path, 1, 2024, 1)
    assert collect_sorted_rows(
        first_version_df.select("employee_id", "positions", "gross_pay")
    ) == [(1, "B", 2), (2, "A", 1)]
