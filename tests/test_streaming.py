"""Streams end with the batch answer, however their input is cut up, repeated or interrupted."""

import random

import pyarrow.parquet as pq
import pytest

from paygrain import plain_sql
from paygrain.streaming import queries, sinks
from paygrain.streaming.file_builds import FileBuildStore
from tests.comparing import assert_same_table, run_sql
from tests.tables import day, make_df, collect_sorted_rows


def delete_last_commit(output) -> None:
    """As if the job had died after writing its sink but before Spark noted the micro-batch as done."""
    commits = output / "_stream" / "commits"
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.stream_build_files, "source_files"),
        (queries.stream_current_releases, "source_files"),
        (queries.stream_weekly_arrivals, "source_files"),
        (queries.stream_primary_role_payroll, "payroll_listing"),
        (queries.stream_quality_monitor, "payroll_listing"),
    ],
)
def test_restarts_lose_and_double_nothing(
    spark, awkward_data, tmp_path, monkeypatch, configure, job, table
):
    monkeypatch.setattr(sinks, "COMPACT_AFTER_BATCHES", 2)
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    rows = pq.read_table(f"{awkward_data}/{table}.parquet")
    order = random.Random(2).sample(range(rows.num_rows), rows.num_rows)
    inbox = tmp_path / f"{table}.parquet"
    output = tmp_path / "output"
    inbox.mkdir()

    def deliver(third: int):
        pq.write_table(rows.take(order[third::3]), inbox / f"{third}.parquet")
        return job(spark, str(tmp_path), str(output))

    deliver(0)
    delete_last_commit(output)
    deliver(1)
    assert_same_table(
        deliver(2), run_sql(plain_sql.load_statements()[job.__name__], awkward_data)
    )


def test_unsound_files_are_set_aside_with_a_reason_and_no_file_is_built_twice(
    spark, tmp_path
):
    texts = ["Position,Gross\nCOOK,1", "Position,Gross\nCOOK,N/A", None]
    deliveries = make_df(
        spark,
        "source_files",
        [(i, 1, 2024, day(0), text) for i, text in enumerate(texts)],
    )
    builds = FileBuildStore(spark, tmp_path)
    builds.add(deliveries)
    builds.add(deliveries)
    assert builds.store.batches() == [1]
    assert collect_sorted_rows(builds.read("employees")) == [(0, 1, "COOK", 1)]
    assert collect_sorted_rows(builds.set_aside().select("file_id", "status")) == [
        (1, "malformed_pay"),
        (2, "empty"),
    ]
