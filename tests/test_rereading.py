"""Tests that jobs limit table scans without changing their results. All rows and defects are synthetic."""

import uuid
from collections.abc import Callable
from decimal import Decimal

import pytest

from paygrain.analysis import distribution
from paygrain.operators import runs
from paygrain.operators.quantiles import summarise
from paygrain.sources import files
from tests.tables import make_df, collect_sorted_rows


def measure_rows_read(spark, action: Callable[[], object]) -> tuple[object, int]:
    """Run `action` and return its result and the total number of input records read by its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert stages
    return result, sum(stage.inputRecords() for stage in stages)


def test_median_of_sorted_table_requires_about_one_scan(spark, tmp_path):
    pay_df = spark.range(200_000, numPartitions=2).selectExpr(
        "CAST(id + 500 AS decimal(12,2)) AS gross_pay"
    )
    parquet_df = files.write_parquet(pay_df, tmp_path, "pay")
    summary, rows_read = measure_rows_read(
        spark, lambda: summarise(parquet_df, [], "gross_pay").first()
    )
    assert summary.median == Decimal("100499.5") and rows_read < 1.3 * 200_000


@pytest.mark.parametrize("max_ranges", [1, runs.MAX_SCAN_RANGES])
def test_medians_of_few_groups_handle_null_keys_null_pay_and_duplicates(
    spark, monkeypatch, max_ranges
):
    monkeypatch.setattr(runs, "MAX_SCAN_RANGES", max_ranges)
    pay_by_role = {
        None: [-5, 2000, None],
        "A": [None, None],
        "B": [7, 7, 7, 2000],
        "C": [-5, 6, 8, 9000],
    }
    df = make_df(
        spark,
        "role string, gross_pay decimal(12,2)",
        [(role, pay) for role in pay_by_role for pay in pay_by_role[role]],
    )
    summary = summarise(df, ["role"], "gross_pay", few_groups=True).collect()
    actual = {row.role: (row.row_count, row.median) for row in summary}
    assert actual == {None: (3, 997.5), "A": (2, None), "B": (4, 7), "C": (4, 7)}


def test_describe_gold_computes_all_stddevs_in_one_scan(spark):
    columns = (
        "id div 2 * 3 AS employee_id",
        "int(NULL) AS contract_days",
        "if(id = 0, 7.50, NULL) AS gross_pay",
    )
    gold_df = spark.range(4).selectExpr(*columns)
    stats, rows_read = measure_rows_read(
        spark, lambda: collect_sorted_rows(distribution.describe_gold(gold_df))
    )
    assert stats == [
        ("contract_days", 0, *[None] * 7),
        ("employee_id", 4, 1.5, pytest.approx(3**0.5), 0, 0, 1.5, 3, 3),
        ("gross_pay", 1, 7.5, None, *[7.5] * 5),
    ]
    assert rows_read <= 5 * 4


@pytest.mark.parametrize(("groups", "is_filtered"), [(3, True), (20, False)])
def test_range_filters_are_pushed_down_only_for_few_ranges(
    spark, tmp_path, groups, is_filtered
):
    df = files.write_parquet(
        spark.range(groups).selectExpr("id AS role", "id * 5000 AS gross_pay"),
        tmp_path,
        "pay",
    )
    plan = (
        summarise(df, ["role"], "gross_pay", few_groups=True)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert ("GreaterThanOrEqual(gross_pay" in plan) == is_filtered
