"""Tests for comparisons across districts, years, versions and grains, using hand-computed expected values."""

import pytest
from paygrain.analysis import distribution
from tests.tables import day, make_df, collect_sorted_rows, write_tables

LISTING = [
    *((1, 2023, "TEACHER", pay) for pay in ("100", "300")),
    *((1, 2024, "TEACHER", pay) for pay in ("100", "200", "300", "400")),
    (2, 2023, "TEACHER", "100"),
    (2, 2024, "TEACHER; Coach.", "175"),
    *[(2, 2024, "COACH", "5")] * 5,
]
PEOPLE = [
    (1, "TEACHER", 100),
    (2, "TEACHER", 200),
    (3, "TEACHER; COACH; AIDE", 600),
    (7, "COOK 200", 100),
]
ROLES = [
    (1, 1, "TEACHER"),
    (2, 1, "TEACHER"),
    (3, 1, "TEACHER"),
    (3, 2, "COACH"),
    (3, 3, "AIDE"),
    (9, 1, "AIDE"),
]
TABLES = {
    "payroll_listing": LISTING,
    "source_files": [
        (1, 1, 2023, day(0), "Position,Gross\nTEACHER,$100.00\nTEACHER,350\nAIDE,20\n")
    ],
    "released_employees": [
        (employee_id, positions, None, pay, 1) for employee_id, positions, pay in PEOPLE
    ],
    "released_roles": [(*role, role[2], None, None) for role in ROLES]
    + [(7, 1, "CHEF 200", "CHEF", 200, None)],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hand-worked"), TABLES)


def test_describe_gold_handles_non_contiguous_ids(spark):
    employees_df = make_df(
        spark,
        "released_employees",
        [(employee_id, "A", None, 1, 1) for employee_id in (1, 2, 10, 5 * 10**10)],
    )
    stats_df = distribution.describe_gold(employees_df).filter(
        "column_name = 'employee_id'"
    )
    assert collect_sorted_rows(
        stats_df.select("n", "min_value", "p25", "p50", "max_value")
    ) == [(4, 1, 1.75, 6, 5e10)]
