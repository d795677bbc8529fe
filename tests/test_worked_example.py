"""Tests on a ten-employee payroll with hand-calculated expected values."""

from decimal import Decimal

import pytest

from paygrain import grains
from paygrain.analysis import concentration, distribution, pay_by_role
from paygrain.operators.staging import checkpoint
from tests.tables import make_df, collect_sorted_rows

PAYROLL = [
    ("COACH", "$999.99"),
    ("AIDE; SECRETARY 260", "$52,000.00"),
    (" TEACHER ", " $80,000.01"),
    ("ADMIN; DIRECTOR", "$200,000.00"),
    ("TEACHER-0; COACH", "$5,000.00"),
    ("GUIDANCE 200", "$120,000.00"),
    ("MECHANIC", "$25,000.00"),
    ("COACH", "$999.99"),
    ("SUBSTITUTE;AIDE ; COOK", "$20,000.00"),
    ("TEACHER", "$100,000.00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    payroll_df = make_df(spark, "position_text string, gross_text string", PAYROLL)
    employees_df = grains.with_employee_ids(grains.get_employees(payroll_df))
    roles_df = checkpoint(
        grains.explode_roles(employees_df).select(*grains.ROLE_COLUMNS)
    )
    return checkpoint(grains.gold_employees(employees_df, roles_df)), roles_df


def test_gold_employees_orders_ids_by_pay_and_preserves_duplicates(tables):
    gold_rows = collect_sorted_rows(tables[0])
    assert gold_rows[3:5] == [
        (4, "TEACHER", None, Decimal("80000.01")),
        (5, "AIDE; SECRETARY 260", 260, 52_000),
    ]
    assert gold_rows[8:] == [
        (9, "COACH", None, Decimal("999.99")),
        (10, "COACH", None, Decimal("999.99")),
    ]


def test_pay_thresholds_classify_boundary_values(tables):
    assert collect_sorted_rows(distribution.pay_thresholds_and_tail(tables[0])) == [
        (2, 4, 3, 1, 200_000, 38_500.0, 38_500)
    ]


def test_top_25_percent_cutoff_uses_lower_rank_when_equidistant(tables):
    concentration_rows = collect_sorted_rows(
        concentration.concentration_marks(tables[0])
    )
    assert concentration_rows == [
        (25, 2, pytest.approx(52.980133)),
        (50, 5, pytest.approx(91.390732)),
    ]


def test_pay_by_role_count_and_contract_day_rate(tables):
    assert collect_sorted_rows(pay_by_role.pay_by_role_count(*tables)) == [
        (1, 6, 52_500.005),
        (2, 3, 52_000),
        (3, 1, 20_000),
    ]
    assert collect_sorted_rows(pay_by_role.contract_day_rate(*tables)) == [
        (200, "GUIDANCE", 1, 120_000, 600, True),
        (260, "SECRETARY", 1, 52_000, 200, False),
    ]
