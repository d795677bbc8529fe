"""Tests that approximate analyses stay within their error bounds when compared with exact results."""

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pytest

from paygrain.analysis import approximate, queries
from paygrain.grains import get_employees
from paygrain.sources.tables import read_listing
from tests.comparing import sql_rows
from tests.tables import collect_sorted_rows


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_error(spark, data):
    groups = sql_rows(
        "SELECT pay_year, primary_role, list(gross_pay ORDER BY gross_pay) AS pays "
        "FROM listed_primaries WHERE gross_pay IS NOT NULL GROUP BY ALL ORDER BY ALL",
        data,
    )
    estimates = collect_sorted_rows(queries.approx_role_pay_quantiles(spark, data))
    for group, (*key, n, p25, p50, p75, p99) in zip(groups, estimates, strict=True):
        amounts = group["pays"]
        assert (*key, n) == (group["pay_year"], group["primary_role"], len(amounts))
        assert p25 <= p50 <= p75 <= p99
        for quantile, estimate in ((0.25, p25), (0.5, p50), (0.75, p75), (0.99, p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data):
    exact_rows = sql_rows(
        """
        SELECT pay_year, count(role) AS role_rows, count(DISTINCT role), count(DISTINCT positions),
               (SELECT count(DISTINCT role) FROM listed_roles earlier WHERE earlier.pay_year <= years.pay_year)
        FROM (SELECT DISTINCT pay_year FROM listed_employees) years LEFT JOIN listed_roles USING (pay_year)
        GROUP BY pay_year ORDER BY pay_year
        """,
        data,
    )
    for exact_row, estimate in zip(
        exact_rows,
        collect_sorted_rows(queries.approx_distinct_roles(spark, data)),
        strict=True,
    ):
        expected = tuple(exact_row.values())
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_incremental_distinct_counts_match_full_recompute(spark, small_data, tmp_path):
    employees_df = get_employees(read_listing(spark, small_data))
    approximate.estimate_distinct_roles(employees_df.where("pay_year < 2024"), tmp_path)
    incremental_df = approximate.estimate_distinct_roles(
        employees_df.where("pay_year = 2024"), tmp_path
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        queries.approx_distinct_roles(spark, small_data)
    )


def assert_frequency_estimates(
    estimates: list[tuple], exact_counts: dict[str, int]
) -> None:
    num_employees = sum(exact_counts.values())
    assert {
        positions for positions, n in exact_counts.items() if n >= 0.002 * num_employees
    } <= {row[0] for row in estimates}
    for positions, estimate, total in estimates:
        assert total == num_employees
        assert exact_counts[positions] >= 0.001 * num_employees
        assert abs(estimate - exact_counts[positions]) <= 0.001 * num_employees


def test_reports_frequent_combinations_and_excludes_rare_ones(spark, data):
    exact_rows = sql_rows(
        "SELECT positions, count(*) AS n FROM listed_employees WHERE n_roles > 1 GROUP BY ALL",
        data,
    )
    assert_frequency_estimates(
        collect_sorted_rows(queries.approx_frequent_combinations(spark, data)),
        {r["positions"]: r["n"] for r in exact_rows},
    )


def test_finds_frequent_combinations_when_cardinality_exceeds_sketch_capacity(spark):
    employees_df = spark.range(300_000).selectExpr(
        "concat('A;', if(id % 490 < 5, id % 490, id)) AS positions"
    )
    exact_counts = dict(
        employees_df.groupBy("positions").count().toPandas().itertuples(index=False)
    )
    assert_frequency_estimates(
        collect_sorted_rows(approximate.frequent_combinations(employees_df, shards=1)),
        exact_counts,
    )


def test_concentration_curve_is_accurate_monotonic_and_ends_at_100(spark, data):
    groups = sql_rows(
        "SELECT pay_year, list(cents) AS pays FROM listed_employees WHERE cents > 0 GROUP BY ALL",
        data,
    )
    curves = collect_sorted_rows(queries.approx_concentration_curve(spark, data))
    assert len(curves) == 100 * len(groups)
    for group in groups:
        cumulative_pay = list(accumulate(sorted(group["pays"], reverse=True)))
        exact_shares = [
            100
            * cumulative_pay[math.ceil(pct * len(cumulative_pay) / 100) - 1]
            / cumulative_pay[-1]
            for pct in range(1, 101)
        ]
        _, percentiles, counts, shares = zip(
            *(row for row in curves if row[0] == group["pay_year"])
        )
        assert percentiles == tuple(range(1, 101)) and set(counts) == {
            len(cumulative_pay)
        }
        assert shares == pytest.approx(exact_shares, abs=0.05)
        assert list(shares) == sorted(shares) and shares[-1] == 100
