"""Tests that results stay exact under repeated shuffle output loss, which simulates executor failures."""

import pytest

from paygrain import catalogue, plain_sql
from paygrain.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize("name", ["pay_rank_within_role"])
def test_stage_retries_do_not_drop_or_duplicate_rows(
    spark, small_data, as_if_large, configure, losing_shuffle_output, name
):
    configure(MAX_GROUP_ROWS_SETTING, "60")
    configure("spark.sql.shuffle.partitions", "12")
    result_df = catalogue.queries()[name](spark, small_data)
    assert_same_table(result_df, run_sql(plain_sql.load_statements()[name], small_data))
