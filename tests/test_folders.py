"""Tests that every file in a directory is read or reported as rejected. All names and malformed files are synthetic."""

import csv
import io
import random

import pytest
from paygrain.plans import bronze
from paygrain.sources import files
from tests.tables import day, make_df, collect_sorted_rows

PAYROLL = "Position,Gross\nCOOK,1\n"


def write_files(spark, directory, texts_by_name: dict[str, str]) -> None:
    for name, text in texts_by_name.items():
        files.write_text(spark, f"{directory}/{name}", text)


def test_rejected_file_content_is_dropped_before_any_shuffle(spark):
    texts = [PAYROLL, "Last,Position,Gross\nMadeup,A,1\n", PAYROLL + "A,1,2"]
    validated_df = bronze.validate_deliveries(
        make_df(
            spark, "source_files", [(i, 1, 1, day(0), t) for i, t in enumerate(texts)]
        )
    )
    assert collect_sorted_rows(validated_df.select("file_id", "csv_text")) == [
        (0, PAYROLL),
        (1, None),
        (2, None),
    ]
    assert (
        "Exchange" not in validated_df._jdf.queryExecution().executedPlan().toString()
    )
