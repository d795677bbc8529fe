"""Tests that each quality check catches its defect and no output contains personal names. All data is synthetic."""

from pathlib import Path

import pytest
from paygrain.quality import intake, privacy
from tests.tables import day, make_df, collect_sorted_rows

FILES_WITH_NAME_COLUMNS = [
    'Last_Name,Unit_Name,Position," first ",Gross\r\nMadeup,North,"A, B",Madeup,1\r\n',
    "Name,Position,Gross\nMadeup, Person,A,1\n",
    '"Name,Position,Gross\nMadeup,A,1\n',
    "Position,Gross\nA,N/A\n",
    "Position,Gross\nA,1\n",
]


@pytest.fixture
def deliveries(spark):
    return make_df(
        spark,
        "source_files",
        [(i, 1, 2024, day(0), text) for i, text in enumerate(FILES_WITH_NAME_COLUMNS)]
        * 2,
    )


def test_quarantine_redacts_text_that_may_contain_names(spark, deliveries, tmp_path):
    intake.run_file_intake(deliveries, tmp_path)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(
            "file_id", "status", "csv_text"
        )
    ) == [
        (0, "name_column", None),
        (1, "name_column", None),
        (2, "missing_column", None),
        (3, "malformed_pay", FILES_WITH_NAME_COLUMNS[3]),
    ]


def test_strip_name_columns_redacts_copies_and_lists_malformed_files_without_content(
    spark, deliveries, tmp_path: Path
):
    privacy.strip_name_columns(deliveries, tmp_path)
    copies = {
        path.parent.name: path.read_text()
        for path in (tmp_path / "copies").rglob("part-*")
    }
    assert copies == {"file_id=0": 'Unit_Name,Position,Gross\nNorth,"A, B",1\n'}
    malformed_df = spark.read.parquet(f"{tmp_path}/too_broken")
    assert "csv_text" not in malformed_df.columns and collect_sorted_rows(
        malformed_df.select("file_id")
    ) == [(1,)]
