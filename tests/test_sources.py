"""Tests for CSV exports, bronze ingestion and keyed stores. All names and malformed files are synthetic."""

import csv

import pytest

from paygrain.errors import MissingInputError
from paygrain.plans import bronze
from paygrain.sources import files
from paygrain.sources.keyed_store import KeyedStore
from paygrain.sources.tables import read_listing
from tests.tables import make_df, collect_sorted_rows

EDGE_CASE_TEXTS = [
    " padded ",
    "a,b",
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "\t",
    "#1",
    "99",
    "É𝔸",
]


def test_missing_input_error_includes_source_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="payroll_listing"):
        read_listing(spark, tmp_path)
    with pytest.raises(MissingInputError, match="CSV source"):
        bronze.ingest_folder(spark, tmp_path / "absent", tmp_path / "out")


def test_folder_ingestion_matches_table_ingestion_when_files_are_split(
    spark, tmp_path, configure
):
    csv_texts = [
        "\ufeff\r\nGross,Unit,POSITION\r\n\r\n"
        + "".join(f'"${n},000",North, COOK {n} \r\n' for n in range(300)),
        'Position,Gross\n"",N/A\nA\rB,1',
        "Position,Gross\n",
        "Name,Position,Gross\nMadeup,A,1\n",
        "Position,Pay\nA,1\n",
        "Position,Gross\nA,1\nB,1,000\n",
    ]
    for file_id, text in enumerate(csv_texts):
        files.write_text(
            spark,
            f"{tmp_path}/in/district_id=7/pay_year=2024/file_id={file_id}/payroll.csv",
            text,
        )
    deliveries_df = make_df(
        spark,
        "source_files",
        [(i, 7, 2024, None, text) for i, text in enumerate(csv_texts)] * 2,
    )
    table_result = bronze.ingest_deliveries(deliveries_df, tmp_path / "out")
    records = collect_sorted_rows(table_result.records)
    rejected = collect_sorted_rows(table_result.refused.drop("path"))

    configure("spark.sql.files.maxPartitionBytes", "2000")
    folder_result = bronze.ingest_folder(spark, tmp_path / "in", tmp_path / "out")
    assert (
        collect_sorted_rows(folder_result.records),
        collect_sorted_rows(folder_result.refused.drop("path")),
    ) == (records, rejected)
    assert all(
        row.path.endswith(f"file_id={row.file_id}/payroll.csv")
        for row in folder_result.refused.collect()
    )
    assert folder_result.rows == 302 and folder_result.bytes > 0
    assert records[299] == (
        0,
        300,
        7,
        2024,
        " COOK 299 ",
        "$299,000",
        [("unit", "North")],
    )
    assert [(row[0], row[3]) for row in rejected] == [
        (3, "name_column"),
        (4, "missing_column"),
        (5, "broken_line"),
    ]


def test_keyed_store_replaces_all_rows_per_key_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    store = KeyedStore(spark, tmp_path, ["key"])

    def upsert(keys, rows):
        store.upsert(
            make_df(spark, "key int", [(key,) for key in keys]),
            rows=make_df(spark, "key int, v string", rows),
        )

    with pytest.raises(MissingInputError):
        store.read("rows")
    upsert([1, 2, 3], [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d")])
    make_df(spark, "key int, v string", [(1, "lost")]).write.parquet(
        f"{store.batch_folder(store.begin())}/rows"
    )
    upsert([2, 3], [(2, "new")])
    expected = [(1, "a"), (1, "a"), (2, "new")]
    assert (
        store.batches() == [1, 3]
        and collect_sorted_rows(store.read("rows")) == expected
    )
    store.compact()
    assert (
        store.batches() == [4] and collect_sorted_rows(store.read("rows")) == expected
    )
