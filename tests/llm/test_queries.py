"""Tests for the built-in corpus queries on a data directory, against SQL or Python reference implementations."""

import hashlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paygrain.llm import plain_sql, queries
from paygrain.llm.__main__ import main
from tests.comparing import assert_same_table
from tests.llm.corpora import collect_tuples
from tests.llm.test_byte_bpe import plain_encoder
from tests.llm.test_substring_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def documents(small_data) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    ]


def sha256(content) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_copy_components,
            plain_sql.NEAR_COPY_COMPONENTS,
            id="near_copy_components",
        ),
        pytest.param(queries.exact_copies, plain_sql.EXACT_COPIES, id="exact_copies"),
        pytest.param(queries.url_verdicts, plain_sql.URL_VERDICTS, id="url_verdicts"),
    ],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{small_data}/{name}.parquet')"
            )
        assert_same_table(query(spark, small_data), pa.table(connection.sql(statement)))


def test_token_digests_match_reference_encoder(spark, small_data, documents):
    encoded = [
        (doc_id, np.array(plain_encoder()(text), "<u4"), text.encode())
        for doc_id, text in documents
    ]
    expected = [
        (doc_id, len(ids), sha256(ids), sha256(text)) for doc_id, ids, text in encoded
    ]
    assert sorted(collect_tuples(queries.bpe_round_trip(spark, small_data))) == sorted(
        expected
    )


def test_passage_dedup_digests_match_brute_force(spark, small_data, documents):
    reference_rows = brute_force_dedup(documents, 100)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in reference_rows
    ]
    assert (
        sorted(collect_tuples(queries.repeated_passages(spark, small_data))) == expected
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    scored_rows = sorted(collect_tuples(queries.toxicity_scores(spark, medium_data)))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out
    }
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    assert (
        np.mean(
            [
                held_out[row["doc_id"]] == row["toxic"]
                for row in labels
                if row["doc_id"] in held_out
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_data}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert (
        sorted(collect_tuples(queries.toxicity_scores(spark, str(tmp_path))))
        == scored_rows
    )


def test_cli_writes_query_result(spark, small_data, documents, tmp_path):
    main(["ring_shards", small_data, str(tmp_path / "shards")])
    output = pq.read_table(tmp_path / "shards").to_pydict()
    assert sorted(output["doc_id"]) == sorted(doc_id for doc_id, _ in documents)
    assert set(output["shard"]) == set(range(40))
