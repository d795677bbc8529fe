"""Tests that each pipeline stage handles its injected test cases and leaves other documents unchanged."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from paygrain.llm import queries
from tests.llm.corpora import (
    mutate_text,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
)

PASSAGE = generate_text(50, 60)
INJECTED_ROWS = [
    # The abusive text is synthetic test data.
    (
        100,
        f"{generate_text(51, 40)} you stupid idiot {generate_text(52, 40)} worthless moron",
    ),
    *((doc_id, generate_text(53, 100)) for doc_id in (101, 102)),
    (103, generate_text(54, 200)),
    (104, mutate_text(generate_text(54, 200), 0, 2)),
    (105, f"{generate_text(55, 90)}\n{PASSAGE}"),
    (106, f"{generate_text(56, 90)} {PASSAGE}"),
    (107, generate_text(57, 100)),
]


@pytest.fixture(scope="module")
def model(spark, small_data):
    return queries.toxicity_model(spark, small_data)


@pytest.fixture(scope="module")
def ran(spark, model, tmp_path_factory):
    """Run the full pipeline and return each stage's input documents and the final output rows."""
    input_dir = tmp_path_factory.mktemp("pipeline")
    stage_inputs = []
    texts = INJECTED_ROWS + make_edge_case_rows()
    rows = [
        {"doc_id": i, "text": text, "lang": text and "en", "n_chars": i, "score": 1}
        for i, text in texts
    ]
    pq.write_table(pa.Table.from_pylist(rows), input_dir / "documents.parquet")

    def spy_on(stage):
        def run_stage(session, docs_df, data_dir):
            assert docs_df.columns == list(rows[0])
            stage_inputs.append(collect_tuples(docs_df, "doc_id", "text"))
            return stage(session, docs_df, data_dir)

        return run_stage

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "toxicity_model", lambda *_: model)
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        return stage_inputs, corpus_pipeline.run(spark, str(input_dir)).collect()


def test_each_filter_drops_only_expected_documents(ran):
    ids_by_stage = [Counter(doc_id for doc_id, _ in docs) for docs in ran[0]]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        Counter([100]),
        Counter([101, 1, 2, None, None, 3]),
        Counter([104, 7]),
        Counter(),
    ]


def test_keeps_only_first_occurrence_of_duplicate_passage(ran):
    before = dict(INJECTED_ROWS)
    after = dict(ran[0][-1])
    assert after[106] == before[106].removesuffix(PASSAGE)
    assert all(after[doc_id] == before[doc_id] for doc_id in (102, 103, 105, 107))


def test_packs_all_remaining_documents(ran):
    stage_inputs, packed_rows = ran
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == Counter(
        doc_id for doc_id, _ in stage_inputs[-1]
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    for name, columns in {
        "documents": {"text": pa.string()},
        "labels": {"toxic": pa.int32()},
    }.items():
        pq.write_table(
            pa.schema({"doc_id": pa.int64()} | columns).empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert not collect_tuples(corpus_pipeline.run(spark, str(tmp_path)))


def test_columns_of_any_name_and_type_pass_through_unchanged(spark, model, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    extra_columns = {
        "seen": "timestamp_seconds(id)",
        "tags": "map('k', array(id, NULL))",
        "price": "1.50BD",
        "note": "NULL",
    }
    docs_df = spark.range(3).selectExpr(
        "id", "string(id)", *extra_columns.values(), "7", "'twice'"
    )
    docs_df = docs_df.toDF("doc_id", "text", *extra_columns, "doc_id", "note")
    for stage in (
        corpus_pipeline.drop_near_copies,
        corpus_pipeline.cut_repeated_passages,
    ):
        filtered_df = model.drop_toxic(
            stage(spark, docs_df, ""), queries.TOXICITY_THRESHOLD
        )
        assert (filtered_df.dtypes, sorted(collect_tuples(filtered_df))) == (
            docs_df.dtypes,
            collect_tuples(docs_df),
        )
