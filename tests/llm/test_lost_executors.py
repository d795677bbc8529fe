"""Test that operators that address rows by position within a block stay correct under repeated shuffle output loss."""

from paygrain.llm import exact_dedup, jaccard_join
from tests.llm import test_jaccard_join, test_substring_dedup
from tests.llm.corpora import table, collect_tuples

ROWS = test_jaccard_join.make_near_duplicate_rows()


def test_jaccard_components_tolerate_executor_loss(spark, losing_shuffle_output):
    components_df = jaccard_join.jaccard_components(table(spark, ROWS))
    assert sorted(
        collect_tuples(components_df)
    ) == test_jaccard_join.brute_force_clusters(ROWS, 5, 0.8)


def test_substring_dedup_tolerates_executor_loss(
    spark, small_blocks, losing_shuffle_output
):
    test_substring_dedup.assert_matches_brute_force(spark, ROWS, 100)


def test_exact_dedup_tolerates_executor_loss(spark, as_if_large, losing_shuffle_output):
    deduplicated = collect_tuples(
        exact_dedup.find_exact_duplicates(table(spark, ROWS * 2)).filter("kept"),
        "text",
        "doc_id",
    )
    assert sorted(deduplicated) == sorted(
        {text: doc_id for doc_id, text in ROWS}.items()
    )
