"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input schema. Handling of null ids, null or empty text and duplicate rows is defined by the underlying
operator. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from paygrain.llm import exact_dedup, jaccard_join, queries, substring_dedup
from paygrain.operators.staging import (
    drop_staged_tables,
    releasing_shuffles,
    stage_to_parquet,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Null text is scored as empty."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id. Null and empty text are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard threshold of 0.8 on five-word shingles. Documents with no words are always kept.
    """
    return jaccard_join.drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 100+ bytes that duplicate earlier text. Rows are kept even if their text ends up null or empty."""
    return substring_dedup.remove_duplicate_spans(docs, length=100)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, splitting long ones. Null or empty text yields only the end token."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = queries.read_table(spark, sf_dir, "documents")
    staged_tables = []
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = stage_to_parquet(stage(spark, docs, sf_dir))
            drop_staged_tables(*staged_tables)
            staged_tables = [docs]
    return docs
