"""Corpus operators with their production settings, applied to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrain.llm import (
    byte_bpe,
    exact_dedup,
    genetic_packing,
    jaccard_join,
    neighbours,
    ring_sharding,
    substring_dedup,
    toxicity,
    training_shards,
    url_filter,
)
from paygrain.llm.documents import text_or_empty, select_typed_columns
from paygrain.llm.vocabularies import vocabulary_path
from paygrain.operators.sizing import repartition_if_small
from paygrain.operators.staging import new_scratch_path
from paygrain.sources.tables import table_path

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7

URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}
# Keywords found in the URLs of gambling, adult, pill-selling, spam and advertising sites.
BLOCKED_URL_WORDS = (
    "bets betting casino poker adult porn xxx pills viagra spam ads adserver".split()
)
URL_PATTERNS = {f"^{word}^": url_filter.BLOCK for word in BLOCKED_URL_WORDS}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table with all of its stored columns."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 0.85 Jaccard similarity of four-word shingles."""
    return jaccard_join.jaccard_components(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in `data_dir`, holding out a third of the labels for evaluation."""
    labels = select_typed_columns(
        read_table(spark, data_dir, "labels"), doc_id="bigint", toxic="int"
    )
    return toxicity.fit(
        read_table(spark, data_dir, "documents"), labels.filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return byte_bpe.encode(
        docs, vocabulary_path(BYTE_BPE_RANKS), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled shards of 2,048-token sequences, and return each sequence's location."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = output_dir or new_scratch_path(spark, "training-shards")
    return training_shards.write_shards(
        docs, shard_dir, vocabulary_path(BYTE_BPE_RANKS)
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards. Balancing by bytes guarantees no placement with 41, so `grown_shard` is null."""
    return ring_sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards=40
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document in the group is kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens, splitting long ones, and return each piece's position."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack any documents DataFrame with the settings used by `packed_sequences`."""
    tokenizer_path = vocabulary_path(WORD_BPE_TOKENIZER)
    return genetic_packing.pack_documents(
        repartition_if_small(docs), tokenizer_path, capacity=4096, end_id=1
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for 100-byte substring deduplication, with a digest of the remaining bytes."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return substring_dedup.find_duplicate_spans(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching site rule and verdict. Unmatched URLs pass unless they contain a blocked word."""
    rules, patterns = (
        url_filter.create_rule_table(spark, verdicts)
        for verdicts in (URL_RULES, URL_PATTERNS)
    )
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules, patterns)
