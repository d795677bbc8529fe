"""Toxicity scoring with weak supervision.

Lexicon and pattern labeling functions (`voters`, `lexicons`) vote on every document. A generative model
(`label_model`) is fitted to the votes of the whole corpus, and converts each document's votes into the probability
that it is toxic. A linear classifier (`linear`) is trained on those probabilities. It uses continuous features and
all the words, so it can be more confident than the votes and learn words that no labeling function covers. Scores
depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.llm import arrays, lexicons, linear, voters
from paygrain.llm.copy_weights import with_weights
from paygrain.llm.documents import (
    restore_rows,
    select_id_and_text,
    text_or_empty,
    select_typed_columns,
    pack_rows,
)
from paygrain.llm.label_model import LabelModel
from paygrain.llm.voters import (
    LabelingFunctionApplier,
    LabelingFunction,
    TokenizedTexts,
)
from paygrain.operators.sizing import repartition_if_small
from paygrain.operators.staging import drop_staged_tables, stage_to_parquet
from paygrain.operators.workers import ship_library

NUM_LEARNED_LEXICONS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size model holding the labeling functions, the fitted label model and the classifier weights."""

    panel: LabelingFunctionApplier
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) for every row, scoring the full text from 0 to 1.

        Null text is treated as empty. Rows are scored independently, so duplicate rows and null ids pass through.
        """
        return self._with_score(select_id_and_text(docs), ["doc_id"])

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, preserving all columns."""
        rows = pack_rows(docs)
        return restore_rows(
            self._with_score(rows, rows.columns).filter(F.col("score") < threshold),
            docs,
        )

    def _with_score(self, rows: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        ship_library(rows.sparkSession)

        def add_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches, "text", voters.BATCH_BYTES):
                features, _ = _extract_features_and_votes(self.panel, batch["text"])
                scores = linear.sigmoid(features.margins(self.weights))
                yield batch.select(passthrough_columns).append_column(
                    "score", pa.array(scores)
                )

        schema = rows.select(
            *passthrough_columns, F.lit(None).cast("double").alias("score")
        ).schema
        return repartition_if_small(rows).mapInArrow(add_score, schema)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_training_texts: int = 10_000,
) -> ToxicityModel:
    """Train a toxicity model on `docs`, given `labels` (doc_id, toxic) for a possibly empty subset of them.

    Up to `max_examples` labeled documents are used to learn the lexicons and supervise the label model, whose vote
    counts cover all documents. The classifier is fitted on up to `max_training_texts` distinct texts with their
    posterior labels. Both samples are selected by hash. Label rows containing a null are ignored, and conflicting
    labels resolve to toxic.
    """
    ship_library(docs.sparkSession)
    texts = select_id_and_text(docs).withColumn("text", text_or_empty())
    gold_labels = select_typed_columns(
        labels, doc_id="bigint", toxic="boolean"
    ).dropna()
    gold_labels = (
        gold_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = stage_to_parquet(
        texts.join(F.broadcast(gold_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )

    applier = LabelingFunctionApplier(
        _build_labeling_functions(
            lexicons.learn_terms(with_weights(repartition_if_small(examples)))
        )
    )
    label_model = _fit_label_model(
        applier, texts.select("text").unionByName(examples, allowMissingColumns=True)
    )
    drop_staged_tables(examples)
    return ToxicityModel(
        applier,
        label_model,
        _fit_classifier(applier, label_model, texts, max_training_texts),
    )


def _build_labeling_functions(learned_terms: list[str]) -> list[LabelingFunction]:
    all_terms = (*voters.ABUSE, *learned_terms)
    return [
        LabelingFunction("repeated_abuse", all_terms, min_hits=2, per_words=200),
        LabelingFunction("sustained_abuse", all_terms, min_hits=3, per_words=100),
        LabelingFunction("dense_abuse", all_terms, per_words=50),
        *(
            LabelingFunction(
                f"learnt_{i}", tuple(learned_terms[i::NUM_LEARNED_LEXICONS])
            )
            for i in range(NUM_LEARNED_LEXICONS)
        ),
        *voters.DEFAULT_LABELING_FUNCTIONS,
    ]


def _fit_label_model(applier: LabelingFunctionApplier, texts: DataFrame) -> LabelModel:
    """Fit the label model on vote pattern counts from (text, toxic) rows. At most 2**len(applier) patterns exist."""
    bit_masks = 1 << np.arange(len(applier))

    def compute_vote_patterns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", voters.BATCH_BYTES):
            words = TokenizedTexts(batch["text"])
            votes = applier.votes(*applier.tally(words), words.counts)
            yield pa.record_batch(
                {"pattern": votes @ bit_masks, "toxic": batch["toxic"]}
            )

    label_filters = {
        "unlabelled": F.col("toxic").isNull(),
        "clean": ~F.col("toxic"),
        "toxic": F.col("toxic"),
    }
    patterns = (
        repartition_if_small(texts)
        .mapInArrow(compute_vote_patterns, "pattern bigint, toxic boolean")
        .groupBy("pattern")
    )
    counts = patterns.agg(
        *(
            F.count_if(condition).alias(label)
            for label, condition in label_filters.items()
        )
    ).toArrow()
    patterns, unlabeled_counts, *labeled_counts = arrays.columns_to_numpy(
        counts.sort_by("pattern"), "pattern", *label_filters
    )
    return LabelModel.fit(
        patterns[:, None] & bit_masks > 0,
        unlabeled_counts,
        np.column_stack(labeled_counts),
    )


def _fit_classifier(
    applier: LabelingFunctionApplier,
    label_model: LabelModel,
    texts: DataFrame,
    max_texts: int,
) -> np.ndarray:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", voters.BATCH_BYTES):
            features, votes = _extract_features_and_votes(applier, batch["text"])
            row_offsets = np.arange(len(batch) + 1)
            sparse_offsets = np.searchsorted(features.rows, row_offsets)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "target": label_model.posterior(votes),
                    "dense": arrays.pack(
                        features.dense.ravel(), row_offsets * features.dense.shape[1]
                    ),
                    "columns": arrays.pack(
                        features.columns.astype(np.int32), sparse_offsets
                    ),
                    "values": arrays.pack(
                        features.values.astype(np.float32), sparse_offsets
                    ),
                }
            )

    hashed_texts = texts.select("text", F.xxhash64("text").alias("draw"))
    sample_keys = (
        hashed_texts.select("draw").distinct().orderBy("draw").limit(max_texts)
    )
    sample = hashed_texts.join(
        F.broadcast(sample_keys), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    schema = "draw bigint, target double, dense binary, columns binary, values binary"
    table = sample.mapInArrow(featurize, schema).toArrow().sort_by("draw")
    if not len(table):
        return linear.fit(
            _extract_features_and_votes(applier, pa.array([""]))[0], np.zeros(1)
        )
    columns, offsets = arrays.unpack(table["columns"], np.int32)
    dense = arrays.unpack(table["dense"], np.float64)[0].reshape(len(table), -1)
    values, _ = arrays.unpack(table["values"], np.float32)
    features = linear.Features(
        dense, arrays.parent_indices(np.diff(offsets)), columns.astype(np.int64), values
    )
    return linear.fit(features, table["target"].to_numpy())


def _extract_features_and_votes(
    applier: LabelingFunctionApplier, texts: pa.Array
) -> tuple[linear.Features, np.ndarray]:
    """Return the classifier features and labeling function votes for each text.

    Dense features are a bias term, the length, and each labeling function's vote, hits and hits per word. Length and
    hits come from the function's densest passage, so surrounding clean text cannot dilute them. Sparse features are
    a hashed bag of words with unit norm.
    """
    words = TokenizedTexts(texts)
    (hits, peak_hits), sizes = applier.tally(words), np.maximum(words.counts, 1)
    votes = applier.votes(hits, peak_hits, words.counts)
    passage_sizes = np.minimum(sizes, voters.PASSAGE_WORDS)
    lf_features = (
        votes,
        np.tanh(peak_hits / 3),
        np.tanh(50 * peak_hits / passage_sizes[:, None]),
    )
    dense = np.column_stack(
        [np.ones(len(sizes)), np.log(passage_sizes / 300) / 3, *lf_features]
    )

    feature_indices = (words.hashes % linear.HASHED_FEATURES).view(np.int64)
    flat_indices = np.sort(words.text_of * linear.HASHED_FEATURES + feature_indices)
    group_offsets = arrays.run_offsets(arrays.run_start_mask(flat_indices))
    rows, columns = np.divmod(flat_indices[group_offsets[:-1]], linear.HASHED_FEATURES)
    return (
        linear.Features(
            dense, rows, columns, np.sqrt(np.diff(group_offsets) / sizes[rows])
        ),
        votes,
    )
