"""Learn a lexicon of toxic terms from labelled examples.

Spark counts every word and stem in both classes and keeps those with a much higher density in toxic text. Each
near-duplicate cluster is weighted as one text, so that it cannot dilute the terms it does not contain. Terms are then
selected greedily by their marginal gain in coverage of the toxic examples.

A heavily duplicated toxic text may share no term with the others. If it remains uncovered, a second pass also considers
terms that are discriminative only by unweighted counts. These come last because many are benign words from that text.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.llm import arrays
from paygrain.llm.voters import BATCH_BYTES, TokenizedTexts
from paygrain.operators.frames import with_summary

MIN_TOXIC_TEXTS = 3
MIN_DENSITY_RATIO = 30
MAX_CANDIDATES = 5000
MAX_TERMS = 1000
# A toxic text is fully covered once this fraction of its words match selected terms.
COVERAGE_DENSITY = 0.02
# Minimum coverage gain needed to select a term, measured in whole texts.
MIN_GAIN = 1.0
# A heavily duplicated text needs no additional terms once its uncovered fraction falls below this value.
MIN_UNCOVERED = 0.5

_COUNT_COLUMNS = ("toxic_texts", "toxic_hits", "clean_hits")
_WEIGHTED_COUNT_COLUMNS = tuple(f"weighted_{name}" for name in _COUNT_COLUMNS)


def learn_terms(examples: DataFrame) -> list[str]:
    """Return discriminative terms, most useful first, from bounded, staged `examples` (text, toxic, weight)."""
    schema = ", ".join(
        [
            "term bigint",
            *(f"{name} double" for name in _COUNT_COLUMNS + _WEIGHTED_COUNT_COLUMNS),
        ]
    )
    partial_counts = examples.mapInArrow(_count_terms, schema)
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    size_ratios = examples.agg(
        _clean_to_toxic_ratio(F.lit(1)).alias("clean_per_toxic"),
        _clean_to_toxic_ratio(F.col("weight")).alias("weighted_clean_per_toxic"),
    )
    counts = with_summary(counts, size_ratios).withColumn(
        "general", _meets_density_ratio("weighted_")
    )
    discriminative = counts.filter(
        (F.col("toxic_texts") >= MIN_TOXIC_TEXTS)
        & (F.col("general") | _meets_density_ratio())
    )
    ranked = discriminative.orderBy(
        F.desc("general"), F.round("weighted_toxic_texts", 6).desc(), "term"
    )
    candidates = arrays.columns_to_numpy(
        ranked.limit(MAX_CANDIDATES).toArrow(), "term", "general"
    )

    toxic_df = examples.filter("toxic").select(
        "text", "weight", F.xxhash64("text").alias("example")
    )
    schema = (
        "example bigint, weight double, term string, general boolean, density double"
    )
    return _select_covering_terms(
        toxic_df.mapInArrow(
            partial(_compute_term_densities, *candidates), schema
        ).toArrow()
    )


def _clean_to_toxic_ratio(weight: Column) -> Column:
    class_sizes = (
        F.sum(F.when(F.col("toxic") == label, weight * F.octet_length("text")))
        for label in (False, True)
    )
    return F.try_divide(*class_sizes)


def _meets_density_ratio(prefix: str = "") -> Column:
    toxic_hits, clean_hits, size_ratio = (
        F.col(prefix + name) for name in ("toxic_hits", "clean_hits", "clean_per_toxic")
    )
    return toxic_hits * size_ratio / (clean_hits + 1) >= MIN_DENSITY_RATIO


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", 4 * BATCH_BYTES):
        tokens, (is_toxic, weights) = TokenizedTexts(
            batch["text"]
        ), arrays.columns_to_numpy(batch, "toxic", "weight")
        word_indices, hashes, _ = tokens.terms
        terms, term_indices = np.unique(hashes, return_inverse=True)
        text_indices = tokens.text_of[word_indices]
        in_toxic = is_toxic[text_indices]
        distinct_toxic_pairs = np.divmod(
            np.unique(term_indices[in_toxic] * len(batch) + text_indices[in_toxic]),
            len(batch),
        )
        occurrences = (
            distinct_toxic_pairs,
            *(
                (term_indices[mask], text_indices[mask])
                for mask in (in_toxic, ~in_toxic)
            ),
        )
        counts = [
            np.bincount(term_ids, minlength=len(terms)) for term_ids, _ in occurrences
        ]
        counts += [
            np.bincount(term_ids, weights[text_ids], len(terms))
            for term_ids, text_ids in occurrences
        ]
        yield pa.record_batch(
            [terms.view(np.int64), *np.array(counts, float)],
            ["term", *_COUNT_COLUMNS, *_WEIGHTED_COUNT_COLUMNS],
        )


def _compute_term_densities(
    candidates: np.ndarray, is_general: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    general_hashes = set(candidates[is_general].view(np.uint64))
    for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
        tokens = TokenizedTexts(batch["text"])
        word_indices, hashes, _ = tokens.terms
        densities = defaultdict(float)
        for term_idx in np.flatnonzero(
            np.isin(hashes.view(np.int64), candidates)
        ).tolist():
            text_idx = tokens.text_of[word_indices[term_idx]]
            densities[
                text_idx, tokens.spell(term_idx), hashes[term_idx] in general_hashes
            ] += (1 / tokens.counts[text_idx])
        if densities:
            text_indices, *term_columns = map(list, zip(*densities))
            columns = [
                batch["example"].take(text_indices),
                batch["weight"].take(text_indices),
                *term_columns,
                list(densities.values()),
            ]
            yield pa.record_batch(
                columns, ["example", "weight", "term", "general", "density"]
            )


def _select_covering_terms(matches: pa.Table) -> list[str]:
    """Select terms by greedy set cover. Break ties by preferring whole words to stems, then longer terms."""
    matches = matches.sort_by([("term", "ascending"), ("example", "ascending")])
    encoded_terms = matches["term"].combine_chunks().dictionary_encode()
    terms = encoded_terms.dictionary.to_pylist()
    term_indices = encoded_terms.indices.to_numpy()
    examples, example_indices = np.unique(
        matches["example"].to_numpy(), return_inverse=True
    )
    coverage = matches["density"].to_numpy() / COVERAGE_DENSITY
    uncovered = np.ones(len(examples))
    weights, is_general = arrays.columns_to_numpy(matches, "weight", "general")

    selected = []
    for gain_weights in (weights * is_general, 1):
        while len(selected) < min(MAX_TERMS, len(terms)):
            new_coverage = np.minimum(coverage, uncovered[example_indices])
            gains = np.bincount(term_indices, new_coverage * gain_weights) * (
                np.bincount(term_indices, new_coverage > 0) >= MIN_TOXIC_TEXTS
            )
            if gains.max() < MIN_GAIN:
                break
            tied = np.flatnonzero(gains == gains.max())
            best = max(
                tied,
                key=lambda term_idx: ("*" not in terms[term_idx], len(terms[term_idx])),
            )
            uncovered[example_indices[term_indices == best]] -= new_coverage[
                term_indices == best
            ]
            coverage[
                np.array([_terms_overlap(terms[best], term) for term in terms])[
                    term_indices
                ]
            ] = 0
            selected.append(terms[best])
        uncovered[uncovered < MIN_UNCOVERED] = 0
    return selected


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether any word could match both terms."""
    return left == right or any(
        a.endswith("*") and b.startswith(a[:-1])
        for a, b in ((left, right), (right, left))
    )
