"""Tests that the label model recovers the true vote parameters and the classifier generalises to unseen texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paygrain.llm import toxicity, voters
from paygrain.llm.label_model import LabelModel
from tests.llm.corpora import (
    mutate_text,
    make_edge_case_rows,
    generate_text,
    table,
    collect_tuples,
)

# These invented insults and all abusive texts in this module are synthetic test data.
INVENTED_INSULTS = ["zurkalo", "zurkami", "zurkaté", "övlyx", "wazzu"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def sample_text(seed: int, insults: list[str]) -> str:
    """Generate a text. One seed in eight gives toxic text, and one in forty gives clean text quoting a single insult."""
    rng = random.Random(seed)
    words = generate_text(seed, 80 + seed % 200).split()
    for _ in range(2 + len(words) // 60 if seed % 8 == 0 else int(seed % 40 == 1)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(insults).title() + rng.choice(["", ",", "”"]),
        )
    return " ".join(words)


def count_misclassified(
    spark, model: toxicity.ToxicityModel, insults: list[str]
) -> int:
    held_out_df = table(
        spark, [(seed, sample_text(seed, insults)) for seed in range(5000, 5400)]
    )
    return sum(
        (score >= 0.7) != (doc_id % 8 == 0)
        for doc_id, score in collect_tuples(model.score(held_out_df))
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, sample_text(seed, INVENTED_INSULTS)) for seed in range(100, 1300)
    ] + make_edge_case_rows()
    labels = [(seed, int(seed % 8 == 0)) for seed in range(100, 700)] + [
        (None, 1),
        (1, None),
        (104, 0),
        (99_999, 1),
    ]
    return toxicity.fit(
        table(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_training_texts=1000,
    )


def test_learns_insults_missing_from_lexicons(spark, model):
    assert count_misclassified(spark, model, INVENTED_INSULTS) <= 2


@pytest.mark.parametrize("toxic", [1, 0])
def test_training_is_robust_to_large_near_duplicate_cluster(spark, toxic):
    # Synthetic data: a toxic text in a second invented language, or a clean one that quotes two insults.
    base_text = generate_text(7, 3000).replace("a", "y") + (
        " Grumpfel snorvak!" * 40 if toxic else " Wazzu? " + generate_text(8, 600)
    )
    base_text += "" if toxic else " Zurkalo?"
    near_duplicates = [
        (seed, mutate_text(base_text, seed, 5)) for seed in range(2000, 2320)
    ]
    rows = [
        (seed, sample_text(seed, INVENTED_INSULTS)) for seed in range(100, 1300)
    ] + near_duplicates[:300]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(100, 700)] + [
        (seed, toxic) for seed, _ in near_duplicates[:300]
    ]
    model = toxicity.fit(
        table(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert count_misclassified(spark, model, INVENTED_INSULTS) <= 2
    assert {
        score >= 0.7
        for _, score in collect_tuples(model.score(table(spark, near_duplicates[300:])))
    } == {bool(toxic)}


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    scores = collect_tuples(
        model.score(
            table(
                spark,
                [
                    *make_edge_case_rows(),
                    (50, generate_text(0, 20_000) + " Wazzu zurkalo övlyx!" * 200),
                ],
            )
        )
    )
    assert Counter(doc_id for doc_id, score in scores if 0 <= score < 0.7) == Counter(
        i for i, _ in make_edge_case_rows()
    )
    assert 0.7 <= dict(scores)[50] <= 1


def test_detects_toxic_passage_in_long_document(spark, model):
    prefix = generate_text(0, 9000)
    suffix = generate_text(9, 11_000)
    toxic_passage = " ".join(
        f"{generate_text(i, 6)} {INVENTED_INSULTS[i % 5]}" for i in range(39)
    )
    rows = [
        (1, f"{prefix} {toxic_passage} {suffix}"),
        (2, f"{prefix} wazzu {suffix}"),
        (3, f"wazzu {prefix} övlyx {suffix}"),
    ]
    assert {
        doc_id
        for doc_id, score in collect_tuples(model.score(table(spark, rows)))
        if score >= 0.7
    } == {1}


def test_sliding_windows_do_not_cross_document_boundaries():
    # The threats are synthetic test data.
    applier = voters.LabelingFunctionApplier(
        [voters.LabelingFunction("threats", pattern=voters.THREATS, min_hits=2)]
    )
    filler = "Xé " * 20_000
    within_window, beyond_window = (
        f"{filler} Go die {'é ' * gap} shut up {filler}" for gap in (297, 298)
    )
    tokenized = voters.TokenizedTexts(
        pa.array(
            [within_window, beyond_window, filler + "go die", None, "go die " + filler]
        )
    )
    hits, max_window_hits = applier.tally(tokenized)
    assert (hits.ravel().tolist(), max_window_hits.ravel().tolist()) == (
        [2, 2, 1, 0, 1],
        [2, 1, 1, 0, 1],
    )
    assert applier.votes(hits, max_window_hits, tokenized.counts).ravel().tolist() == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_trains_with_weak_supervision_only(spark):
    insults = ["idiot", "vermin", "morons", "worthless", "bullshit"]
    docs_df = table(spark, [(seed, sample_text(seed, insults)) for seed in range(800)])
    assert (
        count_misclassified(
            spark,
            toxicity.fit(docs_df, spark.createDataFrame([], LABELS_SCHEMA)),
            insults,
        )
        <= 12
    )


def test_label_model_recovers_accuracies_and_detects_correlated_functions():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    vote_probs = np.where(
        is_toxic[:, None], [0.9, 0.8, 0.7, 0.6, 0.5, 0], [0.02] * 4 + [0.2, 0]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes[:, 5] = votes[:, 4]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(patterns, counts, np.zeros((len(counts), 2)))
    assert label_model.parents[5] == 4 or label_model.parents[4] == 5
    assert [label_model.toxic_share, *label_model.firing[0, :, 0]] == pytest.approx(
        [0.2, 0.02, 0.9], abs=0.02
    )
    assert label_model.posterior(np.array([[False] * 4 + [True] * 2]))[0] < 0.05


def test_labeling_functions_match_words_stems_and_patterns():
    applier = voters.LabelingFunctionApplier(
        [
            voters.LabelingFunction("own", ("süßli*", "süßlich", "rat")),
            *voters.DEFAULT_LABELING_FUNCTIONS,
        ]
    )
    texts = pa.array(
        [
            "«SÜßLICH» süßliche süß rat-rate",
            None,
            "You're such an IDIOT, go die",
            "f**k",
        ]
    )
    assert applier.hits(voters.TokenizedTexts(texts)).tolist() == [
        [3, *[0] * 6],
        [0] * 7,
        [0, 1, 0, 0, 1, 1, 0],
        [*[0] * 6, 1],
    ]
