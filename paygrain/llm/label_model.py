"""Generative label model for weak supervision, where the true label is mostly unobserved.

Inspired by Ratner et al., "Data programming" (NIPS 2016). Given the label, each voter (labelling function) depends on
at most one other voter, so correlated voters are not double-counted. Expectation maximisation estimates both the
accuracies and the dependency structure, which is the maximum mutual information tree (Chow and Liu, 1968).
The only input is the document count for each distinct vote pattern.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

MAX_ITERATIONS = 200
# Prior probability that a voter fires on a clean text and on a toxic text, respectively.
PRIOR_FIRING = np.array([0.001, 0.3])


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the toxic class prior, each voter's parent, and `firing[voter, label, parent_vote]`.

    The root of the tree is its own parent, and both of its entries for a label are the same.
    """

    toxic_share: float
    parents: np.ndarray
    firing: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray
    ) -> Self:
        """Fit the model to distinct vote patterns and their `unlabelled` and `labelled` (clean, toxic) text counts.

        Unlabelled texts are downweighted so that their total weight does not exceed that of the labelled ones,
        regardless of corpus size. This keeps the latent label aligned with the observed labels.
        """
        scale = (
            min(1, labelled.sum() / max(1, unlabelled.sum())) if labelled.any() else 1
        )
        posteriors = 1 - 0.5 ** patterns.sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            weights = labelled + scale * unlabelled[:, None] * np.column_stack(
                [1 - posteriors, posteriors]
            )
            model = cls._most_likely(patterns, weights)
            prev_posteriors = posteriors
            posteriors = model.posterior(patterns)
            if np.allclose(prev_posteriors, posteriors, atol=1e-6):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is toxic for each row of votes."""
        firing_probs = self.firing[
            np.arange(len(self.parents)), :, votes[:, self.parents].astype(int)
        ]
        clean_likelihood, toxic_likelihood = (
            np.where(votes[:, :, None], firing_probs, 1 - firing_probs).prod(axis=1).T
        )
        return (
            self.toxic_share
            * toxic_likelihood
            / (
                self.toxic_share * toxic_likelihood
                + (1 - self.toxic_share) * clean_likelihood
            )
        )

    @classmethod
    def _most_likely(cls, patterns: np.ndarray, weights: np.ndarray) -> Self:
        one_hot_votes = np.stack([~patterns, patterns], axis=2).astype(float)
        # Weighted counts indexed by [voter, other voter, label, voter's vote, other voter's vote].
        joint_counts = np.einsum(
            "pia,pjb,py->ijyab", one_hot_votes, one_hot_votes, weights, optimize=True
        )
        parents = _maximum_spanning_tree(_conditional_mutual_information(joint_counts))
        voters = np.arange(patterns.shape[1])
        parent_counts = joint_counts[voters, parents]
        parent_counts[0] = parent_counts[0].sum(axis=2, keepdims=True)
        firing = (parent_counts[:, :, 1] + PRIOR_FIRING[:, None]) / (
            parent_counts.sum(axis=2) + 1
        )
        return cls(
            float((weights[:, 1].sum() + 0.1) / (weights.sum() + 1)), parents, firing
        )


def _conditional_mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Compute the unnormalised mutual information of each pair of voters, conditioned on the label."""
    joint = joint_counts + 1e-9
    expected = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=3, keepdims=True)
        / joint.sum(axis=(3, 4), keepdims=True)
    )
    return (joint * np.log(joint / expected)).sum(axis=(2, 3, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
