"""A generative label model that estimates the accuracies and correlations of labeling functions (LFs).

Each LF fires with a probability that depends on the latent label and on at most one other LF, its
parent. Parents form a Chow-Liu forest over the significant correlations, so redundant LFs are not
double-counted. Expectation maximization (EM) fits the probabilities to the counts of the distinct
vote patterns; gold labels stay fixed throughout.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

SMOOTHING = 0.5  # pseudo-count per label and parent vote
# Cap the total weight of unlabeled texts at this fraction of the labeled weight (Nigam et al., 2000).
# At full weight they can pull the two classes toward an unrelated split, such as by language.
UNLABELLED_WEIGHT = 0.25
MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Fitted model parameters and per-LF statistics."""

    prior: float
    parents: np.ndarray  # parent index per LF; a root points to itself
    firing: np.ndarray  # firing probability, indexed by label, LF and parent vote
    accuracies: np.ndarray  # probability that a text is toxic given that the LF fires
    correlations: (
        np.ndarray
    )  # pairwise mutual information between LFs, conditional on the label

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, gold_labels: np.ndarray
    ) -> Self:
        """Fit the model to vote patterns, their counts and their gold labels (NaN if unlabeled).

        EM is initialized from the gold labels if both classes occur, and otherwise from the raw votes.
        """
        is_unlabeled = np.isnan(gold_labels)
        soft_labels = np.where(is_unlabeled, 1 - 0.1 ** votes.sum(axis=1), gold_labels)
        weights = counts.astype(float)
        if {0, 1} <= set(gold_labels):
            supervised_model = cls._most_likely(
                votes[~is_unlabeled], soft_labels[~is_unlabeled], weights[~is_unlabeled]
            )
            soft_labels[is_unlabeled] = supervised_model.posterior(votes[is_unlabeled])
            weights[is_unlabeled] *= min(
                1,
                UNLABELLED_WEIGHT
                * counts[~is_unlabeled].sum()
                / max(counts[is_unlabeled].sum(), 1),
            )
        # Learn the forest once. Relearning it each iteration would attribute all agreement to LF dependencies.
        model = cls._most_likely(votes, soft_labels, weights)
        for _ in range(MAX_ITERATIONS):
            prev_labels = soft_labels
            soft_labels = np.where(is_unlabeled, model.posterior(votes), gold_labels)
            model = cls._most_likely(votes, soft_labels, weights, model.parents)
            if np.allclose(
                soft_labels, prev_labels, rtol=0, atol=CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        lf_ids = np.arange(len(self.parents))
        firing_probs = self.firing[
            :, lf_ids, (votes[:, self.parents] & (self.parents != lf_ids)).astype(int)
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return sigmoid(
            toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior))
        )

    @classmethod
    def _most_likely(
        cls,
        votes: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        parents: np.ndarray | None = None,
    ) -> Self:
        clean_weights = sample_weights * (1 - labels)
        toxic_weights = sample_weights * labels
        indicators = np.stack([~votes, votes]).astype(float)
        # joint_counts[label, a, b, i, j]: weighted count of texts with that label where LF i votes a and LF j votes b.
        joint_counts = np.array(
            [
                [[(a.T * weights) @ b for b in indicators] for a in indicators]
                for weights in (clean_weights, toxic_weights)
            ]
        )
        correlations = _conditional_mutual_information(joint_counts)
        if parents is None:
            # Each edge adds two parameters, penalized by the Bayesian information criterion (BIC).
            parents = _maximum_spanning_forest(
                sample_weights.sum() * correlations - np.log(sample_weights.sum() + 1)
            )

        lf_ids = np.arange(len(parents))
        vote_counts = joint_counts[:, :, :, parents, lf_ids].transpose(0, 3, 1, 2)
        vote_counts[:, parents == lf_ids] = vote_counts[:, parents == lf_ids].sum(
            axis=2, keepdims=True
        )
        # When a label has few observations, shrink the firing rate toward the rate pooled over both labels.
        pooled_probs = (vote_counts[..., 1].sum(axis=0) + SMOOTHING) / (
            vote_counts.sum(axis=(0, 3)) + 2 * SMOOTHING
        )
        firing_probs = (vote_counts[..., 1] + SMOOTHING * pooled_probs) / (
            vote_counts.sum(axis=3) + SMOOTHING
        )

        prior = (toxic_weights.sum() + SMOOTHING) / (
            toxic_weights.sum() + clean_weights.sum() + 3 * SMOOTHING
        )
        accuracies = (toxic_weights @ votes + prior) / (
            (toxic_weights + clean_weights) @ votes + 1
        )
        return cls(
            prior,
            parents,
            firing_probs.clip(1e-12, 1 - 1e-12),
            accuracies,
            correlations,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _conditional_mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    joint = joint_counts + 1e-9
    marginal_a = joint.sum(axis=2, keepdims=True)
    marginal_b = joint.sum(axis=1, keepdims=True)
    expected_counts = marginal_a * marginal_b / joint.sum(axis=(1, 2), keepdims=True)
    return (joint * np.log(joint / expected_counts)).sum(axis=(0, 1, 2)) / joint.sum(
        axis=(0, 1, 2)
    )


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree (Prim's algorithm), dropping non-positive edges."""
    parents = np.arange(len(edge_weights))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        visited[child] = True
        if edge_weights[parent, child] > 0:
            parents[child] = parent
    return parents
