"""Generative label model that infers a latent binary label from the votes of noisy labelling functions (voters).

Given the label, each voter depends on at most one other voter, so correlated errors are not double-counted. The
dependency tree (Chow and Liu, 1968) and its probabilities are fitted by expectation maximisation (EM). Fitting needs
only the count of each vote pattern, so it can use the whole corpus at once.
"""

from dataclasses import dataclass

import numpy as np

AGAINST, ABSTAIN, FOR = -1, 0, 1
UNLABELLED = -1

_SMOOTHING = 0.1
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Fitted model. ``tables[y, j, u + 1, v + 1]`` is P(voter ``j`` votes ``v`` | label ``y``, parent votes ``u``)."""

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray  # Accuracy of each voter, excluding abstentions.
    correlations: (
        np.ndarray
    )  # Pairwise mutual information between voters given the label, in nats.

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``votes``."""
        likelihoods = self.tables[
            :, np.arange(votes.shape[1]), votes[:, self.parents] + 1, votes + 1
        ]
        log_neg, log_pos = np.log(likelihoods).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )
        return np.exp(log_pos - np.logaddexp(log_neg, log_pos))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns and their ``counts``. ``labels`` gives known labels and may be all ``UNLABELLED``.

    EM is initialised from the majority vote. Labelled patterns get at least as much total weight as unlabelled ones,
    so that a large corpus cannot shift the latent label towards some other feature that the voters share.
    """
    is_known = labels != UNLABELLED
    weights = np.where(
        is_known,
        counts * max(1, counts[~is_known].sum() / max(counts[is_known].sum(), 1)),
        counts,
    )
    posteriors = np.where(is_known, labels, votes.sum(axis=1) > 0).astype(float)
    for _ in range(_MAX_ITERATIONS):
        model = _m_step(
            votes, np.stack([weights * (1 - posteriors), weights * posteriors])
        )
        posteriors, prev_posteriors = (
            np.where(is_known, labels, model.posterior(votes)),
            posteriors,
        )
        if np.abs(posteriors - prev_posteriors).max(initial=0) < 1e-6:
            break
    return model


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Return the maximum-likelihood model, where ``weights[y]`` is each pattern's expected count with label ``y``."""
    voters = np.arange(votes.shape[1])
    one_hot = np.eye(3)[votes + 1].reshape(len(votes), 3 * len(voters))
    joint = (
        np.stack([(one_hot.T * label_weights) @ one_hot for label_weights in weights])
        + _SMOOTHING
    )
    joint = joint.reshape(2, len(voters), 3, len(voters), 3).transpose(0, 1, 3, 2, 4)
    row_sums, col_sums, total = (
        joint.sum(axis=axis, keepdims=True) for axis in (4, 3, (3, 4))
    )
    mutual_info = (joint * np.log(joint * total / (row_sums * col_sums))).sum(
        axis=(0, 3, 4)
    ) / total.sum(axis=(0, 3, 4))

    parents = _maximum_spanning_tree(mutual_info)
    tables = (joint / row_sums)[:, parents, voters]
    tables[:, 0] = (col_sums / total)[:, 0, 0]
    marginals = col_sums[:, voters, voters, 0]
    correct = marginals[0, :, 0] + marginals[1, :, 2]
    wrong = marginals[0, :, 2] + marginals[1, :, 0]
    return LabelModel(
        marginals[1, 0].sum() / marginals[:, 0].sum(),
        parents,
        tables,
        correct / (correct + wrong),
        mutual_info,
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm). The root, 0, is its own parent."""
    parents = np.zeros(len(edge_weights), int)
    is_in_tree = np.arange(len(edge_weights)) == 0
    while not is_in_tree.all():
        crossing_weights = np.where(
            is_in_tree[:, None] & ~is_in_tree, edge_weights, -np.inf
        )
        parent, child = np.unravel_index(
            crossing_weights.argmax(), crossing_weights.shape
        )
        parents[child], is_in_tree[child] = parent, True
    return parents
