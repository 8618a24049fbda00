"""A generative label model that estimates each voter's accuracy and the dependencies between voters.

Votes are generated from a latent label. Given the label, each voter may also depend on one other, so the
dependencies form a forest, learned with the Chow-Liu algorithm (1968). This avoids counting correlated
voters as independent evidence. The model is fitted by expectation maximization (EM), and needs only the
frequency of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.05
_CONVERGENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """Fitted label prior, pairwise vote distributions and dependency forest.

    ``pairs[y, j, a, k, b]`` is the probability that j votes a and k votes b given label y.
    ``parents[j]`` is the voter that j depends on, or j itself if there is none.
    """

    prior: np.ndarray
    pairs: np.ndarray
    parents: np.ndarray

    @property
    def singles(self) -> np.ndarray:
        """Per-voter marginals: ``singles[y, j, a]`` is the probability that j votes a given label y."""
        return self.pairs[:, :, :, 0].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that the label is 1 given that it votes 1."""
        joint_probs = self.prior[:, None] * self.singles[:, :, 1]
        return joint_probs[1] / joint_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between voters, conditional on the label."""
        positive_rates = self.singles[:, :, 1]
        covariance = (
            self.pairs[:, :, 1, :, 1]
            - positive_rates[:, :, None] * positive_rates[:, None, :]
        )
        std = np.sqrt(self.prior @ (positive_rates * (1 - positive_rates)))
        return np.tensordot(self.prior, covariance, 1) / np.outer(std, std)

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of votes."""
        votes = votes.astype(int)
        voters = np.arange(len(self.parents))
        marginals = self.singles[:, voters, votes]
        joint_with_parent = self.pairs[
            :, voters, votes, self.parents, votes[:, self.parents]
        ]
        factors = np.where(
            self.parents == voters,
            marginals,
            joint_with_parent / marginals[:, :, self.parents],
        )
        return np.log(self.prior)[:, None] + np.log(factors).sum(axis=2)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_joint = self.log_chances(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Return the smoothed maximum-likelihood model, given ``weights[y, p]`` texts with pattern p and label y."""
    outcomes = np.stack([1 - votes, votes], axis=2).astype(float)
    pair_counts = (
        np.einsum("yp,pja,pkb->yjakb", weights, outcomes, outcomes) + _PSEUDO_COUNT
    )
    label_counts = weights.sum(axis=1) + 4 * _PSEUDO_COUNT
    return LabelModel(
        label_counts / label_counts.sum(),
        pair_counts / label_counts.reshape(2, 1, 1, 1, 1),
        parents,
    )


def _fit_dependency_forest(model: LabelModel, text_count: float) -> np.ndarray:
    """Find the spanning forest that maximizes mutual information given the label, minus a BIC penalty."""
    marginal_products = np.einsum("yja,ykb->yjakb", model.singles, model.singles)
    mutual_info = np.einsum(
        "y,yjakb->jk",
        model.prior,
        model.pairs * np.log(model.pairs / marginal_products),
    )
    gains = text_count * mutual_info - np.log(text_count + 1)
    parents = np.arange(len(gains))
    visited = parents == 0
    while not visited.all():
        frontier_gains = np.where(np.outer(visited, ~visited), gains, -np.inf)
        parent, child = np.unravel_index(frontier_gains.argmax(), gains.shape)
        visited[child] = True
        if gains[parent, child] > 0:
            parents[child] = parent
    return parents


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to patterns of ``votes`` (0 or 1) that occur ``counts`` times.

    ``labels`` is 0 or 1 for labelled patterns and -1 for unlabelled ones. Labels anchor the model but
    are optional. Voters are initially assumed independent, and the dependency forest is refitted until
    the likelihood stops improving.
    """
    text_count = max(counts.sum(), 1)
    label_log_mask = np.where(np.stack([labels == 1, labels == 0]), -np.inf, 0.0)

    def run_em(
        posteriors: np.ndarray, parents: np.ndarray
    ) -> tuple[LabelModel, np.ndarray, float]:
        loglik = -np.inf
        while True:
            model = _estimate_parameters(votes, posteriors * counts, parents)
            log_joint = model.log_chances(votes) + label_log_mask
            log_norm = np.logaddexp(*log_joint)
            posteriors = np.exp(log_joint - log_norm)
            prev_loglik = loglik
            loglik = counts @ log_norm / text_count
            if loglik - prev_loglik < _CONVERGENCE_TOLERANCE:
                return model, posteriors, loglik

    init_probs = np.where(labels < 0, 1 - 0.99 * 0.6 ** votes.sum(axis=1), labels)
    best_model, posteriors, best_loglik = run_em(
        np.stack([1 - init_probs, init_probs]), np.arange(votes.shape[1])
    )
    while True:
        candidate_model, posteriors, loglik = run_em(
            posteriors, _fit_dependency_forest(best_model, text_count)
        )
        if loglik - best_loglik < _CONVERGENCE_TOLERANCE:
            return best_model
        best_model, best_loglik = candidate_model, loglik
