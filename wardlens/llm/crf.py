"""A linear-chain conditional random field (CRF) with boolean labels."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission `weights` for the true label and scores `transitions[a, b]` for a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences. Ties resolve to false."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        scores = (features * self.weights).sum(axis=1).tolist()
        labels = [False] * len(scores)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            best_false = 0.0
            best_true = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                to_false = best_false + false_to_false, best_true + true_to_false
                to_true = best_false + false_to_true, best_true + true_to_true
                backpointers.append(
                    (to_false[1] > to_false[0], to_true[1] > to_true[0])
                )
                best_false = max(to_false)
                best_true = max(to_true) + score
            labels[end - 1] = best_true > best_false
            for t in range(end - 1, start, -1):
                labels[t - 1] = backpointers.pop()[labels[t]]
        return np.array(labels, bool)

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, stiffness: float
    ) -> "ChainCrf":
        """Return the MAP fit to equal-length sequences, with a Gaussian prior centred on this model.

        `features` has shape (sequences, items, features) and `labels` has shape (sequences, items).
        `stiffness` is the precision of the prior, i.e. the L2 regularisation strength.
        """
        prior = np.append(self.weights, self.transitions)
        transition_ids = 2 * labels[:, :-1].astype(int) + labels[:, 1:]
        observed = np.append(
            features[labels].sum(axis=0),
            np.bincount(transition_ids.ravel(), minlength=4),
        )

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = _from_parameters(parameters).expectations(
                features
            )
            delta = parameters - prior
            value = (
                log_partition - parameters @ observed + stiffness / 2 * delta @ delta
            )
            return value, expected - observed + stiffness * delta

        return _from_parameters(_minimise_bfgs(loss, prior))

    def expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the summed log partition function and its gradient using forward-backward."""
        scores = features @ self.weights
        emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
        log_potentials = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(log_potentials.shape[1]):
            forward[:, t + 1] = np.logaddexp.reduce(
                forward[:, t, :, None] + log_potentials[:, t], axis=1
            )
        for t in reversed(range(log_potentials.shape[1])):
            backward[:, t] = np.logaddexp.reduce(
                log_potentials[:, t] + backward[:, t + 1, None, :], axis=2
            )
        log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)
        backward -= log_partition[:, None, None]
        true_marginals = np.exp(forward + backward)[..., 1]
        pair_marginals = np.exp(
            forward[:, :-1, :, None] + log_potentials + backward[:, 1:, None, :]
        )
        expected = np.append(
            np.tensordot(true_marginals, features, 2), pair_marginals.sum(axis=(0, 1))
        )
        return log_partition.sum(), expected


def _from_parameters(parameters: np.ndarray) -> ChainCrf:
    return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))


def _minimise_bfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iterations: int = 200,
) -> np.ndarray:
    """Minimise a strictly convex `loss` returning (value, gradient) using BFGS with backtracking."""
    value, gradient = loss(parameters)
    inverse_hessian = np.eye(len(parameters))
    for _ in range(max_iterations):
        step = -inverse_hessian @ gradient
        if -gradient @ step < 1e-4:
            break
        while (trial := loss(parameters + step))[0] > value + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        parameters, (value, gradient) = parameters + step, trial
        if (curvature := gradient_delta @ step) <= 0:
            break
        update_matrix = (
            np.eye(len(parameters)) - np.outer(step, gradient_delta) / curvature
        )
        inverse_hessian = (
            update_matrix @ inverse_hessian @ update_matrix.T
            + np.outer(step, step) / curvature
        )
    return parameters
