"""A binary linear-chain conditional random field (CRF), vectorised across sequences.

Sequences are passed as a feature matrix with one row per item, plus each sequence's start offset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from poolpulse.llm.optimise import minimise, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission `weights` for label 1; `transitions[a, b]` scores label b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float,
    ) -> ChainCrf:
        """Fit by maximising the L2-regularised conditional log-likelihood of `labels`."""
        steps = _steps(offsets)
        successors = np.concatenate([np.zeros(0, np.int64), *steps])
        transition_counts = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )
        observed = np.append(labels @ features, transition_counts)
        starts = offsets[:-1][np.diff(offsets) > 0]

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:-4], params[-4:].reshape(2, 2))
            emissions, forward, backward = model._messages(features, steps)
            log_partition = np.logaddexp(*(forward + backward).T)
            suffix_scores = (emissions + backward - log_partition[:, None])[successors]
            joint = np.exp(
                forward[successors - 1, :, None]
                + model.transitions
                + suffix_scores[:, None, :]
            )
            positive_probs = np.exp(forward[:, 1] + backward[:, 1] - log_partition)
            expected = np.append(positive_probs @ features, joint.sum(axis=0))
            loss = (
                log_partition[starts].sum()
                - observed @ params
                + l2_penalty * (params @ params) / 2
            )
            return loss, expected - observed + l2_penalty * params

        best_params = minimise(
            loss_and_gradient, np.zeros(len(observed)), tolerance=1e-4
        )
        return cls(best_params[:-4], best_params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, computed by forward-backward."""
        _, forward, backward = self._messages(features, _steps(offsets))
        return sigmoid((forward + backward) @ [-1, 1])

    def _messages(
        self, features: np.ndarray, steps: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return the emission, forward and backward log-scores for each item and label."""
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in steps:
            path_scores = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(steps):
            path_scores = (
                self.transitions + (emissions[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        return emissions, forward, backward


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Group the item indices of all sequences by time step, starting from the second step."""
    steps = []
    indices = offsets[:-1] + 1
    ends = offsets[1:]
    while (in_bounds := indices < ends).any():
        steps.append(indices[in_bounds])
        indices, ends = steps[-1] + 1, ends[in_bounds]
    return steps
