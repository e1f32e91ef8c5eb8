"""A batched linear-chain conditional random field (Lafferty et al., 2001) with binary labels.

Sequences are concatenated, with one feature row per item. The score of a labelling sums ``features @ weights`` over
the items labelled 1 and ``transitions[a, b]`` over the transitions from label ``a`` to label ``b``.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from landfall.llm.adam import minimise
from landfall.llm.batches import positions_in_segments


class Crf(NamedTuple):
    """The emission weights and transition scores of a CRF."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, feature_blocks: Iterable[np.ndarray], lengths: np.ndarray
    ) -> np.ndarray:
        """Return each item's marginal probability of label 1. Blocks need not align with sequence boundaries."""
        emissions = np.concatenate(
            [features @ self.weights for features in feature_blocks]
        )
        forward, backward = self._messages(emissions, lengths)
        return _logistic(forward + backward - emissions)

    def gradients(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "Crf":
        """Return the gradients of the negative log-likelihood of ``labels``, given one sample weight per sequence."""
        emissions = features @ self.weights
        sample_weights = np.repeat(sample_weights, lengths)
        forward, backward = self._messages(emissions, lengths)
        errors = (_logistic(forward + backward - emissions) - labels) * sample_weights

        pair_ends = np.flatnonzero(positions_in_segments(lengths))
        pairwise = np.repeat(self.transitions[:, :, None], len(pair_ends), axis=2)
        pairwise[1, :] += forward[pair_ends - 1]
        pairwise[:, 1] += backward[pair_ends]
        pairwise = np.exp(pairwise - pairwise.max(axis=(0, 1)))
        pairwise /= pairwise.sum(axis=(0, 1))
        pairwise[
            labels[pair_ends - 1], labels[pair_ends], np.arange(len(pair_ends))
        ] -= 1
        return Crf(
            errors.astype(features.dtype) @ features,
            pairwise @ sample_weights[pair_ends].astype(pairwise.dtype),
        )

    def _messages(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return each item's log odds given its prefix and given its suffix (inclusive)."""
        forward_messages = _forward_log_odds(emissions, lengths, self.transitions)
        backward_messages = _forward_log_odds(
            emissions[::-1], lengths[::-1], self.transitions.T
        )[::-1]
        return emissions + forward_messages, emissions + backward_messages


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    steps: int,
    l2_penalties: tuple[float, float],
) -> Crf:
    """Fit a CRF by maximising the L2-regularised per-item log-likelihood, weighting all sequences equally."""
    crf = Crf(
        np.zeros(features.shape[1], features.dtype), np.zeros((2, 2), features.dtype)
    )
    if len(lengths):
        sample_weights = 1 / (lengths * len(lengths))

        def compute_gradients() -> list[np.ndarray]:
            loss_grads = crf.gradients(features, lengths, labels, sample_weights)
            return [
                grad + penalty * param
                for grad, penalty, param in zip(loss_grads, l2_penalties, crf)
            ]

        minimise(crf, compute_gradients, steps, rate=0.1)
    return crf


def _forward_log_odds(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the forward messages: what the preceding items in its sequence contribute to each item's log odds.

    Each item has a potential matrix indexed by (previous label, current label). Both rows are equal for the first item
    of a sequence, so a single prefix product over all items resets at every sequence boundary.
    """
    has_previous = positions_in_segments(lengths) > 0
    transition_potentials = np.exp(transitions, dtype=np.float64)
    probs = _logistic(emissions.astype(np.float64))
    beliefs = _prefix_products(
        np.where(has_previous, transition_potentials[:, :, None], 1)
        * [1 - probs, probs]
    ).sum(axis=0)
    to_zero, to_one = transition_potentials.T @ np.roll(beliefs, 1, axis=1)
    return np.where(has_previous, np.log(to_one / to_zero), 0).astype(emissions.dtype)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the prefix products of (row, column, item) matrices, up to scale, using a recursive pairwise scan."""
    products = matrices.copy()
    if matrices.shape[-1] > 1:
        products[..., 1::2] = _prefix_products(
            _normalised_product(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 2::2] = _normalised_product(
            products[..., 1:-1:2], matrices[..., 2::2]
        )
    return products


def _normalised_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply the matrices item by item, normalising each product to sum to one to avoid underflow."""
    product = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
    return product / product.sum(axis=(0, 1))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
