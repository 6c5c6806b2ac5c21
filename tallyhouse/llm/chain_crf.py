"""A linear-chain conditional random field that labels each line of a text as good or bad.

A line's unary score is linear in its own features and those of both neighbours, and adjacent lines
with the same label add a pairwise `coupling` score. With two labels and indicator features for the
first and last line, this is as expressive as a full transition matrix.

Only documents are labelled, so line labels are latent. Training uses the same score as inference:
the length-weighted mean of the marginals should predict the document label. Gradients are computed
by running forward-backward on slightly perturbed inputs (Domke, TPAMI 2013).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import sizes_to_offsets, group_indices
from tallyhouse.llm.line_features import FEATURES, LineFeatures

# Expected fraction of incorrect labels. Bounds the loss from any single label.
_LABEL_NOISE = 0.02
# Regularize towards a prior in which lines are good and adjacent lines share a label.
_PRIOR_BIAS = 2.0
_PRIOR_COUPLING = 1.0
_PRIOR_STRENGTH = 4.0
_PERTURBATION = 1e-4
_MAX_STEPS, _MAX_HALVINGS, _MIN_GAIN = 25, 8, 1e-4


class ChainCrfModel(NamedTuple):
    """Feature standardisation statistics and model parameters (bias, feature weights, coupling)."""

    centre: np.ndarray
    spread: np.ndarray
    parameters: np.ndarray

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        unary = self.inputs(lines) @ self.parameters[:-1]
        return forward_backward(unary, self.parameters[-1], lines.per_text)

    def inputs(self, lines: LineFeatures) -> np.ndarray:
        """Build the design matrix from the features of each line and its neighbours in the text."""
        scaled = (lines.features - self.centre) / self.spread
        is_first = np.diff(group_indices(lines.per_text), prepend=-1) != 0
        is_last = np.roll(is_first, -1)
        prev_features = np.roll(scaled, 1, axis=0) * ~is_first[:, None]
        next_features = np.roll(scaled, -1, axis=0) * ~is_last[:, None]
        return np.column_stack(
            [
                np.ones(len(scaled)),
                is_first,
                is_last,
                scaled,
                prev_features,
                next_features,
            ]
        )


def forward_backward(
    unary: np.ndarray, coupling, chain_lengths: np.ndarray
) -> np.ndarray:
    """Compute exact marginals for concatenated chains, passing messages as log-odds.

    Each step is vectorized across all chains. If `unary` has several columns, they are solved
    independently in the same pass, each with its own `coupling`.
    """
    offsets = sizes_to_offsets(chain_lengths)
    longest_first = np.argsort(-chain_lengths)
    positions = np.arange(1, chain_lengths.max(initial=0))
    active_counts = np.searchsorted(-chain_lengths[longest_first], -positions)
    log_odds = unary.copy()
    for starts, step in ((offsets[:-1], 1), (offsets[1:] - 1, -1)):
        indices = starts[longest_first]
        message = np.zeros((len(indices), *unary.shape[1:]))
        for n_active in active_counts:
            belief = unary[indices[:n_active]] + message[:n_active]
            message = np.logaddexp(belief + coupling, 0) - np.logaddexp(
                belief, coupling
            )
            indices = indices[:n_active] + step
            log_odds[indices] += message
    return (1 + np.tanh(log_odds / 2)) / 2


def document_scores(marginals: np.ndarray, lines: LineFeatures) -> np.ndarray:
    """Return each text's mean marginal, weighted by line length. A text without lines scores 0."""
    weighted = marginals * _length_weights(lines)
    return np.bincount(
        group_indices(lines.per_text), weighted, len(lines.per_text)
    ).clip(0.0, 1.0)


def fit_chain_crf(lines: LineFeatures, labels: np.ndarray) -> ChainCrfModel:
    """Fit by Fisher scoring. Every text must have lines; with no texts, return the prior."""
    prior = np.array([_PRIOR_BIAS, *[0.0] * (2 + 3 * len(FEATURES)), _PRIOR_COUPLING])
    if not len(labels):
        return ChainCrfModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), prior)
    # Clip the standard deviation so that scaling does not amplify near-constant features.
    model = ChainCrfModel(
        lines.features.mean(axis=0), lines.features.std(axis=0).clip(0.05), prior
    )
    inputs = model.inputs(lines)

    def predict_proba(parameters: np.ndarray) -> np.ndarray:
        marginals = forward_backward(
            inputs @ parameters[:-1], parameters[-1], lines.per_text
        )
        return _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * document_scores(marginals, lines)

    def loss(parameters: np.ndarray) -> float:
        log_loss = -np.log(np.abs(1 - labels - predict_proba(parameters))).sum()
        return log_loss + _PRIOR_STRENGTH * np.square(parameters - prior).sum() / 2

    parameters, best_loss = prior, loss(prior)
    for _ in range(_MAX_STEPS):
        probs = predict_proba(parameters)
        jacobian = (1 - 2 * _LABEL_NOISE) * score_gradients(inputs, parameters, lines)
        weighted = jacobian.T / (probs * (1 - probs))
        gradient = weighted @ (probs - labels) + _PRIOR_STRENGTH * (parameters - prior)
        step = np.linalg.solve(
            weighted @ jacobian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient
        )
        for halvings in range(_MAX_HALVINGS):
            candidate = parameters - step / 2**halvings
            if (candidate_loss := loss(candidate)) < best_loss * (1 - _MIN_GAIN):
                parameters, best_loss = candidate, candidate_loss
                break
        else:
            break
    return model._replace(parameters=parameters)


def score_gradients(
    inputs: np.ndarray, parameters: np.ndarray, lines: LineFeatures
) -> np.ndarray:
    """Compute the Jacobian of the document scores with respect to the parameters.

    The Jacobian of the marginals with respect to the unary scores is symmetric. Perturbing all lines
    at once by their length weights therefore gives the document score's derivative for each line.
    """
    unary = inputs @ parameters[:-1]
    perturbation = _PERTURBATION * _length_weights(lines)
    unary_plus, unary_minus, coupling_plus, coupling_minus = forward_backward(
        np.column_stack([unary + perturbation, unary - perturbation, unary, unary]),
        parameters[-1] + _PERTURBATION * np.array([0, 0, 1, -1]),
        lines.per_text,
    ).T
    weight_diffs = np.add.reduceat(
        (unary_plus - unary_minus)[:, None] * inputs,
        sizes_to_offsets(lines.per_text)[:-1],
    )
    coupling_diffs = document_scores(coupling_plus, lines) - document_scores(
        coupling_minus, lines
    )
    return np.column_stack([weight_diffs, coupling_diffs]) / (2 * _PERTURBATION)


def _length_weights(lines: LineFeatures) -> np.ndarray:
    text_index = group_indices(lines.per_text)
    return lines.length / np.bincount(text_index, lines.length)[text_index]
