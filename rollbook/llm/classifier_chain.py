"""A classifier chain of sparse logistic regressions (Read et al., 2011), fit on a bounded sample.

Each classifier's features are the document's terms and the probabilities from earlier classifiers
in the chain. Training uses out-of-fold probabilities, which are as noisy as those seen at inference.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_UPDATES_PER_SWEEP = 48
_MIN_GAIN = 1e-2
_MAX_SWEEPS = 1_000

# Candidate decision thresholds. Ties go to the earliest entry.
_THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain with one logistic model per category.

    Row i of ``term_weights`` and ``chain_weights``, and ``biases[i]``, belong to category i.
    A document is flagged when any category's probability is at least ``threshold``.
    """

    categories: tuple[str, ...]
    terms: tuple[str, ...]
    term_weights: np.ndarray
    chain_weights: np.ndarray
    biases: np.ndarray
    threshold: float

    def probabilities(self, term_indices: Sequence[int]) -> np.ndarray:
        """Predict each category's probability, in chain order, from a document's term indices."""
        logits = self.biases + self.term_weights[:, term_indices].sum(axis=1)
        probs = np.zeros(len(self.categories))
        for category_idx, logit in enumerate(logits):
            probs[category_idx] = _sigmoid(
                logit + self.chain_weights[category_idx] @ probs
            )
        return probs


@dataclass(frozen=True)
class _Features:
    """A sparse ``height`` by ``width`` matrix in coordinate (COO) format, sorted by column."""

    height: int
    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def with_column(self, values: np.ndarray) -> "_Features":
        return _Features(
            self.height,
            self.width + 1,
            np.append(self.rows, np.arange(self.height)),
            np.append(self.columns, np.full(self.height, self.width)),
            np.append(self.values, values),
        )


def _fit_logistic_model(
    features: _Features, labels: np.ndarray, train_mask: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit a logistic regression on the ``train_mask`` rows by greedy coordinate descent.

    Returns the weights, the bias and the predicted probabilities for all rows.

    Weights are non-negative, so padding a text with benign words cannot lower its score. The L1
    penalty gives zero weight to words that merely co-occur with offensive ones.
    """
    rows = features.rows
    columns = features.columns
    values = features.values
    column_offsets = np.searchsorted(columns, np.arange(features.width + 1))
    n_positives = labels[train_mask].sum()
    bias = float(np.log((n_positives + 0.01) / (train_mask.sum() - n_positives + 1)))
    weights = np.zeros(features.width)
    logits = np.full(features.height, bias)
    for _ in range(_MAX_SWEEPS if 0 < n_positives < train_mask.sum() else 0):
        probs = _sigmoid(logits)
        error = (probs - labels) * train_mask
        variance = probs * (1 - probs) * train_mask
        gradient = (
            np.bincount(columns, error[rows] * values, features.width) + l1_penalty
        )
        hessian_diag = (
            np.bincount(columns, variance[rows] * values**2, features.width)
            + l1_penalty
        )
        gain = -gradient * np.maximum(-gradient / hessian_diag, -weights)
        bias_step = np.clip(-error.sum() / (variance.sum() + l1_penalty), -1, 1)
        if max(gain.max(initial=0), -bias_step * error.sum()) < _MIN_GAIN:
            break
        bias += bias_step
        logits += bias_step
        for column in np.argsort(-gain, kind="stable")[:_UPDATES_PER_SWEEP]:
            if gain[column] < _MIN_GAIN:
                break
            entries = slice(column_offsets[column], column_offsets[column + 1])
            col_rows = rows[entries]
            col_values = values[entries]
            probs = _sigmoid(logits[col_rows])
            train_values = col_values * train_mask[col_rows]
            col_gradient = (probs - labels[col_rows]) @ train_values + l1_penalty
            col_hessian = (probs * (1 - probs)) @ train_values**2 + l1_penalty
            step = max(np.clip(-col_gradient / col_hessian, -1, 1), -weights[column])
            weights[column] += step
            logits[col_rows] += step * col_values
    return weights, bias, _sigmoid(logits)


def fit_chain(
    categories: Sequence[str],
    terms: Sequence[str],
    term_indices: Sequence[Sequence[int]],
    label_matrix: np.ndarray,
    fold_ids: np.ndarray,
    l1_penalty: float,
) -> ClassifierChain:
    """Fit one classifier per category.

    Each training row has term indices, a cross-validation fold and labels of 1, 0 or NaN (unknown).
    """
    rows = np.repeat(
        np.arange(len(term_indices)), [len(indices) for indices in term_indices]
    )
    columns = np.concatenate([[], *term_indices]).astype(np.int64)
    order = np.argsort(columns, kind="stable")
    features = _Features(
        len(term_indices), len(terms), rows[order], columns[order], np.ones(len(rows))
    )
    weights = np.zeros((len(categories), len(terms) + len(categories)))
    biases = np.zeros(len(categories))
    oof_probs = np.zeros(label_matrix.shape)
    for category_idx in range(len(categories)):
        is_labeled = ~np.isnan(label_matrix[:, category_idx])
        labels = np.nan_to_num(label_matrix[:, category_idx])
        weights[category_idx, : features.width], biases[category_idx], _ = (
            _fit_logistic_model(features, labels, is_labeled, l1_penalty)
        )
        for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
            *_, probs = _fit_logistic_model(
                features, labels, is_labeled & ~held_out, l1_penalty
            )
            oof_probs[held_out, category_idx] = probs[held_out]
        features = features.with_column(oof_probs[:, category_idx])
    nonzero_indices = np.flatnonzero(weights[:, : len(terms)].any(axis=0))
    return ClassifierChain(
        tuple(categories),
        tuple(terms[term_idx] for term_idx in nonzero_indices),
        weights[:, nonzero_indices],
        weights[:, len(terms) :],
        biases,
        _best_threshold(oof_probs.max(axis=1), (label_matrix == 1).any(axis=1)),
    )


def _best_threshold(probs: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the threshold with the highest F2 score, which favors recall over precision."""

    def f2_score(threshold: float) -> float:
        flagged = probs >= threshold
        return (
            5
            * (flagged & is_positive).sum()
            / max(1, 4 * is_positive.sum() + flagged.sum())
        )

    return max(_THRESHOLDS, key=f2_score)
