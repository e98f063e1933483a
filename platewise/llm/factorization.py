"""A second-order factorization machine (Rendle, 2010) for binary classification on high-dimensional sparse features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from platewise.llm.arrays import expand_group_indices

BLOCK_ROWS = 32


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` holds the ``columns`` and ``values`` from ``bounds[i]`` up to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the active columns and a dense matrix restricted to those columns."""
        encoded_columns = pa.array(self.columns).dictionary_encode()
        matrix = np.zeros((len(self), len(encoded_columns.dictionary)), np.float32)
        matrix[
            expand_group_indices(np.diff(self.bounds))[0],
            encoded_columns.indices.to_numpy(),
        ] = self.values
        return encoded_columns.dictionary.to_numpy(), matrix


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as a bias plus linear terms plus pairwise interactions (dot products of latent factors).

    The interaction term is divided by the row's squared L2 norm, because two terms are less likely to be
    related in a longer text. The linear term is not normalized. If the factor matrix has fewer rows than there
    are features, features share rows by index modulo the row count.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return each row's predicted probability, which is independent of the other rows in the batch."""
        nonempty_rows = np.flatnonzero(np.diff(rows.bounds))

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(rows), *values.shape[1:]))
            sums[nonempty_rows] = np.add.reduceat(
                values, rows.bounds[nonempty_rows], dtype=np.float64
            )
            return sums

        scaled_factors = (
            self.factors.take(rows.columns % len(self.factors), axis=0)
            * rows.values[:, None]
        )
        interactions = (
            sum_by_row(scaled_factors) ** 2 - sum_by_row(scaled_factors**2)
        ).sum(1) / 2
        linear_terms = sum_by_row(self.weights[rows.columns] * rows.values)
        return _sigmoid(
            self.bias
            + linear_terms
            + interactions / np.maximum(sum_by_row(rows.values**2), 1)
        )

    def loss_gradients(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of a dense batch's summed log loss with respect to the bias, weights and factors."""
        squares = batch**2
        factor_sums = batch @ self.factors
        squared_norms = np.maximum(squares.sum(1), 1)
        interactions = (
            (factor_sums**2).sum(1) - squares @ _squared_norms(self.factors)
        ) / 2
        errors = (
            _sigmoid(self.bias + batch @ self.weights + interactions / squared_norms)
            - labels
        )
        scaled_errors = errors / squared_norms
        factor_grad = (
            batch.T @ (scaled_errors[:, None] * factor_sums)
            - (scaled_errors @ squares)[:, None] * self.factors
        )
        return [errors.sum(keepdims=True), errors @ batch, factor_grad]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for adaptive gradient descent on shuffled mini-batches, with sparse updates.

    The epoch count targets ``visits`` training examples in total, clipped to the range ``passes``. Regularization
    penalties are in units of one row's loss. A weight has a low learning rate unless the G-test statistic between its
    feature and the label is well above ``evidence``, so that the many benign terms of a long text do not add up.
    Factors skip this test, because a feature can matter in interactions without having a marginal effect. Their
    learning rate is halved for a feature that occurs in ``support`` rows, so that rare features do not overfit.
    It also decays linearly to zero, which lets the factors of common features converge.
    """

    rank: int = 8
    factor_rows: int = 1 << 18
    visits: int = 24_000
    passes: tuple[int, int] = (2, 20)
    rate: float = 1.0
    factor_rate: float = 2.0
    evidence: float = 20.0
    support: float = 100.0
    lasso: float = 0.2
    factor_ridge: float = 0.03
    seed: int = 0

    def fit(
        self,
        get_rows: Callable[[np.ndarray], SparseRows],
        labels: np.ndarray,
        num_features: int,
    ) -> FactorizationMachine:
        """Fit a model to the rows that ``get_rows`` returns by index.

        Unless both classes are present, the model predicts the smoothed positive rate for every row.
        """
        rng, labels = np.random.default_rng(self.seed), labels.astype(np.float32)
        bias = np.log(
            [(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)], dtype=np.float32
        )
        weights = np.zeros(num_features, np.float32)
        if len(np.unique(labels)) < 2:
            return FactorizationMachine(
                bias, weights, np.zeros((1, self.rank), np.float32)
            )

        factors = 0.1 * rng.standard_normal((self.factor_rows, self.rank), np.float32)
        frequencies, weight_rates = self._paces(get_rows, labels, num_features)
        bias_sq_grad = 1.0
        weight_sq_grads = np.ones(num_features, np.float32)
        factor_sq_grads = np.zeros(len(factors), np.float32)
        num_epochs = np.clip(self.visits // len(labels), *self.passes)
        batches = _split_into_blocks(
            np.concatenate([rng.permutation(len(labels)) for _ in range(num_epochs)])
        )
        for step, row_indices in enumerate(batches):
            columns, batch = get_rows(row_indices).dense()
            factor_indices = columns % len(factors)
            penalty_scales = (batch > 0).sum(0, np.float32) / frequencies[columns]
            submodel = FactorizationMachine(
                bias, weights[columns], factors.take(factor_indices, axis=0)
            )
            bias_grad, weight_grad, factor_grad = submodel.loss_gradients(
                batch, labels[row_indices]
            )

            bias_sq_grad += bias_grad**2
            bias -= self.rate * bias_grad / np.sqrt(bias_sq_grad)
            weight_sq_grads[columns] += weight_grad**2
            step_sizes = weight_rates[columns] / np.sqrt(weight_sq_grads[columns])
            new_weights = submodel.weights - step_sizes * weight_grad
            weights[columns] = np.sign(new_weights) * np.maximum(
                np.abs(new_weights) - step_sizes * penalty_scales * self.lasso, 0
            )
            factor_sq_grads[factor_indices] = 0.9 * factor_sq_grads[
                factor_indices
            ] + _squared_norms(factor_grad)
            factor_rates = (
                self.factor_rate
                * (1 - step / len(batches))
                / (1 + self.support / frequencies[columns])
            )
            step_sizes = (
                factor_rates / np.sqrt(factor_sq_grads[factor_indices] + 0.1)
            )[:, None]
            factors[factor_indices] = (submodel.factors - step_sizes * factor_grad) / (
                1 + step_sizes * penalty_scales[:, None] * self.factor_ridge
            )
        return FactorizationMachine(bias, weights, factors)

    def _paces(
        self, get_rows: Callable, labels: np.ndarray, num_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's document frequency and the learning rate of its weight."""
        counts = np.zeros((2, num_features), np.float32)
        weight_rates = np.zeros(num_features, np.float32)
        for label, label_counts in enumerate(counts):
            for row_indices in _split_into_blocks(np.flatnonzero(labels == label)):
                np.add.at(label_counts, get_rows(row_indices).columns, np.float32(1))
        class_totals = np.bincount(labels.astype(int))[:, None]
        for feature_indices in np.array_split(np.flatnonzero(counts.any(0)), 64):
            observed = counts[:, feature_indices]
            g_statistic = 2 * (
                _log_likelihood(observed)
                + _log_likelihood(class_totals - observed)
                - _log_likelihood(class_totals)
            )
            weight_rates[feature_indices] = (
                self.rate * (g_statistic / (g_statistic + self.evidence)) ** 2
            )
        return counts.sum(0), weight_rates


def _split_into_blocks(row_indices: np.ndarray) -> list[np.ndarray]:
    return np.split(row_indices, range(BLOCK_ROWS, len(row_indices), BLOCK_ROWS))


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of per-label row counts under their empirical distribution."""
    return (counts * np.log(np.maximum(counts, 1) / np.maximum(counts.sum(0), 1))).sum(
        0
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
