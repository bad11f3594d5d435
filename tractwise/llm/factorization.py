"""A second-order factorization machine (Rendle, 2010) over binary features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tractwise.llm.text import lengths_to_offsets

# Smaller parameters are flushed to zero so they do not decay into subnormals, which are very slow.
_EPSILON = 1e-12


class FeatureSets(NamedTuple):
    """Sparse binary features in CSR layout: row i is ``features[offsets[i] : offsets[i + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "FeatureSets":
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        offsets = lengths_to_offsets(sizes)
        indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        return FeatureSets(self.features[indices], offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-feature scalars or vectors within each row."""
        totals = np.zeros((len(self.offsets) - 1, *values.shape[1:]), values.dtype)
        non_empty = np.diff(self.offsets) > 0
        totals[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return totals


@dataclass
class FactorizationMachine:
    """Models log odds as the sum of a bias, feature weights and pairwise factor interactions.

    The interaction term is divided by the square root of the feature count so that its noise grows
    no faster than that of the linear term. It is computed in linear time from sums over features.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: FeatureSets) -> np.ndarray:
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls,
        rows: FeatureSets,
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int = 4,
        steps: int = 1500,
        batch_rows: int = 256,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Minimise log loss with per-feature L2 penalties, using AdaGrad on random mini-batches.

        Features that are never sampled have no effect. If all labels are equal, only the bias is used.
        """
        rng = np.random.default_rng(seed)
        positive_rate = (labels.sum() + 0.1) / (len(labels) + 1)
        bias = float(np.log(positive_rate / (1 - positive_rate)))
        bias_grad_sq_sum = 1.0

        # Keep each feature's parameters and AdaGrad state in one record for a single memory fetch.
        vector_dtype = (np.float32, 1 + rank)
        state = np.zeros(
            len(penalties), [("values", vector_dtype), ("squares", vector_dtype)]
        )
        for factor in state["values"].T[1:]:
            factor[:] = rng.normal(0, 0.1, len(factor))
        state["squares"] = 1
        records = state.view((np.void, state.itemsize))

        # A feature with no main effect may still have interactions, so its factors are penalised
        # just enough to outweigh sampling noise. Each penalty is split evenly across occurrences.
        occurrences = np.zeros(len(penalties), np.int64)
        np.add.at(occurrences, rows.features, 1)
        occurrences = np.maximum(occurrences, 1, dtype=np.float32)
        factor_penalties = np.minimum(penalties, np.sqrt(occurrences))
        occurrence_penalties = (
            np.column_stack([penalties, factor_penalties]) / occurrences[:, None]
        )
        is_fitted = np.zeros(len(penalties), bool)
        for _ in range(steps if len(rows.features) and np.ptp(labels) else 0):
            batch_indices = rng.integers(len(labels), size=batch_rows)
            features, offsets = rows.take(batch_indices)
            encoded = pa.array(features).dictionary_encode()
            feature_ids, local_ids = (
                np.asarray(array, int)
                for array in (encoded.dictionary, encoded.indices)
            )
            batch_state = records.take(feature_ids).view(state.dtype)
            params = batch_state["values"].T.copy()
            model = cls(bias, params[0], params[1:].T.copy())
            errors, occurrence_grads = model._gradient(
                FeatureSets(local_ids, offsets), labels[batch_indices]
            )
            batch_penalties = occurrence_penalties.take(feature_ids, axis=0).T.repeat(
                [1, rank], axis=0
            )
            gradient = (
                np.bincount(local_ids).astype(np.float32) * batch_penalties * params
            )
            for param_grad, occurrence_grad in zip(gradient, occurrence_grads):
                param_grad += np.bincount(local_ids, occurrence_grad, len(feature_ids))
            grad_sq_sums = np.add(batch_state["squares"].T, gradient**2, order="C")
            params -= gradient / np.sqrt(grad_sq_sums)
            params *= np.abs(params) > _EPSILON
            batch_state["values"], batch_state["squares"] = params.T, grad_sq_sums.T
            records.put(feature_ids, batch_state.view(records.dtype))
            is_fitted[feature_ids] = True
            bias_grad_sq_sum += errors.sum() ** 2
            bias -= float(errors.sum() / np.sqrt(bias_grad_sq_sum))
        params = state["values"]
        return cls(bias, params[:, 0] * is_fitted, params[:, 1:] * is_fitted[:, None])

    def _forward(self, rows: FeatureSets) -> tuple[np.ndarray, np.ndarray]:
        """Return row probabilities and, per feature, the scaled sum of its row's other factors."""
        sizes = np.diff(rows.offsets)
        factors = self.factors.take(rows.features, axis=0)
        other_factor_sums = np.repeat(rows.sums(factors), sizes, axis=0) - factors
        other_factor_sums /= np.repeat(np.sqrt(sizes, dtype=factors.dtype), sizes)[
            :, None
        ]
        contributions = (
            self.weights.take(rows.features)
            + np.einsum("ij,ij->i", factors, other_factor_sums) / 2
        )
        return (
            1 + np.tanh((self.bias + rows.sums(contributions.astype(float))) / 2)
        ) / 2, other_factor_sums

    def _gradient(
        self, rows: FeatureSets, labels: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """Return loss gradients for each row's log odds and each feature's weight and factors."""
        probabilities, other_factor_sums = self._forward(rows)
        errors = probabilities - labels
        weight_grads = np.repeat(errors, np.diff(rows.offsets))
        return errors, [
            weight_grads,
            *(weight_grads * factor_sum for factor_sum in other_factor_sums.T),
        ]
