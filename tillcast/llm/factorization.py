"""A second-order factorization machine for sparse binary features.

Each feature has a linear weight and a latent factor vector. An example's logit is the sum of a
bias, its feature weights and the pairwise dot products of its factor vectors. Examples are passed
as ``features``, their concatenated feature indices, and ``lengths``, the feature count of each.
"""

import numpy as np

from tillcast.llm.batches import lengths_to_offsets, list_parent_indices, concat_ranges
from tillcast.llm.learning import Adam, Parameters, sigmoid

_TRAINING_STEPS = 600
_BATCH_SIZE = 256
# Factors use a lower learning rate because long examples accumulate noise from many feature pairs.
_WEIGHT_RATE, _FACTOR_RATE = 0.1, 0.01
# L2 penalty relative to the summed loss, so its effect shrinks as the training set grows.
_FACTOR_PENALTY = 20.0
# Feature dropout makes each feature predictive on its own, even if it usually co-occurs with others.
_DROPOUT = 0.15


def _sum_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the columns of ``values`` by group."""
    return np.reshape(
        [np.bincount(group_ids, row, num_groups) for row in values],
        (len(values), num_groups),
    )


class FactorizationMachine:
    """A binary classifier over ``features`` features; with ``rank=0`` it is linear."""

    def __init__(self, features: int, rank: int, seed: int = 0) -> None:
        self.seed = seed
        self.parameters: Parameters = {
            "bias": np.zeros(1),
            "weights": np.zeros(features),
            "factors": np.random.default_rng(seed).normal(0, 0.01, (rank, features)),
        }

    def probabilities(self, lengths: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each example."""
        return self._forward(lengths, features)[0]

    def gradients(
        self, lengths: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> Parameters:
        """Compute the gradients of the mean logistic loss."""
        factors = self.parameters["factors"]
        example_ids = list_parent_indices(lengths)
        probabilities, factor_sums = self._forward(lengths, features)
        grad_logits = (probabilities - labels) / len(labels)
        grad_weights = np.bincount(features, grad_logits[example_ids], factors.shape[1])
        grad_sum_term = _sum_by_group(
            (factor_sums * grad_logits)[:, example_ids], features, factors.shape[1]
        )
        return {
            "bias": grad_logits.sum(keepdims=True),
            "weights": grad_weights,
            "factors": grad_sum_term - factors * grad_weights,
        }

    def fit(
        self,
        lengths: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        l2_penalties: np.ndarray,
    ) -> None:
        """Train on random mini-batches, with a per-feature L2 penalty on the linear weights.

        Unless both classes are present, only the bias is fitted, to the smoothed positive rate.
        """
        bias, weights, factors = self.parameters.values()
        num_examples = len(labels)
        num_positives = labels.sum()
        bias[0] = np.log((num_positives + 0.1) / (num_examples - num_positives + 0.9))
        if not 0 < num_positives < num_examples:
            return
        rng = np.random.default_rng(self.seed)
        offsets = lengths_to_offsets(lengths)
        linear_optimizer = Adam(self.parameters, _WEIGHT_RATE, _TRAINING_STEPS)
        factor_optimizer = Adam(self.parameters, _FACTOR_RATE, _TRAINING_STEPS)
        for _ in range(_TRAINING_STEPS):
            batch = rng.integers(num_examples, size=_BATCH_SIZE)
            batch_features = features[concat_ranges(offsets[batch], lengths[batch])]
            keep_mask = rng.random(len(batch_features)) >= _DROPOUT
            masked_lengths = np.bincount(
                list_parent_indices(lengths[batch])[keep_mask], minlength=len(batch)
            )
            gradients = self.gradients(
                masked_lengths, batch_features[keep_mask], labels[batch]
            )
            grad_weights = gradients["weights"] + l2_penalties / num_examples * weights
            linear_optimizer.update(
                {"bias": gradients["bias"], "weights": grad_weights}
            )
            factor_optimizer.update(
                {
                    "factors": gradients["factors"]
                    + _FACTOR_PENALTY / num_examples * factors
                }
            )

    def _forward(
        self, lengths: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bias, weights, factors = self.parameters.values()
        example_ids = list_parent_indices(lengths)
        # Pairwise interactions in linear time: 0.5 * (square of the sum - sum of the squares).
        factor_sums = _sum_by_group(factors[:, features], example_ids, len(lengths))
        unary_terms = weights - 0.5 * (factors**2).sum(axis=0)
        logits = bias + np.bincount(example_ids, unary_terms[features], len(lengths))
        return sigmoid(logits + 0.5 * (factor_sums**2).sum(axis=0)), factor_sums
