"""NumPy reference implementations of the three classifiers, using one row per example."""

import numpy as np


def fit_logistic_weights(x, y):
    """Fit the weights and intercept by minimising L2-regularised logistic loss with Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (p * (1 - p)) @ design + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - y) + penalty @ weights)
    return weights


def logistic_objective(x, y, weights):
    margin = x @ weights[:-1] + weights[-1]
    return (
        np.sum(np.logaddexp(0, margin) - y * margin) + weights[:-1] @ weights[:-1] / 2
    )


def logistic_regression(x, y, asked):
    weights = fit_logistic_weights(x, y)
    return asked @ weights[:-1] + weights[-1] > 0


def naive_bayes(x, y, asked):
    def joint_log_likelihood(x_class):
        variance = x_class.var(axis=0) + 1e-9 * x.var(axis=0).max()
        distance = np.log(variance) + (asked - x_class.mean(axis=0)) ** 2 / variance
        return np.log(len(x_class)) - distance.sum(axis=1) / 2

    return joint_log_likelihood(x[y == 1]) > joint_log_likelihood(x[y == 0])


def _best_split(values, y):
    """Return the minimum Gini impurity over all splits of one feature, and its threshold."""
    levels, level_indices = np.unique(values, return_inverse=True)
    n_left = np.bincount(level_indices).cumsum()[:-1]
    n_left_pos = np.bincount(level_indices, y).cumsum()[:-1]
    n_right = len(y) - n_left
    n_right_pos = y.sum() - n_left_pos
    impurity = n_left_pos * (1 - n_left_pos / n_left) + n_right_pos * (
        1 - n_right_pos / n_right
    )
    best_index = impurity.argmin()
    return impurity[best_index], (levels[best_index] + levels[best_index + 1]) / 2


def _predict_tree_probabilities(x, y, asked, rng):
    non_constant_features = np.flatnonzero(np.ptp(x, axis=0))
    if not (len(asked) and np.ptp(y) and len(non_constant_features)):
        return np.full(len(asked), y.mean())
    candidate_features = rng.permutation(non_constant_features)[:2]
    _, threshold, feature = min(
        (*_best_split(x[:, f], y), f) for f in candidate_features
    )
    probabilities = np.empty(len(asked))
    for compare in (np.less_equal, np.greater):
        train_mask = compare(x[:, feature], threshold)
        test_mask = compare(asked[:, feature], threshold)
        probabilities[test_mask] = _predict_tree_probabilities(
            x[train_mask], y[train_mask], asked[test_mask], rng
        )
    return probabilities


def random_forest(x, y, asked):
    rng = np.random.default_rng(0)
    bootstrap_indices = rng.integers(len(x), size=(100, len(x)))
    return (
        np.mean(
            [
                _predict_tree_probabilities(x[idx], y[idx], asked, rng)
                for idx in bootstrap_indices
            ],
            axis=0,
        )
        > 0.5
    )


MODELS = {
    model.__name__: model for model in (logistic_regression, naive_bayes, random_forest)
}
