"""Shared training utilities for the small NumPy models."""

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


class Adam:
    """Adam optimizer with a learning rate that decays linearly to zero over ``total_steps`` updates."""

    def __init__(
        self, parameters: Parameters, learning_rate: float, total_steps: int
    ) -> None:
        self.parameters = parameters
        self.rate, self.steps = learning_rate, total_steps
        self.done = 0
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def update(self, gradients: Parameters) -> None:
        """Apply one optimizer step, updating the parameters in place."""
        learning_rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            first_moment = self.means[name] / (1 - 0.9**self.done)
            second_moment = self.squares[name] / (1 - 0.99**self.done)
            self.parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
