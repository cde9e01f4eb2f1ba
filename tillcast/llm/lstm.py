"""A NumPy bidirectional LSTM for binary sequence labelling.

Sequences are passed as ``lengths`` and a single matrix of their concatenated input vectors. Each
time step processes all active sequences in both directions, so no padding is needed.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tillcast.llm.batches import lengths_to_offsets
from tillcast.llm.learning import Parameters, sigmoid

_DIRECTIONS = np.arange(2)[:, None]


class _Step(NamedTuple):
    """One time step's activations, indexed by direction and sequence, cached for the backward pass."""

    rows: np.ndarray
    seen: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    previous_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class BidirectionalLstm:
    """Sequence labeller with a linear output layer over both hidden states and the input vector.

    There are no separate bias terms, so the first input feature should be a constant 1.
    """

    def __init__(self, inputs: int, hidden: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.parameters: Parameters = {
            "cells": rng.normal(0, 0.05, (2, inputs + hidden, 4 * hidden)),
            "readout": np.append(rng.normal(0, 0.2, 2 * hidden), np.zeros(inputs)),
        }
        # A high initial forget gate bias preserves long-range context from the start of training.
        self.parameters["cells"][:, 0, hidden : 2 * hidden] = 3

    def probabilities(self, lengths: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each item, given its whole sequence."""
        states = self._states(vectors, self._steps(lengths, vectors))
        return sigmoid(states @ self.parameters["readout"])

    def gradients(
        self, lengths: np.ndarray, vectors: np.ndarray, labels: np.ndarray
    ) -> Parameters:
        """Compute the gradients of the mean logistic loss by backpropagation through time."""
        cell_weights = self.parameters["cells"]
        readout = self.parameters["readout"]
        hidden_size = self.hidden
        steps = list(self._steps(lengths, vectors))
        states = self._states(vectors, steps)
        grad_logits = (sigmoid(states @ readout) - labels) / len(labels)

        grad_weights = np.zeros_like(cell_weights)
        recurrent = cell_weights[:, -hidden_size:].transpose(0, 2, 1)
        grad_hidden_next, grad_cell_next = np.zeros((2, 2, len(lengths), hidden_size))
        for step in reversed(steps):
            active = slice(step.rows.shape[1])
            input_gate, forget_gate, output_gate = np.split(step.gates, 3, axis=2)
            grad_hidden = grad_logits[step.rows, None] * readout[
                : 2 * hidden_size
            ].reshape(2, 1, hidden_size)
            grad_hidden += grad_hidden_next[:, active]
            grad_cell = (
                grad_hidden * output_gate * (1 - step.squashed_cell**2)
                + grad_cell_next[:, active]
            )
            grad_preact = np.concatenate(
                [
                    grad_cell * step.proposal * input_gate * (1 - input_gate),
                    grad_cell * step.previous_cell * forget_gate * (1 - forget_gate),
                    grad_hidden * step.squashed_cell * output_gate * (1 - output_gate),
                    grad_cell * input_gate * (1 - step.proposal**2),
                ],
                axis=2,
            )
            grad_weights += step.seen.transpose(0, 2, 1) @ grad_preact
            grad_hidden_next[:, active], grad_cell_next[:, active] = (
                grad_preact @ recurrent,
                grad_cell * forget_gate,
            )
        return {"cells": grad_weights, "readout": grad_logits @ states}

    def _steps(self, lengths: np.ndarray, vectors: np.ndarray) -> Iterator[_Step]:
        longest_first = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        start_rows = np.stack([offsets, offsets + lengths - 1])
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        hidden = cell = np.zeros((2, len(lengths), self.hidden))
        for t, batch_size in enumerate(batch_sizes):
            rows = start_rows[:, :batch_size] + [[t], [-t]]
            previous_cell = cell[:, :batch_size]
            cell_input = np.concatenate([vectors[rows], hidden[:, :batch_size]], axis=2)
            preact = cell_input @ self.parameters["cells"]
            gates = sigmoid(preact[..., : -self.hidden])
            candidate_cell = np.tanh(preact[..., -self.hidden :])
            input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
            cell = forget_gate * previous_cell + input_gate * candidate_cell
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            yield _Step(
                rows,
                cell_input,
                gates,
                candidate_cell,
                previous_cell,
                tanh_cell,
                hidden,
            )

    def _states(self, vectors: np.ndarray, steps: Iterable[_Step]) -> np.ndarray:
        hidden = np.empty((2, len(vectors), self.hidden))
        for step in steps:
            hidden[_DIRECTIONS, step.rows] = step.hidden
        return np.concatenate([*hidden, vectors], axis=1)
