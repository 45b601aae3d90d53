"""A NumPy implementation of a bidirectional LSTM for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stationflow.llm.arrays import expand_counts, counts_to_offsets


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation. A leading axis of size two indexes the direction."""

    embedded: np.ndarray
    order: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray


class SequenceLabeller:
    """A dense layer, a forward and a backward LSTM, and a sigmoid output layer over all three.

    Sequences are concatenated into a single ``features`` matrix and passed with their ``lengths``.
    They are processed as a packed batch without padding, so a long sequence adds no cost to shorter ones.
    """

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def untrained(
        cls, input_size: int, width: int = 48, state: int = 24, seed: int = 0
    ) -> SequenceLabeller:
        """Create a randomly initialized labeller with embedding size ``width`` and hidden size ``state``."""
        rng = np.random.default_rng(seed)
        shapes = {
            "embed": (input_size, width),
            "input": (2, width, 4 * state),
            "recur": (2, state, 4 * state),
            "read": (2, state, 1),
            "skip": (width, 1),
        }
        weights = {
            name: rng.normal(0, shape[-2] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "embed_bias": np.zeros(width),
            "gate_bias": np.zeros((2, 1, 4 * state)),
            "bias": np.zeros(1),
        }
        # Gate order is input, forget, output, candidate. A forget bias of 1 preserves context early in training.
        weights["gate_bias"][..., state : 2 * state] = 1
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each item."""
        return self._forward(features, lengths)[0]

    def fit(
        self,
        sequences: Sequence[tuple[np.ndarray, np.ndarray]],
        epochs: int = 8,
        batch_size: int = 32,
    ) -> None:
        """Minimise cross-entropy on ``(features, labels)`` pairs using Adam, weight decay and learning rate decay."""
        by_length = sorted(sequences, key=lambda sequence: len(sequence[1]))
        batches = [
            by_length[start : start + batch_size]
            for start in range(0, len(by_length), batch_size)
        ]
        rng = np.random.default_rng(0)
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        ).tolist()
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step, batch_idx in enumerate(batch_order, 1):
            features, labels = zip(*batches[batch_idx])
            lengths = np.array([len(sequence_labels) for sequence_labels in labels])
            learning_rate = 0.012 * (1.02 - step / len(batch_order))
            for name, gradient in self.gradients(
                np.concatenate(features), lengths, np.concatenate(labels)
            ).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6)
                )
                self.weights[name] -= learning_rate * (
                    update + 0.2 * self.weights[name]
                )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy for each weight using backpropagation through time."""
        weights = self.weights
        probabilities, (embedded, order, steps, gates, cells, hidden) = self._forward(
            features, lengths
        )
        d_logit = ((probabilities - labels) / len(labels))[:, None]
        d_hidden = d_logit[order] @ weights["read"].mT
        d_cells = np.zeros_like(cells)
        d_gates = np.empty_like(gates)
        prev_hidden = np.zeros_like(hidden)
        for t, step in reversed(list(enumerate(steps))):
            prev_start = steps[t - 1].start
            prev_step = slice(prev_start, prev_start + step.stop - step.start)
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, step]
            )
            tanh_cell = np.tanh(cells[:, step])
            d_cell = d_cells[:, step] + d_hidden[:, step] * output_gate * (
                1 - tanh_cell**2
            )
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[:, step]
            )
            d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_forget_gate[:] = (
                d_cell * cells[:, prev_step] * forget_gate * (1 - forget_gate)
                if t
                else 0
            )
            d_output_gate[:] = (
                d_hidden[:, step] * tanh_cell * output_gate * (1 - output_gate)
            )
            d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
            if t:
                d_cells[:, prev_step] = d_cell * forget_gate
                d_hidden[:, prev_step] += d_gates[:, step] @ weights["recur"].mT
                prev_hidden[:, step] = hidden[:, prev_step]

        d_embedded = d_logit @ weights["skip"].T
        for indices, gradient in zip(order, d_gates @ weights["input"].mT):
            d_embedded[indices] += gradient
        d_embedded *= embedded > 0
        return {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": embedded[order].mT @ d_gates,
            "recur": prev_hidden.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "read": hidden.mT @ d_logit[order],
            "skip": embedded.T @ d_logit,
            "bias": d_logit.sum(axis=0),
        }

    def _forward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, _ForwardCache]:
        weights = self.weights
        embedded = np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)
        order, steps = _pack_sequences(lengths)
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        hidden_size = gates.shape[-1] // 4
        cells, hidden = np.empty((2, 2, len(features), hidden_size), gates.dtype)
        cell = output = np.zeros((2, len(lengths), hidden_size), gates.dtype)
        for step in steps:
            batch_size = step.stop - step.start
            step_gates = gates[:, step]
            step_gates += output[:, :batch_size] @ weights["recur"]
            step_gates[..., :-hidden_size], step_gates[..., -hidden_size:] = _sigmoid(
                step_gates[..., :-hidden_size]
            ), np.tanh(step_gates[..., -hidden_size:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(step_gates)
            cell = cells[:, step] = (
                forget_gate * cell[:, :batch_size] + input_gate * candidate
            )
            output = hidden[:, step] = output_gate * np.tanh(cell)

        logits = embedded @ weights["skip"] + weights["bias"]
        for indices, contribution in zip(order, hidden @ weights["read"]):
            logits[indices] += contribution
        return _sigmoid(logits[:, 0]), _ForwardCache(
            embedded, order, steps, gates, cells, hidden
        )


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return time-major item indices for both directions and a slice per time step, with longer sequences first."""
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step, rank = expand_counts(batch_sizes)
    seq_idx = np.argsort(-lengths)[rank]
    offsets = counts_to_offsets(lengths)
    bounds = counts_to_offsets(batch_sizes).tolist()
    return np.stack([offsets[seq_idx] + step, offsets[seq_idx + 1] - 1 - step]), list(
        map(slice, bounds, bounds[1:])
    )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[-1] // 4
    return [
        gates[..., start : start + hidden_size]
        for start in range(0, 4 * hidden_size, hidden_size)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
