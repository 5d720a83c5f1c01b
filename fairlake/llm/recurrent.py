"""NumPy implementation of a bidirectional GRU (Cho et al. 2014), with backpropagation.

The gates use softsign, ``x / (1 + |x|)``, which is shaped like ``tanh`` at a fifth of the cost.
Inputs are symbol ids. A lookup table holds each symbol's contribution to the update gate, reset
gate and candidate state in both directions, so input projections are computed once per symbol
rather than once per position.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np

# Pads a window after its last symbol. Padding leaves the hidden state unchanged.
PADDING = -1
_GATES, _DIRECTIONS = 3, 2
# Windows per batch, sized so that the gate activations fit in the CPU cache.
WINDOW_BATCH_SIZE = 512


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


def init_weights(rng: np.random.Generator, n_hidden: int, n_outputs: int) -> dict:
    return {
        "recurrent": random_weights(
            rng, n_hidden**-0.5, _GATES, _DIRECTIONS, n_hidden, n_hidden
        ),
        "head": random_weights(rng, n_hidden**-0.5, _DIRECTIONS, n_outputs, n_hidden),
    }


def init_input_weights(
    rng: np.random.Generator, scale: float, vocab_size: int, n_hidden: int
):
    return random_weights(rng, scale, _GATES, _DIRECTIONS, vocab_size, n_hidden)


@dataclass(frozen=True)
class Windows:
    """Sliding windows that cover every symbol in a concatenated array of texts."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def over(cls, sizes: np.ndarray, length: int, stride: int) -> "Windows":
        """Build windows for texts of the given ``sizes``. Empty texts get no windows."""
        counts = np.where(sizes > 0, 1 + -(-np.maximum(sizes - length, 0) // stride), 0)
        text_ids = np.repeat(np.arange(len(sizes)), counts)
        window_indices = (
            np.arange(len(text_ids)) - (np.cumsum(counts) - counts)[text_ids]
        )
        text_ends = np.cumsum(sizes)[text_ids]
        starts = text_ends - sizes[text_ids] + window_indices * stride
        return cls(text_ids, starts, np.minimum(starts + length, text_ends))

    def groups(self) -> list[slice]:
        return [
            slice(i, i + WINDOW_BATCH_SIZE)
            for i in range(0, len(self.owners), WINDOW_BATCH_SIZE)
        ]

    def cut(self, symbols: np.ndarray, indices: slice | np.ndarray) -> np.ndarray:
        """Return the symbols of the selected windows as a padded (position, window) array."""
        starts = self.starts[indices]
        ends = self.ends[indices]
        offsets = starts + np.arange((ends - starts).max())[:, None]
        return np.where(
            offsets < ends, symbols.take(offsets, mode="clip").astype(np.intp), PADDING
        )


class RecurrentNetwork:
    """A bidirectional GRU with a given set of weights."""

    def __init__(self, table: np.ndarray, weights: Mapping[str, np.ndarray]):
        self._recurrent = weights["recurrent"]
        self._head = weights["head"]
        _, _, vocab_size, self._hidden = table.shape
        padded = np.zeros(
            (_GATES, _DIRECTIONS, vocab_size + 1, self._hidden), table.dtype
        )
        padded[0, :, 0], padded[:, :, 1:] = -1e30, table
        self._table = padded.reshape(_GATES, -1, self._hidden)

    def outputs(self, symbols: np.ndarray) -> np.ndarray:
        """Run the forward pass, mapping shape (position, window) to (output, position, window)."""
        return self._project(self._states(self._rows(symbols), None))

    def outputs_and_gradient(self, symbols: np.ndarray):
        """Return the outputs and a function mapping their gradient to table and weight gradients."""
        rows, tape = self._rows(symbols), []
        states = self._states(rows, tape)

        def backward(d_outputs: np.ndarray) -> tuple[np.ndarray, dict]:
            d_flat = d_outputs.reshape(len(d_outputs), -1).astype(states.dtype)
            d_head = d_flat @ states.reshape(_DIRECTIONS, -1, self._hidden)
            d_inputs, d_recurrent = self._unroll(
                (d_flat.T @ self._head).reshape(states.shape), tape
            )
            size = self._table.shape[1]
            d_table = [
                scatter_add_rows(rows.ravel(), d.reshape(rows.size, -1), size)
                for d in d_inputs
            ]
            d_table = np.reshape(d_table, (_GATES, _DIRECTIONS, -1, self._hidden))[
                :, :, 1:
            ]
            return d_table, {"recurrent": d_recurrent, "head": d_head}

        return self._project(states), backward

    def _rows(self, symbols: np.ndarray) -> np.ndarray:
        """Return lookup table row indices with shape (step, direction, window)."""
        rows = symbols - PADDING
        return np.stack(
            [rows, rows[::-1] + self._table.shape[1] // _DIRECTIONS], axis=1
        )

    def _states(self, rows: np.ndarray, tape: list | None) -> np.ndarray:
        n_steps, _, n_windows = rows.shape
        states = np.empty(
            (_DIRECTIONS, n_steps, n_windows, self._hidden), self._table.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(n_steps):
            gates = self._table.take(rows[step], axis=1)
            hidden_proj = state @ self._recurrent
            update_and_reset, (update, reset, candidate) = gates[:2], gates
            update_and_reset += hidden_proj[:2]
            _softsign_in_place(update_and_reset)
            update_and_reset += 1
            update_and_reset *= 0.5
            candidate += reset * hidden_proj[2]
            _softsign_in_place(candidate)
            if tape is not None:
                tape.append((state, gates, hidden_proj[2]))
            state = state + update * (candidate - state)
            states[0, step], states[1, -1 - step] = state
        return states

    def _project(self, states: np.ndarray) -> np.ndarray:
        forward, backward = (
            self._head @ states.reshape(_DIRECTIONS, -1, self._hidden).mT
        )
        return (forward + backward).reshape(-1, *states.shape[1:3])

    def _unroll(
        self, d_states: np.ndarray, tape: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backpropagation through time."""
        d_state = np.zeros_like(d_states[:, 0])
        d_inputs = np.empty((_GATES, len(tape), *d_state.shape), d_state.dtype)
        d_recurrent = np.zeros_like(self._recurrent)
        for step in reversed(range(len(tape))):
            prev_state, (update, reset, candidate), hidden_proj = tape[step]
            d_state += np.stack([d_states[0, step], d_states[1, -1 - step]])
            d_candidate = d_state * update * _softsign_derivative(candidate)
            d_update = (
                d_state
                * (candidate - prev_state)
                * _softsign_derivative(2 * update - 1)
                / 2
            )
            d_reset = (
                d_candidate * hidden_proj * _softsign_derivative(2 * reset - 1) / 2
            )
            d_inputs[:, step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ self._recurrent.mT).sum(
                axis=0
            )
        return d_inputs, d_recurrent


def _softsign_in_place(values: np.ndarray) -> None:
    denominator = np.abs(values)
    denominator += 1
    values /= denominator


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` at the given ``indices`` into a new matrix with ``size`` rows."""
    return np.stack(
        [np.bincount(indices, column, size) for column in rows.T], 1
    ).astype(rows.dtype)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along the first axis."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass
class Adam:
    """Adam (Kingma and Ba 2015) with linear learning rate decay to zero over ``steps``."""

    weights: dict[str, np.ndarray]
    rate: float
    steps: int
    _done: int = 0
    _moments: dict = field(default_factory=dict)

    def update(self, gradients: Mapping[str, np.ndarray]) -> None:
        step_size = self.rate * (1 - self._done / self.steps)
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            mean, mean_square = self._moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_square = 0.99 * mean_square + 0.01 * gradient**2
            self._moments[name] = mean, mean_square
            self.weights[name] -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
