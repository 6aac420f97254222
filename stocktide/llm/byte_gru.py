"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Computation is vectorized across windows and both directions. A batch of windows has shape
(position, window), and a hidden state has shape (direction, window, unit).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stocktide.llm.batches import run_start_mask
from stocktide.llm.fitting import softmax

# Pads a window after the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF
_UPDATE, _RESET, _CANDIDATE = range(3)
_GATE_SATURATION = 30


class _StepCache(NamedTuple):
    state: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


@dataclass(frozen=True)
class ByteGru:
    """A byte-level GRU with weights ``inputs`` (gate, direction and byte, unit), ``recurrent``
    (gate, direction, unit, unit), ``outputs`` (direction, label, unit) and ``bias`` (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_units: int, n_labels: int, rng: np.random.Generator) -> ByteGru:
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = normal(0.3, 3, 2, 256, n_units)
        inputs[_UPDATE] += np.linspace(-1, 3, n_units)
        # Saturate the update gate on padding, so the state is unchanged and the gate's gradient vanishes.
        inputs[_UPDATE, :, PADDING] = _GATE_SATURATION
        recurrent = normal(n_units**-0.5, 3, 2, n_units, n_units)
        outputs = normal(0.1, 2, n_labels, n_units)
        return cls(
            inputs.reshape(3, 512, n_units), recurrent, outputs, normal(0, n_labels, 1)
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, window)."""
        state = self._first_state(windows)
        logits = np.empty(
            (len(windows), 2, len(self.bias), windows.shape[1]), state.dtype
        )
        for position, symbols in enumerate(_bidirectional_indices(windows)):
            state = self._step(state, symbols).state
            np.matmul(self.outputs, state.mT, out=logits[position])
        return self._joined(logits)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy using backpropagation through time."""
        symbols = _bidirectional_indices(windows)
        states = [self._first_state(windows)]
        caches = []
        for step_symbols in symbols:
            caches.append(self._step(states[-1], step_symbols))
            states.append(caches[-1].state)
        states = np.stack(states)

        errors = self._joined(self.outputs @ states[1:].mT)
        errors[:, labels, np.arange(len(labels))] -= 1
        errors *= (windows != PADDING)[:, None] / np.count_nonzero(windows != PADDING)
        d_logits = np.stack((errors, errors[::-1]), axis=1)
        d_states = d_logits.mT @ self.outputs

        d_inputs = np.empty((len(caches), 3, *states.shape[1:]), states.dtype)
        d_hidden_proj = np.empty_like(d_inputs)
        d_next_state = 0
        for position in reversed(range(len(caches))):
            _, gates, candidate, hidden_proj = caches[position]
            d_state = d_states[position] + d_next_state
            d_input = d_inputs[position]
            d_input[_CANDIDATE] = d_state * (1 - gates[_UPDATE]) * (1 - candidate**2)
            d_input[_UPDATE] = d_state * (states[position] - candidate)
            d_input[_RESET] = d_input[_CANDIDATE] * hidden_proj
            d_input[:_CANDIDATE] *= gates * (1 - gates)
            d_hidden_proj[position] = d_input
            d_hidden_proj[position, _CANDIDATE] *= gates[_RESET]
            d_next_state = d_state * gates[_UPDATE] + (
                d_hidden_proj[position] @ self.recurrent.mT
            ).sum(0)

        return [
            self._summed_by_symbol(symbols, d_inputs),
            (states[:-1, None].mT @ d_hidden_proj).sum(0),
            (d_logits @ states[1:]).sum(0),
            errors.sum((0, 2))[:, None],
        ]

    def _first_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((2, windows.shape[1], self.inputs.shape[2]), self.inputs.dtype)

    def _step(self, state: np.ndarray, symbols: np.ndarray) -> _StepCache:
        input_proj = self.inputs.take(symbols, axis=1)
        hidden_proj = state @ self.recurrent
        gates = input_proj[:_CANDIDATE]
        candidate = input_proj[_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        _scaled_sigmoid_inplace(gates, 1)
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        _scaled_sigmoid_inplace(candidate, 2)
        candidate -= 1
        state = state - candidate
        state *= gates[_UPDATE]
        state += candidate
        return _StepCache(state, gates, candidate, hidden_proj[_CANDIDATE])

    def _joined(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits[:, 0] + logits[::-1, 1] + self.bias, axis=1)

    def _summed_by_symbol(
        self, symbols: np.ndarray, d_inputs: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(symbols, axis=None)
        sorted_symbols = symbols.ravel()[order]
        run_starts = np.flatnonzero(run_start_mask(sorted_symbols))
        sums = np.zeros_like(self.inputs)
        grads_by_gate = d_inputs.swapaxes(0, 1).reshape(3, len(order), -1)
        sums[:, sorted_symbols[run_starts]] = np.add.reduceat(
            grads_by_gate[:, order], run_starts, axis=1
        )
        return sums


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs`` in each direction's read order, with shape (step, direction, window)."""
    forward = windows.astype(np.intp)
    return np.stack((forward, forward[::-1] + 256), axis=1)


@np.errstate(over="ignore")
def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Compute ``scale * sigmoid(scale * values)`` in place. Scale 2 gives tanh + 1 at half the cost of ``np.tanh``."""
    values *= -scale
    np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)
