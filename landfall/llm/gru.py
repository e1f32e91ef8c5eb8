"""A bidirectional gated recurrent network (GRU; Cho et al., 2014) that labels every byte of a window.

Windows have shape (position, window). Both directions advance in the same step, and each gate is a contiguous array.
Gates and candidate states use the softsign activation ``x / (1 + |x|)``, which is much cheaper than ``tanh``.
"""

from typing import NamedTuple

import numpy as np

# Padding token for short windows. It closes the update gate, so the hidden state passes through unchanged.
PAD = 256
_VOCAB_SIZE = PAD + 1
_CLOSED_GATE_BIAS = -1e30
_RESET, _UPDATE, _CANDIDATE = range(3)


class ByteGru(NamedTuple):
    """The weights of a byte-level bidirectional GRU.

    Attributes:
        inputs: (gate, direction and token, unit), each byte's input embedding per gate, including the bias.
        recurrent: (gate, direction, unit, unit).
        output: (direction, label, unit).
        bias: (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        units: int,
        n_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGru":
        """Initialise a network with small random weights."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, units),
            (3, 2, units, units),
            (2, n_labels, units),
            (n_labels, 1),
        )
        scales = 0.3, 0.5 * units**-0.5, units**-0.5, 0
        return cls(
            *(
                rng.normal(0, scale, shape).astype(dtype)
                for shape, scale in zip(shapes, scales)
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with shape (position, label, window). Padded positions are zero."""
        return self._label(self._run(_bidirectional_indices(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute mean per-byte cross-entropy gradients by backpropagation through time, given one label per window."""
        token_ids = _bidirectional_indices(windows)
        tape = []
        states = self._run(token_ids, tape)
        grad_logits = self._label(states, windows)
        grad_logits[:, labels, np.arange(len(labels))] -= windows != PAD
        grad_logits /= np.count_nonzero(windows != PAD)
        grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_logits.swapaxes(2, 3) @ self.output

        grad_inputs = np.empty((3, *states[1:].shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        recurrent_t = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        for step in reversed(range(len(windows))):
            (reset, update, candidate), candidate_proj = tape[step]
            grad_state += grad_from_output[step]
            grad_gates = grad_inputs[:, step]
            grad_gates[_CANDIDATE] = (
                grad_state * update * _softsign_derivative(candidate)
            )
            grad_gates[_UPDATE] = (
                grad_state
                * (candidate - states[step])
                * _softsign_derivative(2 * update - 1)
                / 2
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE]
                * candidate_proj
                * _softsign_derivative(2 * reset - 1)
                / 2
            )
            grad_projections = grad_gates.copy()
            grad_projections[_CANDIDATE] *= reset
            grad_recurrent += states[step].swapaxes(1, 2) @ grad_projections
            grad_state = grad_state * (1 - update) + (
                grad_projections @ recurrent_t
            ).sum(axis=0)

        units = states.shape[-1]
        flat_indices = (token_ids[..., None] * units + np.arange(units)).ravel()
        grad_embeddings = np.stack(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in grad_inputs
            ]
        )
        grad_output = (grad_logits @ states[1:]).sum(axis=0)
        grad_bias = grad_logits[:, 0].sum(axis=(0, 2))[:, None]
        return ByteGru(
            grad_embeddings.reshape(self.inputs.shape).astype(states.dtype),
            grad_recurrent,
            grad_output,
            grad_bias,
        )

    def _run(self, token_ids: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run the forward pass and return the hidden states with shape (step, direction, window, unit).

        The initial zero state is included. If given, ``tape`` records each step's activations for backpropagation.
        """
        embeddings = self.inputs.copy()
        embeddings[_UPDATE, PAD::_VOCAB_SIZE] = _CLOSED_GATE_BIAS
        states = np.empty(
            (len(token_ids) + 1, *token_ids.shape[1:], embeddings.shape[-1]),
            embeddings.dtype,
        )
        states[0] = 0
        gates, projections = np.empty((2, 3, *states[0].shape), embeddings.dtype)
        reset_update = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        # All operations are in place. Once added to the gates, the reset and update projections become scratch space.
        scratch = projections[:_CANDIDATE]
        candidate_proj = projections[_CANDIDATE]
        for state, next_state, step_tokens in zip(states, states[1:], token_ids):
            embeddings.take(step_tokens, axis=1, out=gates, mode="clip")
            np.matmul(state, self.recurrent, out=projections)
            reset_update += scratch
            _softsign(reset_update, scratch)
            reset_update *= 0.5
            reset_update += 0.5
            candidate += np.multiply(candidate_proj, gates[_RESET], out=scratch[0])
            _softsign(candidate, scratch[0])
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += state
            if tape is not None:
                tape.append((gates.copy(), candidate_proj.copy()))
        return states

    def _label(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states[1:].swapaxes(2, 3)
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= ((windows != PAD) / scores.sum(axis=1))[:, None]
        return scores


def _softsign(values: np.ndarray, scratch: np.ndarray) -> None:
    """Apply softsign in place, mapping ``values`` to between -1 and 1. Overwrites ``scratch``."""
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return np.square(1 - np.abs(activations))


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input embedding indices for both directions, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
