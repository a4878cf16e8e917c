"""A NumPy bidirectional LSTM for binary sequence labelling.

Sequences are passed concatenated, along with their lengths, and are never padded. Each time step
processes only the sequences that are still active.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ringfence.llm.training import Adam, sigmoid
from ringfence.llm.words import sizes_to_offsets

Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tagger:
    """An input layer, one LSTM per direction, and a logistic output over both hidden states."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        input_dim: int,
        embedding_dim: int = 32,
        hidden_dim: int = 16,
        seed: int = 0,
    ) -> "Tagger":
        normal = np.random.default_rng(seed).normal
        weights = (
            normal(0, 0.05, (input_dim, embedding_dim)),
            normal(0, embedding_dim**-0.5, (2, embedding_dim, 4 * hidden_dim)),
            normal(0, 0.5 * hidden_dim**-0.5, (2, hidden_dim, 4 * hidden_dim)),
            np.zeros((2, 4 * hidden_dim)),
            normal(0, hidden_dim**-0.5, (2, hidden_dim)),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    @property
    def parameters(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def train(
        self, next_batch: Callable[[], Batch], steps: int, learning_rate: float = 0.02
    ) -> None:
        """Minimise the log loss on batches of (inputs, lengths, labels)."""
        optimiser = Adam(self.parameters)
        for step in range(steps):
            optimiser.step(
                self.gradients(*next_batch()), learning_rate * (1 - step / steps)
            )

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability at each time step."""
        embedded = np.maximum(inputs @ self.embedding, 0)
        return self._probabilities(
            [self._run(direction, embedded, lengths) for direction in (0, 1)]
        )

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute mean log loss gradients for `parameters` by backpropagation through time."""
        embedded = np.maximum(inputs @ self.embedding, 0)
        tapes = ([], [])
        states = [
            self._run(direction, embedded, lengths, tapes[direction])
            for direction in (0, 1)
        ]
        d_logits = ((self._probabilities(states) - labels) / len(labels)).astype(
            embedded.dtype
        )

        grads = Tagger(*map(np.zeros_like, self.parameters))
        grads.output_bias[0], d_embedded = d_logits.sum(), np.zeros_like(embedded)
        for direction in (0, 1):
            d_gates, prev_states = self._unwind(
                direction, np.outer(d_logits, self.output[direction]), tapes[direction]
            )
            grads.output[direction] = d_logits @ states[direction]
            grads.from_input[direction] = embedded.T @ d_gates
            grads.from_state[direction] = prev_states.T @ d_gates
            grads.gate_bias[direction] = d_gates.sum(axis=0)
            d_embedded += d_gates @ self.from_input[direction].T
        grads.embedding[:] = inputs.T @ (d_embedded * (embedded > 0))
        return grads.parameters

    def _probabilities(self, states: list[np.ndarray]) -> np.ndarray:
        return sigmoid(
            states[0] @ self.output[0] + states[1] @ self.output[1] + self.output_bias
        )

    def _run(
        self,
        direction: int,
        embedded: np.ndarray,
        lengths: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return the hidden state after each step, running forward (direction 0) or in reverse.

        If given, `tape` records each step's activations for backpropagation.
        """
        hidden_dim = self.output.shape[1]
        longest_first = np.argsort(-lengths)
        offsets = sizes_to_offsets(lengths)
        start_rows = (offsets[1:] - 1 if direction else offsets[:-1])[longest_first]
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        input_proj = embedded @ self.from_input[direction] + self.gate_bias[direction]
        states = np.empty((len(embedded), hidden_dim), input_proj.dtype)
        state = cell = np.zeros((len(lengths), hidden_dim), input_proj.dtype)
        for step, batch_size in enumerate(batch_sizes):
            rows = start_rows[:batch_size] + (-step if direction else step)
            prev_state = state[:batch_size]
            prev_cell = cell[:batch_size]
            preactivations = input_proj[rows] + prev_state @ self.from_state[direction]
            gates = (
                sigmoid(preactivations[:, hidden_dim:])
                .reshape(batch_size, 3, hidden_dim)
                .swapaxes(0, 1)
            )
            candidate, (in_gate, forget_gate, out_gate) = (
                np.tanh(preactivations[:, :hidden_dim]),
                gates,
            )
            cell = forget_gate * prev_cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            states[rows] = state = out_gate * tanh_cell
            if tape is not None:
                tape.append((rows, prev_state, prev_cell, candidate, gates, tanh_cell))
        return states

    def _unwind(
        self, direction: int, d_states: np.ndarray, tape: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each step's gate pre-activation gradients and previous hidden state."""
        d_gates = np.empty((len(d_states), self.gate_bias.shape[1]), d_states.dtype)
        prev_states = np.empty_like(d_states)
        d_state_next, d_cell_next = np.zeros((2, *tape[0][1].shape), d_states.dtype)
        for (
            rows,
            prev_state,
            prev_cell,
            candidate,
            (in_gate, forget_gate, out_gate),
            tanh_cell,
        ) in reversed(tape):
            d_state = d_states[rows] + d_state_next[: len(rows)]
            d_cell = d_state * out_gate * (1 - tanh_cell**2) + d_cell_next[: len(rows)]
            d_gates[rows] = d_preactivations = np.concatenate(
                [
                    d_cell * in_gate * (1 - candidate**2),
                    d_cell * candidate * in_gate * (1 - in_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_state * tanh_cell * out_gate * (1 - out_gate),
                ],
                axis=1,
            )
            prev_states[rows] = prev_state
            d_state_next[: len(rows)] = d_preactivations @ self.from_state[direction].T
            d_cell_next[: len(rows)] = d_cell * forget_gate
        return d_gates, prev_states
