"""A small bidirectional GRU for per-byte classification, implemented in NumPy.

Inputs are byte windows with shape (step, window). Both directions are computed together: arrays have a direction
axis of size two, and the backward direction processes the steps in reverse.

Gates and candidate states use the softsign activation ``x / (1 + |x|)`` (Bergstra et al., 2009), rescaled to [0, 1]
for the gates. Unlike ``tanh`` and ``exp``, it needs only basic arithmetic, which NumPy vectorizes well on any CPU.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It saturates the update gate, leaving the hidden state unchanged.
PADDING = 0xFF

_RESET, _UPDATE, _PROPOSAL = range(3)


class ByteNetwork(NamedTuple):
    """GRU weights, indexed by gate, direction, and byte or hidden unit."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, n_hidden: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Initialize random weights, biasing the update gates to cover a range of memory timescales."""
        embedding = rng.normal(0, 0.3, (3, 2 * 256, n_hidden))
        embedding[_UPDATE] += np.linspace(-1, 3, n_hidden)
        embedding[_UPDATE, PADDING::256] = 1e30
        recurrent = rng.normal(0, 0.5 / n_hidden**0.5, (3, 2, n_hidden, n_hidden))
        weights = (
            embedding,
            recurrent,
            rng.normal(0, 0.1, (2, n_classes, n_hidden)),
            np.zeros((n_classes, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities at every position, with shape (step, class, window)."""
        return self._softmax(
            np.stack([self.output @ state.mT for state, *_ in self._steps(windows)])
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
        states, gates, candidates, candidate_hidden_proj = map(
            np.stack, zip(*self._steps(windows))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_logits = self._softmax(self.output @ states.mT)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (windows != PADDING)[:, None] / max(
            np.count_nonzero(windows != PADDING), 1
        )
        d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        # Partial derivatives of the new state with respect to each gate's input and hidden-state projections.
        reset = gates[:, _RESET]
        update = gates[:, _UPDATE]
        candidate_grad = (1 - update) * _softsign_derivative(candidates)
        reset_grad = (
            candidate_grad
            * candidate_hidden_proj
            * _softsign_derivative(2 * reset - 1)
            / 2
        )
        update_grad = (
            (prev_states - candidates) * _softsign_derivative(2 * update - 1) / 2
        )
        d_input_proj = np.stack([reset_grad, update_grad, candidate_grad], axis=1)
        d_hidden_proj = np.stack(
            [reset_grad, update_grad, candidate_grad * reset], axis=1
        )

        d_states = d_directional_logits.mT @ self.output
        d_prev_state = 0
        for step in reversed(range(len(windows))):
            d_states[step] += d_prev_state
            d_hidden_proj[step] *= d_states[step]
            d_prev_state = d_states[step] * update[step] + (
                d_hidden_proj[step] @ self.recurrent.mT
            ).sum(axis=0)
        d_input_proj *= d_states[:, None]

        n_hidden = states.shape[-1]
        flat_indices = (
            _embedding_indices(windows)[..., None] * n_hidden + np.arange(n_hidden)
        ).ravel()
        d_embedding = [
            np.bincount(
                flat_indices, d_input_proj[:, gate].ravel(), self.embedding[0].size
            )
            for gate in range(3)
        ]
        return ByteNetwork(
            np.reshape(d_embedding, self.embedding.shape),
            (prev_states.mT[:, None] @ d_hidden_proj).sum(axis=0),
            (d_directional_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's new state, both gates, candidate state and the candidate's hidden-state projection."""
        state = np.zeros(
            (2, windows.shape[1], self.recurrent.shape[-1]), self.recurrent.dtype
        )
        for indices in _embedding_indices(windows):
            input_proj = self.embedding.take(indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates = input_proj[:_PROPOSAL]
            candidate = input_proj[_PROPOSAL]
            gates += hidden_proj[:_PROPOSAL]
            _softsign_in_place(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
            _softsign_in_place(candidate)
            state = state - candidate
            state *= gates[_UPDATE]
            state += candidate
            yield state, gates, candidate, hidden_proj[_PROPOSAL]

    def _softmax(self, directional_logits: np.ndarray) -> np.ndarray:
        logits = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    network: ByteNetwork,
    batches: Sequence[tuple[np.ndarray, np.ndarray]],
    learning_rate: float = 0.03,
) -> None:
    """Train ``network`` in place on (windows, labels) batches, using Adam with linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, network.gradients(*batch), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding row indices, with shape (step, direction, window)."""
    forward = windows.astype(np.intp)
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _softsign_in_place(values: np.ndarray) -> None:
    divisors = np.abs(values)
    divisors += 1
    values /= divisors


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return (1 - np.abs(activations)) ** 2
