"""A numpy GRU layer (Cho et al., 2014) with backpropagation through time.

Inputs are symbol ids, whose embeddings are added directly to the three gates. Softsign replaces tanh,
and a rescaled softsign replaces the sigmoid, because numpy computes it several times faster.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class GruStep(NamedTuple):
    """The new hidden state and the activations cached for backpropagation."""

    state: np.ndarray
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


@dataclass(frozen=True)
class Gru:
    """``inputs`` is (gate, symbol, unit), ``recurrent`` is (gate, unit, unit). Gate order: update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray

    @staticmethod
    def initial_weights(
        vocab_size: int, units: int, rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Return small random weights, with the update gate biased towards keeping the previous state."""
        inputs = rng.normal(0, 0.2, (3, vocab_size, units))
        inputs[0] += 1
        return [
            inputs.astype(np.float32),
            rng.normal(0, 0.5 / units**0.5, (3, units, units)).astype(np.float32),
        ]

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state for a batch of sequences."""
        return np.zeros((batch_size, self.inputs.shape[2]), self.inputs.dtype)

    def step(self, state: np.ndarray, symbols: np.ndarray) -> GruStep:
        """Advance every sequence in the batch by one time step."""
        gates = self.inputs.take(symbols, axis=1)
        hidden_proj = state @ self.recurrent
        update_reset, candidate = gates[:2], gates[2]
        update_reset += hidden_proj[:2]
        _softsign(update_reset, hidden_proj[:2])
        update_reset *= 0.5
        update_reset += 0.5
        update, reset = update_reset
        candidate += reset * hidden_proj[2]
        _softsign(candidate, hidden_proj[0])
        return GruStep(
            (state - candidate) * update + candidate,
            state,
            update,
            reset,
            hidden_proj[2],
            candidate,
        )

    def states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hidden state after each time step. ``symbols`` has shape (time, batch)."""
        state = self.blank_state(symbols.shape[1])
        states = np.empty((len(symbols), *state.shape), state.dtype)
        for t, step_symbols in enumerate(symbols):
            states[t] = state = self.step(state, step_symbols).state
        return states

    def unroll(
        self, state: np.ndarray, symbols: np.ndarray, carry_mask: np.ndarray
    ) -> GruStep:
        """Run from ``state`` and stack the steps by time. The state is zeroed where ``carry_mask`` is false."""
        steps = []
        for step_symbols, step_mask in zip(symbols, carry_mask):
            steps.append(self.step(state * step_mask[:, None], step_symbols))
            state = steps[-1].state
        return GruStep(*map(np.stack, zip(*steps)))

    def gradients(
        self,
        steps: GruStep,
        symbols: np.ndarray,
        carry_mask: np.ndarray,
        d_states: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the input and recurrent weight gradients, given the loss gradient for each state from ``unroll``."""
        d_candidate = (1 - steps.update) * np.square(1 - np.abs(steps.proposal))
        d_update = (steps.previous - steps.proposal) * _gate_derivative(steps.update)
        d_reset = d_candidate * steps.recalled * _gate_derivative(steps.reset)
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * steps.reset])
        recurrent_transposed = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        d_next = 0
        for t in reversed(range(len(symbols))):
            d_state = d_states[t] + d_next
            d_hidden_proj[:, t] *= d_state
            d_candidate[t] *= d_state
            d_next = d_state * steps.update[t] + (
                d_hidden_proj[:, t] @ recurrent_transposed
            ).sum(axis=0)
            d_next *= carry_mask[t, :, None]

        _, vocab_size, units = self.inputs.shape
        indices = (
            symbols.astype(np.int64)[..., None] * units + np.arange(units)
        ).ravel()
        d_inputs = [
            np.bincount(indices, grad.ravel(), vocab_size * units)
            for grad in (*d_hidden_proj[:2], d_candidate)
        ]
        d_recurrent = steps.previous.reshape(-1, units).T @ d_hidden_proj.reshape(
            3, -1, units
        )
        return [
            np.array(d_inputs, self.inputs.dtype).reshape(self.inputs.shape),
            d_recurrent,
        ]


@dataclass(frozen=True)
class Softmax:
    """A softmax output layer: ``weights`` is (class, unit) and ``bias`` is (class, 1)."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (class, position) for states of shape (position, unit)."""
        scores = self.weights @ states.T
        scores += self.bias
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def log_likelihoods(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target class at each position."""
        target_probs = self.probabilities(states)[targets, np.arange(len(targets))]
        return np.log(np.maximum(target_probs, np.finfo(target_probs.dtype).tiny))

    def gradients(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the summed negative log-likelihood with respect to states, weights and bias."""
        d_logits = self.probabilities(states)
        d_logits[targets, np.arange(len(targets))] -= 1
        return (
            d_logits.T @ self.weights,
            d_logits @ states,
            d_logits.sum(axis=1, keepdims=True),
        )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self._tracked = [
            (weight, np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]
        self._updates = 0

    def update(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step. The gradients are sums over all positions in a batch."""
        self._updates += 1
        learning_rate *= (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        for (weight, first_moment, second_moment), gradient in zip(
            self._tracked, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            # Epsilon is deliberately large, to damp updates to weights that few positions contribute to.
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 0.1)


def _softsign(values: np.ndarray, scratch: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.square(np.minimum(gate, 1 - gate))
