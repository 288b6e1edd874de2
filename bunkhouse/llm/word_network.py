"""A GRU language model with a class-factored softmax: it predicts the next token's class, then the token within it.

Classes are frequency bins (Mikolov et al., "Extensions of recurrent neural network language
model", 2011), so a prediction costs two small softmaxes instead of one over the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from bunkhouse.llm.arrays import chunk_ranges, lengths_to_offsets, owners, concat_ranges
from bunkhouse.llm.gru import Adam, Gru, Softmax

# The end-of-sequence token. It is also the input before a sequence's first word, with the hidden state reset.
_END_TOKEN_ID = 0
_NUM_WORD_CLASSES = 32

_TRUNCATION_LENGTH = 16
_UPDATES_PER_SHARD = 256
_MIN_PARALLEL_SEQUENCES = 16
_SCORED_AT_ONCE = 8192


@dataclass(frozen=True)
class WordNetwork:
    """A GRU language model whose class ``c`` covers the token ids from ``bounds[c]`` to ``bounds[c + 1]``."""

    bounds: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def initial(cls, frequencies: np.ndarray, words: int, units: int) -> "WordNetwork":
        """Initialize a model to the unigram distribution. Token ids from ``words`` onward each get their own class."""
        sqrt_frequencies = np.sqrt(frequencies[:words])
        bins = (
            (np.cumsum(sqrt_frequencies) - sqrt_frequencies)
            * _NUM_WORD_CLASSES
            // sqrt_frequencies.sum()
        )
        bounds = np.append(
            np.unique(bins, return_index=True)[1],
            np.arange(words, len(frequencies) + 1),
        )
        weights = Gru.initial_weights(len(frequencies), units, np.random.default_rng(0))
        for priors in (np.add.reduceat(frequencies, bounds[:-1]), frequencies):
            weights += [
                np.zeros((len(priors), units), np.float32),
                np.log(priors[:, None]).astype(np.float32),
            ]
        return cls(bounds, weights)

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([weight.ravel() for weight in self.weights])

    def with_flat(self, flat_weights: np.ndarray) -> "WordNetwork":
        """Return a copy of the model with its weights loaded from a flattened vector."""
        parts = np.split(
            flat_weights, np.cumsum([weight.size for weight in self.weights])[:-1]
        )
        weights = [
            part.reshape(weight.shape).astype(weight.dtype)
            for part, weight in zip(parts, self.weights)
        ]
        return replace(self, weights=weights)

    def trained_on(self, token_ids: np.ndarray, learning_rate: float) -> "WordNetwork":
        """Return a copy trained for one epoch on concatenated texts.

        The tokens are split into a batch of parallel sequences for truncated backpropagation through time:
        gradients stop at the start of each window, but the hidden state carries over.
        """
        batch_size = max(
            _MIN_PARALLEL_SEQUENCES,
            len(token_ids) // (_TRUNCATION_LENGTH * _UPDATES_PER_SHARD),
        )
        padding = -len(token_ids) % batch_size
        inputs = np.pad(np.roll(token_ids, 1), (0, padding)).reshape(batch_size, -1).T
        targets = (
            np.pad(token_ids, (0, padding), constant_values=-1)
            .reshape(batch_size, -1)
            .T
        )
        model = self.with_flat(self.flat())
        optimizer = Adam(model.weights)
        state = self._gru.blank_state(batch_size)
        for start in range(0, len(inputs), _TRUNCATION_LENGTH):
            window = slice(start, start + _TRUNCATION_LENGTH)
            gradients, state = model.gradients(state, inputs[window], targets[window])
            optimizer.update(
                gradients, learning_rate * min(1, 2 * (1 - start / len(inputs)))
            )
        return model

    def gradients(
        self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return one window's negative log-likelihood gradients and final state. Negative targets are padding."""
        carry_mask = inputs != _END_TOKEN_ID
        target_mask = targets >= 0
        steps = self._gru.unroll(state, inputs, carry_mask)
        states = steps.state[target_mask]
        token_ids = targets[target_mask]
        state_grads, *class_grads = self._class_layer.gradients(
            states, self._classes[token_ids]
        )
        weight_grads, bias_grads = (
            np.zeros_like(weight) for weight in self.weights[4:]
        )
        for class_slice, layer, positions in self._by_class(token_ids):
            labels = token_ids[positions] - class_slice.start
            within_class_grads, weight_grads[class_slice], bias_grads[class_slice] = (
                layer.gradients(states[positions], labels)
            )
            state_grads[positions] += within_class_grads
        output_grads = np.zeros_like(steps.state)
        output_grads[target_mask] = state_grads
        return [
            *self._gru.gradients(steps, inputs, carry_mask, output_grads),
            *class_grads,
            weight_grads,
            bias_grads,
        ], steps.state[-1]

    def log_likelihoods(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each sequence, carrying the hidden state over its full length.

        Sequences are batched by descending length, so finished ones can be sliced off the end of the batch.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        inputs = np.roll(token_ids, 1)
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        totals, gru = np.zeros(len(lengths)), self._gru
        state = gru.blank_state(len(lengths))
        for start_step, stop_step in chunk_ranges(batch_sizes, _SCORED_AT_ONCE):
            sequence_indices = concat_ranges(0, batch_sizes[start_step:stop_step])
            positions = (
                starts[sequence_indices]
                + start_step
                + owners(batch_sizes[start_step:stop_step])
            )
            window = inputs[positions]
            states = gru.blank_state(len(positions))
            for start, end in pairwise(
                lengths_to_offsets(batch_sizes[start_step:stop_step]).tolist()
            ):
                states[start:end] = state = gru.step(
                    state[: end - start], window[start:end]
                ).state
            totals += np.bincount(
                order[sequence_indices],
                self._scores(states, token_ids[positions]),
                len(totals),
            )
        return totals

    @property
    def _gru(self) -> Gru:
        return Gru(*self.weights[:2])

    @property
    def _class_layer(self) -> Softmax:
        return Softmax(*self.weights[2:4])

    @property
    def _classes(self) -> np.ndarray:
        return owners(np.diff(self.bounds)).astype(np.uint8)

    def _scores(self, states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        log_probs = self._class_layer.log_likelihoods(states, self._classes[token_ids])
        for class_slice, layer, positions in self._by_class(token_ids):
            log_probs[positions] += layer.log_likelihoods(
                states[positions], token_ids[positions] - class_slice.start
            )
        return log_probs

    def _by_class(
        self, token_ids: np.ndarray
    ) -> Iterator[tuple[slice, Softmax, np.ndarray]]:
        """Yield the vocabulary slice, softmax layer and positions of each multi-token class in ``token_ids``."""
        class_ids = self._classes[token_ids]
        order = np.argsort(class_ids, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(class_ids, minlength=len(self.bounds) - 1)
        ).tolist()
        weights, bias = self.weights[4:]
        for (low, high), (start, end) in zip(
            pairwise(self.bounds.tolist()), pairwise(offsets)
        ):
            if high - low > 1 and end > start:
                yield slice(low, high), Softmax(
                    weights[low:high], bias[low:high]
                ), order[start:end]
