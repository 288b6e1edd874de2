"""Tests that the analytic gradients of both recurrent networks match finite-difference estimates."""

from dataclasses import replace

import numpy as np
import pytest

from bunkhouse.llm.gru import Gru
from bunkhouse.llm.language_id import LanguageIdentifier
from bunkhouse.llm.word_network import WordNetwork


def assert_gradients_match_numerical(weights, gradients, loss_fn, rng):
    for weight, gradient in zip(weights, gradients, strict=True):
        perturbation = rng.normal(0, 1e-6, weight.shape)
        weight += perturbation
        loss_plus = loss_fn()
        weight -= 2 * perturbation
        loss_minus = loss_fn()
        weight += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


@pytest.fixture
def network():
    """A word network with random weights, 60 words in classes of varying size, and five groups."""
    initial = WordNetwork.initial(1000 / np.arange(1, 66), words=60, units=3)
    return replace(
        initial,
        weights=[
            np.random.default_rng(0).normal(0, 0.7, w.shape) for w in initial.weights
        ],
    )


def test_byte_network_gradients():
    rng = np.random.default_rng(0)
    shapes = [weight.shape for weight in Gru.initial_weights(257, 3, rng)] * 2 + [
        (2, 6),
        (2, 1),
    ]
    model = LanguageIdentifier(
        ["aa", "bb"], [rng.normal(0, 0.7, shape) for shape in shapes]
    )
    windows = rng.integers(256, size=(9, 4))
    languages = np.array([0, 1, 1, 0])

    def compute_loss():
        return -np.log(
            model.position_probabilities(windows)[languages, :, np.arange(4)]
        ).sum()

    assert_gradients_match_numerical(
        model.weights, model.gradients(windows, languages), compute_loss, rng
    )


def test_word_network_gradients_across_document_boundaries(network):
    rng = np.random.default_rng(1)
    token_ids = rng.integers(1, 65, 40)
    offsets = np.array([0, 7, 8, 40])
    token_ids[offsets[1:] - 1] = 0
    gradients, _ = network.gradients(
        np.ones((1, 3)), np.roll(token_ids, 1)[:, None], token_ids[:, None]
    )
    assert_gradients_match_numerical(
        network.weights,
        gradients,
        lambda: -network.log_likelihoods(token_ids, offsets).sum(),
        rng,
    )


def test_factored_next_token_probabilities_sum_to_one(network):
    def sequence_prob(*token_ids):
        return np.exp(
            network.log_likelihoods(
                np.array([*token_ids, 0]), np.array([0, len(token_ids)])
            )[0]
        )

    assert sum(
        sequence_prob(5, 9, token_id) for token_id in range(65)
    ) == pytest.approx(sequence_prob(5, 9))


def test_hidden_state_carries_across_windows_of_long_text(network, monkeypatch):
    token_ids = np.random.default_rng(2).integers(1, 65, 300)
    offsets = np.array([0, 20, 21, 300])
    token_ids[offsets[1:] - 1] = 0
    expected = network.log_likelihoods(token_ids, offsets)
    monkeypatch.setattr("bunkhouse.llm.word_network._SCORED_AT_ONCE", 7)
    assert network.log_likelihoods(token_ids, offsets) == pytest.approx(expected)
    assert network.log_likelihoods(token_ids[21:], np.array([0, 279])) == pytest.approx(
        expected[2:]
    )
