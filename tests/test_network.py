"""Tests for the numerical behaviour of the autoencoder network over long training runs."""

import numpy as np

from riskloom.models import network


def make_trained_state() -> np.ndarray:
    layer_sizes = (6, 8, 3, 8, 6)
    rng = np.random.default_rng(1)
    weights = network.initial_weights(layer_sizes, rng)
    vectors = rng.normal(size=(256, 6)).astype(np.float32)
    state = np.stack([weights, 0 * weights, 0 * weights]).astype(np.float32)
    trainer = network.Trainer(
        layer_sizes, state, dropout=0.2, l2=1e-3, learning_rate=0.1
    )
    for epoch in range(80):
        trainer.run_epoch(vectors, 8, epoch, rng)
    return state


def test_dead_unit_subnormals_are_flushed_without_changing_weights(monkeypatch):
    def count_subnormals(state: np.ndarray) -> int:
        return np.count_nonzero(state[np.abs(state) < np.finfo(np.float32).tiny])

    flushed_state = make_trained_state()
    assert count_subnormals(flushed_state) == 0
    monkeypatch.setattr(network, "NEGLIGIBLE_STATE", 0)
    unflushed_state = make_trained_state()
    assert count_subnormals(unflushed_state) > 0
    np.testing.assert_allclose(flushed_state[0], unflushed_state[0], rtol=0, atol=1e-12)
