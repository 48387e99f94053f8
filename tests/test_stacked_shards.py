"""Tests for vectorized training of stacked autoencoder shards."""

import numpy as np
import pytest

from riskloom.models import autoencoder, base, network
from riskloom.models.autoencoder import AutoencoderSpec

SIZES = (6, 8, 3, 8, 6)
SETTINGS = {"dropout": 0.2, "l2": 1e-3, "learning_rate": 0.01}


def make_initial_state() -> np.ndarray:
    weights = network.initial_weights(SIZES, np.random.default_rng(1))
    return np.stack([weights, 0 * weights, 0 * weights]).astype(np.float32)


@pytest.mark.parametrize(
    "lengths", [(400, 400, 400), (403, 450, 391), (400, 5, 0), (90,)]
)
def test_stacked_training_matches_per_shard_training_with_fewer_gradient_calls(
    monkeypatch, lengths
):
    shards = [
        np.random.default_rng(i).standard_t(2, (n, 6)).astype(np.float32)
        for i, n in enumerate(lengths)
    ]
    shards[0][7, 2], shards[0][60, 1] = 1e6, np.inf
    per_shard = [make_initial_state() for _ in shards]
    stacked = np.stack([make_initial_state() for _ in shards], axis=1)
    calls = []
    original_gradient = network.Trainer.gradient
    with np.errstate(all="ignore"):
        for i, (state, vectors) in enumerate(zip(per_shard, shards)):
            trainer = network.Trainer(SIZES, state, **SETTINGS)
            for epoch in range(3):
                trainer.run_epoch(vectors, 8, epoch, np.random.default_rng([i, epoch]))
        monkeypatch.setattr(
            network.Trainer,
            "gradient",
            lambda *args: calls.append(1) or original_gradient(*args),
        )
        trainer = network.StackedTrainer(SIZES, stacked, **SETTINGS)
        for epoch in range(3):
            trainer.run_epoch(
                shards,
                8,
                epoch,
                [np.random.default_rng([i, epoch]) for i in range(len(shards))],
            )
    np.testing.assert_array_equal(stacked, np.stack(per_shard, axis=1))
    assert np.isfinite(stacked).all()
    assert len(calls) == 3 * (
        sum(-(-n // 8) for n in lengths) - (len(lengths) - 1) * (min(lengths) // 8)
    )


@pytest.mark.parametrize("n_rows", [600_000, 4_000_000, 10**9])
@pytest.mark.parametrize("n_networks", [1, 30])
def test_task_grid_uses_all_cores_with_bounded_balanced_tasks(n_rows, n_networks):
    specs = [
        AutoencoderSpec(SIZES[1:-1], batch_size=16 << i % 4) for i in range(n_networks)
    ]
    active = {
        i: autoencoder._TrainingState(spec, SIZES, make_initial_state())
        for i, spec in enumerate(specs)
    }
    (n_groups, n_lanes), n_shards = autoencoder._task_grid(
        n_rows, active, 12
    ), base.partition_count(n_rows)
    assert (
        n_groups * n_lanes >= 12
        and -(-n_shards // n_groups) * n_rows / n_shards <= base.MOST_ROWS_PER_TASK
    )
    assignments = autoencoder._assign_to_lanes(active, n_lanes)
    costs = [sum(state.cost for state in lane.values()) for lane in assignments]
    assert sorted(i for lane in assignments for i in lane) == list(active) and max(
        costs
    ) < 1.2 * min(costs)
