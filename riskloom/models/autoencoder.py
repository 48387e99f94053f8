"""Distributed autoencoder training with periodic weight averaging (McMahan et al. 2017).

Rows are randomly partitioned into shards. In each pass, every shard trains for a few epochs from the shared weights,
and Spark averages the per-epoch checkpoints across shards. The next pass evaluates those averages on the full
validation set while training continues, so early stopping covers every epoch without an extra scan. Multiple networks
can be trained in the same passes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, pmod, sequence

from riskloom.functions.vectors import map_vectors, to_list_array, to_matrix
from riskloom.models import network
from riskloom.models.base import (
    FEATURES,
    MOST_ROWS_PER_TASK,
    Detector,
    Examples,
    Spec,
    partition_count,
)
from riskloom.operators.detector_scores import DEFAULT_CUTOFF_QUANTILE
from riskloom.operators.sampling import draw, hold_out
from riskloom.runtime import materialize, ship_package_for, parallelism

VALIDATION_FRACTION = 0.1
MAX_EPOCHS_PER_PASS = 10
MAX_PARTS_PER_SUM = 200
MAX_SHARDS_PER_TASK = 8
# Approximate fixed overhead of a training step, as an equivalent number of rows.
STEP_COST_IN_ROWS = 24
PART_SCHEMA = "number bigint, shard bigint, part array<double>"


@dataclass(frozen=True)
class Autoencoder(Detector):
    """Scores a row by its mean squared reconstruction error. ``loss`` is the best validation loss from training."""

    sizes: Sequence[int]
    weights: Sequence[float]
    loss: float

    def with_raw_score(self, rows: DataFrame) -> DataFrame:
        error_fn = partial(
            network.reconstruction_errors, self.sizes, np.asarray(self.weights)
        )
        return rows.withColumn("raw_score", map_vectors(error_fn, FEATURES, "double"))


def mirrored_widths(n_features: int, n_layers: int, bottleneck: int) -> tuple[int, ...]:
    """Return symmetric hidden layer widths. The encoder halves ``n_layers`` times, never below ``bottleneck``."""
    encoder = [
        max(bottleneck, n_features // 2**layer) for layer in range(1, n_layers + 1)
    ]
    return (*encoder, bottleneck, *reversed(encoder))


@dataclass(frozen=True)
class AutoencoderSpec(Spec):
    """Autoencoder hyperparameters. Training stops early after ``patience`` epochs without a lower validation loss."""

    widths: tuple[int, ...]
    dropout: float = 0.0
    l2: float = 0.0
    learning_rate: float = 0.001
    batch_size: int = 32
    epochs: int = 100
    patience: int = 10
    quantile: float = DEFAULT_CUTOFF_QUANTILE

    def fit(self, examples: Examples) -> Autoencoder:
        """Train on the normal rows with a 10% validation split, then calibrate on all normal rows."""
        normal = examples.normal()
        rows = hold_out(
            normal.rows, "row_key", "label", VALIDATION_FRACTION, examples.seed
        )
        return dict(train_autoencoders(replace(normal, rows=rows), {0: self}))[
            0
        ].calibrated(normal.rows, self.quantile)


class _Shard(NamedTuple):
    """One shard's training and validation vectors. ``training`` is stored as float32."""

    number: int
    training: np.ndarray
    held_out: np.ndarray


@dataclass
class _TrainingState:
    """Training state of one network. ``unjudged`` holds the per-epoch checkpoints that are awaiting validation."""

    spec: AutoencoderSpec
    sizes: tuple[int, ...]
    state: np.ndarray
    unjudged: Sequence[np.ndarray] = ()
    epochs_done: int = 0
    epochs_without_gain: int = 0
    best_loss: float = np.inf
    best_weights: np.ndarray = field(default_factory=lambda: np.empty(0))

    @property
    def next_epochs(self) -> int:
        """Epochs in the next pass. Shards diverge fastest early on, so passes start short and double in length."""
        return min(
            self.epochs_done + 1,
            MAX_EPOCHS_PER_PASS,
            self.spec.epochs - self.epochs_done,
        )

    @property
    def is_finished(self) -> bool:
        return self.epochs_without_gain >= self.spec.patience or not len(self.unjudged)

    @property
    def cost(self) -> float:
        """The estimated per-row cost of the next pass."""
        return (
            self.next_epochs
            * len(self.sizes)
            * (1 + STEP_COST_IN_ROWS / self.spec.batch_size)
        )

    @property
    def most_stacked(self) -> int:
        """The maximum number of shards that can be trained in one stack."""
        return network.StackedTrainer.most_shards(self.sizes, self.spec.batch_size)

    def run_on_shards(
        self, shards: Sequence[_Shard], seed: Sequence[int]
    ) -> np.ndarray:
        """Run one pass on ``shards`` and return a partial aggregate vector that can be summed across tasks."""
        n_stacks = math.ceil(len(shards) / self.most_stacked)
        return sum(
            self._run_on_stack(shards[i::n_stacks], seed) for i in range(n_stacks)
        )

    def _run_on_stack(
        self, shards: Sequence[_Shard], seed: Sequence[int]
    ) -> np.ndarray:
        spec, (shard_ids, training, held_out) = self.spec, zip(*shards)
        error_fn = partial(network.reconstruction_errors, self.sizes)
        losses = [
            sum(error_fn(weights, vectors).sum() for vectors in held_out)
            for weights in self.unjudged
        ]
        state = np.repeat(self.state.astype(np.float32)[:, None], len(shards), axis=1)
        trainer = network.StackedTrainer(
            self.sizes, state, spec.dropout, spec.l2, spec.learning_rate
        )
        n_training = np.array(list(map(len, training)), float)
        checkpoint_sums = []
        for epoch in range(self.epochs_done, self.epochs_done + self.next_epochs):
            rngs = [
                np.random.default_rng([*seed, shard_id, epoch])
                for shard_id in shard_ids
            ]
            trainer.run_epoch(training, spec.batch_size, epoch, rngs)
            checkpoint_sums.append(n_training @ state[0])
        return np.concatenate(
            [
                [n_training.sum(), sum(map(len, held_out))],
                losses,
                *checkpoint_sums,
                *(n_training @ state),
            ]
        )

    def absorb(self, total: np.ndarray) -> None:
        """Update the training state from the sum of :meth:`run_on_shards` over all shards."""
        (n_training, n_held_out), losses, weights = np.split(
            total, [2, 2 + len(self.unjudged)]
        )
        for loss, checkpoint in zip(losses / max(n_held_out, 1), self.unjudged):
            if self.epochs_without_gain < self.spec.patience:
                self.epochs_without_gain += 1
                if loss < self.best_loss or not len(self.best_weights):
                    self.best_loss, self.best_weights, self.epochs_without_gain = (
                        float(loss),
                        checkpoint.copy(),
                        0,
                    )
        # Casting to float32 halves network traffic and masks rounding differences caused by summation order.
        averaged = (
            (weights / max(n_training, 1))
            .astype(np.float32)
            .reshape(-1, self.state.shape[1])
        )
        self.epochs_done += self.next_epochs
        self.unjudged, self.state = (
            averaged[: -len(self.state)],
            averaged[-len(self.state) :],
        )


def _task_grid(
    n_rows: int, active: Mapping[int, _TrainingState], n_cores: int
) -> tuple[int, int]:
    """Return the number of shard groups and of lanes (network subsets), aiming for full stacks and no idle cores."""
    n_shards = partition_count(n_rows)
    max_stack_size = max(state.most_stacked for state in active.values())
    min_groups = math.ceil(
        n_shards
        / min(
            MAX_SHARDS_PER_TASK, max_stack_size, MOST_ROWS_PER_TASK * n_shards // n_rows
        )
    )
    n_lanes = max(1, min(len(active), n_cores // min_groups))
    return min(n_shards, math.ceil(min_groups / n_cores) * n_cores // n_lanes), n_lanes


def _assign_to_lanes(
    active: Mapping[int, _TrainingState], n_lanes: int
) -> list[dict[int, _TrainingState]]:
    """Greedily assign each network to the least loaded lane, in descending order of cost."""
    assignments = [{} for _ in range(n_lanes)]
    for network_id, state in sorted(active.items(), key=lambda entry: -entry[1].cost):
        min(
            assignments,
            key=lambda lane: sum(assigned.cost for assigned in lane.values()),
        )[network_id] = state
    return assignments


def _run_pass(
    dealt: Sequence[Mapping[int, _TrainingState]],
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one training pass on this partition's shard group for the networks that ``dealt`` assigns to its lane."""
    chunks_by_shard = defaultdict(list)
    for batch in batches:
        group, lane = divmod(batch["slot"][0].as_py(), len(dealt))
        vectors = to_matrix(batch[FEATURES])
        shard_ids = batch["shard"].to_numpy()
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        for shard_id in np.unique(shard_ids).tolist():
            in_shard = shard_ids == shard_id
            chunks_by_shard[shard_id].append(
                (
                    vectors[in_shard & ~held_out].astype(np.float32),
                    vectors[in_shard & held_out],
                )
            )
    shards = [
        _Shard(shard_id, *map(np.concatenate, zip(*chunks_by_shard.pop(shard_id))))
        for shard_id in sorted(chunks_by_shard)
    ]
    if not shards:
        return
    for network_id, state in dealt[lane].items():
        partial_sum = state.run_on_shards(shards, [seed, network_id])
        yield pa.record_batch(
            {
                "number": [network_id],
                "shard": [group],
                "part": to_list_array(partial_sum, [len(partial_sum)]),
            }
        )


def _sum_over_shards(partial_sums: DataFrame, n_shards: int) -> DataFrame:
    """Sum to one ``part`` per network, using tree aggregation to limit how many weight vectors one task receives."""
    total = vector_to_array(Summarizer.sum(array_to_vector(col("part")))).alias("part")
    while n_shards > 1:
        n_shards = math.ceil(n_shards / MAX_PARTS_PER_SUM)
        partial_sums = partial_sums.groupBy(
            "number", pmod("shard", n_shards).alias("shard")
        ).agg(total)
    return partial_sums


def train_autoencoders(
    examples: Examples, specs: Mapping[int, AutoencoderSpec]
) -> Iterator[tuple[int, Autoencoder]]:
    """Train one network per spec on rows with a ``held_out`` flag, yielding its id and uncalibrated model when done.

    Each task trains a group of shards together. With fewer groups than cores, each group is replicated across lanes
    that each train a subset of the networks. This only affects scheduling, not how a network is trained.
    """
    if not specs:
        return
    active = {}
    for network_id, spec in specs.items():
        sizes = (examples.width, *spec.widths, examples.width)
        weights = network.initial_weights(
            sizes, np.random.default_rng([examples.seed, network_id])
        )
        active[network_id] = _TrainingState(
            spec, sizes, np.stack([weights, 0 * weights, 0 * weights])
        )

    n_groups, n_lanes = _task_grid(examples.size, active, parallelism(examples.spark))
    shard = pmod(
        draw("shard", examples.seed, "row_key"), partition_count(examples.size)
    ).cast("int")
    first_slot = shard % n_groups * n_lanes
    slot = explode(sequence(first_slot, first_slot + (n_lanes - 1))).alias("slot")
    partitioned = examples.rows.select(
        slot, shard.alias("shard"), "row_key", "held_out", FEATURES
    )
    partitioned = partitioned.repartitionById(n_groups * n_lanes, "slot")
    partitioned = materialize(
        partitioned.sortWithinPartitions("row_key").drop("row_key")
    )

    while active:
        partial_sums = partitioned.mapInArrow(
            partial(
                ship_package_for(_run_pass),
                _assign_to_lanes(active, n_lanes),
                examples.seed,
            ),
            PART_SCHEMA,
        )
        totals = _sum_over_shards(partial_sums, n_groups).toArrow()
        for network_id, total in zip(totals["number"].to_pylist(), totals["part"]):
            state = active[network_id]
            state.absorb(total.values.to_numpy())
            if state.is_finished:
                del active[network_id]
                yield network_id, Autoencoder(
                    state.sizes, state.best_weights.tolist(), state.best_loss
                )
