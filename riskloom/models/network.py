"""Task-local NumPy routines for the autoencoder: a ReLU network trained with Adam to reconstruct its input."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-7
# Scaled features can still contain outliers, and one unclipped gradient from such a row would stall Adam permanently.
MAX_GRADIENT_NORM = 5.0
DROPOUT_PATTERN_LENGTH = 2**17
# The weights and moments of a dead ReLU unit decay into subnormal floats, which make arithmetic many times slower.
# Flush them to zero once they fall below these thresholds, where they are lost to rounding anyway.
NEGLIGIBLE_STATE = np.array([[1e-20], [1e-24], [1e-32]], np.float32)
STEPS_PER_CLEARING = 32
# Keeps the activations and weights of stacked shards within the CPU cache, and each shard's dropout masks within half
# the dropout pattern.
MAX_STACKED_VALUES = DROPOUT_PATTERN_LENGTH
STEPS_PER_GATHER = 16


def _layers(
    sizes: Sequence[int], weights: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return per-layer (weight matrix, bias row) views of a flat ``weights`` array or a stack of such arrays."""
    offsets = np.cumsum([(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)])
    parts = np.split(weights, offsets[:-1], axis=-1)
    blocks = [
        part.reshape(*part.shape[:-1], -1, fan_out)
        for part, fan_out in zip(parts, sizes[1:])
    ]
    return [(block[..., :-1, :], block[..., -1:, :]) for block in blocks]


def _first_step(n_rows: int, batch_size: int, epoch: int) -> int:
    return epoch * -(-n_rows // batch_size) + 1


def _clip_gradient(gradient: np.ndarray) -> bool:
    """Clip the gradient by norm in place and return whether it is finite."""
    norm = float(np.linalg.norm(gradient.astype(float)))
    if MAX_GRADIENT_NORM < norm < np.inf:
        gradient *= MAX_GRADIENT_NORM / norm
    return norm < np.inf


def initial_weights(sizes: Sequence[int], rng: np.random.Generator) -> np.ndarray:
    """Return Glorot-uniform weights and zero biases for the given layer sizes as one flat array."""
    weights = np.zeros(
        sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes))
    )
    for matrix, _ in _layers(sizes, weights):
        matrix[:] = rng.uniform(-1, 1, matrix.shape) * np.sqrt(6 / sum(matrix.shape))
    return weights


def reconstruction_errors(
    sizes: Sequence[int], weights: Sequence[float], vectors: np.ndarray
) -> np.ndarray:
    """Return the mean squared reconstruction error of each row."""
    *hidden_layers, (output_matrix, output_bias) = _layers(sizes, np.asarray(weights))
    activation = vectors
    for matrix, bias in hidden_layers:
        activation = np.maximum(activation @ matrix + bias, 0)
    return ((activation @ output_matrix + output_bias - vectors) ** 2).mean(axis=1)


class Trainer:
    """Mini-batch Adam trainer. ``state`` stacks the weights and their two moment estimates, and is updated in place.

    Dropout and the L2 penalty apply to all hidden layers except the bottleneck (the middle layer).
    """

    def __init__(
        self,
        sizes: Sequence[int],
        state: np.ndarray,
        dropout: float,
        l2: float,
        learning_rate: float,
    ):
        self._state = state
        self._gradient = np.zeros_like(state[0])
        self._layers, self._gradients = _layers(sizes, state[0]), _layers(
            sizes, self._gradient
        )
        n_hidden = len(sizes) - 2
        self._regularised = [
            layer < n_hidden and layer != n_hidden // 2 for layer in range(n_hidden + 1)
        ]
        self._l2, self._learning_rate = l2, learning_rate
        # Sampling dropout masks would cost more than the matrix products, so slice them from a precomputed pattern.
        keep_mask = (
            np.random.default_rng(0).random(DROPOUT_PATTERN_LENGTH, np.float32)
            >= dropout
        )
        self._dropout_pattern = (keep_mask / (1 - dropout)).astype(state.dtype)

    def run_epoch(
        self, vectors: np.ndarray, batch_size: int, epoch: int, rng: np.random.Generator
    ) -> None:
        """Train for one epoch over ``vectors`` in random order."""
        first_step = _first_step(len(vectors), batch_size, epoch)
        self._run_steps(
            vectors, rng.permutation(len(vectors)), batch_size, first_step, rng
        )

    def _run_steps(
        self,
        vectors: np.ndarray,
        order: np.ndarray,
        batch_size: int,
        first_step: int,
        rng: np.random.Generator,
    ) -> None:
        for step, start in enumerate(
            range(0, len(order), batch_size), start=first_step
        ):
            self._step(
                self.gradient(
                    vectors.take(order[start : start + batch_size], axis=0), rng
                ),
                step,
            )
            self._clear_if_due(step)

    def _clear_if_due(self, step: int) -> None:
        if step % STEPS_PER_CLEARING == 0:
            self._state[np.abs(self._state) < NEGLIGIBLE_STATE] = 0

    def gradient(self, batch: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Compute the gradient of the batch's L2-regularised mean squared error by backpropagation."""
        activations, masks = [batch], []
        for (matrix, bias), regularised in zip(self._layers[:-1], self._regularised):
            activation = activations[-1] @ matrix
            activation += bias
            mask = (activation > 0).astype(activation.dtype)
            if regularised:
                mask *= self._dropout_mask(mask.shape, rng)
            activation *= mask
            masks.append(mask)
            activations.append(activation)
        matrix, bias = self._layers[-1]
        error = activations[-1] @ matrix
        ones = np.ones((1, batch.shape[-2]), batch.dtype)
        error += bias
        error -= batch
        error *= 2 / (batch.shape[-2] * batch.shape[-1])
        for layer in reversed(range(len(self._layers))):
            matrix, (matrix_gradient, bias_gradient) = (
                self._layers[layer][0],
                self._gradients[layer],
            )
            np.matmul(activations[layer].mT, error, out=matrix_gradient)
            np.matmul(ones, error, out=bias_gradient)
            if self._regularised[layer]:
                matrix_gradient += 2 * self._l2 * matrix
            if layer:
                error = error @ matrix.mT
                error *= masks[layer - 1]
        return self._gradient

    def _dropout_mask(
        self, shape: tuple[int, int], rng: np.random.Generator
    ) -> np.ndarray:
        mask = self._dropout_pattern[int(rng.random() * DROPOUT_PATTERN_LENGTH / 2) :][
            : shape[0] * shape[1]
        ]
        return (
            mask.reshape(shape)
            if len(mask) == shape[0] * shape[1]
            else np.resize(mask, shape)
        )

    def _step(self, gradient: np.ndarray, step: int) -> None:
        if _clip_gradient(gradient):
            self._descend(gradient, self._rate(step))

    def _rate(self, step: int) -> float:
        beta1, beta2 = ADAM_DECAYS
        return self._learning_rate * (1 - beta2**step) ** 0.5 / (1 - beta1**step)

    def _descend(self, gradient: np.ndarray, rate: float | np.ndarray) -> None:
        """Apply the Adam update, overwriting ``gradient`` as a scratch buffer."""
        weights, first_moment, second_moment = self._state
        beta1, beta2 = ADAM_DECAYS
        update = gradient - first_moment
        update *= 1 - beta1
        first_moment += update
        gradient *= gradient
        gradient -= second_moment
        gradient *= 1 - beta2
        second_moment += gradient
        denominator = np.sqrt(second_moment, out=gradient)
        denominator += ADAM_EPSILON
        np.multiply(first_moment, rate, out=update)
        update /= denominator
        weights -= update


class StackedTrainer(Trainer):
    """A :class:`Trainer` vectorised over several shards, whose states are stacked along the second axis of ``state``.

    NumPy call overhead dominates the cost of a small batch, so all shards are updated in the same calls. Each shard
    ends up with the same weights as if it were trained separately.
    """

    def __init__(
        self,
        sizes: Sequence[int],
        state: np.ndarray,
        dropout: float,
        l2: float,
        learning_rate: float,
    ):
        super().__init__(sizes, state, dropout, l2, learning_rate)
        self._alone = [
            Trainer(sizes, shard_state, dropout, l2, learning_rate)
            for shard_state in state.swapaxes(0, 1)
        ]
        self._masks = {}

    @staticmethod
    def most_shards(sizes: Sequence[int], batch_size: int) -> int:
        """Return the maximum number of shards that can be stacked for the given layer sizes and batch size."""
        n_weights = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes))
        return max(1, MAX_STACKED_VALUES // (batch_size * sum(sizes) + n_weights))

    def run_epoch(
        self,
        shards: Sequence[np.ndarray],
        batch_size: int,
        epoch: int,
        rngs: Sequence[np.random.Generator],
    ) -> None:
        """Train each shard for one epoch: in lockstep while all have a full batch left, then separately."""
        if len(shards) == 1:
            return self._alone[0].run_epoch(shards[0], batch_size, epoch, rngs[0])
        orders = [rng.permutation(len(vectors)) for vectors, rng in zip(shards, rngs)]
        steps = [_first_step(len(vectors), batch_size, epoch) for vectors in shards]
        n_steps = min(map(len, shards)) // batch_size
        draws = np.column_stack(
            [rng.random(n_steps * sum(self._regularised)) for rng in rngs]
        )
        mask_offsets = iter((draws * DROPOUT_PATTERN_LENGTH / 2).astype(int))
        indices = [
            order[: n_steps * batch_size].reshape(n_steps, batch_size)
            for order in orders
        ]
        for start in range(0, n_steps, STEPS_PER_GATHER):
            chunk = slice(start, start + STEPS_PER_GATHER)
            for batches in np.stack(
                [shard.take(idx[chunk], axis=0) for shard, idx in zip(shards, indices)],
                axis=1,
            ):
                self._step(self.gradient(batches, mask_offsets), steps)
                steps = [step + 1 for step in steps]
        for trainer, vectors, order, step, rng in zip(
            self._alone, shards, orders, steps, rngs
        ):
            trainer._run_steps(
                vectors, order[n_steps * batch_size :], batch_size, step, rng
            )

    def _dropout_mask(
        self, shape: tuple[int, int, int], mask_offsets: Iterator[np.ndarray]
    ) -> np.ndarray:
        if shape not in self._masks:
            self._masks[shape] = sliding_window_view(
                self._dropout_pattern, shape[1] * shape[2]
            )
        return self._masks[shape][next(mask_offsets)].reshape(shape)

    def _step(self, gradients: np.ndarray, steps: Sequence[int]) -> None:
        # Single precision is enough to identify gradients that are well below the clipping threshold.
        below_threshold = (
            np.einsum("ij,ij->i", gradients, gradients) < 0.9 * MAX_GRADIENT_NORM**2
        )
        is_finite = [
            is_below or _clip_gradient(gradients[i])
            for i, is_below in enumerate(below_threshold.tolist())
        ]
        rates = np.array(list(map(self._rate, steps)), gradients.dtype)[:, None]
        if all(is_finite):
            self._descend(gradients, rates)
        else:
            for i in np.flatnonzero(is_finite):
                self._alone[i]._descend(gradients[i], rates[i])
        for trainer, step in zip(self._alone, steps):
            trainer._clear_if_due(step)
