"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al. 2013).

Each word has two representations: its lowercase form, and a word shape that encodes its character classes, trailing
punctuation, length bucket and whether it repeats earlier text. Shape n-grams detect all-caps text, symbol noise and
repetition regardless of vocabulary. Shards are trained in parallel, and Spark averages their updates after each round.
"""

import math
import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, make_valid_utf8, pmod, xxhash64

from riskloom.llm import kernels
from riskloom.llm.examples import sample_labelled_texts
from riskloom.runtime import ship_package_for

FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS
BIAS_INDEX = 0
DOCUMENTS_PER_CLASS = 10_000
SHARD_DOCUMENTS = 2000
ROUNDS = 3
EPOCHS = 4
LOWER, UPPER, DIGIT, OTHER = 1, 2, 4, 8


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader (FTRL) optimizer with per-feature learning rates.

    The state has two rows: ``z``, the accumulated gradients minus proximal terms, and ``n``, the accumulated squared
    gradients.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; exactly 0 where ``|z| <= l1``."""
        z, n = state
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        state: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
        sample_weight: float,
    ) -> None:
        """Update ``state`` in place from one example, given as unique feature indices and their values."""
        z, n = feature_state = state[:, features]
        weights = self.weights(feature_state)
        gradient = sample_weight * (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = updated_n


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature."""

    weights: np.ndarray

    def probability(self, text: Column) -> Column:
        """Return the predicted probability that a text has label 1."""
        return kernels.map_texts(
            self._probabilities, text, "double", kernels.SLICE_BYTES // 2
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        text_idx, features, values = extract_sparse_features(texts)
        return pa.array(
            _sigmoid(np.bincount(text_idx, self.weights[features] * values, len(texts)))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_class: int = DOCUMENTS_PER_CLASS,
    rounds: int = ROUNDS,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    passes: int = EPOCHS,
) -> QualityModel:
    """Fit a classifier for a 0/1 ``label`` on about ``per_class`` full texts per class, reweighted to the class priors.

    In each of the ``rounds``, every shard trains for ``passes`` epochs, regardless of its size. Shard assignment and
    example order are derived from document ids alone, so the model does not depend on the cluster. Without usable
    labels, every text scores 0.5.
    """
    examples = sample_labelled_texts(docs, labels, label, per_class)
    n_examples, mean_weight = examples.agg(count("*"), avg("weight")).first()
    n_shards = max(2, math.ceil(n_examples / SHARD_DOCUMENTS))
    sharded = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
    state = np.zeros((2, N_FEATURES))
    for round_idx in range(rounds if n_examples else 0):
        shuffled = sharded.withColumns(
            {
                "order": xxhash64("doc_id", lit(round_idx)),
                "weight": col("weight") / mean_weight,
            }
        )
        state = state + _average_shard_updates(
            shuffled, n_shards, optimizer, state, passes
        )
    return QualityModel(optimizer.weights(state).astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed only from each row's full ``text``.

    Null or empty texts are scored by the intercept. An existing ``score`` column is replaced. Duplicate rows, null ids
    and empty tables pass through.
    """
    return docs.withColumn("score", model.probability(col("text")))


def extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, feature indices and values of all unigrams and bigrams, ordered by text.

    Each value is the square root of the feature's relative frequency in its text, so vectors have unit norm regardless
    of text length, apart from the constant intercept feature.
    """
    words = kernels.WordBatch(texts)
    row_offsets = words.text_no << FEATURE_BITS
    has_next = words.remaining > 1
    lowercase_hashes = kernels.WordBatch(pc.utf8_lower(words.vocabulary)).hashes[
        words.ids
    ]
    flat_indices = [(np.arange(words.n_texts) << FEATURE_BITS) + BIAS_INDEX]
    for hashes in (lowercase_hashes, _hash_word_shapes(words, lowercase_hashes)):
        flat_indices += [
            row_offsets + _hash_to_feature_index(hashes),
            (row_offsets + _hash_to_feature_index(kernels.hash_pairs(hashes, 1)))[
                has_next
            ],
        ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_idx, features = np.divmod(flat_indices, N_FEATURES)
    values = np.sqrt(counts / np.bincount(text_idx, counts)[text_idx])
    return text_idx, features, np.where(features == BIAS_INDEX, 1.0, values)


def _average_shard_updates(
    examples: DataFrame,
    n_shards: int,
    optimizer: FtrlOptimizer,
    state: np.ndarray,
    passes: int,
) -> np.ndarray:
    """Train each shard starting from ``state`` and return the mean state delta."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("order", "ascending"), ("text", "ascending")])
        texts = shard["text"].combine_chunks()
        vectors = []
        local_state = state.copy()
        for batch_slice in kernels.slice_by_bytes(texts, kernels.SLICE_BYTES // 2):
            _, features, values = extract_sparse_features(texts[batch_slice])
            offsets = np.append(np.flatnonzero(features == BIAS_INDEX), len(features))
            vectors += [
                (features[start:stop], values[start:stop])
                for start, stop in pairwise(offsets)
            ]
        labelled_vectors = list(
            zip(
                vectors,
                shard["label"].to_pylist(),
                shard["weight"].to_pylist(),
                strict=True,
            )
        )
        for vector, label, sample_weight in labelled_vectors * passes:
            optimizer.update(local_state, *vector, label, sample_weight)
        updated_features = np.flatnonzero(local_state[1] != state[1])
        z, n = (local_state - state)[:, updated_features]
        return pa.table({"feature": updated_features, "z": z, "n": n})

    valid_examples = examples.withColumn(
        "text", make_valid_utf8("text")
    ).repartitionById(n_shards, "shard")
    shard_deltas = valid_examples.groupBy("shard").applyInArrow(
        ship_package_for(train_shard), "feature bigint, z double, n double"
    )
    totals = (
        shard_deltas.groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    delta = np.zeros_like(state)
    delta[:, totals["feature"].to_numpy()] = [
        totals["z"].to_numpy(),
        totals["n"].to_numpy(),
    ]
    return delta / n_shards


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> (64 - FEATURE_BITS), BIAS_INDEX + 1).view(np.int64)


@cache
def _build_char_class_lookup() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    conditions = [
        np.strings.isupper(characters),
        np.strings.isalpha(characters),
        np.strings.isdigit(characters),
    ]
    return np.select(conditions, [UPPER, LOWER, DIGIT], OTHER).astype(np.uint8)


def _hash_word_shapes(
    words: kernels.WordBatch, lowercase_hashes: np.ndarray
) -> np.ndarray:
    code_points, offsets = kernels.to_code_points(words.vocabulary)
    char_classes = _build_char_class_lookup()[code_points]
    last_char_idx = offsets[1:] - 1
    trailing_punct = np.where(
        char_classes[last_char_idx] == OTHER, code_points[last_char_idx], 0
    ).astype(np.int64)
    length_bucket = np.searchsorted([3, 5, 12, 24], np.diff(offsets))
    shapes = (
        trailing_punct << 8
        | length_bucket << 4
        | np.bitwise_or.reduceat(char_classes, offsets[:-1])
    )[words.ids]

    repeats_previous = (lowercase_hashes == np.roll(lowercase_hashes, 1)) & (
        words.position > 0
    )
    trigram_hashes = kernels.hash_pairs(
        kernels.hash_pairs(lowercase_hashes, 1), 1
    ) + words.text_no.view(np.uint64)
    trigram_starts = np.flatnonzero(words.remaining > 2)
    is_repeated_trigram = words.remaining > 2
    is_repeated_trigram[
        trigram_starts[np.unique(trigram_hashes[trigram_starts], return_index=True)[1]]
    ] = False
    return kernels.splitmix64(
        (shapes << 2 | repeats_previous << 1 | is_repeated_trigram).view(np.uint64)
    )
