"""Exact-size splits, folds and samples that do not depend on input order or partitioning.

Rows are ordered within each class by a seeded hash of a key. Only the hash values at the split boundaries are
looked up, so rows are assigned by comparing against literals and the table itself is never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from riskloom.functions.numeric import quoted
from riskloom.operators.quantiles import OrderStatistics
from riskloom.operators.series import filter_labelled
from riskloom.runtime import get_shuffle_partitions

SEED = 42
TEST_SHARE = 0.2
COPIES_PER_CHUNK = 10_000


def draw(namespace: str, seed: int, *keys: str | Column) -> Column:
    """Return a deterministic pseudorandom 64-bit hash per key. Different namespaces give independent values."""
    return xxhash64(lit(f"{namespace}:{seed}"), *keys)


def uniform(namespace: str, seed: int, *keys: str | Column) -> Column:
    """Map :func:`draw` to a uniform value in [0, 1)."""
    return shiftrightunsigned(draw(namespace, seed, *keys), 11) / float(2**53)


def with_row_key(rows: DataFrame, output_col: str = "row_key") -> DataFrame:
    """Add a deterministic surrogate key by hashing each row's values and its sequence number among duplicates.

    Duplicates are counted and then re-expanded in chunks, so even a very large group is spread across many tasks.
    """
    columns = [quoted(column) for column in rows.columns]
    row_hash = xxhash64(to_json(struct(*columns)))
    chunks = (
        rows.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", explode(expr(f"sequence(1L, _copies, {COPIES_PER_CHUNK}L)"))
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), *columns, "_first")
    )
    copy_no = explode(
        expr(f"sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, _copies))")
    )
    return chunks.withColumn("_copy_no", copy_no).select(
        *columns, xxhash64(row_hash, "_copy_no").alias(output_col)
    )


class _ShuffledClasses:
    """Rows labelled 0 or 1, with a deterministic pseudorandom order within each class."""

    def __init__(
        self, rows: DataFrame, key: str, label: str, namespace: str, seed: int
    ):
        self.rows = filter_labelled(rows, label)
        self._label = col(label).cast("int")
        self._draw = draw(namespace, seed, key)
        self._order = OrderStatistics(
            self.rows.select(self._label.alias("series"), self._draw.alias("value"))
        )
        self.counts = [self._order.counts.get(label_value, 0) for label_value in (0, 1)]

    def part_no(self, sizes: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's 0-based split index, given the split sizes per class. Remaining rows get the next index."""
        ends = {
            c: [min(end, self.counts[c]) for end in accumulate(sizes[c])]
            for c in (0, 1)
        }
        thresholds = self._order.at(
            (c, end - 1) for c in ends for end in ends[c] if end
        )

        def count_exceeded_thresholds(c: int) -> Column:
            exceeded = [
                (self._draw > thresholds[c, end - 1]).cast("int") if end else lit(1)
                for end in ends[c]
            ]
            return sum(exceeded, lit(0))

        return when(self._label == 0, count_exceeded_thresholds(0)).otherwise(
            count_exceeded_thresholds(1)
        )


def class_quotas(counts: Sequence[int], share: float) -> list[int]:
    """Allocate ``ceil(n * share)`` rows proportionally between the two classes using the largest remainder method."""
    if not 0 <= share < 1:
        raise ValueError(f"a share must be at least 0 and below 1, not {share}")
    total = sum(counts)
    quota = math.ceil(Fraction(str(share)) * total)
    n_positives = (
        math.floor(Fraction(quota * counts[1], total) + Fraction(1, 2)) if total else 0
    )
    return [quota - n_positives, n_positives]


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str,
    test_share: float = TEST_SHARE,
    validation_share: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Add ``data_split``: test, validation or train. ``validation_share`` is a fraction of the non-test rows."""
    classes = _ShuffledClasses(rows, key, label, "split", seed)
    test_sizes = class_quotas(classes.counts, test_share)
    validation_sizes = class_quotas(
        [n - n_test for n, n_test in zip(classes.counts, test_sizes)], validation_share
    )
    split_idx = classes.part_no(
        {c: [test_sizes[c], validation_sizes[c]] for c in (0, 1)}
    )
    return classes.rows.withColumn(
        "data_split", get(lit(["test", "validation", "train"]), split_idx)
    )


def hold_out(
    rows: DataFrame, key: str, label: str, share: float, seed: int = SEED
) -> DataFrame:
    """Add ``held_out``, true for a stratified fraction of the rows, sampled independently of the train-test split."""
    classes = _ShuffledClasses(rows, key, label, "hold-out", seed)
    quotas = class_quotas(classes.counts, share)
    return classes.rows.withColumn(
        "held_out", classes.part_no({c: [quotas[c]] for c in (0, 1)}) == 0
    )


def stratified_folds(
    rows: DataFrame, key: str, label: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add ``fold_no``. Fold sizes differ by at most 1, within each class and overall."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    classes = _ShuffledClasses(rows, key, label, "folds", seed)
    negative_sizes, positive_sizes = (
        [n // folds + (fold < n % folds) for fold in range(folds)]
        for n in classes.counts
    )
    # Assign the two classes' remainder rows from opposite ends to balance the overall fold sizes.
    sizes = {0: negative_sizes[:-1], 1: positive_sizes[::-1][:-1]}
    return classes.rows.withColumn("fold_no", classes.part_no(sizes))


def undersample(
    rows: DataFrame, key: str, label: str, ratio: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Add ``kept``, true for all positives and for enough negatives to give ``ratio`` positives per negative."""
    classes = _ShuffledClasses(rows, key, label, "undersample", seed)
    n_negatives = math.floor(classes.counts[1] / Fraction(str(ratio)))
    return classes.rows.withColumn(
        "kept", classes.part_no({0: [n_negatives], 1: []}) == 0
    )


def inspection_sample(
    rows: DataFrame,
    key: str,
    label: str,
    n_negatives: int = 5000,
    small_size: int = 3000,
    seed: int = SEED,
) -> DataFrame:
    """Add ``in_sample`` (all positives plus ``n_negatives``) and ``in_small_sample`` (a ``small_size``-row subset)."""
    classes = _ShuffledClasses(rows, key, label, "inspection", seed)
    n_small_negatives = min(n_negatives, max(small_size - classes.counts[1], 0))
    split_idx = classes.part_no(
        {0: [n_small_negatives, n_negatives - n_small_negatives], 1: []}
    )
    return classes.rows.withColumns(
        {"in_sample": split_idx <= 1, "in_small_sample": split_idx == 0}
    )
