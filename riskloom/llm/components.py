"""Connected components by alternating star operations (Kiveris et al. 2014), using aggregations and joins."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskloom.runtime import prepare_lookup, materialize, ship_package_for

EDGE_SCHEMA = "child bigint, parent bigint"
EDGES_PER_BATCH = 500_000


class UnionFind:
    """Union-find over the ids in a single task. The root of each tree is its smallest id."""

    def __init__(self, ids: np.ndarray):
        self.nodes, self._node_of_row = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def join(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the sets containing the ids at each pair of row indices."""
        left = self._node_of_row[left_rows]
        right = self._node_of_row[right_rows]
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root id to its root: a minimal edge set that preserves connectivity."""
        roots = self.nodes[self._root]
        is_child = roots != self.nodes
        return pa.record_batch(
            {"child": self.nodes[is_child], "parent": roots[is_child]}
        )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each id to the smallest id in its component, given edges from a ``child`` to a smaller ``parent``.

    Component roots get no row of their own. A component is never collected into one task: minima are aggregated
    map-side first, and a high-degree node only appears as a join key, where the join is broadcast or split for skew.
    """
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(
                ship_package_for(_contract_local_paths), EDGE_SCHEMA
            )
        )
        min_parents = prepare_lookup(
            edges.groupBy(col("child").alias("node")).agg(
                F.min("parent").alias("lowest")
            )
        )
        joined = edges.join(min_parents.toDF("child", "lowest"), "child")
        joined = joined.join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        if joined.filter("parent != lowest OR grandparent IS NOT NULL").count() == 0:
            return edges
        # Keep each child's smallest parent and link its other parents to that one, skipping to grandparents if present.
        is_min_parent = col("parent") == col("lowest")
        src = when(is_min_parent, col("child")).otherwise(col("lowest"))
        dst = coalesce("grandparent", "parent")
        edges = joined.filter(src != dst).select(
            greatest(src, dst).alias("child"), least(src, dst).alias("parent")
        )


def _contract_local_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract paths within a partition, which eliminates most of the global iterations."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_BATCH:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    union_find = UnionFind(
        np.concatenate([edges["child"].to_numpy(), edges["parent"].to_numpy()])
    )
    union_find.join(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
    return union_find.links()
