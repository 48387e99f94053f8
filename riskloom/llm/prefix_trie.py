"""A trie over conversation turns, for finding shared prefixes and measuring the savings from prefix caching.

Only each turn's digest and length are shuffled. Conversations are sorted by their digests and range-partitioned into
shards of bounded size, so a common prefix or heavily duplicated conversation produces more shards rather than a larger
one. Each shard dictionary-encodes its turns, builds a ternary search tree (Bentley and Sedgewick 1997) over the turn
ids, and aggregates every subtree. Only nodes on the paths of a shard's first and last conversations can also appear in
another shard, so only those boundary nodes are merged afterwards.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
)

from riskloom.llm import kernels
from riskloom.llm.columns import text_or_empty
from riskloom.runtime import (
    broadcast_if_small,
    materialize,
    ship_package_for,
    new_scratch_dir,
)
from riskloom.sources.runs import Run

TURNS_PER_SHARD = 50_000
DIGEST_BYTES = 16
ROOT = NO_NODE = 0
NODE_KEY_COLUMNS = ["conv_id", "depth"]
TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_chars")
PARTIAL_NODE_SCHEMA = (
    "shard bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_chars bigint, n_chars bigint, conv_ids array<bigint>, "
    "key binary, parent_key binary, leads boolean"
)


class PrefixTrie(NamedTuple):
    """A trie stored as two tables, with each node keyed by its smallest ``conv_id`` and its ``depth``.

    ``nodes`` has ``parent_conv_id`` (null at the root), ``n_convs`` (conversations sharing the prefix), ``n_children``,
    ``n_leaves`` (leaves in the subtree) and ``saved_chars`` (each node's text length in code points times
    ``n_convs - 1``, summed over the subtree). ``endings`` lists the ``conv_ids`` that end at each node, in ascending
    order and split into runs of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame


def prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    turns_per_shard: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build a trie with one node per distinct turn prefix from ``conv_id``, ``turn``, ``role`` and ``text``.

    The root has depth 0 and no text, and each node covers the conversations that start with its prefix. ``conv_ids``
    may list additional conversations; those without turns end at the root. ``turns_per_shard`` does not affect the
    result.

    Turns are compared by a 128-bit digest of their full role and text, with a null role or text treated as empty. They
    are ordered by ``turn``, nulls first, with ties broken by digest; a duplicate row counts as an additional turn. Each
    conversation is stored as a single row of 20 bytes per turn. Rows with a null ``conv_id`` are ignored, as are other
    columns. Empty input produces no nodes, not even a root.
    """
    spark = turns.sparkSession
    sorted_paths = (
        _build_conversation_paths(turns, conv_ids)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    paths_with_ids = sorted_paths.withColumn("serial", monotonically_increasing_id())
    shard_nodes = paths_with_ids.mapInArrow(
        ship_package_for(partial(_build_shards, turns_per_shard=turns_per_shard)),
        PARTIAL_NODE_SCHEMA,
    )
    partial_nodes = Run(spark, new_scratch_dir(spark, "prefix-trie")).write_table(
        "parts", shard_nodes
    )

    boundary_nodes = materialize(
        _merge_boundaries(partial_nodes.filter("key IS NOT NULL"))
    )
    min_conv_ids = broadcast_if_small(
        boundary_nodes.selectExpr("key", "conv_id AS smallest")
    )
    nodes = (
        partial_nodes.filter("key IS NULL")
        .unionByName(boundary_nodes, allowMissingColumns=True)
        .transform(_remap_boundary_ids, min_conv_ids, "parent_key", "parent_conv_id")
    )
    endings = partial_nodes.filter("size(conv_ids) > 0").transform(
        _remap_boundary_ids, min_conv_ids, "key", "conv_id"
    )
    return PrefixTrie(
        nodes.select(*NODE_KEY_COLUMNS, "parent_conv_id", *TOTAL_COLUMNS),
        endings.select(*NODE_KEY_COLUMNS, "conv_ids"),
    )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the ascending, comma-separated ids that end at each node.

    Hashing is sequential, so a node's runs are streamed through the hasher in order and never collected together.
    """
    runs = trie.endings.selectExpr(
        *NODE_KEY_COLUMNS, "conv_ids[0] AS first", "array_join(conv_ids, ',') AS listed"
    )
    sorted_runs = runs.repartition(*NODE_KEY_COLUMNS).sortWithinPartitions(
        *NODE_KEY_COLUMNS, "first"
    )
    digests = sorted_runs.mapInArrow(
        ship_package_for(_digest_runs),
        "conv_id bigint, depth bigint, ends_sha256 string",
    )
    joined = trie.nodes.join(digests.hint("merge"), NODE_KEY_COLUMNS, "left")
    return joined.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def _build_conversation_paths(
    turns: DataFrame, conv_ids: DataFrame | None
) -> DataFrame:
    """Return one row per conversation with its concatenated turn digests (``path``) and turn lengths (``n_chars``)."""
    role = text_or_empty("role")
    text = text_or_empty()
    conv_id = col("conv_id").cast("bigint").alias("conv_id")
    digest = left(
        sha2(concat_ws(":", length(role), role, text), 256), lit(2 * DIGEST_BYTES)
    )
    steps = turns.select(
        conv_id,
        struct("turn", digest.alias("digest"), length(text).alias("n")).alias("step"),
    )
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    sorted_steps = sort_array(collect_list("step")).alias("steps")
    conversations = steps.dropna(subset="conv_id").groupBy("conv_id").agg(sorted_steps)
    return conversations.selectExpr(
        "conv_id", "unhex(array_join(steps.digest, '')) AS path", "steps.n AS n_chars"
    )


def _merge_boundaries(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard aggregates of each boundary node, correcting for nodes already counted in an earlier shard.

    Only nodes on the path of a shard's first conversation (flagged by ``leads``) can appear in an earlier shard. They
    form a chain, so each node's correction is propagated to its ancestors with a running sum.
    """
    prior_shards_window = (
        Window.partitionBy("key")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bottom_up_window = Window.partitionBy("shard", "leads").orderBy(desc("depth"))
    already_seen = col("children_before").isNotNull()
    # A node counts as a single leaf, and only if it has no children in any shard.
    is_overcounted_leaf = already_seen & (
        (col("children_before") == 0) | (col("n_children") == 0)
    )
    return (
        partial_nodes.withColumn(
            "children_before", F.sum("n_children").over(prior_shards_window)
        )
        .withColumns(
            {
                "n_children": col("n_children")
                - lag(already_seen.cast("int"), default=0).over(bottom_up_window),
                "n_leaves": col("n_leaves")
                - count_if(is_overcounted_leaf).over(bottom_up_window),
                "saved_chars": col("saved_chars")
                + F.sum(already_seen.cast("int") * col("n_chars")).over(
                    bottom_up_window
                ),
            }
        )
        .groupBy("key", "parent_key", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in TOTAL_COLUMNS],
        )
    )


def _remap_boundary_ids(
    rows: DataFrame, smallest: DataFrame, key: str, name: str
) -> DataFrame:
    """Where column ``key`` refers to a boundary node, set column ``name`` to its smallest ``conv_id`` across shards."""
    boundary_rows = rows.join(smallest.withColumnRenamed("key", key), key).withColumn(
        name, col("smallest")
    )
    return rows.filter(col(key).isNull()).unionByName(boundary_rows.drop("smallest"))


class TernarySearchTree:
    """A trie in which each node's children form a binary search tree keyed by turn id and rooted at ``below``."""

    def __init__(self, paths: Sequence[Sequence[int]]):
        """Insert sorted paths, taking the median of each range first to keep every search tree balanced."""
        self.turn = [-1]
        self.lower = [NO_NODE]
        self.below = [NO_NODE]
        self.higher = [NO_NODE]
        self.end_of = [ROOT] * len(paths)
        ranges = [(0, len(paths))]
        while ranges:
            start, stop = ranges.pop()
            if start < stop:
                median = (start + stop) // 2
                self.end_of[median] = self._insert(paths[median])
                ranges += [(start, median), (median + 1, stop)]

    def _insert(self, path: Sequence[int]) -> int:
        node = ROOT
        for turn in path:
            links = self.below
            while (next_node := links[node]) != NO_NODE and self.turn[
                next_node
            ] != turn:
                node = next_node
                links = self.lower if turn < self.turn[next_node] else self.higher
            if next_node == NO_NODE:
                next_node = links[node] = len(self.turn)
                self.turn.append(turn)
                for pointers in (self.lower, self.below, self.higher):
                    pointers.append(NO_NODE)
            node = next_node
        return node

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield each non-root node with its trie parent, in preorder. An explicit stack avoids the recursion limit."""
        stack = [(self.below[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != NO_NODE:
                yield node, parent
                stack += [
                    (self.higher[node], parent),
                    (self.lower[node], parent),
                    (self.below[node], node),
                ]


def _build_shards(
    batches: Iterator[pa.RecordBatch], turns_per_shard: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turn_offsets = kernels.counts_to_offsets(
            batch["n_chars"].value_lengths().to_numpy() + 1
        )[:-1]
        starts = np.flatnonzero(
            kernels.mark_run_starts(turn_offsets // turns_per_shard)
        ).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            yield _build_shard(batch[start:stop])


def _build_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build the shard's local trie and return one :data:`PARTIAL_NODE_SCHEMA` row per node."""
    paths = shard["path"].to_pylist()
    conv_ids = shard["conv_id"].to_numpy()
    digests = np.frombuffer(b"".join(paths), f"S{DIGEST_BYTES}")
    _, first_indices, turn_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    turn_ids, offsets = (
        turn_ids.tolist(),
        kernels.counts_to_offsets(shard["n_chars"].value_lengths().to_numpy()).tolist(),
    )
    tree = TernarySearchTree(
        [turn_ids[start:stop] for start, stop in pairwise(offsets)]
    )
    terminal_nodes = np.array(tree.end_of)
    n_nodes = len(tree.turn)
    n_chars = np.append(shard["n_chars"].flatten().to_numpy()[first_indices], 0)[
        tree.turn
    ].tolist()

    terminal_counts = np.bincount(terminal_nodes, minlength=n_nodes)
    min_conv_ids = np.full(n_nodes, np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, terminal_nodes, conv_ids)
    n_convs = terminal_counts.tolist()
    min_conv_ids = min_conv_ids.tolist()
    preorder = list(tree.walk())
    parents, depth, n_children, n_leaves, saved_chars = (
        [0] * n_nodes for _ in range(5)
    )
    for node, parent in preorder:
        parents[node], depth[node] = parent, depth[parent] + 1
    for node, parent in reversed(preorder):
        n_leaves[node] = n_leaves[node] or 1
        saved_chars[node] += (n_convs[node] - 1) * n_chars[node]
        min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
        n_convs[parent] += n_convs[node]
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[node]
        saved_chars[parent] += saved_chars[node]
    n_leaves[ROOT] = n_leaves[ROOT] or 1

    first_path_keys, last_path_keys = (
        _hash_path_prefixes(paths[i], tree.end_of[i], parents) for i in (0, -1)
    )
    keys = pa.array(
        map((first_path_keys | last_path_keys).get, range(n_nodes)), pa.binary()
    )
    parents, min_conv_ids = pa.array([None, *parents[1:]], pa.int64()), pa.array(
        min_conv_ids, pa.int64()
    )
    sort_order = np.argsort(terminal_nodes, kind="stable")
    return pa.record_batch(
        {
            "shard": pa.repeat(shard["serial"][0], n_nodes),
            "conv_id": min_conv_ids,
            "depth": depth,
            "parent_conv_id": min_conv_ids.take(parents),
            **dict(zip(TOTAL_COLUMNS, (n_convs, n_children, n_leaves, saved_chars))),
            "n_chars": n_chars,
            "conv_ids": kernels.group_values_by_text(
                pa.array(conv_ids[sort_order]), terminal_nodes[sort_order], n_nodes
            ),
            "key": keys,
            "parent_key": keys.take(parents),
            "leads": np.isin(np.arange(n_nodes), list(first_path_keys)),
        }
    )


def _hash_path_prefixes(
    path: bytes, terminal_node: int, parents: Sequence[int]
) -> dict[int, bytes]:
    """Map each node from the root to ``terminal_node`` to a hash of its prefix, which identifies it across shards."""
    nodes = [terminal_node]
    keys = {}
    hasher = hashlib.sha256()
    while nodes[-1] != ROOT:
        nodes.append(parents[nodes[-1]])
    for depth, node in enumerate(reversed(nodes)):
        keys[node] = hasher.digest()[:DIGEST_BYTES]
        hasher.update(path[depth * DIGEST_BYTES : (depth + 1) * DIGEST_BYTES])
    return keys


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit_digests(hashers: dict) -> Iterator[pa.RecordBatch]:
        if hashers:
            digests = [hasher.hexdigest() for hasher in hashers.values()]
            yield pa.record_batch(
                {**dict(zip(NODE_KEY_COLUMNS, zip(*hashers))), "ends_sha256": digests}
            )

    hashers = {}
    for batch in filter(len, batches):
        for *node_key, joined_ids in zip(
            *(batch[name].to_pylist() for name in (*NODE_KEY_COLUMNS, "listed"))
        ):
            if (node_key := tuple(node_key)) in hashers:
                hashers[node_key].update(f",{joined_ids}".encode())
            else:
                hashers[node_key] = hashlib.sha256(joined_ids.encode())
        # Carry over the last node, since its runs may continue in the next batch.
        carryover = dict([hashers.popitem()])
        yield from emit_digests(hashers)
        hashers = carryover
    yield from emit_digests(hashers)
