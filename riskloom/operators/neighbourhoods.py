"""Nearest-neighbour search that keeps results co-located with their queries for downstream aggregation.

A slot (logical partition) holds one block of a cell's points and one lane (shard) of the queries in that cell. Both
are shuffled to the slot once. After that, only cross-block data is shuffled: remote queries to other blocks, their
results, and those neighbours' values, which are sent once per slot regardless of how many queries reference them.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from riskloom.functions import distances
from riskloom.functions.vectors import to_matrix
from riskloom.operators import slots
from riskloom.operators.slots import AddressedTables, group_indices_by_value
from riskloom.runtime import get_shared_dir

QUERIES_PER_MERGE = 16_384
# Remote queries are streamed, so a slot can serve several lanes of them before its block is replicated.
VISITING_LANES_PER_SLOT = 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POINT_SCHEMA = pa.schema({"id": pa.int64(), "vector": pa.list_(pa.float64())})
PAIR_SCHEMA = "id bigint, neighbour_id bigint, distance double"


def _hash_ids(table: pa.Table) -> np.ndarray:
    """Hash each row's ``id`` so that evenly spaced ids do not skew modulo partitioning."""
    return (
        table["id"].to_numpy().astype(np.uint64) * HASH_MULTIPLIER >> np.uint64(32)
    ).astype(np.int64)


def _with_constants(table: pa.Table, **constants: object) -> pa.Table:
    for name, value in constants.items():
        table = table.append_column(name, pa.array(np.full(len(table), value)))
    return table


@dataclass(frozen=True)
class BlockLayout:
    """Index layout: the children and centroids of each split cell, and the blocks of each leaf cell."""

    cuts: Mapping[int, tuple[list[int], np.ndarray]]
    numbers: Mapping[int, range]
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        centroids: Iterable[pa.Table],
        cell_sizes: Mapping[int, int],
        block_points: int,
    ) -> Self:
        """Build the layout by assigning block ids to each leaf cell. An empty cell still gets one block."""
        splits, block_ids, sizes = {}, {}, []
        for level in centroids:
            for cell, indices in group_indices_by_value(level["cell"]):
                splits[cell] = level["id"].take(indices).to_pylist(), to_matrix(
                    level["vector"].take(indices)
                )
        for cell in sorted(
            {0, *(child for children, _ in splits.values() for child in children)}
            - splits.keys()
        ):
            n_blocks = -(-cell_sizes.get(cell, 1) // block_points)
            block_ids[cell] = range(len(sizes), len(sizes) + n_blocks)
            sizes += [cell_sizes.get(cell, 0) // n_blocks] * n_blocks
        return cls(splits, block_ids, np.array(sizes))

    def cells_near(
        self, vectors: np.ndarray, radii: np.ndarray | None, cell: int = 0
    ) -> Iterator[tuple]:
        """Yield each leaf cell with the indices of the vectors inside it or within their ``radii`` of its boundary."""
        if cell not in self.cuts:
            yield cell, np.arange(len(vectors))
            return
        children, centroids = self.cuts[cell]
        if radii is None:
            vector_idx = np.arange(len(vectors))
            child_idx = distances.find_nearest_centroid(centroids, vectors)
        else:
            vector_idx, child_idx = distances.find_candidate_cells(
                centroids, vectors, radii
            )
        for i, indices in group_indices_by_value(child_idx):
            subset = vector_idx[indices]
            for leaf, nearby in self.cells_near(
                vectors[subset], None if radii is None else radii[subset], children[i]
            ):
                yield leaf, subset[nearby]

    def deal(self, table: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
        """Partition rows by ``cell``, or by ``vector`` if it is absent, yielding ``(block, rows, lane_hashes)``."""
        has_cell = "cell" in table.column_names
        cells = (
            group_indices_by_value(table["cell"])
            if has_cell
            else self.cells_near(to_matrix(table["vector"]), None)
        )
        table, hashes = table.combine_chunks(), _hash_ids(table)
        for cell, indices in cells:
            lane_hashes, block_offsets = np.divmod(
                hashes[indices], len(self.numbers[cell])
            )
            for offset, subset in group_indices_by_value(block_offsets):
                yield self.numbers[cell][offset], table.take(
                    indices[subset]
                ), lane_hashes[subset]

    def totals(self, block_batches: RDD) -> np.ndarray:
        """Count the rows per block in an RDD of ``(block, table, ...)`` tuples."""
        counts = (
            block_batches.map(lambda batch: (batch[0], len(batch[1])))
            .reduceByKey(add, 1)
            .collectAsMap()
        )
        return np.array([counts.get(block, 0) for block in range(len(self.sizes))])


@dataclass(frozen=True)
class _Search:
    """Per-slot stages of the search. Each block is replicated across ``lanes[block]`` consecutive slots."""

    blocks: BlockLayout
    lanes: np.ndarray
    lane_queries: int
    search_block: Callable[..., pa.Table]
    k: int
    reach: float
    exclude_self: bool

    @cached_property
    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.lanes) - self.lanes

    @cached_property
    def n_slots(self) -> int:
        return int(self.lanes.sum())

    def place(
        self,
        are_points: bool,
        are_queries: bool,
        batch: tuple[int, pa.Table, np.ndarray],
    ) -> AddressedTables:
        """Route each point to every lane of its block, and each query to a single lane."""
        block, table, lane_hashes = batch
        table = _with_constants(
            table.select(POINT_SCHEMA.names).cast(POINT_SCHEMA),
            block=block,
            is_point=are_points,
        )
        for lane in range(self.lanes[block]):
            is_query = are_queries & (lane_hashes % self.lanes[block] == lane)
            if len(
                lane_rows := _with_constants(table, is_query=is_query).filter(
                    is_query | are_points
                )
            ):
                yield self.first_slots[block] + lane, lane_rows

    def search_at_home(
        self, slot: int, local_tables: Iterator[pa.Table]
    ) -> AddressedTables:
        if local_tables := list(local_tables):
            matches = self._find(
                _with_constants(
                    _filter_by_role(local_tables, "is_query"), bound=np.inf
                ),
                _filter_by_role(local_tables, "is_point"),
            )
            for start in range(0, len(matches), QUERIES_PER_MERGE):
                yield slot, matches.slice(start, QUERIES_PER_MERGE)

    def visits(
        self,
        slot: int,
        local_tables: Sequence[pa.Table],
        local_matches: Iterator[pa.Table],
    ) -> Iterator[tuple]:
        """Yield each remote block with the queries that could still have a neighbour there after the local search."""
        queries = _filter_by_role(local_tables, "is_query")
        bounds = np.concatenate([self._bounds(matches) for matches in local_matches])
        local_block = queries["block"][0].as_py()
        queries = _with_constants(queries.select(POINT_SCHEMA.names), bound=bounds)
        for cell, indices in self.blocks.cells_near(
            to_matrix(queries["vector"]), self.reach * bounds
        ):
            for block in self.blocks.numbers[cell]:
                if block != local_block:
                    yield block, _with_constants(
                        queries.take(indices), block=block, origin=slot
                    )

    def spread(
        self, n_replicas: np.ndarray, query_batch: tuple[int, pa.Table]
    ) -> AddressedTables:
        """Distribute a block's remote queries round-robin across its ``n_replicas[block]`` slots."""
        block, table = query_batch
        for lane, indices in group_indices_by_value(
            (np.arange(len(table)) + table["origin"].to_numpy()) % n_replicas[block]
        ):
            yield (self.first_slots[block] + lane) % self.n_slots, table.take(indices)

    def lend(
        self, n_replicas: np.ndarray, slot: int, local_tables: Iterator[pa.Table]
    ) -> AddressedTables:
        """Copy a hot block's points to the replica slots that do not already hold them."""
        for table in local_tables:
            if slot == self.first_slots[block := table["block"][0].as_py()]:
                for lane in range(self.lanes[block], n_replicas[block]):
                    yield (slot + lane) % self.n_slots, table.filter(table["is_point"])

    def answer(
        self, _: int, replicas: Sequence[pa.Table], remote_queries: Iterator[pa.Table]
    ) -> AddressedTables:
        if not replicas:
            return
        points = _filter_by_role(replicas, "is_point")
        for batch in slots.rebatch_tables(remote_queries, self.lane_queries):
            for block in pc.unique(batch["block"]):
                queries, candidates = (
                    table.filter(pc.equal(table["block"], block))
                    for table in (batch, points)
                )
                matches = self._find(queries, candidates, "origin")
                matches = matches.filter(
                    _neighbour_counts(matches) > 0
                ).combine_chunks()
                for origin, indices in group_indices_by_value(matches["origin"]):
                    yield origin, matches.drop_columns("origin").take(indices)

    def merge(
        self,
        slot: int,
        responses: Sequence[pa.Table],
        local_matches: Iterator[pa.Table],
    ) -> AddressedTables:
        """Merge local and remote matches into each query's top ``k``, one row per neighbour with its ``block``."""
        remote_matches = (
            pa.concat_tables(responses).sort_by("id") if responses else None
        )
        for matches in local_matches:
            if responses:
                ids, (first, last) = (
                    remote_matches["id"].to_numpy(),
                    matches["id"].to_numpy()[[0, -1]],
                )
                matches = pa.concat_tables(
                    [
                        matches,
                        remote_matches[
                            ids.searchsorted(first) : ids.searchsorted(last, "right")
                        ],
                    ]
                )
            query_idx = np.unique(matches["id"].to_numpy(), return_inverse=True)[
                1
            ].repeat(_neighbour_counts(matches))
            ids, block = (
                matches[name].to_numpy().repeat(_neighbour_counts(matches))
                for name in ("id", "block")
            )
            neighbour, distance = (
                _flatten_list_column(matches, name)
                for name in ("neighbour_id", "distance")
            )
            valid = np.flatnonzero((ids != neighbour) | (not self.exclude_self))
            _, top_k, _ = distances.select_top_k_matches(
                [(query_idx[valid], valid, distance[valid])], neighbour, self.k
            )
            yield slot, pa.table(
                dict(id=ids, neighbour_id=neighbour, distance=distance, block=block)
            ).take(top_k)

    def ask(self, slot: int, pairs: Iterator[pa.Table]) -> AddressedTables:
        """Yield deduplicated lookup requests for a slot's neighbours, routed to the first slot of each one's block."""
        ids_by_block = defaultdict(list)
        for table in pairs:
            for block, indices in group_indices_by_value(table["block"]):
                ids_by_block[block].append(table["neighbour_id"].to_numpy()[indices])
        for block, ids in ids_by_block.items():
            distinct_ids = pa.table({"neighbour_id": np.unique(np.concatenate(ids))})
            yield self.first_slots[block], _with_constants(distinct_ids, origin=slot)

    def place_values(self, values: pa.Table) -> AddressedTables:
        for block, block_values, _ in self.blocks.deal(values):
            yield self.first_slots[block], block_values.drop_columns(
                "cell"
            ).rename_columns({"id": "neighbour_id"})

    def _find(self, queries: pa.Table, points: pa.Table, *kept: str) -> pa.Table:
        matches = self.search_block(
            self.k + self.exclude_self, self.reach, ["block", *kept], queries, points
        )
        return matches.drop_columns("compared")

    def _bounds(self, matches: pa.Table) -> np.ndarray:
        bounds = np.full(len(matches), np.inf)
        is_full = _neighbour_counts(matches) == self.k + self.exclude_self
        bounds[is_full] = _flatten_list_column(matches, "distance")[
            np.cumsum(_neighbour_counts(matches))[is_full] - 1
        ]
        return bounds


def _filter_by_role(tables: Sequence[pa.Table], role_col: str) -> pa.Table:
    return pa.concat_tables(table.filter(table[role_col]) for table in tables).sort_by(
        "id"
    )


def _neighbour_counts(matches: pa.Table) -> np.ndarray:
    return pc.list_value_length(matches["distance"]).to_numpy()


def _flatten_list_column(table: pa.Table, list_col: str) -> np.ndarray:
    return pc.list_flatten(table[list_col]).to_numpy()


def _join_neighbour_values(
    _: int, values: Sequence[pa.Table], tables: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    """Inner join each table with ``values`` on ``neighbour_id``."""
    if not values:
        return
    lookup = pa.concat_tables(values).sort_by("neighbour_id")
    ids = lookup["neighbour_id"].to_numpy()
    lookup = lookup.drop_columns("neighbour_id")
    for table in tables:
        join_keys = table["neighbour_id"].to_numpy()
        indices = ids.searchsorted(join_keys).clip(max=len(ids) - 1)
        joined = pa.table(
            table.columns + lookup.take(indices).columns,
            table.column_names + lookup.column_names,
        )
        if len(joined := joined.filter(ids[indices] == join_keys)):
            yield joined


@dataclass(frozen=True)
class Neighbourhoods:
    """Checkpointed nearest-neighbour results, partitioned by query slot."""

    _search: _Search
    _pairs: RDD
    _requests: RDD
    pairs: DataFrame

    @classmethod
    def find(
        cls,
        layout: BlockLayout,
        points: DataFrame,
        queries: DataFrame,
        self_join: bool,
        lane_size: int,
        **settings,
    ) -> Self:
        """Find each query's nearest neighbours in ``points``. If ``self_join``, the points also act as queries."""
        spark = points.sparkSession
        query_batches = slots.to_tables(queries.select("id", "vector")).flatMap(
            layout.deal
        )
        n_lanes = -(
            -(layout.totals(query_batches) + self_join * layout.sizes) // lane_size
        )
        search = _Search(layout, n_lanes.clip(min=1), lane_size, **settings)
        shuffle = partial(slots.send, n_slots=search.n_slots)
        point_batches = slots.to_tables(points.select("cell", "id", "vector")).flatMap(
            layout.deal
        )
        routed_points = point_batches.flatMap(partial(search.place, True, self_join))
        local_tables = shuffle(routed_points).union(
            shuffle(query_batches.flatMap(partial(search.place, False, True)))
        )

        local_matches = slots.keep(
            slots.map_slots(local_tables, search.search_at_home)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            remote_queries, replicas = (
                slots.meet(local_tables, local_matches, search.visits),
                local_tables,
            )
            n_replicas = -(
                -layout.totals(remote_queries) // (VISITING_LANES_PER_SLOT * lane_size)
            )
            n_replicas = n_replicas.clip(search.lanes, search.n_slots)
            if (n_replicas > search.lanes).any():
                replicas = replicas.union(
                    shuffle(
                        slots.map_slots(local_tables, partial(search.lend, n_replicas))
                    )
                )
            responses = shuffle(
                slots.meet(
                    replicas,
                    shuffle(remote_queries.flatMap(partial(search.spread, n_replicas))),
                    search.answer,
                )
            )
            pairs = slots.keep(slots.meet(responses, local_matches, search.merge))
            get_shared_dir(spark)
            pairs.checkpoint()
            pairs.count()
        finally:
            local_matches.unpersist()
        output = slots.map_slots(
            pairs, lambda _, tables: (table.drop_columns("block") for table in tables)
        )
        return cls(
            search,
            pairs,
            shuffle(slots.map_slots(pairs, search.ask)),
            slots.to_rows(spark, output, PAIR_SCHEMA),
        )

    def join(self, values: DataFrame) -> DataFrame:
        """Join ``pairs`` with ``values`` on the neighbour's ``cell`` and ``id``, appending the non-key columns."""
        shuffle = partial(slots.send, n_slots=self._search.n_slots)
        partitioned_values = shuffle(
            slots.to_tables(values).flatMap(self._search.place_values)
        )
        responses = slots.meet(
            partitioned_values, self._requests, _join_neighbour_values
        )
        responses = shuffle(
            responses.map(
                lambda table: (table["origin"][0].as_py(), table.drop_columns("origin"))
            )
        )
        joined = slots.meet(responses, self._pairs, _join_neighbour_values).map(
            lambda table: table.drop_columns("block")
        )
        value_fields = [
            f"{name} {dtype}" for name, dtype in values.drop("cell", "id").dtypes
        ]
        return slots.to_rows(
            values.sparkSession, joined, ", ".join([PAIR_SCHEMA, *value_fields])
        )
