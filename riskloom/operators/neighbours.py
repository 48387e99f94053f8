"""Nearest-neighbour search by Euclidean distance, without comparing all pairs.

The space is partitioned into Voronoi cells around k-means centres (Lu et al. 2012). Oversized cells are split
recursively, so cells stay small regardless of the number of points. A query first searches its home cell, which gives
an upper bound on the distance to its k-th neighbour. It then probes only the cells whose boundary lies within that
bound, and prunes the points within each cell using the triangle inequality. Pruning never drops a true neighbour, so
the result is exact unless the caller lowers ``reach``.

Points have a unique bigint ``id`` and a ``vector``. A visit is a query routed to a cell. To handle skew, each cell's
points are salted into blocks and its visits into lanes. A task processes one block and one lane, both of bounded size,
so a hot cell or a large group of duplicates produces more tasks rather than larger ones.

Every visit shuffles a vector, so large tables use large cells, which each task partitions further locally.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    pmod,
    posexplode,
    row_number,
    sort_array,
    xxhash64,
)

from riskloom.functions import distances
from riskloom.functions.vectors import to_list_array, to_matrix
from riskloom.operators.neighbourhoods import BlockLayout, Neighbourhoods
from riskloom.operators.sampling import SEED, draw, uniform
from riskloom.runtime import (
    broadcast_if_small,
    run_concurrently,
    prepare_lookup,
    materialize,
    ship_package_for,
    get_shuffle_partitions,
)
from riskloom.sources import files

POINTS_PER_CELL = 50_000
MAX_BLOCK_POINTS = 200_000
MAX_LANE_QUERIES = 200_000
# Blocks above this size are partitioned locally before being searched.
MAX_UNSPLIT_POINTS = 4096
# Blocks up to this size are searched exactly, regardless of reach.
MAX_EXACT_POINTS = 12_000
MAX_PARTS = 1024
MAX_SPLIT_DEPTH = 6
SAMPLED_PER_CENTRE = 64

EXACT = 1.0
# In high dimensions, only a small component of the offset to a neighbour is usually perpendicular to a cell boundary.
# Probing only the cells whose boundary is within this fraction of the bound therefore finds nearly all neighbours.
NEAR_EXACT = 0.3
# Floating-point tolerance, so that points exactly on the radius are included.
RADIUS_SLACK = 1 + 1e-9

VISIT_COLUMNS = {
    "id": "bigint",
    "vector": "array<double>",
    "bound": "double",
    "home": "bigint",
    "cell": "bigint",
}
VISIT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in VISIT_COLUMNS.items())
CELL_SCHEMA = "cell bigint, id bigint, vector array<double>"
SEARCH_RESULT_SCHEMA = (
    "id bigint, neighbour_id array<bigint>, distance array<double>, compared bigint"
)


class _Cells(NamedTuple):
    """Vectors (points or subcell centres) keyed by ``cell``, with the ``count`` of vectors per cell."""

    rows: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> "_Cells":
        rows = materialize(rows)
        return cls(rows, materialize(rows.groupBy("cell").count()))

    def save(self, folder: str) -> None:
        self.rows.select("cell", "id", "vector").sortWithinPartitions(
            "cell"
        ).write.parquet(f"{folder}/vectors")
        self.sizes.write.parquet(f"{folder}/sizes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "_Cells":
        tables = {
            f"{folder}/vectors": CELL_SCHEMA,
            f"{folder}/sizes": "cell bigint, count bigint",
        }
        return cls(
            *[
                spark.read.schema(schema).parquet(files.require_path(spark, path))
                for path, schema in tables.items()
            ]
        )

    def meet(
        self, visits: DataFrame, block_size: int, kernel: Callable, schema: str
    ) -> DataFrame:
        """Cogroup visits with vectors and apply ``kernel`` to every (lane, block) pair in each cell."""
        lanes = visits.groupBy("cell").agg(
            ceil(count("*") / MAX_LANE_QUERIES).alias("lanes")
        )
        salt_counts = materialize(
            lanes.join(
                self.sizes.selectExpr("cell", f"ceil(count / {block_size}) AS blocks"),
                "cell",
            )
        )
        n_groups = salt_counts.selectExpr("sum(lanes * blocks)").first()[0] or 1
        n_tasks = min(n_groups, 2 * get_shuffle_partitions(visits.sparkSession))
        salt_counts = broadcast_if_small(salt_counts)

        def salt_and_group(
            rows: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salt = pmod(draw(salt_col, SEED, "id"), col(f"{salt_col}s"))
            rows = rows.join(salt_counts, "cell").withColumn(salt_col, salt)
            rows = rows.withColumn(
                replica_col, explode(expr(f"sequence(0, {replica_col}s - 1)"))
            )
            # Both sides share lineage, so assign new attribute IDs to avoid ambiguous column references.
            return (
                rows.toDF(*rows.columns)
                .repartition(n_tasks, "cell", "block", "lane")
                .groupBy("cell", "block", "lane")
            )

        cogrouped = salt_and_group(visits, "lane", "block").cogroup(
            salt_and_group(self.rows, "block", "lane")
        )
        return cogrouped.applyInArrow(
            ship_package_for(lambda lane, block: kernel(lane, block)), schema
        )


def _schema(columns: Iterable[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)


def _as_visits(points: DataFrame, bound: str = "double('inf')") -> DataFrame:
    """Convert points to visits to the root cell (cell 0), which covers the whole space."""
    return points.selectExpr(
        "id", "vector", f"{bound} AS bound", "0L AS home", "0L AS cell"
    )


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector, as no others can be neighbours. Rare vectors are not shuffled."""
    hashed = points.select("id", "vector", xxhash64("vector").alias("content"))
    frequent_hashes = prepare_lookup(
        hashed.groupBy("content").count().filter(col("count") > k + 1).select("content")
    )
    copy_no = row_number().over(Window.partitionBy("content", "vector").orderBy("id"))
    numbered = hashed.join(frequent_hashes, "content", "left_semi").withColumn(
        "copy_no", copy_no
    )
    capped = numbered.filter(col("copy_no") <= k + 1).drop("copy_no")
    return hashed.join(frequent_hashes, "content", "left_anti").unionByName(capped)


def _split_cell(sample: pa.Table) -> pa.Table:
    """Fit subcell centres to a cell's sample. Each centre's ``id`` is the cell id of its subcell."""
    cell, n_subcells, first_id = (
        sample[name][0].as_py() for name in ("cell", "parts", "first_part")
    )
    centres = distances.estimate_centroids(
        to_matrix(sample.sort_by("draw")["vector"]), n_subcells
    )
    subcell_ids = first_id + np.arange(len(centres))
    vectors = to_list_array(centres.ravel(), np.full(*centres.shape))
    return pa.table(
        {"cell": np.full(len(centres), cell), "id": subcell_ids, "vector": vectors}
    )


def _fit_subcell_centres(
    points: DataFrame, oversized: DataFrame, points_per_cell: int, seed: int
) -> DataFrame:
    parts_expr = f"least(ceil(count / {points_per_cell}), {MAX_PARTS}) AS parts"
    split_plan = broadcast_if_small(
        oversized.selectExpr("*", parts_expr, f"cell * {MAX_PARTS} + 1 AS first_part")
    )
    return (
        points.join(split_plan, "cell")
        .withColumn("draw", uniform("centres", seed, "id"))
        .filter(f"draw * count < {SAMPLED_PER_CENTRE} * parts")
        .groupBy("cell")
        .applyInArrow(ship_package_for(_split_cell), CELL_SCHEMA)
    )


def _route_to_subcells(
    reach: float | None, visits: pa.Table, centres: pa.Table
) -> pa.Table:
    """Route each visit to the subcells within ``reach * bound``, or to the nearest one if ``reach`` is ``None``."""
    visits = visits.select(list(VISIT_COLUMNS))
    if not len(visits):
        return visits
    vectors = to_matrix(visits["vector"])
    centroids = to_matrix(centres["vector"])
    if reach is None:
        visit_idx = np.arange(len(visits))
        subcell_idx = distances.find_nearest_centroid(centroids, vectors)
    else:
        visit_idx, subcell_idx = distances.find_candidate_cells(
            centroids, vectors, reach * visits["bound"].to_numpy()
        )
    return (
        visits.drop_columns("cell")
        .take(visit_idx)
        .append_column("cell", centres["id"].take(subcell_idx))
    )


def _route_batches_from_root(
    centres: pa.Table, reach: float | None, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        yield from _route_to_subcells(reach, pa.table(batch), centres).to_batches()


def _route_from_root(
    visits: DataFrame, top_centres: pa.Table, reach: float | None
) -> DataFrame:
    return visits.mapInArrow(
        partial(ship_package_for(_route_batches_from_root), top_centres, reach),
        VISIT_SCHEMA,
    )


def _descend(visits: DataFrame, centres: _Cells, reach: float | None) -> DataFrame:
    """Route visits in split cells down to their subcells, leaving all other visits unchanged."""
    leaf_visits = visits.join(broadcast_if_small(centres.sizes), "cell", "left_anti")
    return centres.meet(
        visits, MAX_PARTS, partial(_route_to_subcells, reach), VISIT_SCHEMA
    ).unionByName(leaf_visits)


def _search_block(
    k: int, reach: float, kept: Sequence[str], visits: pa.Table, block: pa.Table
) -> pa.Table:
    ids, dists, (counts, compared) = (
        np.empty(0, np.int64),
        np.empty(0),
        np.zeros((2, len(visits)), np.int64),
    )
    if len(visits) and len(block):
        block = block.sort_by("id")
        points = to_matrix(block["vector"]), block["id"].to_numpy()
        queries = to_matrix(visits["vector"]), visits["bound"].to_numpy()
        if len(block) <= MAX_UNSPLIT_POINTS:
            ids, dists, counts, compared = distances.find_nearest_neighbours(
                *points, *queries, k
            )
        else:
            reach = reach if len(block) > MAX_EXACT_POINTS else EXACT
            ids, dists, counts, compared = (
                distances.find_nearest_neighbours_partitioned(
                    *points, *queries, k, reach
                )
            )
    nearest = {
        "neighbour_id": to_list_array(ids, counts),
        "distance": to_list_array(dists, counts),
    }
    return pa.table(
        {"id": visits["id"], **nearest, "compared": compared}
        | {name: visits[name] for name in kept}
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of points, partitioned into cells, for ``k``-nearest-neighbour search.

    The top-level centres (at most :data:`MAX_PARTS`) are sent in the task closure. Deeper levels are DataFrames.
    """

    points: _Cells
    top_centres: pa.Table | None
    further_centres: Sequence[_Cells]
    k: int
    block_points: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        k: int,
        points_per_cell: int = POINTS_PER_CELL,
        block_points: int = MAX_BLOCK_POINTS,
    ) -> Self:
        """Build an index over ``points``.

        Small tables use smaller cells, so they follow the same search path as large ones. Centres are fitted on
        bounded samples. They affect the number of comparisons, but never the result of an exact search.
        """
        cells = _Cells.of(_as_visits(_limit_duplicate_vectors(points, k)))
        n_points = cells.sizes.agg(F.sum("count")).first()[0] or 1
        top_centres = None
        sublevels = []
        points_per_cell = min(points_per_cell, math.ceil(10 * math.sqrt(n_points)))
        for depth in range(MAX_SPLIT_DEPTH):
            oversized = cells.sizes.filter(
                col("count") > max(block_points if depth else 0, points_per_cell)
            )
            if oversized.isEmpty():
                break
            centres = _fit_subcell_centres(
                cells.rows, oversized, points_per_cell, SEED + depth
            )
            if top_centres is None:
                top_centres = centres.toArrow()
                cells = _Cells.of(_route_from_root(cells.rows, top_centres, None))
            else:
                sublevels.append(_Cells.of(centres))
                cells = _Cells.of(_descend(cells.rows, sublevels[-1], None))
        return cls(cells, top_centres, sublevels, k, block_points)

    def including(self, points: DataFrame) -> Self:
        """Return a copy of the index with ``points`` added to its existing cells. Their ids must be new."""
        added = self._route(_as_visits(_limit_duplicate_vectors(points, self.k)), None)
        return replace(
            self,
            points=_Cells.of(
                self.points.rows.unionByName(added, allowMissingColumns=True)
            ),
        )

    def save(self, folder: str) -> None:
        """Write the cells and the centres of every level to a new ``folder``."""
        spark = self.points.rows.sparkSession
        levels = [self.points, *self.further_centres]
        run_concurrently(
            spark,
            [
                partial(cells.save, f"{folder}/cells-{i}")
                for i, cells in enumerate(levels)
            ],
        )
        top_centres = None if self.top_centres is None else self.top_centres.to_pydict()
        metadata = {
            "levels": len(levels),
            "k": self.k,
            "block_points": self.block_points,
        }
        files.write_json(
            spark, f"{folder}/index.json", metadata | {"top_centres": top_centres}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by :meth:`save` without triggering a Spark job."""
        metadata = files.read_json(spark, f"{folder}/index.json")
        points, *sublevels = [
            _Cells.load(spark, f"{folder}/cells-{i}") for i in range(metadata["levels"])
        ]
        top_centres = metadata["top_centres"] and pa.table(metadata["top_centres"])
        return cls(
            points, top_centres, sublevels, metadata["k"], metadata["block_points"]
        )

    def search(
        self, queries: DataFrame, reach: float = EXACT, exclude_self: bool = True
    ) -> DataFrame:
        """Return ``neighbour_id`` and the exact ``distance`` for each query ``id`` and 1-based ``neighbour_rank``.

        Ties are broken by the smaller id. With ``exclude_self``, the point with the query's own id is excluded.

        If the queries have a ``radius`` column, this is a range join: only points within the radius match, so there
        may be fewer than ``k``, and the search takes one pass instead of two.
        """
        ranked = self._nearest(queries, reach, exclude_self).select(
            "id", posexplode("nearest")
        )
        return ranked.selectExpr(
            "id", "pos + 1 AS neighbour_rank", "col.neighbour_id", "col.distance"
        )

    def search_by_cell(
        self,
        queries: DataFrame,
        reach: float = EXACT,
        exclude_self: bool = True,
        has_points: bool = False,
    ) -> Neighbourhoods:
        """Find the same neighbours as :meth:`search` and store them by each query's home cell.

        Set ``has_points`` if ``queries`` contains every indexed point, to avoid shuffling those points again.
        """
        if has_points:
            unindexed_ids = queries.select("id").join(
                self.points.rows.select("id"), "id", "left_anti"
            )
            queries = queries.join(prepare_lookup(unindexed_ids), "id", "left_semi")
        centres = [] if self.top_centres is None else [self.top_centres]
        centres += [level.rows.toArrow() for level in self.further_centres]
        layout = BlockLayout.of(
            centres, dict(self.points.sizes.collect()), self.block_points
        )
        settings = {
            "search_block": _search_block,
            "k": self.k,
            "reach": reach,
            "exclude_self": exclude_self,
        }
        return Neighbourhoods.find(
            layout, self.points.rows, queries, has_points, MAX_LANE_QUERIES, **settings
        )

    def join_neighbours(
        self, neighbourhoods: Neighbourhoods, values: DataFrame
    ) -> DataFrame:
        """Join ``values`` to :meth:`search_by_cell` results on neighbour id, giving one row per query and neighbour.

        Values are sent to the cells that reference them, which avoids shuffling the query-neighbour pairs.
        """
        return neighbourhoods.join(
            self.points.rows.select("cell", "id").join(values, "id")
        )

    def _nearest(
        self, queries: DataFrame, reach: float, exclude_self: bool
    ) -> DataFrame:
        """Return ``nearest`` for each query: a sorted array of (``distance``, ``neighbour_id``) structs."""
        candidates = (
            self._candidates(queries, reach, self.k + exclude_self)
            .filter("size(distance) > 0")
            .repartition("id")
        )
        neighbours = flatten(collect_list(arrays_zip("distance", "neighbour_id")))
        if exclude_self:
            neighbours = F.filter(neighbours, lambda x: x["neighbour_id"] != col("id"))
        return candidates.groupBy("id").agg(
            F.slice(sort_array(neighbours), 1, self.k).alias("nearest")
        )

    def comparisons(self, queries: DataFrame, reach: float = EXACT) -> int:
        """Count the distances :meth:`search` computes within cells, as a measure of pruning effectiveness."""
        return (
            self._candidates(queries, reach, self.k + 1)
            .agg(F.sum("compared"))
            .first()[0]
            or 0
        )

    def _candidates(
        self, queries: DataFrame, reach: float, n_neighbours: int
    ) -> DataFrame:
        if "radius" in queries.columns:
            visits = _as_visits(queries, f"radius * {RADIUS_SLACK}D")
            return self._search_cells(self._route(visits, reach), n_neighbours, reach)
        home_visits = self._route(_as_visits(queries), None)
        if self.top_centres is None:
            return self._search_cells(home_visits, n_neighbours, reach)
        home_results = materialize(
            self._search_cells(
                home_visits, n_neighbours, reach, block="bigint", vector="array<double>"
            )
        )
        bound = f"coalesce(get(distance, {n_neighbours - 1}), double('inf')) AS bound"
        bounded_visits = home_results.filter("block = 0").selectExpr(
            "id", "vector", bound, "cell AS home", "0L AS cell"
        )
        nearby_results = self._search_cells(
            self._route(bounded_visits, reach, are_stored=True), n_neighbours, reach
        )
        return home_results.select(nearby_results.columns).union(nearby_results)

    def _route(
        self, visits: DataFrame, reach: float | None, are_stored: bool = False
    ) -> DataFrame:
        """Route visits through every index level, skipping the ``home`` cell they have already searched.

        Set ``are_stored`` if the input is materialized. The top-level fan-out is then recomputed on each read.
        """
        if self.top_centres is None:
            return materialize(visits)
        visits = _route_from_root(visits, self.top_centres, reach).filter(
            "cell != home"
        )
        visits = visits if are_stored else materialize(visits)
        for centres in self.further_centres:
            visits = materialize(
                _descend(visits, centres, reach).filter("cell != home")
            )
        return visits

    def _search_cells(
        self, visits: DataFrame, n_neighbours: int, reach: float, **kept: str
    ) -> DataFrame:
        """Return candidates per visit and block, passing through ``cell`` and the ``kept`` columns (name=type)."""
        kept = {"cell": "bigint"} | kept
        kernel = partial(_search_block, n_neighbours, reach, list(kept))
        return self.points.meet(
            visits,
            self.block_points,
            kernel,
            f"{SEARCH_RESULT_SCHEMA}, {_schema(kept.items())}",
        )


def as_points(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Convert ``rows`` to points, with ``key`` as the ``id`` and ``columns`` assembled into the ``vector``."""
    return rows.select(
        col(key).cast("bigint").alias("id"),
        array(*columns).cast("array<double>").alias("vector"),
    )


def nearest_neighbours(points: DataFrame, k: int, reach: float = EXACT) -> DataFrame:
    """Return the ``k`` nearest other points for each point, or all others if there are fewer than ``k``."""
    points = materialize(points)
    return NeighbourIndex.build(points, k).search(points, reach)
