"""List and load saved models from a training job's output or from a pair of exported tree tables."""

import math
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from riskloom.models.classifiers import BoostedTrees
from riskloom.models.ensemble import SCORERS, load_scorer
from riskloom.models.isolation import IsolationForest
from riskloom.models.pipeline import Scorer, ScoringPipeline
from riskloom.models.trees import LEAF, Tree
from riskloom.operators.scaling import Scaler
from riskloom.runtime import run_concurrently
from riskloom.sources import files
from riskloom.sources.runs import get_latest_run
from riskloom.sources.tables import read_table, table_path

# Expected path length assumed by exported isolation forests, based on a sample size of 256 rows.
EXPORTED_PATH_LENGTH = 10.244771


def list_saved_models(spark: SparkSession, store: str) -> list[str]:
    """Return the names of the models in a store. The store must exist."""
    if _is_exported(spark, store):
        return (
            read_table(spark, store, "saved_models")
            .select("model_name")
            .toArrow()["model_name"]
            .to_pylist()
        )
    manifests = files.find(
        spark, get_latest_run(spark, store).folder, f"models/*/{{{','.join(SCORERS)}}}"
    )
    return [path.split("/")[-2] for path in manifests]


def load_pipelines(
    spark: SparkSession, store: str, names: Collection[str] | None = None
) -> dict[str, Scorer]:
    """Load the named models, by default all. A missing store, or an unknown or damaged model, is an error."""
    if _is_exported(spark, store):
        return _load_exported(spark, store, names)
    run = get_latest_run(spark, store)
    names = _select_model_names(names, list_saved_models(spark, run.folder))
    loaders = [
        partial(load_scorer, spark, run.path(f"models/{name}")) for name in names
    ]
    return dict(zip(names, run_concurrently(spark, loaders)))


def _is_exported(spark: SparkSession, store: str) -> bool:
    return files.exists(
        spark, table_path(files.require_path(spark, store), "saved_models")
    )


def _select_model_names(
    names: Collection[str] | None, saved_names: Sequence[str]
) -> list[str]:
    if not saved_names:
        raise FileNotFoundError("the model store holds no models")
    if unknown := [name for name in names or () if name not in saved_names]:
        raise ValueError(
            f"unknown models {unknown}; the store holds {sorted(saved_names)}"
        )
    return sorted(names or saved_names)


def _load_exported(
    spark: SparkSession, store: str, names: Collection[str] | None
) -> dict[str, ScoringPipeline]:
    """Load pipelines from ``saved_models`` (scalers and score ranges) and ``saved_trees`` (one row per tree)."""
    tables = [
        read_table(spark, store, name) for name in ("saved_models", "saved_trees")
    ]
    names = _select_model_names(
        names, tables[0].select("model_name").toArrow()["model_name"].to_pylist()
    )
    readers = [table.filter(col("model_name").isin(names)).toArrow for table in tables]
    models, trees = (
        arrow_table.to_pylist() for arrow_table in run_concurrently(spark, readers)
    )
    by_name = {model["model_name"]: model for model in models}
    trees.sort(key=lambda tree: tree["tree_no"])
    pipelines = {}
    for name in names:
        try:
            pipelines[name] = _exported_pipeline(
                by_name[name], [t["nodes"] for t in trees if t["model_name"] == name]
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ValueError(f"damaged model {name} in {store}: {error!r}") from error
    return pipelines


def _exported_pipeline(
    model_row: dict, node_lists: Sequence[Sequence[dict]]
) -> ScoringPipeline:
    scaler = Scaler(
        *(
            [entry[key] for entry in model_row["scaler"]]
            for key in ("feature", "center", "spread")
        )
    )
    if (
        not node_lists
        or min(scaler.spreads) <= 0
        or not all(map(math.isfinite, scaler.centres + scaler.spreads))
    ):
        raise ValueError("a model needs trees, finite centres and positive spreads")
    trees = [_from_heap(nodes, scaler.columns) for nodes in node_lists]
    low = model_row["score_min"]
    high = model_row["score_max"]
    models_by_name = {
        "boosted_trees": BoostedTrees(trees),
        "isolation_forest": IsolationForest(
            trees, EXPORTED_PATH_LENGTH, cutoff=(low + high) / 2, low=low, high=high
        ),
    }
    return ScoringPipeline(scaler, models_by_name[model_row["model_name"]])


def _from_heap(nodes: Sequence[dict], feature_names: Sequence[str]) -> Tree:
    """Flatten a heap-indexed tree, where node 1 is the root and node n has children 2n and 2n + 1."""
    nodes_by_id = {node["node_no"]: node for node in nodes}
    bfs_order, flat_nodes = [1], []
    while len(flat_nodes) < len(bfs_order):
        node = nodes_by_id[bfs_order[len(flat_nodes)]]
        if not math.isfinite(node["node_value"]):
            raise ValueError(f"node {node['node_no']} has no finite value")
        if node["is_leaf"]:
            flat_nodes.append((LEAF, node["node_value"], 0))
        else:
            flat_nodes.append(
                (
                    feature_names.index(node["feature"]),
                    node["node_value"],
                    len(bfs_order),
                )
            )
            bfs_order += [2 * node["node_no"], 2 * node["node_no"] + 1]
    return Tree(*zip(*flat_nodes))
