"""Look up the built-in queries in :mod:`riskloom.plans` by name and run them as jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from difflib import get_close_matches

from pyspark.sql import DataFrame, SparkSession

from riskloom import plans
from riskloom.sources.runs import new_run

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the :mod:`riskloom.plans` modules, keyed by name and in module order."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if not module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    """Return the named query, or raise a ``ValueError`` that suggests similar names."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; similar ones: {get_close_matches(name, queries, cutoff=0)}"
        )
    return queries[name]


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a built-in query on a data directory and write the result as a table."""
    query = find_query(name)
    with new_run(spark, output) as run:
        return run.write_table(name, query(spark, data_dir))
