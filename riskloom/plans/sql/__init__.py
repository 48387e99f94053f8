"""Reference DuckDB SQL for the deterministic queries. The tests compare each query's result against its SQL.

Each file is named after its query. A ``{name}`` placeholder expands to the file of that name as a subquery; files
prefixed with an underscore are only used as subqueries.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = [entry.name for entry in resources.files(__name__).iterdir()]
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )


def statement(name: str) -> str:
    """Return a query's SQL with placeholders expanded. The SQL expects views named after the source tables."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{([a-z_]{4,})\}", lambda match: f"(\n{statement(match[1])})", template
    )
