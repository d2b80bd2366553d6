"""Independent DuckDB SQL implementations of the queries, used to cross-check results.

``<query>.sql`` is one statement over views named after the tables. Statements share fragments:
a ``${name}`` placeholder expands to the contents of ``<name>.sql`` here or in ``steps/``.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Return a SQL statement with its placeholders expanded recursively."""
    folder = files(__name__) if name in names() else files(__name__) / "steps"
    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"\n{render_statement(match[1])}\n", template
    ).strip()
