"""Executable specifications: an independent DuckDB SQL reference implementation of each query.

Each specification is a ``{name}.sql`` file next to the query's code. It selects from the input
tables and from the specifications listed in its ``-- uses:`` lines. The library never runs them;
the tests compare every query's output with that of its specification.
"""

import re
from functools import cache
from pathlib import Path


def list_spec_names() -> list[str]:
    """Return the names of all specifications, including shared dependencies."""
    return sorted(_find_spec_files())


def build_spec_sql(name: str) -> str:
    """Build a single SQL statement for a specification, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{spec_name} AS (\n{_read_spec(spec_name)})"
        for spec_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _read_spec(name: str) -> str:
    return _find_spec_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the specification's transitive dependencies in topological order, followed by ``name``."""
    uses = " ".join(
        re.findall(r"^-- uses: (.*)$", _read_spec(name), flags=re.MULTILINE)
    )
    dependencies = [
        dep
        for direct_dep in re.findall(r"\w+", uses)
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))
