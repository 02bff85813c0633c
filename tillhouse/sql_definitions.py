"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each ``<package>/sql/<name>.sql`` defines one result as simply as possible, without optimising for
scale. The tests compare the Spark queries against these definitions.

A file may select from another definition by name. A ``{name}`` placeholder does the same, but
evaluates that definition over the ``raw_orders`` and ``raw_order_items`` the file itself provides.
"""

import re
from collections.abc import Collection
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
RAW_RELATIONS = ("raw_orders", "raw_order_items")


def sql_definition(name: str, existing_relations: Collection[str] = ()) -> str:
    """Build a definition's SQL, with a CTE for each dependency not in ``existing_relations``."""
    dependencies = [
        dep for dep in _resolve_dependencies(name) if dep not in existing_relations
    ]
    if not dependencies:
        return _render_sql(name)
    ctes = ",\n".join(f"{dep} AS (\n{_render_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_render_sql(name)})"


def _read_sql(name: str) -> str:
    return SQL_FILES[name].read_text(encoding="utf-8")


def _render_sql(name: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({sql_definition(match[1], RAW_RELATIONS)})",
        _read_sql(name),
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    dependencies = []
    for relation in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql(name)):
        if relation in SQL_FILES:
            dependencies += [*_resolve_dependencies(relation), relation]
    return list(dict.fromkeys(dependencies))
