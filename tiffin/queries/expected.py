"""Expected query results, defined independently as DuckDB reference SQL over the same tables.

``sql/<query>.sql`` defines one query, omitting columns with no exact expected value, such as generated
keys and estimates. A statement may read the views in ``sql/shared`` and call the macros in
``sql/macros`` as ``@name(first, second)``; the arguments replace the placeholders ``$1`` and ``$2``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def expected_sql(query_name: str) -> str:
    """Return the executable reference SQL for a query."""
    return build_standalone_sql(_read(query_name))


def build_standalone_sql(sql: str) -> str:
    """Expand the macros in a statement and prepend the shared views it depends on as CTEs."""
    body, views = _expand_macros(sql), {}
    _collect_views(body, views)
    ctes = ",\n".join(
        f"{name} AS (\n{definition}\n)" for name, definition in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)" if views else body


def _expand_macros(sql: str) -> str:
    def expand_call(call: re.Match) -> str:
        args = [arg.strip() for arg in call[2].split(",")]
        return _expand_macros(
            re.sub(
                r"\$(\d)",
                lambda placeholder: args[int(placeholder[1]) - 1],
                _read(f"macros/{call[1]}"),
            )
        )

    return re.sub(r"@(\w+)\(([^()]*)\)", expand_call, sql)


def _collect_views(sql: str, views: dict[str, str]) -> None:
    """Recursively add the shared views referenced by ``sql`` to ``views``, in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name not in views and (_SQL_DIR / "shared" / f"{name}.sql").exists():
            definition = _expand_macros(_read(f"shared/{name}"))
            _collect_views(definition, views)
            views[name] = definition


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
