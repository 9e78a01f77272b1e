"""Helpers that put column names and Python values into SQL text safely."""

import re
from collections.abc import Iterable
from datetime import datetime


def quoted(name: str) -> str:
    """A column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Column names as a comma-separated list of identifiers."""
    return ", ".join(map(quoted, names))


def struct_of(names: Iterable[str]) -> str:
    """A struct of the columns. Structs compare field by field; null is lowest and equals null."""
    return f"struct({column_list(names)})"


def literal(value: str | float | datetime | None) -> str:
    """A string, a double, a zoneless time or null as an SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(
                f"times are zoneless and mean UTC, but got {value.isoformat()}"
            )
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    # An unescaped ${name} would be replaced with the setting of that name.
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Whether the expression is one of the values; false, not null, for a null expression."""
    choices = ", ".join(map(literal, values))
    return f"coalesce({expression} IN ({choices}), false)" if choices else "false"


def all_of(conditions: Iterable[str]) -> str:
    """The conjunction of the conditions; true if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def any_of(conditions: Iterable[str]) -> str:
    """The disjunction of the conditions; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """The value of the first (condition, value) branch that holds."""
    cases = " ".join(f"WHEN {condition} THEN {value}" for condition, value in branches)
    return f"CASE {cases} ELSE {otherwise} END" if cases else otherwise


def unpivot(names: Iterable[str], rows: Iterable[Iterable[str]]) -> str:
    """A generator that turns each input row into one row per tuple of expressions."""
    tuples = [", ".join(row) for row in rows]
    return f"stack({len(tuples)}, {', '.join(tuples)}) AS ({column_list(names)})"
