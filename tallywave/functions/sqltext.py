"""Helpers for quoting identifiers and literals in SQL expressions.

Projections over hundreds of columns are built as SQL strings, so the whole list reaches the JVM in
one call and a fitted encoder's expressions can be saved directly.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """Return a SQL double literal that round-trips to exactly `value`."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"{float(value)!r}D"


def is_in(value: str, codes: Iterable[float]) -> str:
    """Return a SQL predicate that tests whether the expression `value` is in `codes`."""
    literals = ", ".join(map(number, codes))
    return f"({value} IN ({literals}))" if literals else "FALSE"
