"""Helpers for rendering Python values and column names as SQL."""

from collections.abc import Iterable


def literal(value: str | int | float | bool | None) -> str:
    """Render ``value`` as a SQL literal. Floats become doubles rather than decimals, and strings are escaped."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"({float(value)!r}D)" if isinstance(value, float) else str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Render comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(expression: str, name: str) -> str:
    """Alias an expensive expression behind a predicate pushdown barrier.

    With a plain alias, Spark would re-evaluate the expression in every filter that it pushes past the projection.
    """
    return f"explode(array({expression})) AS {name}"


def matching_labels(conditions: dict[str, str]) -> str:
    """Return a sorted array of the labels whose condition is true."""
    labels = ", ".join(
        f"IF({conditions[label]}, {literal(label)}, NULL)"
        for label in sorted(conditions)
    )
    return f"array_except(array({labels}), array(CAST(NULL AS string)))"
