"""Helpers for building aliased columns from SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may come from a file header and contain any character."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(base_name: str, columns: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with `columns`, ignoring case."""
    existing_names = {column.lower() for column in columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword: `n_rows="count(*)"` becomes `count(*) AS n_rows`."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def first_match(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression returning the name of the first true condition, or null if none."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {cases} END"
