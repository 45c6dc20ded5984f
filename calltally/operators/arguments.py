"""Argument checks, so that a mistake is reported before any job starts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

#: One column name, or several.
Names = str | Sequence[str]


def to_name_list(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def require_columns(
    rows: DataFrame, names: Iterable[str], label: str = "The DataFrame"
) -> None:
    present = rows.columns
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{label} lacks the column(s) {missing}; it has {present}.")


def require_positive(name: str, value: int) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive whole number, not {value!r}.")
