"""Header rules for column names.

Two rules exist.  The snake rule strips surrounding whitespace, lower-cases and
turns each remaining space into ``_`` (``' Monto Deuda '`` gives ``monto_deuda``).
The lower rule only strips and lower-cases, keeping inner spaces
(``monto deuda``).  Both raise when two columns collide after renaming, since a
silent collision would make one column unreachable.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame


def snake_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def lower_name(name: str) -> str:
    return name.strip().lower()


def _renamed(columns: list[str], rule) -> list[str]:
    new = [rule(c) for c in columns]
    seen: dict[str, list[str]] = defaultdict(list)
    for old, n in zip(columns, new):
        seen[n].append(old)
    clashes = {n: olds for n, olds in seen.items() if len(olds) > 1}
    if clashes:
        detail = "; ".join(f"{olds} -> {n!r}" for n, olds in clashes.items())
        raise ValueError(f"column names collide after renaming: {detail}")
    return new


def normalize_names(df: DataFrame) -> DataFrame:
    """Apply the snake rule to every column name in one projection."""
    return df.toDF(*_renamed(df.columns, snake_name))


def lowercase_names(df: DataFrame) -> DataFrame:
    """Apply the lower rule to every column name in one projection."""
    return df.toDF(*_renamed(df.columns, lower_name))
