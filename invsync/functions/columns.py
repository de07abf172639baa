"""Small column helpers shared by every module."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def order_key(*names: str) -> Column:
    """Struct used with ``max_by`` / ``min_by`` to pick a row by input order."""
    return F.struct(*[F.col(n) for n in names])


def null_str() -> Column:
    return F.lit(None).cast("string")


def sorted_text(c) -> Column:
    """Arrays and maps rendered as a stable, sorted text (for comparisons)."""
    return F.to_json(F.array_sort(as_col(c)))
