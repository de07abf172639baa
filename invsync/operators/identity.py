"""Ids of rows that a sync adds to a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# New ids have this bit set, so they never meet the ids that a database counted up.
NEW_ID_BIT = 1 << 62


def new_id(resource: str | Column, *keys: str | Column) -> Column:
    """An id that depends on the resource and the natural key alone.

    Parents and children can compute it apart from each other, and a repeated
    or restarted run gives the same row the same id.
    """
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.xxhash64(F.lit(resource), *parts, *[p.isNull() for p in parts])
    return digest.bitwiseAND(F.lit(NEW_ID_BIT - 1)).bitwiseOR(F.lit(NEW_ID_BIT))


def with_ids(table: DataFrame, resource: str, *keys: str) -> DataFrame:
    """The table with an id for every row that lacks one."""
    return table.withColumn("id", F.coalesce("id", new_id(resource, *keys)))
