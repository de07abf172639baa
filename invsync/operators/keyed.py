"""Keyed choices that stand in for the sequential effects of a row-by-row sync.

Upserting one key several times in input order leaves the last write standing;
the operators here compute that net effect set-wise.  None of them uses a
window partitioned by the business key: a hot key (a constant role, an
``Unknown`` site) would put all of its rows into one task.  Instead a partial
aggregate reduces each key to its winner map-side, and the winner is joined
back, where adaptive execution splits a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def flag_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str = "is_last"
) -> DataFrame:
    """Add ``flag``: true for the last row of each key in ``order``.

    Null key parts compare equal, so rows with a null part still form one key.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    last = df.groupBy(*keys).agg(F.max(order_struct).alias("_last"))
    last = last.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_last")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(last[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(last, cond, "left")
    return joined.withColumn(flag, F.coalesce(order_struct == F.col("_last"), F.lit(False))).drop(
        "_last", *[f"_k_{k}" for k in keys]
    )


def flag_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str = "is_first"
) -> DataFrame:
    """Add ``flag``: true for the first row of each key in ``order``."""
    order_struct = F.struct(*[F.col(c) for c in order])
    first = df.groupBy(*keys).agg(F.min(order_struct).alias("_first"))
    first = first.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(first[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(first, cond, "left")
    return joined.withColumn(flag, F.coalesce(order_struct == F.col("_first"), F.lit(False))).drop(
        "_first", *[f"_k_{k}" for k in keys]
    )


def number_repeats(df: DataFrame, flag: str = "repeat") -> DataFrame:
    """Number fully equal rows from 0, so that an order can tell them apart.

    Equal rows are counted map-side and laid out again from their count.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1)).alias(flag))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the last in ``order`` (a partial aggregate, no window)."""
    order_struct = F.struct(*[F.col(c) for c in order])
    others = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), order_struct).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first in ``order``."""
    order_struct = F.struct(*[F.col(c) for c in order])
    others = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*[F.col(c) for c in others]), order_struct).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*")


def stored_by_key(stored: DataFrame, keys: Sequence[str], values: Sequence[str], id_col: str = "id") -> DataFrame:
    """Stored rows reduced to one row per natural key.

    ``matches`` counts the stored rows of the key; ``stored_id`` is the smallest
    id; each value column is the stored value, meaningful when ``matches`` is 1.
    Rows with a null key part can never be matched and are left out.
    """
    live = stored
    for k in keys:
        live = live.where(F.col(k).isNotNull())
    aggs = [F.count(F.lit(1)).alias("matches"), F.min(id_col).alias("stored_id")]
    aggs += [F.max_by(F.col(v), F.col(id_col)).alias(f"stored_{v}") for v in values]
    return live.groupBy(*keys).agg(*aggs)


def own_key_unless(present: Column, key: Column, *order: str) -> Column:
    """``key`` as text where ``present``, else a text that no key and no other row has.

    Rows that need no partner in an outer join would otherwise share the null key and
    meet in one task.
    """
    return F.when(present, key.cast("string")).otherwise(F.concat(F.lit("\0"), F.to_json(F.struct(*order))))
