"""Keyed merge of desired rows into a stored table, with one outcome per row.

Semantics of an upsert by natural key:

* a row whose key has a null or blank part is an ``error`` (``missing_key``)
  and is never written;
* rows repeating a key collapse to the last in input order, the others are
  ``skipped`` (``superseded``);
* a key matching two or more stored rows is an ``error`` (``ambiguous``) and
  nothing is written for it;
* no stored match is ``created``; a supplied (non-null) field that differs
  from the stored value is ``updated``; otherwise ``noop``.

Null desired values are "not supplied" and never overwrite.  A preview uses
the same plan with ``would_`` labels and writes nothing.

Scale: the stored table is reduced to one row per key by a partial aggregate
before the join, so the join has at most one row per key on the stored side
and ambiguous keys cannot multiply rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invsync.functions.text import is_blank
from invsync.operators.keyed import flag_last, stored_by_key

LIVE = {"created": "created", "updated": "updated", "noop": "noop"}
PREVIEW = {"created": "would_create", "updated": "would_update", "noop": "would_noop"}


@dataclass(frozen=True)
class Compare:
    """One supplied field compared with its stored counterpart; with ``only_blank``, a stored value stays."""

    field: str
    stored: str | None = None
    normalise: Callable[[Column], Column] | None = None
    only_blank: bool = False

    @property
    def stored_field(self) -> str:
        return self.stored or self.field


def differs(desired: Column, stored: Column, normalise=None) -> Column:
    """True when a supplied value differs from the stored one (null-safe)."""
    if normalise is not None:
        desired, stored = normalise(desired), normalise(stored)
    return desired.isNotNull() & ~desired.eqNullSafe(stored)


def key_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & ~is_blank(F.col(k))
    return cond


def merge_outcomes(
    desired: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compare: Sequence[Compare],
    labels: dict[str, str] = LIVE,
    key_ok: Column | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Every desired row with ``outcome``, ``reason``, ``matches`` and ``stored_id``.

    Stored values of compared fields come back as ``stored_<field>``.
    """
    ok = key_ok if key_ok is not None else key_present(keys)
    flagged = desired.withColumn("_key_ok", F.coalesce(ok, F.lit(False)))
    valid = flag_last(flagged.where("_key_ok"), keys, order)
    invalid = flagged.where(~F.col("_key_ok")).withColumn("is_last", F.lit(False))
    summary = stored_by_key(stored, keys, [c.stored_field for c in compare], id_col=id_col)
    joined = valid.join(summary, list(keys), "left")
    change = F.lit(False)
    for c in compare:
        stored_value = F.col(f"stored_{c.stored_field}")
        open_to_change = is_blank(stored_value.cast("string")) if c.only_blank else F.lit(True)
        change = change | (open_to_change & differs(F.col(c.field), stored_value, c.normalise))
    outcome = (
        F.when(~F.col("is_last"), F.lit("skipped"))
        .when(F.col("matches") >= 2, F.lit("error"))
        .when(F.col("matches").isNull(), F.lit(labels["created"]))
        .when(change, F.lit(labels["updated"]))
        .otherwise(F.lit(labels["noop"]))
    )
    reason = (
        F.when(~F.col("is_last"), F.lit("superseded"))
        .when(F.col("matches") >= 2, F.lit("ambiguous"))
    )
    resolved = joined.withColumn("outcome", outcome).withColumn("reason", reason)
    missing = invalid.withColumn("outcome", F.lit("error")).withColumn("reason", F.lit("missing_key"))
    return resolved.unionByName(missing, allowMissingColumns=True).drop("_key_ok")


def merged_table(
    stored: DataFrame,
    winners: DataFrame,
    keys: Sequence[str],
    updates: Sequence[str],
    on_create: Sequence[str] = (),
    nulls_overwrite: bool = False,
) -> DataFrame:
    """The stored table after the upsert, with ``outcome`` per row.

    ``winners`` holds one desired row per key.  A key with exactly one stored
    match overwrites the supplied (non-null) ``updates`` columns of that row:
    ``updated`` or ``noop``.  Rows under a key with several matches stay as
    stored (``ambiguous``); rows no key reaches stay as stored (``untouched``);
    keys without a stored match become new rows with a null id (``created``),
    which also take the ``on_create`` columns.  With ``nulls_overwrite`` a null
    ``updates`` value counts as supplied and clears the stored one.
    """
    counts = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_matches"))
    want = winners.select(*keys, *[F.col(u).alias(f"_new_{u}") for u in updates]).withColumn("_wanted", F.lit(True))
    s = stored.join(counts, list(keys), "left").join(want, list(keys), "left")
    single = F.col("_wanted") & (F.col("_matches") == 1)
    change = F.lit(False)
    for u in updates:
        new = F.col(f"_new_{u}")
        change = change | (~new.eqNullSafe(F.col(u)) if nulls_overwrite else differs(new, F.col(u)))
    cols = []
    for c in stored.columns:
        if c in updates:
            new = F.col(f"_new_{c}") if nulls_overwrite else F.coalesce(F.col(f"_new_{c}"), F.col(c))
            cols.append(F.when(single, new).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    outcome = (
        F.when(F.col("_wanted").isNull(), F.lit("untouched"))
        .when(F.col("_matches") >= 2, F.lit("ambiguous"))
        .when(change, F.lit("updated"))
        .otherwise(F.lit("noop"))
    )
    kept = s.select(*cols, outcome.alias("outcome"))
    created = winners.join(stored.select(*keys).distinct(), list(keys), "left_anti")
    new_rows = created.select(
        *[
            (F.col(c) if c in {*keys, *updates, *on_create} else F.lit(None)).cast(stored.schema[c].dataType).alias(c)
            for c in stored.columns
        ],
        F.lit("created").alias("outcome"),
    )
    return kept.unionByName(new_rows)


def counts_by_outcome(outcomes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """processed, created, updated, skipped and errored, live or preview labels."""
    o = F.col("outcome")
    return outcomes.groupBy(*group).agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(o.isin("created", "would_create")).alias("created"),
        F.count_if(o.isin("updated", "would_update")).alias("updated"),
        F.count_if(o.isin("noop", "would_noop", "skipped")).alias("skipped"),
        F.count_if(o == "error").alias("errored"),
    )
