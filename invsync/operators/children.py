"""Merging a tree of objects level by level: parents pass their ids and outcomes down.

A parent that failed or was skipped blocks everything below it; an unchanged one does not.
Parents that are created have their id before they are written, so their children refer to it
in the same run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invsync.operators.identity import new_id
from invsync.operators.keyed import last_per_key
from invsync.operators.merge import LIVE, Compare, merge_outcomes

BLOCKING = ["error", "skipped"]
RESULT = ["id", "outcome", "reason"]


def with_object_ids(outcomes: DataFrame, resource: str | Column, keys: Sequence[str]) -> DataFrame:
    """Outcomes with ``id``: the stored row's, or the one that a created row gets."""
    new = F.when(F.col("outcome") == "created", new_id(resource, *keys))
    return outcomes.withColumn("id", new if "matches" not in outcomes.columns else F.coalesce(new, F.when(F.col("matches") == 1, F.col("stored_id"))))


def parents_from(outcomes: DataFrame, on: Sequence[str], kind: str, order: str = "ord", name: str = "name") -> DataFrame:
    """One parent per ``on``: ``parent_type, parent_id, parent_name, parent_outcome`` of its last record."""
    last = last_per_key(outcomes.select(*on, order, "id", "outcome", F.col(name).alias("parent_name")), on, [order])
    return last.select(*on, F.lit(kind).alias("parent_type"), F.col("id").alias("parent_id"), "parent_name", F.col("outcome").alias("parent_outcome"))


def merge_children(
    children: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    resource: str,
    stored: DataFrame,
    keys: Sequence[str],
    compare: Sequence[Compare],
    labels: dict[str, str] = LIVE,
) -> DataFrame:
    """Every child with its parent's columns and its own ``id``, ``outcome`` and ``reason``.

    ``children`` has ``on`` and ``ord``, their order; ``keys`` may hold ``parent_type`` and
    ``parent_id``.  Children are ``skipped`` below a parent that wasn't accepted (``parent_failed``)
    or that nobody reports (``parent_missing``).  The merge reads them several times, so they are
    checkpointed with their parents first.
    """
    placed = children.join(parents, list(on), "left").checkpoint()
    blocked = F.coalesce(F.col("parent_outcome").isin(BLOCKING), F.lit(True))
    merged = merge_outcomes(placed.where(~blocked), stored, keys, ["ord"], compare, labels)
    stopped = placed.where(blocked).withColumns(
        {"outcome": F.lit("skipped"), "reason": F.when(F.col("parent_outcome").isNull(), "parent_missing").otherwise("parent_failed")}
    )
    return with_object_ids(merged.unionByName(stopped, allowMissingColumns=True), resource, keys)


def apply_outcomes(stored: DataFrame, outcomes: DataFrame, fields: Sequence[str], tag: str, defaults: dict[str, Column] | None = None) -> DataFrame:
    """The stored table after a merge, matched by id.

    Changed rows take the supplied values of ``fields``, created rows every column that the outcomes and
    ``defaults`` have; both gain ``tag``, which is added to the tags once, ignoring case.
    """
    values = F.struct(*[F.col(f) for f in fields])
    changed = outcomes.where(~F.col("outcome").isin("created", "noop", *BLOCKING)).groupBy("id").agg(F.max_by(values, "ord").alias("new"))
    known = F.exists("tags", lambda t: F.lower(F.trim(t)) == tag.lower())
    tagged = F.when(F.col("new").isNotNull() & ~F.coalesce(known, F.lit(False)), F.concat(F.coalesce("tags", F.array()), F.array(F.lit(tag)))).otherwise(F.col("tags"))
    kept = stored.join(changed, "id", "left").select(
        *[F.coalesce(f"new.{c}", c).cast(t).alias(c) if c in fields else tagged.alias(c) if c == "tags" else F.col(c) for c, t in stored.dtypes]
    )
    new = outcomes.where("outcome = 'created'").withColumns({**(defaults or {}), "tags": F.array(F.lit(tag))})
    return kept.unionByName(new.select(*[F.col(c).cast(t).alias(c) for c, t in stored.dtypes if c in new.columns]), allowMissingColumns=True)
