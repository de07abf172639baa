"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone (Lamping and
Veach, 2014): no ring table is kept, and when a shard is appended only the rows
that it receives move.  Keys are hashed with 64 bits first, so dense ids spread
evenly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Multiplier of the 64-bit linear congruential generator that drives the jumps.
JUMP_MULTIPLIER = Decimal(2862933555777941757)
WORD = Decimal(2**64)
# Rows of a shard are numbered in this many independent groups.
SLOT_GROUPS = 256


def _unsigned(key: Column) -> Column:
    wide = key.cast("decimal(20,0)")
    return F.when(key < 0, wide + F.lit(WORD)).otherwise(wide).cast("decimal(20,0)")


def jump_shard(key: Column, shards: int) -> Column:
    """Struct of ``shard`` among ``shards`` and ``grown``, the shard once one more is appended.

    ``key`` is a non-null bigint.  The jumps go strictly upwards, so ``shards``
    steps always suffice; decimal arithmetic gives the wrapping product."""

    def jump(state: Column, _: Column) -> Column:
        product = state["seed"] * F.lit(JUMP_MULTIPLIER) + F.lit(1)
        seed = (product % F.lit(WORD)).cast("decimal(20,0)")
        high = F.floor(seed / F.lit(2**33)).cast("double") + 1
        following = F.floor((state["next"] + 1).cast("double") * (F.lit(float(2**31)) / high))
        moved = F.struct(
            state["next"].alias("shard"), F.least(following, F.lit(shards + 1)).cast("bigint").alias("next"), seed.alias("seed")
        )
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"), _unsigned(key).alias("seed"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        start,
        jump,
        lambda s: F.struct(
            s["shard"].cast("int").alias("shard"),
            F.when(s["next"] == shards, shards).otherwise(s["shard"]).cast("int").alias("grown"),
        ),
    )


def assign_shards(rows: DataFrame, key: str, shards: int, order: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` and ``slot``, a gapless number from 0 in each shard.

    Rows are numbered within small hashed groups and the groups' offsets added,
    so no task holds a whole shard.  The offsets are one row for each shard and
    group, a size fixed by the settings, and may therefore be broadcast.  A null
    key is a key like any other; repeated keys share a shard and get slots of
    their own, by ``order`` and then in any order."""
    spread = (
        rows.withColumn("jump", jump_shard(F.xxhash64(key), shards))
        .withColumn("slot_group", F.pmod(F.xxhash64(key, *order, F.lit("slot")), F.lit(SLOT_GROUPS)).cast("int"))
        .withColumn("shard", F.col("jump.shard"))
        .withColumn("grown_shard", F.col("jump.grown"))
        .drop("jump")
    )
    sizes = spread.groupBy("shard", "slot_group").agg(F.count("*").alias("size_of_group"))
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "shard", "slot_group", F.coalesce(F.sum("size_of_group").over(before), F.lit(0)).alias("group_start")
    )
    within = Window.partitionBy("shard", "slot_group").orderBy(key, *order)
    numbered = spread.withColumn("slot_in_group", F.row_number().over(within) - 1)
    return (
        numbered.join(F.broadcast(offsets), ["shard", "slot_group"])
        .withColumn("slot", (F.col("group_start") + F.col("slot_in_group")).cast("long"))
        .drop("slot_group", "group_start", "slot_in_group")
    )


def shard_documents(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's size in bytes, text checksum, shard and slot.

    A null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).cast("long").alias("text_crc32"),
    )
    return assign_shards(narrow, "doc_id", shards, ("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
