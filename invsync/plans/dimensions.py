"""Shared dimensions: roles, platforms, sites, locations, racks, clusters and tenants.

Sources name the dimensions their objects belong to.  Each is looked up by its
natural key and created when the inventory lacks it, before the objects that
refer to it are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import is_blank, slugify
from invsync.operators.identity import new_id
from invsync.plans.cloud import cloud_cluster
from invsync.plans.fabric import dim_chain
from invsync.plans.servers import resolve_placement
from invsync.sources.collections import records
from invsync.sources.tables import read_table

KEY = ["dimension", "scope", "key"]

# Dimensions whose key is the slug; the others are keyed by their exact name.
KEYED_BY_SLUG = ["role", "platform", "tenant"]

# Dimension -> resource name of its stored records.
RESOURCES = {
    "role": "roles",
    "platform": "platforms",
    "site": "sites",
    "location": "locations",
    "rack": "racks",
    "cluster": "clusters",
    "tenant": "tenants",
}


def _named(dimension: str, name: Column | str, scope: Column | str | None = None) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    scope = F.lit("") if scope is None else F.col(scope) if isinstance(scope, str) else scope
    return F.struct(F.lit(dimension).alias("dimension"), scope.alias("scope"), name.alias("name"))


def requested_dimensions(switches: DataFrame, servers: DataFrame, machines: DataFrame) -> DataFrame:
    """Every dimension value that switches, placed servers and cloud machines name: dimension, scope, name."""
    cluster = F.when(~is_blank("location"), cloud_cluster(F.col("location")))
    asked = [
        (switches, [_named("role", "role"), _named("platform", "platform"), _named("site", "site")]),
        (servers, [_named("site", "site"), _named("location", "location", "site"), _named("rack", "rack", "site")]),
        (machines, [_named("cluster", cluster), _named("tenant", F.substring("subscription_id", 1, 8))]),
    ]
    parts = [rows.select(F.inline(F.array(*values))) for rows, values in asked]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(~is_blank("name"))


def stored_dimensions(devices: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Every dimension key the inventory has: dimension, scope, key."""
    on_devices = devices.select(F.inline(F.array(_named("role", "role"), _named("platform", "platform"))))
    on_devices = on_devices.select("dimension", "scope", slugify("name").alias("key"))
    dimension = F.create_map(*[F.lit(x) for d, r in RESOURCES.items() for x in (r, d)])[F.col("resource")]
    kept = stored_records.where(F.col("resource").isin(*RESOURCES.values())).withColumn("dimension", dimension)
    slug = F.coalesce(F.when(~is_blank("slug"), F.col("slug")), slugify("name"))
    scoped = F.col("dimension").isin("location", "rack")
    return on_devices.unionByName(
        kept.select(
            "dimension",
            F.when(scoped, F.coalesce("scope", F.lit(""))).otherwise(F.lit("")).alias("scope"),
            F.when(F.col("dimension").isin(*KEYED_BY_SLUG), slug).otherwise(F.col("name")).alias("key"),
        )
    )


def resolve_dimensions(requested: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per requested dimension key, with the smallest requested name and whether it is new.

    Requests and stored keys meet in one aggregate, so a role that most devices
    share is reduced before the shuffle.
    """
    key = F.when(F.col("dimension").isin(*KEYED_BY_SLUG), slugify("name")).otherwise(F.col("name"))
    both = requested.withColumn("key", key).unionByName(stored, allowMissingColumns=True)
    per_key = both.groupBy(*KEY).agg(F.min("name").alias("name"), F.bool_and(F.col("name").isNotNull()).alias("created"))
    return per_key.where(F.col("name").isNotNull())


def ensure_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """The dimensions that landed switches, servers and cloud machines need, and which of them are new."""
    requested = requested_dimensions(dim_chain(spark, base), resolve_placement(spark, base), records(spark, base, "cloud_vms"))
    stored = stored_dimensions(read_table(spark, base, "inv_devices"), read_table(spark, base, "inv_records"))
    return resolve_dimensions(requested, stored)


def new_dimension_records(dimensions: DataFrame) -> DataFrame:
    """The records to store for new dimensions, with their ids."""
    resource = F.create_map(*[F.lit(x) for pair in RESOURCES.items() for x in pair])[F.col("dimension")]
    return dimensions.where("created").select(
        new_id("dimensions", *KEY).alias("id"),
        resource.alias("resource"),
        "name",
        F.when(F.col("dimension").isin(*KEYED_BY_SLUG), F.col("key")).otherwise(slugify("name")).alias("slug"),
        F.when(F.col("scope") != "", F.col("scope")).alias("scope"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("description"),
        F.array().cast("array<string>").alias("tags"),
    )
