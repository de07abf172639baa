"""Replication: another inventory's export merged into this one, with every reference remapped.

Ids of the exporting inventory mean nothing here.  A reference is followed by the
name that it carries, or by the name that its id stands for in the export, to the row of this
inventory that has that natural key.  Groups, regions and sites that are only named are
created.  All eleven resource types have one shape, so one join merges them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import is_blank, nonblank
from invsync.operators.identity import new_id
from invsync.operators.keyed import own_key_unless
from invsync.operators.merge import Compare, merge_outcomes, merged_table
from invsync.plans.campus import union_tags
from invsync.plans.regions import own_slug, slug_of
from invsync.sources.collections import RECORD_POS
from invsync.sources.exports import REFERENCES, exported_records
from invsync.sources.tables import read_table

SYNC_TAG = "Synced"
UNPLACED = "Unknown"
KEYS = ["resource", "key", "key_scope"]


@dataclass(frozen=True)
class Resource:
    """How records of one type are identified and which record they refer to.

    ``key`` and ``key_scope`` are the columns of the natural key, ``reference`` the field whose
    record counts as ``scope``.  A record that ``needs`` it is placed at ``Unknown`` without one.
    """

    key: str
    key_scope: str | None = None
    reference: str | None = None
    needs: bool = False


RESOURCES = {
    "tenant_groups": Resource("slug"),
    "tenants": Resource("slug", reference="group"),
    "contacts": Resource("name", "email"),
    "regions": Resource("slug", reference="parent"),
    "sites": Resource("name", reference="region"),
    "locations": Resource("name", "scope", "site", needs=True),
    "racks": Resource("name", "scope", "site", needs=True),
    "prefixes": Resource("name", reference="site"),
    "vlans": Resource("vid", "name", "site"),
    "ip_addresses": Resource("name"),
    "devices": Resource("name", "scope", "site", needs=True),
}
OWN_TABLES = ["vlans", "ip_addresses", "devices"]
WITH_STATUS = ["ip_addresses", "devices"]
KEYED_BY_SLUG = [name for name, r in RESOURCES.items() if r.key == "slug"]


def _by_resource(values: dict[str, Column | None]) -> Column:
    """The value of the row's own resource; null for resources without one."""
    chosen = F.when(F.lit(False), F.lit(None))
    for resource, value in values.items():
        if value is not None:
            chosen = chosen.when(F.col("resource") == resource, value)
    return chosen


def read_inventory_export(spark: SparkSession, base: str) -> DataFrame:
    """Another inventory's export, one row per record."""
    return exported_records(spark, base)


def foreign_names(exported: DataFrame) -> DataFrame:
    """The name that each foreign id stands for: ``source_url, parent_resource, foreign_id, known_as``.

    Records name themselves; ids that only references carry take the name beside them.
    """
    own = F.struct(F.col("resource").alias("parent_resource"), F.col("foreign_id"), F.col("name").alias("known_as"), F.lit(True).alias("own"))
    others = [
        F.struct(F.lit(resource).alias("parent_resource"), F.col(f"{field}.id").alias("foreign_id"), F.col(f"{field}.name").alias("known_as"), F.lit(False).alias("own"))
        for field, resource in REFERENCES.items()
    ]
    every = exported.select("source_url", F.inline(F.array(own, *others))).where(F.col("foreign_id").isNotNull() & ~is_blank("known_as"))
    return every.groupBy("source_url", "parent_resource", "foreign_id").agg(F.max_by("known_as", F.struct("own", "known_as")).alias("known_as"))


def referenced(exported: DataFrame) -> DataFrame:
    """Records with the resource, key and name of the record that they refer to."""
    fields = {name: r.reference for name, r in RESOURCES.items()}
    refer = _by_resource({name: F.col(field) if field else None for name, field in fields.items()})
    parent = _by_resource({name: F.lit(REFERENCES[field]) if field else None for name, field in fields.items()})
    rows = exported.where(F.col("resource").isin(*RESOURCES)).withColumns({"reference": refer, "parent_resource": parent})
    by_id = is_blank("reference.name") & F.col("reference.id").isNotNull()
    rows = rows.withColumn("lookup", own_key_unless(by_id, F.col("reference.id"), "resource", "page", "pos"))
    names = foreign_names(exported).withColumnRenamed("foreign_id", "lookup").withColumn("lookup", F.col("lookup").cast("string"))
    named = rows.join(names, ["source_url", "parent_resource", "lookup"], "left")
    needs = F.col("resource").isin(*[name for name, r in RESOURCES.items() if r.needs])
    scope = F.coalesce(nonblank("reference.name"), "known_as", F.when(needs, F.lit(UNPLACED)))
    by_slug = F.col("parent_resource").isin(*KEYED_BY_SLUG)
    return named.withColumns({"scope": scope, "needs": needs}).withColumn(
        "parent_key", F.when(by_slug, slug_of("scope")).otherwise(F.col("scope"))
    ).drop("lookup", "known_as", "reference")


def desired_rows(exported: DataFrame) -> DataFrame:
    """Every exported record, and every parent that is only named, in the shape that the merge takes."""
    rows = referenced(exported).withColumn("slug", F.when(F.col("resource").isin(*KEYED_BY_SLUG), own_slug()).otherwise(F.col("slug")))
    rows = rows.withColumns(
        {
            "key": _by_resource({name: F.col(r.key).cast("string") for name, r in RESOURCES.items()}),
            "key_scope": _by_resource({name: F.col(r.key_scope) if r.key_scope else F.lit("") for name, r in RESOURCES.items()}),
            "status": F.when(F.col("resource").isin(*WITH_STATUS), F.coalesce(nonblank("status"), F.lit("active"))),
            "description": F.when(~F.col("resource").isin("vlans", "devices"), F.coalesce("description", F.lit(""))),
            "serial": nonblank("serial"),
            "role": nonblank("role.name"),
            "scope": F.when(F.col("resource") == "contacts", F.col("email")).otherwise(F.col("scope")),
        }
    )
    named = rows.where("parent_key is not null").groupBy(F.col("parent_resource").alias("resource"), F.col("parent_key").alias("key"))
    named = named.agg(F.min("scope").alias("name")).join(rows.select("resource", "key"), ["resource", "key"], "left_anti")
    named = named.withColumn("slug", slug_of("name")).withColumn("key_scope", F.lit("")).withColumn("needs", F.lit(False))
    columns = [*RECORD_POS, *KEYS, "foreign_id", "name", "slug", "scope", "status", "description", "serial", "role", "vid", "parent_resource", "parent_key", "needs"]
    return rows.select(columns).unionByName(named, allowMissingColumns=True)


def stored_rows(records: DataFrame, vlans: DataFrame, addresses: DataFrame, devices: DataFrame) -> DataFrame:
    """The stored rows of all replicated resources in the shape that the merge takes."""
    parts = [
        with_keys(records).select("id", *KEYS, "name", "scope", F.coalesce("description", F.lit("")).alias("description")),
        vlans.select("id", F.lit("vlans").alias("resource"), F.col("vid").cast("string").alias("key"), F.col("name").alias("key_scope"), "name", F.col("site").alias("scope")),
        addresses.select(
            "id", F.lit("ip_addresses").alias("resource"), F.col("address").alias("key"), F.lit("").alias("key_scope"),
            F.col("address").alias("name"), "status", F.coalesce("description", F.lit("")).alias("description"),
        ),
        devices.select("id", F.lit("devices").alias("resource"), F.col("name").alias("key"), F.col("site").alias("key_scope"), "name", F.col("site").alias("scope"), "status", "serial", "role"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows


def with_keys(records: DataFrame) -> DataFrame:
    """Stored records with the natural key of their resource; other resources have none."""
    kept = {name: r for name, r in RESOURCES.items() if name not in OWN_TABLES}
    return records.withColumns(
        {
            "key": _by_resource({name: own_slug() if r.key == "slug" else F.col(r.key) for name, r in kept.items()}),
            "key_scope": _by_resource({name: F.col("scope") if r.key_scope else F.lit("") for name, r in kept.items()}),
        }
    )


def replicate(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """One outcome per exported record and per parent that is only named.

    ``id`` and ``parent_id`` are ids of this inventory, stored or to be created.  A parent
    stored several times can't be chosen: records that need it are ``skipped`` with reason
    ``parent_failed``, all others lose the reference.
    """
    desired = desired_rows(exported)
    parents = stored.where(F.col("resource").isin("tenant_groups", "regions", "sites")).groupBy(
        F.col("resource").alias("parent_resource"), F.col("key").alias("lookup")
    ).agg(F.count(F.lit(1)).alias("parent_matches"), F.min("id").alias("stored_parent"))
    refers = F.col("parent_key").isNotNull()
    desired = desired.withColumn("lookup", own_key_unless(refers, F.col("parent_key"), *KEYS, *RECORD_POS)).join(parents, ["parent_resource", "lookup"], "left")
    failed = F.coalesce(F.col("parent_matches") > 1, F.lit(False))
    parent_id = F.when(refers & ~failed, F.coalesce("stored_parent", new_id(F.col("parent_resource"), "parent_key", F.lit(""))))
    desired = desired.withColumns(
        {"parent_id": parent_id, "blocked": failed & F.col("needs"), "scope": F.when(~(failed & ~F.col("needs")), F.col("scope"))}
    ).drop("parent_matches", "stored_parent", "lookup")
    complete = ~is_blank("key") & (~is_blank("key_scope") | ~F.col("resource").isin(*[n for n, r in RESOURCES.items() if r.key_scope]))
    compare = [Compare("name"), Compare("scope"), Compare("status", normalise=F.lower), Compare("description"), Compare("serial"), Compare("role")]
    merged = merge_outcomes(desired, stored, KEYS, RECORD_POS, compare, key_ok=complete)
    stopped = F.col("blocked") & (F.col("outcome") != "error")
    return merged.withColumns(
        {
            "outcome": F.when(stopped, F.lit("skipped")).otherwise(F.col("outcome")),
            "reason": F.when(stopped, F.lit("parent_failed")).otherwise(F.col("reason")),
        }
    ).withColumn("id", F.when(F.col("outcome") == "created", new_id(F.col("resource"), *KEYS[1:])).when(F.col("matches") == 1, F.col("stored_id")))


def _stored(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, f"inv_{name}") for name in ("records", "vlans", "addresses", "devices")}


def replication_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return replicate(exported_records(spark, base), stored_rows(**_stored(spark, base)))


def replicate_inventory(spark: SparkSession, base: str) -> DataFrame:
    """What copying another inventory's export into this one does to each of its records."""
    return replication_outcomes(spark, base).select(
        *RECORD_POS, "resource", "name", "scope", "foreign_id", "id", "parent_id", "outcome", "reason"
    )


def replicated_tables(outcomes: DataFrame, records: DataFrame, vlans: DataFrame, addresses: DataFrame, devices: DataFrame) -> dict[str, DataFrame]:
    """The four stored tables after the merge; written rows carry the sync tag."""
    tags = F.array(F.lit(SYNC_TAG))
    won = outcomes.where("outcome in ('created', 'updated', 'noop')").withColumn("tags", tags)
    new_devices = won.where("resource = 'devices'").select(
        "id", "name", F.col("scope").alias("site"), "serial", "status", "role", "tags", F.lit(UNPLACED).alias("device_type"),
        F.lit(UNPLACED).alias("manufacturer"), F.create_map().cast("map<string,string>").alias("custom_fields"), F.current_timestamp().alias("last_updated"),
    )
    tables = {
        "records": merged_table(with_keys(records), won.where(~F.col("resource").isin(*OWN_TABLES)), KEYS, ["name", "scope", "description"], ["id", "slug", "tags"]),
        "vlans": merged_table(vlans, won.where("resource = 'vlans'").withColumn("site", F.col("scope")), ["vid", "name"], ["site"], ["id", "tags"]),
        "addresses": merged_table(addresses, won.where("resource = 'ip_addresses'").withColumn("address", F.col("name")), ["address"], ["status", "description"], ["id", "tags"]),
        "devices": merged_table(
            devices, new_devices, ["name", "site"], ["serial", "status", "role"], ["id", "tags", "device_type", "manufacturer", "custom_fields", "last_updated"]
        ),
    }
    stored = {"records": records, "vlans": vlans, "addresses": addresses, "devices": devices}
    tagged = F.when(F.col("outcome") == "updated", union_tags(F.coalesce("tags", tags), tags)).otherwise(F.col("tags"))
    return {name: table.withColumn("tags", tagged).select(*stored[name].columns) for name, table in tables.items()}
