"""Virtual machines of hypervisors and clouds, merged into the stored records with their clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.operators.identity import new_id
from invsync.operators.merge import Compare, merge_outcomes
from invsync.plans.campus import union_tags
from invsync.plans.cloud import cloud_cluster
from invsync.plans.statuses import cloud_status, power_codes
from invsync.sources.collections import RECORD_POS, records
from invsync.sources.landed import collection_records, vstr
from invsync.sources.tables import read_table

MACHINES = "virtual_machines"
SYNC_TAG = "Synced"


def hypervisor_machines(vms: DataFrame) -> DataFrame:
    return vms.select(
        *RECORD_POS, vstr("id").alias("vm_id"), F.substring(vstr("name"), 1, 64).alias("name"), vstr("cluster").alias("cluster"),
        F.when(vstr("powerState") == "poweredOn", F.lit("active")).otherwise(F.lit("offline")).alias("status"),
    )


def cloud_machines(vms: DataFrame) -> DataFrame:
    return vms.select(
        *RECORD_POS, vstr("id").alias("vm_id"), F.substring(vstr("name"), 1, 64).alias("name"), cloud_cluster(vstr("location")).alias("cluster"),
        cloud_status(power_codes()).alias("status"),
    )


def machine_outcomes(hypervisor: DataFrame, cloud: DataFrame, stored_records: DataFrame) -> DataFrame:
    """One outcome per machine record: hypervisor machines by name and cluster, cloud machines by name alone."""
    stored = stored_records.where(F.col("resource") == MACHINES).select("id", "name", F.col("scope").alias("cluster"), "status")
    status = Compare("status", normalise=F.lower)
    by_both = merge_outcomes(hypervisor, stored, ["name", "cluster"], RECORD_POS, [status])
    by_name = merge_outcomes(cloud, stored, ["name"], RECORD_POS, [status, Compare("cluster")])
    columns = [*RECORD_POS, "name", "cluster", "status", "outcome", "stored_id"]
    return by_both.select(F.lit("vms").alias("collection"), *columns).unionByName(
        by_name.select(F.lit("cloud_vms").alias("collection"), *columns)
    )


def merge_virtual_machines(spark: SparkSession, base: str, keep_ids: bool = False) -> DataFrame:
    """Merge hypervisor and cloud machines into the stored records; one outcome per machine record."""
    outcomes = machine_outcomes(
        hypervisor_machines(collection_records(spark, base, "vms")),
        cloud_machines(records(spark, base, "cloud_vms")),
        read_table(spark, base, "inv_records"),
    )
    return outcomes if keep_ids else outcomes.drop("stored_id")


def merged_machines(outcomes: DataFrame, stored_records: DataFrame) -> DataFrame:
    """The stored records after the merge: clusters that machines need, changed machines and new ones.

    Written machines gain the sync tag; all other records stay as they are.
    """
    tag = F.array(F.lit(SYNC_TAG))
    changed = outcomes.where("outcome = 'updated'").groupBy(F.col("stored_id").alias("id")).agg(
        F.max(F.struct("collection", "status", "cluster")).alias("new")
    )
    kept = stored_records.join(changed, "id", "left").select(
        "id", "resource", "name", "slug",
        F.coalesce("new.cluster", "scope").alias("scope"), F.coalesce("new.status", "status").alias("status"), "description",
        F.when(F.col("new").isNotNull(), union_tags(F.coalesce("tags", tag), tag)).otherwise(F.col("tags")).alias("tags"),
    )
    created = outcomes.where("outcome = 'created'").groupBy("name", F.col("cluster").alias("scope")).agg(F.max("status").alias("status"))
    machines = created.select(new_id(MACHINES, "name", "scope").alias("id"), F.lit(MACHINES).alias("resource"), "name", "scope", "status", tag.alias("tags"))
    known = stored_records.where("resource = 'clusters'").select("name")
    used = outcomes.where("outcome in ('created', 'updated')").select(F.col("cluster").alias("name")).distinct()
    clusters = used.join(known, "name", "left_anti").select(
        new_id("dimensions", F.lit("cluster"), F.lit(""), "name").alias("id"), F.lit("clusters").alias("resource"), "name",
        F.array().cast("array<string>").alias("tags"),
    )
    return kept.unionByName(clusters, allowMissingColumns=True).unionByName(machines, allowMissingColumns=True)
