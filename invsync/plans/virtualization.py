"""Hypervisor inventory: host NICs, guest NICs, portgroups, VLANs and disks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.network import standard_mac
from invsync.functions.text import is_blank
from invsync.operators.keyed import last_per_key
from invsync.operators.merge import LIVE, Compare, merge_outcomes
from invsync.sources.collections import RECORD_POS, records
from invsync.sources.landed import vbool, vstr
from invsync.sources.tables import read_table

ORDER = RECORD_POS


def _vlan(c) -> F.Column:
    return F.when(c.between(1, 4094), c)


def portgroups(spark: SparkSession, base: str) -> DataFrame:
    pg = records(spark, base, "portgroups")
    return pg.select(
        *ORDER, F.col("owner_id"), F.col("key"), F.col("name"),
        F.col("vlan_id").try_cast("int").alias("vlan_id"),
        vbool("distributed").alias("distributed"),
        F.when(~is_blank("site"), F.col("site")).alias("site"),
    )


def host_nic_vlans(spark: SparkSession, base: str) -> DataFrame:
    """Each host virtual NIC's VLAN: by distributed key, else by portgroup name
    (a standard portgroup beats a distributed one)."""
    v = records(spark, base, "host_vnics")
    v = last_per_key(
        v.select("source_url", "host_id", "device", "page", "pos", "portgroup", "dvs_portgroup_key"),
        ["source_url", "host_id", "device"], ["page", "pos"],
    )
    pg = portgroups(spark, base)
    by_key = pg.groupBy("source_url", F.col("owner_id").alias("host_id"), F.col("key").alias("dvs_portgroup_key")).agg(
        F.max_by("vlan_id", F.struct("page", "pos")).alias("key_vlan"), F.lit(True).alias("key_hit")
    )
    standard = F.coalesce(~F.col("distributed"), F.lit(False))
    by_name = pg.groupBy("source_url", F.col("owner_id").alias("host_id"), F.col("name").alias("portgroup")).agg(
        F.max_by("vlan_id", F.struct(standard, "page", "pos")).alias("name_vlan")
    )
    j = v.join(by_key, ["source_url", "host_id", "dvs_portgroup_key"], "left").join(by_name, ["source_url", "host_id", "portgroup"], "left")
    use_key = ~is_blank("dvs_portgroup_key") & F.coalesce("key_hit", F.lit(False))
    vlan = F.when(use_key, F.col("key_vlan")).otherwise(F.col("name_vlan"))
    return j.select("source_url", "host_id", "device", _vlan(vlan).alias("vlan_id"))


def labelled_nics(spark: SparkSession, base: str) -> DataFrame:
    """Guest NICs with the label of their virtual hardware, their network and its VLAN."""
    g = records(spark, base, "guest_nics")
    hw = records(spark, base, "vm_hardware").select("source_url", "vm_id", F.upper("macAddress").alias("mac"), "label", "page", "pos")
    labels = hw.where(F.col("mac").isNotNull()).groupBy("source_url", "vm_id", "mac").agg(
        F.max_by("label", F.struct("page", "pos")).alias("label"), F.lit(True).alias("hit")
    )
    pg = portgroups(spark, base).groupBy("source_url", F.col("name").alias("network")).agg(
        F.min("vlan_id").alias("lo"), F.max("vlan_id").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.count("vlan_id").alias("nv"),
    )
    agree = (F.col("lo") == F.col("hi")) & (F.col("n") == F.col("nv"))
    j = g.withColumn("mac", F.upper("macAddress")).join(labels, ["source_url", "vm_id", "mac"], "left").join(pg, ["source_url", "network"], "left")
    return j.select(
        *RECORD_POS, "vm_id", "mac", "label",
        F.col("hit").isNull().alias("guest_only"),
        F.when(F.coalesce(agree, F.lit(False)), _vlan(F.col("lo"))).alias("vlan_id"),
        "network",
    )


def guest_nic_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each guest NIC named from the virtual hardware with the same MAC."""
    return labelled_nics(spark, base).drop("network")


def collect_tagged_vlans(spark: SparkSession, base: str) -> DataFrame:
    """Per host, its valid VLAN ids ascending, as a tagged trunk list."""
    pg = portgroups(spark, base).where(F.col("vlan_id").between(1, 4094) & F.col("owner_id").isNotNull())
    return pg.groupBy(F.col("owner_id").alias("host_id")).agg(
        F.lit("tagged").alias("mode"), F.array_sort(F.collect_set("vlan_id")).alias("tagged_vlans")
    )


def resolve_vlans(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Resolve (vid, site) requests against stored global and site VLANs.

    Requests for a vid with no stored row follow the earliest request of that
    vid: a siteless first request is created and reused by all later ones; a
    scoped first request is created, later scoped ones are created too and
    later siteless ones are refused.
    """
    s = stored.select("id", "vid", "site")
    glob = s.where(F.col("site").isNull()).groupBy("vid").agg(F.min("id").alias("global_id"))
    scoped = s.where(F.col("site").isNotNull()).groupBy("vid", "site").agg(F.min("id").alias("site_id"))
    any_vid = s.groupBy("vid").agg(F.count(F.lit(1)).alias("n_stored"))
    first = requests.groupBy("vid").agg(F.min_by("site", "first").alias("first_site"), F.min("first").alias("first_order"))
    r = requests.join(glob, "vid", "left").join(scoped, ["vid", "site"], "left").join(any_vid, "vid", "left").join(first, "vid", "left")
    is_first = F.col("first") == F.col("first_order")
    first_siteless = F.col("first_site").isNull()
    resolution = (
        F.when(F.col("global_id").isNotNull(), F.lit("matched"))
        .when(F.col("site_id").isNotNull(), F.lit("matched"))
        .when(F.col("n_stored").isNotNull() & F.col("site").isNull(), F.lit("refused"))
        .when(F.col("n_stored").isNotNull(), F.lit("created"))
        .when(is_first, F.lit("created"))
        .when(first_siteless, F.lit("reused"))
        .when(F.col("site").isNull(), F.lit("refused"))
        .otherwise(F.lit("created"))
    )
    return r.select("vid", "site", resolution.alias("resolution"), F.coalesce("global_id", "site_id").alias("id"))


def resolve_scoped_vlan(spark: SparkSession, base: str) -> DataFrame:
    """VLAN requests of the portgroups resolved against stored VLANs."""
    pg = portgroups(spark, base).where(F.col("vlan_id").between(1, 4094))
    req = pg.groupBy(F.col("vlan_id").alias("vid"), "site").agg(F.min(F.struct(*ORDER)).alias("first"))
    return resolve_vlans(req, read_table(spark, base, "inv_vlans"))


# A snapshot's disk file is named like the disk's, with a dash and six digits before the extension.
SNAPSHOT_NUMBER = r"-[0-9]{6}(?=\.vmdk)"


def desired_disks(d: DataFrame) -> DataFrame:
    kb = F.col("capacityInKB")
    return d.select(
        *RECORD_POS,
        "vm_id",
        F.col("vm_name").alias("virtual_machine"),
        F.col("label").alias("name"),
        F.floor(kb.try_cast("decimal(38,6)") / 1024).cast("bigint").alias("size"),
        F.regexp_replace(vstr("backing.fileName"), SNAPSHOT_NUMBER, "").alias("description"),
    )


def disk_outcomes(spark: SparkSession, base: str) -> DataFrame:
    d = desired_disks(records(spark, base, "vm_disks"))
    stored = read_table(spark, base, "inv_vdisks")

    def null_safe(c):
        return F.coalesce(c.cast("string"), F.lit("\u0000null"))

    return merge_outcomes(
        d, stored.select("id", "virtual_machine", "name", "size", "description"),
        ["virtual_machine", "name"], ORDER,
        [Compare("size", normalise=null_safe), Compare("description", normalise=null_safe)],
        labels=LIVE,
    )


def merge_disks(spark: SparkSession, base: str) -> DataFrame:
    """Upsert virtual disks by VM and name; snapshot suffixes cause no update."""
    return disk_outcomes(spark, base).select(*RECORD_POS, "virtual_machine", "name", "size", "description", "outcome")


def merged_disk_table(outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    """The virtual-disk table after the merge."""
    from invsync.operators.merge import merged_table

    winners = outcomes.where(F.col("outcome").isin("created", "updated", "noop")).select("virtual_machine", "name", "size", "description")
    return merged_table(stored, winners, ["virtual_machine", "name"], ["size", "description"], nulls_overwrite=True).drop("outcome")


def standardize_macs(spark: SparkSession, base: str) -> DataFrame:
    """Standard MAC text for every raw MAC seen in walks, cloud and guest NICs."""
    w = read_table(spark, base, "oid_walk").where(F.col("oid").startswith("1.3.6.1.2.1.2.2.1.6.")).select(F.col("value").alias("raw"))
    c = records(spark, base, "cloud_nics").select(F.col("mac_address").alias("raw"))
    g = records(spark, base, "guest_nics").select(F.col("macAddress").alias("raw"))
    raw = w.unionByName(c).unionByName(g).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", standard_mac(F.col("raw")).alias("mac"))


def convert_units(spark: SparkSession, base: str) -> DataFrame:
    """Memory in GB with an integer parse defaulting to 0, and disk sizes in MB."""
    from invsync.functions.units import to_gb, to_int, to_mb

    m = read_table(spark, base, "metric_samples").where(F.col("name") == "node_memory_MemTotal_bytes")
    mem = m.select(
        F.lit("memory").alias("kind"), F.col("labels")["instance"].alias("item"),
        to_gb(F.col("value")).alias("memory_gb"), to_int(F.col("value")).alias("value_int"),
        F.lit(None).cast("bigint").alias("size_mb"),
    )
    d = records(spark, base, "vm_disks")
    disk = d.select(
        F.lit("disk").alias("kind"), F.concat(F.col("vm_id"), F.lit("/"), F.col("label")).alias("item"),
        F.lit(None).cast("bigint").alias("memory_gb"), F.lit(None).cast("bigint").alias("value_int"),
        to_mb(F.col("capacityInKB")).alias("size_mb"),
    )
    return mem.unionByName(disk)
