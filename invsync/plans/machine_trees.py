"""Hypervisors and clouds as trees: cluster, machine or host, interface, address and disk.

Both kinds of source are brought into the same four frames.  Machines name their cluster; interfaces,
addresses and disks name their ``owner``, a key of the machine or host within the sources.  One plan
merges the interfaces of devices and of virtual machines, since their parent key holds a type and an id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import is_blank, nonblank
from invsync.operators.children import apply_outcomes, merge_children, parents_from, with_object_ids
from invsync.operators.keyed import last_per_key
from invsync.operators.merge import Compare, merge_outcomes
from invsync.plans import cloud, virtualization
from invsync.plans.machines import cloud_machines, hypervisor_machines
from invsync.sources.collections import RECORD_POS, records
from invsync.sources.landed import collection_records
from invsync.sources.tables import read_table

SYNC_TAG = "Synced"
DEVICE, MACHINE = "device", "virtual_machine"
PORT_TYPES = {DEVICE: "dcim.interface", MACHINE: "virtualization.vminterface"}
PORT_KEY = ["parent_type", "parent_id", "name"]
PORT_FIELDS = ["type", "mac_address", "mode", "tagged_vlans"]
TABLES = ["records", "devices", "interfaces", "addresses", "vdisks"]

# A cluster is named after its site, a dash and its own short name.
SITE_OF_CLUSTER = r"^(.+)-[^-]*$"


@dataclass
class Landed:
    """What sources report; each frame has ``ord``, the order of its rows.

    machines: owner, name, cluster, status.  ports: owner, name, mac_address, tagged_vlans.
    addresses: owner, port, address.  disks: owner, name, size, description.
    """

    machines: DataFrame
    ports: DataFrame
    addresses: DataFrame
    disks: DataFrame
    hosts: DataFrame | None = None


def cluster_outcomes(machines: DataFrame, stored_records: DataFrame, site: str | None) -> DataFrame:
    """The clusters that machines name, with the site that the first group of ``site`` finds in their names."""
    wanted = machines.where(~is_blank("cluster")).select(F.col("cluster").alias("name")).distinct()
    scope = nonblank(F.regexp_extract("name", site, 1)) if site else F.lit(None).cast("string")
    wanted = wanted.select("name", scope.alias("scope"), F.struct("name").alias("ord"))
    stored = stored_records.where("resource = 'clusters'").select("id", "name", "scope")
    merged = merge_outcomes(wanted, stored, ["name"], ["ord"], [Compare("scope")])
    return with_object_ids(merged, "dimensions", [F.lit("cluster"), F.lit(""), "name"])


def merge_tree(landed: Landed, stored: dict[str, DataFrame], machine_key: list[str], site: str | None = None) -> dict[str, DataFrame]:
    """Outcomes of clusters, devices, virtual_machines, interfaces, ip_addresses and virtual_disks.

    Each level refers to its parents several times, so their outcomes are checkpointed: the plan of a
    level then holds no other level.
    """
    out = {"clusters": cluster_outcomes(landed.machines, stored["records"], site).checkpoint()}
    clusters = parents_from(out["clusters"].withColumn("cluster", F.col("name")), ["cluster"], "cluster")
    machines = stored["records"].where("resource = 'virtual_machines'").select("id", "name", F.col("scope").alias("cluster"), "status")
    compare = [Compare("status", normalise=F.lower), *([] if "cluster" in machine_key else [Compare("cluster")])]
    out["virtual_machines"] = with_object_ids(
        merge_children(landed.machines, clusters, ["cluster"], "virtual_machines", machines, machine_key, compare), "virtual_machines", ["name", "cluster"]
    ).checkpoint()
    owned = out["virtual_machines"].drop("parent_type", "parent_id", "parent_name", "parent_outcome")
    parents = machine_parents = parents_from(owned, ["owner"], MACHINE)
    if landed.hosts is not None:
        devices = merge_outcomes(landed.hosts, stored["devices"].select("id", "name"), ["name"], ["ord"], [])
        out["devices"] = with_object_ids(devices, "devices", ["name", "site"]).checkpoint()
        parents = parents.unionByName(parents_from(out["devices"], ["owner"], DEVICE))
    out["interfaces"] = port_outcomes(landed.ports, parents, stored["interfaces"]).checkpoint()
    out["ip_addresses"] = address_outcomes(landed.addresses, out["interfaces"], stored["addresses"])
    disks = landed.disks.join(machine_parents.select("owner", F.col("parent_name").alias("virtual_machine")), "owner", "left")
    out["virtual_disks"] = merge_children(
        disks, machine_parents, ["owner"], "virtual_disks", stored["vdisks"], ["virtual_machine", "name"], [Compare("size"), Compare("description")]
    )
    return out


def merge_ports(ports: DataFrame, parents: DataFrame, interfaces: DataFrame, fields: list[str]) -> DataFrame:
    """Interfaces of devices and of virtual machines, merged by parent and name; ``fields`` are compared."""
    of_device = F.col("device_id").isNotNull()
    stored = interfaces.select(
        "id", F.when(of_device, DEVICE).otherwise(MACHINE).alias("parent_type"), F.coalesce("device_id", "vm_id").alias("parent_id"), "name", *fields
    )
    rules = {"mac_address": F.upper, "tagged_vlans": F.array_sort}
    return merge_children(ports, parents, ["owner"], "interfaces", stored, PORT_KEY, [Compare(f, normalise=rules.get(f)) for f in fields])


def port_outcomes(ports: DataFrame, parents: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Virtual interfaces with the VLANs that they carry, as a tagged trunk; without VLANs the stored ones stay."""
    has_vlans = F.size("tagged_vlans") > 0
    desired = ports.withColumns(
        {"type": F.lit("virtual"), "tagged_vlans": F.when(has_vlans, F.array_sort("tagged_vlans")), "mode": F.when(has_vlans, F.lit("tagged"))}
    )
    return merge_ports(desired, parents, interfaces, PORT_FIELDS)


def address_outcomes(addresses: DataFrame, ports: DataFrame, stored: DataFrame) -> DataFrame:
    """Addresses merged by address alone: ``moved`` where another interface had them."""
    object_type = F.when(F.col("parent_type") == DEVICE, PORT_TYPES[DEVICE]).otherwise(PORT_TYPES[MACHINE])
    owners = ports.select("owner", F.col("name").alias("port"), "ord", "id", "outcome", object_type.alias("assigned_object_type"))
    types = owners.groupBy("owner", "port").agg(F.max("assigned_object_type").alias("assigned_object_type"))
    parents = parents_from(owners, ["owner", "port"], "interface", name="port").join(types, ["owner", "port"])
    parents = parents.withColumn("assigned_object_id", F.col("parent_id"))
    kept = stored.select("id", "address", "assigned_object_type", "assigned_object_id")
    return merge_children(
        addresses, parents, ["owner", "port"], "addresses", kept, ["address"],
        [Compare("assigned_object_id"), Compare("assigned_object_type")], {"created": "created", "updated": "moved", "noop": "noop"},
    )


def merged_tables(outcomes: dict[str, DataFrame], stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored tables after the merge; written rows carry their parents' ids and the sync tag."""
    ports = outcomes["interfaces"]
    parent = {f"{column}_id": F.when(F.col("parent_type") == kind, F.col("parent_id")) for column, kind in (("device", DEVICE), ("vm", MACHINE))}
    clusters = outcomes["clusters"].withColumn("resource", F.lit("clusters"))
    machines = outcomes["virtual_machines"].withColumns({"resource": F.lit("virtual_machines"), "scope": F.col("cluster")})
    tables = {
        "records": apply_outcomes(apply_outcomes(stored["records"], clusters, ["scope"], SYNC_TAG), machines, ["scope", "status"], SYNC_TAG),
        "interfaces": apply_outcomes(
            stored["interfaces"], ports.withColumns(parent), PORT_FIELDS, SYNC_TAG,
            {"enabled": F.lit(True), "tagged_vlans": F.coalesce("tagged_vlans", F.array())},
        ),
        "addresses": apply_outcomes(
            stored["addresses"], outcomes["ip_addresses"], ["assigned_object_type", "assigned_object_id"], SYNC_TAG, {"status": F.lit("active")}
        ),
        "vdisks": apply_outcomes(stored["vdisks"], outcomes["virtual_disks"], ["size", "description"], SYNC_TAG),
    }
    if "devices" in outcomes:
        unknown = {"device_type": F.lit("Unknown"), "manufacturer": F.lit("Unknown"), "custom_fields": F.create_map(), "last_updated": F.current_timestamp()}
        tables["devices"] = apply_outcomes(stored["devices"], outcomes["devices"], [], SYNC_TAG, unknown)
    return tables


def outcome_rows(outcomes: dict[str, DataFrame]) -> DataFrame:
    """One row per object: ``object, key, id, parent_id, outcome, reason``."""
    below_parent = ["interfaces", "virtual_disks", "inventory_items", "modules", "power_ports"]
    keys = {name: F.concat_ws("/", "parent_name", "name") for name in below_parent}
    keys |= {"ip_addresses": F.col("address"), "module_types": F.concat_ws("/", "manufacturer", "model")}
    rows = None
    for name, frame in outcomes.items():
        parent = F.col("parent_id") if "parent_id" in frame.columns else F.lit(None).cast("bigint")
        part = frame.select(F.lit(name).alias("object"), keys.get(name, F.col("name")).alias("key"), "id", parent.alias("parent_id"), "outcome", "reason")
        rows = part if rows is None else rows.unionByName(part)
    return rows


def stored_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, f"inv_{name}") for name in TABLES}


def within_source(source_url: str, owner: str) -> Column:
    """A key of an object that its source numbers itself."""
    return F.when(F.col(owner).isNotNull(), F.concat_ws("\n", source_url, owner))


# Hypervisors ------------------------------------------------------------------------


def hypervisor_objects(spark: SparkSession, base: str) -> Landed:
    """Machines, hosts and their interfaces and disks, as hypervisors report them.

    A host is known by its id, which names its device; it has no site of its own.  Guests
    report no addresses.
    """
    order = F.struct(*RECORD_POS).alias("ord")
    vms = hypervisor_machines(collection_records(spark, base, "vms")).select(order, within_source("source_url", "vm_id").alias("owner"), "name", "cluster", "status")
    guest = virtualization.labelled_nics(spark, base).select(
        order, within_source("source_url", "vm_id").alias("owner"), F.coalesce(nonblank("label"), nonblank("network"), nonblank("mac")).alias("name"),
        F.col("mac").alias("mac_address"), F.array_compact(F.array("vlan_id")).alias("tagged_vlans"),
    )
    key = ["source_url", "host_id", "device"]
    vnics = last_per_key(records(spark, base, "host_vnics").select(*key, "page", "pos", "mac"), key, ["page", "pos"])
    host = vnics.join(virtualization.host_nic_vlans(spark, base), key).select(
        order, F.col("host_id").alias("owner"), F.col("device").alias("name"), F.upper("mac").alias("mac_address"),
        F.array_compact(F.array("vlan_id")).alias("tagged_vlans"),
    )
    ids = vnics.select("host_id").union(virtualization.portgroups(spark, base).select("owner_id")).where(~is_blank("host_id")).distinct()
    hosts = ids.select(
        F.struct("host_id").alias("ord"), F.col("host_id").alias("owner"), F.col("host_id").alias("name"),
        F.lit("Unknown").alias("site"), F.lit("Hypervisor Host").alias("role"), F.lit("active").alias("status"),
    )
    disks = virtualization.desired_disks(records(spark, base, "vm_disks")).select(
        order, within_source("source_url", "vm_id").alias("owner"), "name", "size", "description"
    )
    none = guest.where(F.lit(False)).select("ord", "owner", F.col("name").alias("port"), F.col("name").alias("address"))
    return Landed(vms, guest.unionByName(host), none, disks, hosts)


def hypervisor_outcomes(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return merge_tree(hypervisor_objects(spark, base), stored_tables(spark, base), ["name", "cluster"], SITE_OF_CLUSTER)


def sync_virtualization(spark: SparkSession, base: str) -> DataFrame:
    """What a sync of the hypervisors does to clusters, hosts, machines, interfaces, disks and VLANs."""
    vlans = virtualization.resolve_scoped_vlan(spark, base).select(
        F.lit("vlans").alias("object"), F.concat_ws("/", F.col("vid").cast("string"), "site").alias("key"), "id", F.col("resolution").alias("outcome")
    )
    return outcome_rows(hypervisor_outcomes(spark, base)).unionByName(vlans, allowMissingColumns=True)


# Clouds -----------------------------------------------------------------------------


def cloud_objects(spark: SparkSession, base: str) -> Landed:
    """Cloud machines, network appliances and unattached interfaces, all as machines.

    Resource ids differ in case between references.  An appliance has one interface, ``frontend``.
    """
    vms, nics = records(spark, base, "cloud_vms"), records(spark, base, "cloud_nics")
    order = lambda collection: F.struct(F.lit(collection).alias("collection"), *RECORD_POS).alias("ord")
    columns = ["owner", "name", "cluster", "status"]
    machines = cloud_machines(vms).select(order("cloud_vms"), F.lower("vm_id").alias("owner"), "name", "cluster", "status")
    found = cloud.appliances(spark, base).withColumn("owner", F.to_json(F.struct("source_url", "collection", "page", "pos")))
    free = cloud.unattached(nics).where("nic_id is not null").withColumn("owner", F.lower("nic_id"))
    machines = machines.unionByName(
        found.select(F.struct("collection", *RECORD_POS).alias("ord"), "owner", "name", cloud.cloud_cluster(F.col("cluster")).alias("cluster"), "status")
    ).unionByName(free.select(order("cloud_nics"), "owner", "name", cloud.cloud_cluster(F.lit(None).cast("string")).alias("cluster"), F.lit("active").alias("status")))

    place = lambda nic, config, kind: F.struct(nic.cast("int").alias("nic"), config.cast("int").alias("config"), kind.alias("kind")).alias("ord")
    zero = F.lit(0)
    used = cloud.vm_addresses(vms, nics, records(spark, base, "cloud_public_ips")).select(
        place(F.col("nic_pos"), F.col("cfg_pos"), F.col("kind")), F.lower("vm_id").alias("owner"), F.col("nic_name").alias("port"), "address"
    )
    fronts = found.select("owner", F.posexplode("addresses").alias("at", "ip")).select(
        place(zero, F.col("at"), F.lit("frontend")), "owner", F.lit("frontend").alias("port"), F.concat("ip", F.lit("/32")).alias("address")
    )
    loose = free.where("address is not null").select(place(zero, zero, F.lit("private")), "owner", F.col("name").alias("port"), "address")
    addresses = used.unionByName(fronts).unionByName(loose)
    ports = addresses.groupBy("owner", F.col("port").alias("name")).agg(F.min("ord").alias("ord"))
    ports = ports.select("ord", "owner", "name", F.lit(None).cast("string").alias("mac_address"), F.array().cast("array<int>").alias("tagged_vlans"))
    disks = cloud.disks(vms).select(
        F.struct(*RECORD_POS).alias("ord"), F.lower("vm_id").alias("owner"), "name", F.col("size_mb").alias("size"), F.lit(None).cast("string").alias("description")
    )
    return Landed(machines.select("ord", *columns), ports, addresses, disks)


def cloud_outcomes(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The tree's outcomes, and those of ``prefixes``."""
    stored = stored_tables(spark, base)
    wanted = cloud.prefixes(records(spark, base, "cloud_vnets")).select(
        F.struct(*RECORD_POS, F.col("is_vnet"), "prefix_pos").alias("ord"), F.col("prefix").alias("name"), "description"
    )
    known = stored["records"].where("resource = 'prefixes'").select("id", "name", "description")
    prefixes = with_object_ids(merge_outcomes(wanted, known, ["name"], ["ord"], [Compare("description")]), "prefixes", ["name", F.lit("")])
    return {"prefixes": prefixes, **merge_tree(cloud_objects(spark, base), stored, ["name"])}


def sync_cloud(spark: SparkSession, base: str) -> DataFrame:
    """What a sync of the clouds does to prefixes, clusters, machines, interfaces, addresses and disks."""
    return outcome_rows(cloud_outcomes(spark, base))


def merged_prefixes(outcomes: DataFrame, stored_records: DataFrame) -> DataFrame:
    return apply_outcomes(stored_records, outcomes.withColumn("resource", F.lit("prefixes")), ["description"], SYNC_TAG)
