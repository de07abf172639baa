"""Walked routers and hosts as trees: devices, their interfaces and addresses, and primary addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.network import is_link_local, standard_mac
from invsync.functions.rules import LINUX_INTERFACE_TYPE_RULES, first_changing_rule
from invsync.functions.text import canonical_vendor, is_blank, nonblank, trimmed_or_null
from invsync.operators.children import parents_from, with_object_ids
from invsync.operators.merge import Compare, merge_outcomes
from invsync.plans import campus_tree
from invsync.plans.machine_trees import DEVICE, address_outcomes, merge_ports, outcome_rows
from invsync.plans.walk import OS_VERSION_PATTERNS, addresses_from_walk, devices_from_walk, first_match, interface_class, interfaces_from_walk
from invsync.sources.tables import read_table

UPDATED = ["manufacturer", "device_type", "platform", "status"]
FILLED = ["role", "site"]
PORT_FIELDS = ["type", "enabled", "mac_address", "mtu", "description"]

# Manufacturers by their enterprise number, which begins a system's object id.
MANUFACTURERS = {"2636": "Juniper Networks", "9": "Cisco"}
# Operating systems by what a system's description holds.
SYSTEMS = {"JUNOS": "Junos", "IOS XE": "IOS XE", "NX-OS": "NX-OS", "Linux": "Linux"}
JUNIPER_MODEL = r"(?i)Juniper Networks.+?Inc\. (\S+)"


def _first_named(text: Column, names: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(text.contains(part), F.lit(name)) for part, name in names.items()])


def walked_devices(walk: DataFrame) -> DataFrame:
    """What each walked host's device should be; unknown parts are null.

    The platform is the operating system with its version, the site what the system says of its location."""
    d = devices_from_walk(walk)
    system, number = _first_named(F.col("sys_descr"), SYSTEMS), F.regexp_extract("sys_object_id", r"^1\.3\.6\.1\.4\.1\.([0-9]+)", 1)
    maker = F.coalesce(*[F.when(number == code, F.lit(name)) for code, name in MANUFACTURERS.items()])
    return d.select(
        F.col("host").alias("owner"), F.struct("host").alias("ord"), "name", maker.alias("manufacturer"),
        F.coalesce(first_match(F.col("sys_descr"), [JUNIPER_MODEL]), F.when(system == "Linux", "Linux Server")).alias("device_type"),
        F.when(system.isNotNull(), F.concat_ws(" ", system, first_match(F.col("sys_descr"), OS_VERSION_PATTERNS))).alias("platform"),
        F.lit("active").alias("status"), F.when(system == "Linux", "Server").otherwise("Router").alias("role"),
        trimmed_or_null("sys_location").alias("site"),
    )


def device_outcomes(devices: DataFrame, stored: DataFrame) -> DataFrame:
    """Devices merged by name; role and site are only filled where the stored device has none."""
    known = stored.select("id", "name", *UPDATED, *FILLED).withColumn("site", F.when(F.col("site") != "Unknown", F.col("site")))
    rules = {"status": F.lower, "manufacturer": canonical_vendor}
    compare = [Compare(f, normalise=rules.get(f)) for f in UPDATED] + [Compare(f, only_blank=True) for f in FILLED]
    merged = merge_outcomes(devices, known, ["name"], ["ord"], compare)
    kept = {f: F.when(is_blank(f"stored_{f}"), F.col(f)) for f in FILLED}
    return with_object_ids(merged.withColumns(kept), "devices", ["name", F.lit("")])


def port_type(name: Column, if_type: Column, speed: Column) -> Column:
    """The type that the rules give a name, else one by type code and speed."""
    ruled = first_changing_rule(F.lower(name), LINUX_INTERFACE_TYPE_RULES)
    return F.coalesce(F.when(ruled != F.lower(name), ruled), interface_class(name, if_type, speed))


def walk_tree(walk: DataFrame, devices: DataFrame, interfaces: DataFrame, addresses: DataFrame) -> dict[str, DataFrame]:
    """Outcomes of devices, interfaces, ip_addresses and primary_ip4; link-local addresses are left out."""
    out = {"devices": device_outcomes(walked_devices(walk), devices).checkpoint()}
    found = interfaces_from_walk(walk).checkpoint()
    ports = found.select(
        F.col("host").alias("owner"), F.struct("if_index").alias("ord"), "name", port_type(F.col("name"), F.col("if_type"), F.col("speed_mbps")).alias("type"),
        (F.col("admin_status") == "up").alias("enabled"), nonblank(standard_mac(F.col("raw_mac"))).alias("mac_address"),
        F.when(F.col("mtu") > 0, F.col("mtu").try_cast("int")).alias("mtu"), trimmed_or_null("alias").alias("description"),
    )
    out["interfaces"] = merge_ports(ports, parents_from(out["devices"], ["owner"], DEVICE), interfaces, PORT_FIELDS).checkpoint()
    held = addresses_from_walk(walk, found).where(~is_link_local(F.col("address"))).select(
        F.struct("if_index", "address", "host").alias("ord"), F.col("host").alias("owner"), F.col("if_name").alias("port"), F.col("cidr").alias("address")
    )
    out["ip_addresses"] = address_outcomes(held, out["interfaces"], addresses).checkpoint()
    out["primary_ip4"] = campus_tree.primary_outcomes(out["ip_addresses"], out["interfaces"], devices)
    return out


def stored_walk_tree(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return walk_tree(*[read_table(spark, base, name) for name in ("oid_walk", "inv_devices", "inv_interfaces", "inv_addresses")])


def sync_walked_devices(spark: SparkSession, base: str) -> DataFrame:
    """What a sync of the walked hosts does to devices, interfaces, addresses and primary addresses."""
    return outcome_rows(stored_walk_tree(spark, base))


def merged_tables(outcomes: dict[str, DataFrame], devices: DataFrame, interfaces: DataFrame, addresses: DataFrame) -> dict[str, DataFrame]:
    """The stored tables after the merge, with primary addresses set."""
    return campus_tree.merged_tables(outcomes, devices, interfaces, addresses, [*UPDATED, *FILLED], PORT_FIELDS)
