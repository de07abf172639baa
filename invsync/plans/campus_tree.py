"""The campus network as a tree: placed devices, their interfaces and addresses, and primary addresses.

A device that several records report is merged once.  Access points get a management and a
radio interface in place of the fetched ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import is_blank
from invsync.operators.children import BLOCKING, apply_outcomes, parents_from, with_object_ids
from invsync.operators.merge import Compare, merge_outcomes
from invsync.plans import campus
from invsync.plans.machine_trees import DEVICE, SYNC_TAG, address_outcomes, merge_ports, outcome_rows, within_source
from invsync.plans.ports import CAMPUS_TYPES, type_of_code
from invsync.sources.collections import RECORD_POS, records
from invsync.sources.tables import read_table

PLACE = ["site", "location"]
PORT_FIELDS = ["type", "enabled", "mac_address", "description"]


def placed_devices(spark: SparkSession, base: str) -> DataFrame:
    """One desired row per device, with the site and location of its place in the hierarchy, if it has one."""
    kept = records(spark, base, "campus_devices").join(campus.dedupe_devices(spark, base).select(*RECORD_POS), RECORD_POS, "left_semi")
    hierarchy = campus.assign_sites_fallback(spark, base).select("source_url", "device_id", "hierarchy")
    site, location = campus.site_and_location(F.col("hierarchy"))
    placed = campus.desired_devices(kept).join(hierarchy, ["source_url", "device_id"], "left")
    return placed.withColumns({"site": site, "location": location, "owner": within_source("source_url", "device_id"), "ord": F.struct(*RECORD_POS)})


def device_outcomes(devices: DataFrame, stored: DataFrame) -> DataFrame:
    """Devices merged by serial and name; those without a site are ``skipped`` as ``unassigned``.

    Names of sites and locations compare without case, and keep their stored spelling.
    """
    columns = ["id", *campus.DEVICE_KEY, "status", *PLACE]
    compare = [Compare("status", normalise=F.lower), *[Compare(c, normalise=F.lower) for c in PLACE]]
    merged = merge_outcomes(devices.where("site is not null"), stored.select(columns), campus.DEVICE_KEY, ["ord"], compare)
    merged = merged.withColumns({c: F.when(F.lower(c) == F.lower(f"stored_{c}"), F.col(f"stored_{c}")).otherwise(F.col(c)) for c in PLACE})
    loose = devices.where("site is null").withColumns({"outcome": F.lit("skipped"), "reason": F.lit("unassigned")})
    return with_object_ids(merged.unionByName(loose, allowMissingColumns=True), "devices", campus.DEVICE_KEY)


def landed_ports(spark: SparkSession, base: str) -> DataFrame:
    """Fetched interfaces, and those that stand for them at access points, with their address."""
    made = campus.synthesize_ap_interfaces(spark, base).withColumn("ord", F.struct(*RECORD_POS, F.col("name").alias("port")))
    made = made.withColumn("owner", within_source("source_url", "device_id"))
    fetched = records(spark, base, "campus_interfaces").withColumn("owner", within_source("source_url", "deviceId"))
    fetched = fetched.join(made.select("owner").distinct(), "owner", "left_anti")
    address = F.when(campus.is_ipv4(F.col("ipv4Address")), campus.interface_address(F.col("ipv4Address"), F.col("ipv4Mask")))
    fetched = fetched.select(
        F.struct(*RECORD_POS, F.col("portName").alias("port")).alias("ord"), "owner", F.col("portName").alias("name"),
        type_of_code(F.col("interfaceType"), CAMPUS_TYPES).alias("type"), F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce(F.upper("adminStatus") == "UP", F.lit(False)).alias("enabled"), address.alias("address"),
        F.when(~is_blank("macAddress"), F.upper("macAddress")).alias("mac_address"),
    )
    return fetched.unionByName(made.select("ord", "owner", "name", "type", "description", "enabled", "address"), allowMissingColumns=True)


def primary_outcomes(addresses: DataFrame, ports: DataFrame, devices: DataFrame) -> DataFrame:
    """Each device's first accepted IPv4 address as its primary one, compared with the stored pointer."""
    port_owner = ports.where(~F.col("outcome").isin(BLOCKING)).select(F.col("id").alias("port_id"), F.col("parent_id").alias("device_id"), F.col("parent_name").alias("name"))
    accepted = addresses.where(~F.col("outcome").isin(BLOCKING) & ~F.col("address").contains(":"))
    held = accepted.select("ord", "id", F.col("parent_id").alias("port_id")).join(port_owner.distinct(), "port_id")
    first = held.groupBy("device_id", "name").agg(F.min_by("id", "ord").alias("id"))
    pointers = devices.select(F.col("id").alias("device_id"), "primary_ip4")
    outcome = F.when(F.col("id").eqNullSafe(F.col("primary_ip4")), "noop").otherwise("updated")
    return first.join(pointers, "device_id", "left").select("name", "id", F.col("device_id").alias("parent_id"), outcome.alias("outcome"), F.lit(None).cast("string").alias("reason"))


def campus_tree(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Outcomes of devices, interfaces, ip_addresses and primary_ip4."""
    stored = read_table(spark, base, "inv_devices")
    out = {"devices": device_outcomes(placed_devices(spark, base).checkpoint(), stored).checkpoint()}
    ports = landed_ports(spark, base).checkpoint()
    parents = parents_from(out["devices"], ["owner"], DEVICE)
    out["interfaces"] = merge_ports(ports.drop("address"), parents, read_table(spark, base, "inv_interfaces"), PORT_FIELDS).checkpoint()
    addresses = ports.where("address is not null").select("ord", "owner", F.col("name").alias("port"), "address")
    out["ip_addresses"] = address_outcomes(addresses, out["interfaces"], read_table(spark, base, "inv_addresses")).checkpoint()
    out["primary_ip4"] = primary_outcomes(out["ip_addresses"], out["interfaces"], stored)
    return out


def sync_campus_network(spark: SparkSession, base: str) -> DataFrame:
    """What a sync of the campus network does to devices, interfaces, addresses and primary addresses."""
    return outcome_rows(campus_tree(spark, base))


def merged_tables(
    outcomes: dict[str, DataFrame], devices: DataFrame, interfaces: DataFrame, addresses: DataFrame,
    device_fields: Sequence[str] = ("status", *PLACE), port_fields: Sequence[str] = PORT_FIELDS,
) -> dict[str, DataFrame]:
    """The stored tables after the merge, with primary addresses set, and cleared where an address moved away."""
    unknown = ("device_type", "manufacturer", "site")
    new = {c: F.coalesce(c, F.lit("Unknown")) if c in outcomes["devices"].columns else F.lit("Unknown") for c in unknown}
    new |= {"custom_fields": F.create_map(), "last_updated": F.current_timestamp()}
    ports = outcomes["interfaces"].withColumn("device_id", F.col("parent_id"))
    fields = ["assigned_object_type", "assigned_object_id"]
    tables = {
        "devices": apply_outcomes(devices, outcomes["devices"], device_fields, SYNC_TAG, new),
        "interfaces": apply_outcomes(interfaces, ports, port_fields, SYNC_TAG, {"tagged_vlans": F.array()}),
        "addresses": apply_outcomes(addresses, outcomes["ip_addresses"], fields, SYNC_TAG, {"status": F.lit("active")}),
    }
    # The pointers follow the written addresses and interfaces, which are read several times for them.
    tables = {name: table.checkpoint() for name, table in tables.items()}
    elected = outcomes["primary_ip4"].select("id", F.col("parent_id").alias("device_id"))
    elected = elected.join(tables["addresses"].select("id", F.col("address").alias("primary_ip4")), "id")
    tables["devices"] = campus.set_primary_pointers(tables["devices"], elected, tables["addresses"], tables["interfaces"])
    return tables
