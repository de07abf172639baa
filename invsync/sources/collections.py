"""Flat, typed views of the landed collections.

Each view keeps the record's position ``(source_url, page, pos)`` and its
``fetched_at`` so later steps can pick winners by input order, plus the raw
``rec`` variant for nested fields.  Scalar fields are read as text: sources
disagree on types, and the standardisation jobs cast with ``try_*`` functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invsync.sources.landed import collection_records, vstr

RECORD_POS = ["source_url", "page", "pos"]

# Scalar fields of each flat collection, as landed.
FIELDS = {
    "switches": [
        "hostName", "model", "serialNumber", "release", "fabricName", "switchRole", "ipAddress", "status",
        "systemMode",
    ],
    "switch_interfaces": [
        "serialNumber", "ifName", "ifType", "adminState", "operStatus", "ifDescr", "macAddress", "ipAddress",
        "speedStr",
    ],
    "campus_devices": [
        "id", "hostname", "platformId", "role", "softwareType", "softwareVersion", "serialNumber",
        "reachabilityStatus", "family", "managementIpAddress",
    ],
    "campus_interfaces": [
        "deviceId", "portName", "interfaceType", "adminStatus", "operStatus", "description", "macAddress",
        "ipv4Address", "ipv4Mask", "speed",
    ],
    "sites": ["id", "name", "parentId", "siteNameHierarchy"],
    "site_assignments": ["deviceId", "siteId", "siteNameHierarchy"],
    "site_members": ["siteId"],
    "nodes": [
        "uuid", "name", "hostname", "manufacturer", "productName", "serialNumber", "powerStatus", "dataCenter",
    ],
    "cloud_vms": ["id", "name", "location", "subscription_id", "vm_size"],
    "cloud_nics": ["id", "name", "mac_address"],
    "cloud_public_ips": ["id", "ip_address"],
    "cloud_vnets": ["id", "name", "location", "subscription_id"],
    "vm_sizes": ["location", "name", "numberOfCores", "memoryInMB"],
    "portgroups": ["owner_id", "key", "name", "vlan_id", "site"],
    "host_vnics": ["host_id", "device", "mac", "portgroup", "dvs_portgroup_key"],
    "guest_nics": ["vm_id", "network", "macAddress"],
    "vm_hardware": ["vm_id", "macAddress", "label"],
    "vm_disks": ["vm_id", "vm_name", "label", "capacityInKB"],
}


def records(spark: SparkSession, base: str, collection: str) -> DataFrame:
    """``source_url, page, pos, fetched_at, rec`` plus every scalar field as text; an unknown collection is an error."""
    if collection not in FIELDS:
        raise ValueError(f"unknown collection {collection!r}; known are {', '.join(sorted(FIELDS))}")
    recs = collection_records(spark, base, collection)
    return recs.select(
        *RECORD_POS, "fetched_at", "rec", *[vstr(f).alias(f) for f in FIELDS[collection]]
    )
