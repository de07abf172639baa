"""Load balancers as trees: one device for each endpoint, its interfaces and their self addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.operators.children import apply_outcomes, parents_from, with_object_ids
from invsync.plans.machine_trees import DEVICE, SYNC_TAG, address_outcomes, merge_ports, outcome_rows
from invsync.plans.pipelines import balancer_outcomes, vlan_without_partition
from invsync.plans.ports import type_of_media
from invsync.sources.landed import collection_records, vbool, vlong, vstr
from invsync.sources.tables import read_table

FIELDS = ["type", "enabled", "mtu", "mac_address"]


def balancer_tree(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Outcomes of devices, interfaces and ip_addresses; an address belongs to the interface named like its VLAN."""
    place = F.struct("page", "pos").alias("ord")
    devices = with_object_ids(balancer_outcomes(spark, base).withColumn("site", F.lit("Unknown")), "devices", ["name", "site"]).checkpoint()
    parents = parents_from(devices.withColumn("owner", F.col("source_url")), ["owner"], DEVICE)
    ports = collection_records(spark, base, "lb_interfaces").select(
        place, F.col("source_url").alias("owner"), vstr("name").alias("name"), F.upper(vstr("macAddress")).alias("mac_address"),
        vlong("mtu").cast("int").alias("mtu"), vbool("enabled").alias("enabled"), type_of_media(vstr("name"), vstr("mediaActive")).alias("type"),
    )
    interfaces = merge_ports(ports, parents, read_table(spark, base, "inv_interfaces"), FIELDS).checkpoint()
    addresses = collection_records(spark, base, "lb_self_ips").select(
        place, F.col("source_url").alias("owner"), vlan_without_partition(vstr("vlan")).alias("port"), vstr("address").alias("address")
    )
    return {"devices": devices, "interfaces": interfaces, "ip_addresses": address_outcomes(addresses, interfaces, read_table(spark, base, "inv_addresses"))}


def sync_load_balancers(spark: SparkSession, base: str) -> DataFrame:
    """What a sync of the load balancers does to their devices, interfaces and self addresses."""
    return outcome_rows(balancer_tree(spark, base))


def merged_tables(outcomes: dict[str, DataFrame], devices: DataFrame, interfaces: DataFrame, addresses: DataFrame) -> dict[str, DataFrame]:
    """The stored tables after the merge."""
    new_device = {
        "role": F.lit("Load Balancer"), "device_type": F.coalesce("model", F.lit("Unknown")), "manufacturer": F.lit("Unknown"),
        "custom_fields": F.create_map(), "last_updated": F.current_timestamp(),
    }
    new_port = {"tagged_vlans": F.array()}
    return {
        "devices": apply_outcomes(devices, outcomes["devices"], ["serial", "status"], SYNC_TAG, new_device),
        "interfaces": apply_outcomes(interfaces, outcomes["interfaces"].withColumn("device_id", F.col("parent_id")), FIELDS, SYNC_TAG, new_port),
        "addresses": apply_outcomes(
            addresses, outcomes["ip_addresses"], ["assigned_object_type", "assigned_object_id"], SYNC_TAG, {"status": F.lit("active")}
        ),
    }
