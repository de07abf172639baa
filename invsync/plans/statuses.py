"""Raw power and reachability states recoded into inventory statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.sources.collections import RECORD_POS, records
from invsync.sources.landed import varr

# Server power states (lower-cased) that mean the server is active; any other
# state is offline.
SERVER_POWER_ACTIVE = {"on": "active", "powered on": "active", "power on": "active", "poweredon": "active"}

# Switch states (lower-cased) that mean the switch is active; any other state is offline.
SWITCH_ACTIVE = {"alive": "active", "ok": "active"}

# Cloud VM power codes after 'PowerState/' (lower-cased) and their statuses;
# a VM with any other code, or none, is active.
CLOUD_POWER = {
    "running": "active",
    "stopped": "offline",
    "deallocated": "offline",
    "stopping": "offline",
    "deallocating": "offline",
    "starting": "offline",
    "creating": "offline",
    "failed": "failed",
    "unhealthy": "failed",
}


def lookup(c: Column, mapping: dict[str, str], default: str | None) -> Column:
    """Exact lookup in a literal map, with a default for anything else."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(m, c)
    return found if default is None else F.coalesce(found, F.lit(default))


def cloud_status(statuses: Column) -> Column:
    """The first 'PowerState/' code decides; an unknown code or none means active."""
    first = F.get(F.filter(statuses, lambda s: s.startswith("PowerState/")), 0)
    return lookup(F.lower(F.substring_index(first, "/", -1)), CLOUD_POWER, "active")


def power_codes() -> Column:
    """The status codes of a cloud VM record, in order."""
    codes = F.transform(varr("statuses"), lambda v: F.try_variant_get(v, "$", "string"))
    return F.coalesce(codes, F.array().cast("array<string>"))


def recode_values(spark: SparkSession, base: str) -> DataFrame:
    """Inventory status of every server, fabric switch and cloud VM record."""
    n = records(spark, base, "nodes").select(
        F.lit("nodes").alias("collection"), *RECORD_POS,
        lookup(F.lower("powerStatus"), SERVER_POWER_ACTIVE, "offline").alias("status"),
    )
    c = records(spark, base, "switches").select(
        F.lit("switches").alias("collection"), *RECORD_POS, lookup(F.lower("status"), SWITCH_ACTIVE, "offline").alias("status")
    )
    v = records(spark, base, "cloud_vms").select(
        F.lit("cloud_vms").alias("collection"), *RECORD_POS,
        cloud_status(power_codes()).alias("status"),
    )
    return n.unionByName(c).unionByName(v)
