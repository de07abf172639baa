"""Audit of the stored inventory: rows whose references or natural keys are broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.sources.tables import read_table

POINTERS = ["primary_ip4", "primary_ip6", "oob_ip"]

NATURAL_KEYS = {
    "inv_devices": ["name", "site"],
    "inv_interfaces": ["device_id", "vm_id", "name"],
    "inv_addresses": ["address"],
    "inv_vlans": ["vid", "site"],
    "inv_vdisks": ["virtual_machine", "name"],
    "inv_records": ["resource", "name", "scope"],
}


def _broken(rows: DataFrame, table: str, field: str, rule: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), "id", F.lit(field).alias("field"), F.lit(rule).alias("rule"))


def dangling(table: str, rows: DataFrame, field: str, target: DataFrame) -> DataFrame:
    """Rows whose ``field`` holds a value that the one column of ``target`` lacks."""
    wanted = rows.select("id", F.col(field).alias("value")).where("value is not null")
    return _broken(wanted.join(target.toDF("value").distinct(), "value", "left_anti").select("id").distinct(), table, field, "dangling")


def repeated(table: str, rows: DataFrame) -> DataFrame:
    """Rows that share their natural key with another one; null parts equal each other."""
    keyed = rows.select("id", F.to_json(F.struct(*NATURAL_KEYS[table])).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return _broken(keyed.join(shared, "key", "left_semi"), table, "key", "duplicate")


def broken_pointers(devices: DataFrame, addresses: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Address pointers of devices that lead nowhere, to another device's address or to the wrong family."""
    pointers = devices.select("id", F.inline(F.array(*[F.struct(F.lit(p).alias("field"), F.col(p).alias("address_id")) for p in POINTERS])))
    owners = interfaces.select(F.col("id").alias("assigned_object_id"), F.col("device_id").alias("owner"))
    known = addresses.select(F.col("id").alias("address_id"), "address", "assigned_object_id").join(owners, "assigned_object_id", "left")
    followed = pointers.where("address_id is not null").join(known, "address_id", "left")
    is_v6, stored = F.col("address").contains(":"), F.col("address").isNotNull()
    wrong_family = ((F.col("field") == "primary_ip4") & is_v6) | ((F.col("field") == "primary_ip6") & ~is_v6)
    rules = F.array_compact(
        F.array(
            F.when(~stored, "dangling"),
            F.when(stored & ~F.col("owner").eqNullSafe(F.col("id")), "foreign"),
            F.when(stored & wrong_family, "family"),
        )
    )
    return followed.select(F.lit("inv_devices").alias("table_name"), "id", "field", F.explode(rules).alias("rule"))


def audit_inventory(spark: SparkSession, base: str) -> DataFrame:
    """One row for each stored row, field and rule that it breaks; sound rows give none."""
    stored = {name: read_table(spark, base, name) for name in NATURAL_KEYS}
    interfaces, addresses = stored["inv_interfaces"], stored["inv_addresses"]
    machines = stored["inv_records"].where("resource = 'virtual_machines'")
    trunks = interfaces.select("id", F.explode("tagged_vlans").alias("tagged_vlans"))
    found = [
        dangling("inv_interfaces", interfaces, "device_id", stored["inv_devices"].select("id")),
        dangling("inv_interfaces", trunks, "tagged_vlans", stored["inv_vlans"].select("vid")),
        dangling("inv_addresses", addresses, "assigned_object_id", interfaces.select("id")),
        dangling("inv_vdisks", stored["inv_vdisks"], "virtual_machine", machines.select("name")),
        broken_pointers(stored["inv_devices"], addresses, interfaces),
        *[repeated(name, rows) for name, rows in stored.items()],
    ]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows
