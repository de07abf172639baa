"""Steps that several syncs share: details laid over listed records, tags, load balancers and module attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import is_blank, trim_ws
from invsync.operators.keyed import last_per_key
from invsync.operators.merge import Compare, merge_outcomes
from invsync.sources.collections import RECORD_POS, records
from invsync.sources.landed import collection_records, vstr
from invsync.sources.tables import read_table

# Details and tags -----------------------------------------------------------------


def overlay(items: DataFrame, details: DataFrame, id_field: str) -> DataFrame:
    """Shallow merge of each item with its detail by id; the detail wins, even
    with an explicit null.  Items without an id or a detail stay unchanged."""
    d = last_per_key(
        details.select(F.col(id_field).alias("_id"), *RECORD_POS, F.col("rec").alias("detail")).where(F.col("_id").isNotNull()),
        ["_id"], RECORD_POS,
    ).select("_id", "detail")
    j = items.join(d, items[id_field] == d["_id"], "left")
    as_map = "map<string,variant>"
    item_map = F.try_variant_get(F.col("rec"), "$", as_map)
    detail_map = F.try_variant_get(F.col("detail"), "$", as_map)
    merged = F.map_zip_with(item_map, detail_map, lambda k, a, b: F.coalesce(b, a))
    out = F.when(detail_map.isNull(), item_map).otherwise(merged)
    return j.select(*RECORD_POS, F.col(id_field).alias("id"), F.to_json(out).alias("record"))


def detailed_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Servers as ``servers.nodes`` gives them, with their detail records laid over."""
    rows = overlay_detail(spark, base).withColumn("rec", F.try_parse_json("record"))
    return rows.select(*RECORD_POS, "rec", vstr("name").alias("name"), vstr("serialNumber").alias("serialNumber"))


def overlay_detail(spark: SparkSession, base: str, detail_collection: str = "node_details") -> DataFrame:
    """Listed servers overlaid with their fetched detail records by uuid."""
    items = records(spark, base, "nodes")
    details = collection_records(spark, base, detail_collection).withColumn("uuid", vstr("uuid"))
    return overlay(items, details, "uuid")


def attach_object_tags(spark: SparkSession, base: str, collection: str = "tag_associations") -> DataFrame:
    """Hypervisor tag ids per VM by object id; the last association wins and a
    VM without one gets an empty set."""
    vms = collection_records(spark, base, "vms").select(vstr("id").alias("vm_id"))
    vms = vms.where(F.col("vm_id").isNotNull()).distinct()
    assoc = collection_records(spark, base, collection).select(
        *RECORD_POS, vstr("object_id.id").alias("vm_id"),
        F.coalesce(F.try_variant_get("rec", "$.tag_ids", "array<string>"), F.array().cast("array<string>")).alias("tag_ids"),
    )
    last = last_per_key(assoc, ["vm_id"], RECORD_POS).select("vm_id", "tag_ids")
    return vms.join(last, "vm_id", "left").select(
        "vm_id", F.array_sort(F.array_distinct(F.coalesce("tag_ids", F.array().cast("array<string>")))).alias("tag_ids")
    )


# Load balancers -------------------------------------------------------------------


def vlan_without_partition(c: Column) -> Column:
    """'/Common/vlan10' is 'vlan10'."""
    return F.regexp_replace(c, r"^/[^/]*/", "")


def self_ips_by_interface(interfaces: DataFrame, self_ips: DataFrame) -> DataFrame:
    ips = self_ips.select("source_url", vlan_without_partition(F.col("vlan")).alias("name"), *RECORD_POS[1:], "address")
    grouped = ips.groupBy("source_url", "name").agg(F.array_sort(F.collect_list(F.struct("page", "pos", "address"))).alias("_a"))
    j = interfaces.join(grouped, ["source_url", "name"], "left")
    return j.withColumn(
        "addresses", F.coalesce(F.transform("_a", lambda x: x["address"]), F.array().cast("array<string>"))
    ).drop("_a")


def attach_self_ips(spark: SparkSession, base: str) -> DataFrame:
    """Load-balancer interfaces with the self addresses of their VLAN."""
    ifs = collection_records(spark, base, "lb_interfaces").select(*RECORD_POS, vstr("name").alias("name"))
    ips = collection_records(spark, base, "lb_self_ips").select(*RECORD_POS, vstr("address").alias("address"), vstr("vlan").alias("vlan"))
    return self_ips_by_interface(ifs, ips).select(*RECORD_POS, "name", "addresses")


def desired_balancers(spark: SparkSession, base: str) -> DataFrame:
    """One device per load-balancer endpoint; hardware serial and model come before device info."""
    info = collection_records(spark, base, "lb_device_info").select(
        "source_url", *RECORD_POS[1:], vstr("hostname").alias("hostname"), vstr("chassisId").alias("info_serial"), vstr("platformId").alias("info_model")
    )
    hw = collection_records(spark, base, "lb_hardware").select(
        "source_url", *RECORD_POS[1:], vstr("serial").alias("hw_serial"), vstr("model").alias("hw_model")
    )
    info = last_per_key(info, ["source_url"], ["page", "pos"])
    hw = last_per_key(hw, ["source_url"], ["page", "pos"])
    return info.join(hw, "source_url", "left").select(
        "source_url", F.substring_index(F.col("hostname"), ".", 1).alias("name"),
        F.coalesce(F.when(~is_blank("hw_serial"), F.col("hw_serial")), F.col("info_serial")).alias("serial"),
        F.coalesce(F.when(~is_blank("hw_model"), F.col("hw_model")), F.col("info_model")).alias("model"),
        F.lit("active").alias("status"),
    )


def balancer_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Load balancers merged into devices by name, with the stored device of each endpoint."""
    stored = read_table(spark, base, "inv_devices").select("id", "name", "serial", "status")
    desired = desired_balancers(spark, base).withColumn("ord", F.col("source_url"))
    out = merge_outcomes(desired, stored, ["name"], ["ord"], [Compare("serial"), Compare("status")])
    return out.withColumn("device_id", F.when(F.col("matches") == 1, F.col("stored_id")))


# Module attributes ----------------------------------------------------------------


def attribute_map(entry: Column, skip: list[str]) -> Column:
    m = F.try_variant_get(entry, "$", "map<string,string>")
    return F.map_filter(m, lambda k, v: v.isNotNull() & ~k.isin(skip))


def attributes_equal(a: Column, b: Column) -> Column:
    """Attribute maps compared ignoring key order and null values."""
    def norm(m):
        return F.array_sort(F.map_entries(F.map_filter(m, lambda k, v: v.isNotNull())))

    return F.coalesce(norm(a) == norm(b), F.lit(False))


def module_type_attributes(spark: SparkSession, base: str) -> DataFrame:
    from invsync.plans.servers import chosen_nodes, nodes

    n = chosen_nodes(nodes(spark, base))
    skip = ["socket", "displayName", "partNumber", "serialNumber", "manufacturer", "name", "slot"]
    blocks = F.concat(
        F.transform(F.coalesce(F.try_variant_get("rec", "$.processors", "array<variant>"), F.array().cast("array<variant>")), lambda m: F.struct(F.try_variant_get(m, "$.displayName", "string").alias("model"), attribute_map(m, skip).alias("attributes"))),
        F.transform(F.coalesce(F.try_variant_get("rec", "$.memoryModules", "array<variant>"), F.array().cast("array<variant>")), lambda m: F.struct(F.try_variant_get(m, "$.partNumber", "string").alias("model"), attribute_map(m, skip).alias("attributes"))),
        F.transform(F.coalesce(F.try_variant_get("rec", "$.powerSupplies", "array<variant>"), F.array().cast("array<variant>")), lambda m: F.struct(F.try_variant_get(m, "$.partNumber", "string").alias("model"), attribute_map(m, skip).alias("attributes"))),
    )
    c = n.select(*RECORD_POS, F.posexplode(blocks).alias("item_pos", "c")).select(*RECORD_POS, "item_pos", "c.model", "c.attributes")
    c = c.where(~is_blank("model")).withColumn("model", trim_ws("model"))
    return last_per_key(c, ["model"], [*RECORD_POS, "item_pos"]).select("model", "attributes")


def merge_module_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Per desired module type, whether its attribute map differs from the
    stored one; when it does, the whole new map is sent.  Of several stored types of
    one model the last counts; nulls and the order of keys do not matter."""
    desired = module_type_attributes(spark, base)
    text = F.try_parse_json("attributes")
    pairs = F.filter(F.try_variant_get(text, "$", "array<struct<name:string,value:string>>"), lambda p: p["name"].isNotNull())
    listed = F.map_from_entries(F.filter(pairs, lambda p: p["value"].isNotNull()))
    stored = last_per_key(read_table(spark, base, "inv_module_types"), ["model"], ["id"]).select(
        "model", F.coalesce(F.try_variant_get(text, "$", "map<string,string>"), listed).alias("stored_attributes")
    )
    j = desired.join(stored, "model", "left")
    has = F.size(F.col("attributes")) > 0
    changed = has & ~attributes_equal(F.col("attributes"), F.col("stored_attributes"))
    return j.select("model", changed.alias("changed"), F.when(changed, F.to_json("attributes")).alias("payload"))
