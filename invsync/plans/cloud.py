"""Public cloud: networks, VMs, NICs, public IPs and the size catalogue.

Resource ids differ in case between references, so every id join is on the
lower-cased id, and each id keeps its last record by input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import is_blank
from invsync.operators.keyed import last_per_key
from invsync.sources.collections import RECORD_POS, records
from invsync.sources.landed import varr, vlist, vstr
from invsync.sources.tables import read_table

ORDER = RECORD_POS

# Appliance collections unioned into one VM-like shape, public front ends first.
APPLIANCE_COLLECTIONS = {
    "cloud_security_groups": "network-security-group",
    "cloud_app_gateways": "application-gateway",
    "cloud_load_balancers": "load-balancer",
    "cloud_firewalls": "firewall",
    "cloud_vpn_gateways": "vpn-gateway",
}


def cloud_cluster(location: Column) -> Column:
    """The cluster that stands for a cloud region."""
    return F.rtrim(F.concat(F.lit("Azure "), F.coalesce(location, F.lit(""))))


def _last_by_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    d = df.withColumn("_lid", F.lower(id_col)).where(F.col("_lid").isNotNull())
    return last_per_key(d, ["_lid"], ORDER)


def vm_addresses(vms: DataFrame, nics: DataFrame, pips: DataFrame) -> DataFrame:
    vm = _last_by_id(vms).select("_lid", F.col("id").alias("vm_id"), F.posexplode(F.coalesce(varr("nic_ids"), F.array().cast("array<variant>"))).alias("nic_pos", "nic_ref"))
    vm = vm.select("vm_id", "nic_pos", F.lower(F.try_variant_get("nic_ref", "$", "string")).alias("nic_lid"))
    nic = _last_by_id(nics).select(F.col("_lid").alias("nic_lid"), F.col("name").alias("nic_name"), F.col("rec").alias("nic"))
    pip = _last_by_id(pips).select(F.col("_lid").alias("pip_lid"), F.col("ip_address").alias("public_ip"))
    j = vm.join(nic, "nic_lid")
    cfg = j.select("vm_id", "nic_pos", "nic_name", F.posexplode(F.coalesce(varr("ip_configurations", "nic"), F.array().cast("array<variant>"))).alias("cfg_pos", "cfg"))
    cfg = cfg.select(
        "vm_id", "nic_pos", "cfg_pos", "nic_name",
        F.try_variant_get("cfg", "$.private_ip_address", "string").alias("private_ip"),
        F.lower(F.try_variant_get("cfg", "$.public_ip_id", "string")).alias("pip_lid"),
    ).join(pip, "pip_lid", "left")
    both = F.array(
        F.struct(F.lit("private").alias("kind"), F.col("private_ip").alias("ip")),
        F.struct(F.lit("public").alias("kind"), F.col("public_ip").alias("ip")),
    )
    rows = cfg.select("vm_id", "nic_pos", "cfg_pos", "nic_name", F.inline(both)).where(F.col("ip").isNotNull())
    return rows.select("vm_id", "nic_pos", "cfg_pos", "kind", "nic_name", F.concat("ip", F.lit("/32")).alias("address"))


def cloud_vm_nics(spark: SparkSession, base: str) -> DataFrame:
    """Each cloud VM's addresses: private then public per IP configuration."""
    return vm_addresses(
        records(spark, base, "cloud_vms"), records(spark, base, "cloud_nics"), records(spark, base, "cloud_public_ips")
    )


def cloud_vm_sizes(spark: SparkSession, base: str) -> DataFrame:
    """vCPUs and memory per cloud VM record from the size catalogue.

    The catalogue is a fixed list per region; adaptive execution broadcasts
    it when it is under the broadcast threshold and sort-merges otherwise.
    """
    vms = records(spark, base, "cloud_vms")
    sizes = records(spark, base, "vm_sizes").select(
        *ORDER, "location", F.lower("name").alias("size_key"),
        F.col("numberOfCores").try_cast("bigint").alias("vcpus"), F.col("memoryInMB").try_cast("bigint").alias("memory_mb"),
    )
    cat = last_per_key(sizes, ["location", "size_key"], ORDER).drop(*ORDER)
    v = vms.withColumn("size_key", F.lower("vm_size"))
    return v.join(cat, ["location", "size_key"], "left").select(*RECORD_POS, F.col("id").alias("vm_id"), "vcpus", "memory_mb")


def image_label(image_id: Column, publisher: Column, offer: Column, sku: Column) -> Column:
    segs = F.split(image_id, "/")
    low = F.transform(segs, lambda s: F.lower(s))
    gal = F.get(segs, F.array_position(low, "galleries").cast("int"))
    img = F.get(segs, F.array_position(low, "images").cast("int"))
    gal = F.when(F.array_position(low, "galleries") > 0, gal)
    img = F.when(F.array_position(low, "images") > 0, img)
    gallery = F.when(
        gal.isNotNull() & img.isNotNull() & (gal != F.lit("")) & (img != F.lit("")),
        F.concat(F.lit("Gallery: "), gal, F.lit(" / "), img),
    ).otherwise(F.element_at(segs, -1))
    market = F.concat(F.lit("Marketplace: "), publisher, F.lit(" / "), offer, F.lit(" "), F.coalesce(sku, F.lit("")))
    return (
        F.when(F.coalesce(F.lower(image_id).contains("/galleries/"), F.lit(False)), gallery)
        .when(~is_blank(publisher) & ~is_blank(offer), market)
        .otherwise(F.lit("Unknown"))
    )


def cloud_vm_images(spark: SparkSession, base: str) -> DataFrame:
    """Each cloud VM's image as a gallery image, a marketplace offer or Unknown."""
    vms = records(spark, base, "cloud_vms")
    label = image_label(vstr("image.id"), vstr("image.publisher"), vstr("image.offer"), vstr("image.sku"))
    return vms.select(*RECORD_POS, F.col("id").alias("vm_id"), label.alias("platform"))


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def unattached(nics: DataFrame) -> DataFrame:
    vm_ref = F.try_variant_get("rec", "$.virtual_machine", "variant")
    free = nics.where(vm_ref.isNull() | F.is_variant_null(vm_ref))
    pe = F.try_variant_get("rec", "$.private_endpoint", "variant")
    pls = F.try_variant_get("rec", "$.private_link_service", "variant")
    kind = F.when(_present(pe), F.lit("private_endpoint")).when(_present(pls), F.lit("private_link_service")).otherwise(F.lit("orphaned"))
    first_ip = F.try_variant_get(F.get(varr("ip_configurations"), 0), "$.private_ip_address", "string")
    return free.select(
        *RECORD_POS, F.col("id").alias("nic_id"), "name", kind.alias("kind"),
        F.when(first_ip.isNotNull(), F.concat(first_ip, F.lit("/32"))).alias("address"),
    )


def unattached_nics(spark: SparkSession, base: str) -> DataFrame:
    """Cloud NICs attached to no VM, as pseudo-VMs of their kind."""
    return unattached(records(spark, base, "cloud_nics"))


def prefixes(vnets: DataFrame) -> DataFrame:
    sub_name = F.substring(F.col("subscription_id"), 1, 8)
    spaces = vnets.select(
        *RECORD_POS, "name", "location", sub_name.alias("sub"),
        F.posexplode(F.coalesce(varr("address_prefixes"), F.array().cast("array<variant>"))).alias("prefix_pos", "p"),
    ).select(
        *RECORD_POS, F.lit(True).alias("is_vnet"), "prefix_pos", F.try_variant_get("p", "$", "string").alias("prefix"),
        F.concat(F.lit("Azure VNet: "), F.coalesce("name", F.lit("")), F.lit(" (Sub: "), F.coalesce("sub", F.lit("")), F.lit(")")).alias("description"),
        "location",
    )
    subnets = vnets.select(
        *RECORD_POS, "name", "location",
        F.posexplode(F.coalesce(varr("subnets"), F.array().cast("array<variant>"))).alias("prefix_pos", "s"),
    ).select(
        *RECORD_POS, F.lit(False).alias("is_vnet"), "prefix_pos", F.try_variant_get("s", "$.address_prefix", "string").alias("prefix"),
        F.concat(
            F.lit("Azure Subnet: "), F.coalesce(F.try_variant_get("s", "$.name", "string"), F.lit("")),
            F.lit(" (VNet: "), F.coalesce("name", F.lit("")), F.lit(")"),
        ).alias("description"),
        "location",
    )
    both = spaces.unionByName(subnets).where(F.coalesce(F.col("prefix").contains("/"), F.lit(False)))
    return both.select(
        *RECORD_POS, "is_vnet", "prefix_pos", "prefix", "description",
        F.coalesce("location", F.lit("")).alias("location"), F.lit("active").alias("status"),
    )


def union_prefixes(spark: SparkSession, base: str) -> DataFrame:
    """Network address spaces and subnet prefixes as IP prefixes."""
    return prefixes(records(spark, base, "cloud_vnets"))


def disks(vms: DataFrame) -> DataFrame:
    os_gb = vstr("os_disk_gb").try_cast("bigint")
    os_disk = F.array(F.struct(F.lit("os-disk").alias("name"), os_gb.alias("gb")))
    data = F.transform(
        F.coalesce(varr("data_disk_gb"), F.array().cast("array<variant>")),
        lambda d, i: F.struct(F.concat(F.lit("data-disk-"), (i + 1).cast("string")).alias("name"), F.try_variant_get(d, "$", "bigint").alias("gb")),
    )
    all_disks = F.filter(F.concat(os_disk, data), lambda d: d["gb"].isNotNull() & (d["gb"] != 0))
    return vms.select(*RECORD_POS, F.col("id").alias("vm_id"), F.inline(all_disks)).select(
        *RECORD_POS, "vm_id", "name", (F.col("gb") * 1024).alias("size_mb")
    )


def union_disks(spark: SparkSession, base: str) -> DataFrame:
    """Each cloud VM's OS disk and numbered data disks, sized in MB."""
    return disks(records(spark, base, "cloud_vms"))


def appliances(spark: SparkSession, base: str) -> DataFrame:
    """Security groups, gateways, balancers and firewalls as VM-like rows.

    Each appliance lists its public front-end addresses before its private
    ones, each in the order of its configurations.
    """
    from invsync.sources.landed import collection_records, records_of

    recs = collection_records(spark, base, *APPLIANCE_COLLECTIONS)
    role = F.create_map(*[x for k, v in APPLIANCE_COLLECTIONS.items() for x in (F.lit(k), F.lit(v))])[F.col("collection")]
    key = ["source_url", "collection", "page", "pos"]
    fronts = recs.select(*key, F.posexplode(F.concat(vlist("frontend_ip_configurations"), vlist("ip_configurations"))).alias("front", "f"))
    private = fronts.select(*key, F.lit(1).alias("side"), "front", vstr("private_ip_address", "f").alias("address"))
    extra = read_table(spark, base, "landed_extra").where("collection = 'cloud_public_ips'")
    ips = records_of(extra).groupBy(F.lower(vstr("id")).alias("ip_id")).agg(F.max(vstr("ip_address")).alias("address"))
    public = fronts.select(*key, F.lit(0).alias("side"), "front", F.lower(vstr("public_ip_id", "f")).alias("ip_id")).join(ips, "ip_id")
    found = public.drop("ip_id").unionByName(private).where("address is not null")
    addresses = found.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("side", "front", "address"))).alias("found"))
    return recs.join(addresses, key, "left").select(
        *key, vstr("name").alias("name"), vstr("location").alias("cluster"), vstr("subscription_id").alias("tenant"),
        role.alias("role"), F.lit("active").alias("status"),
        F.coalesce(F.transform("found", lambda x: x["address"]), F.array().cast("array<string>")).alias("addresses"),
    )


def union_appliances(spark: SparkSession, base: str) -> DataFrame:
    """Cloud network appliances in one VM-like shape."""
    return appliances(spark, base)
