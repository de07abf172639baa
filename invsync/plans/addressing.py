"""Stored prefixes and addresses: how full each prefix is, and primary addresses that change owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.network import host_key, is_ip_interface
from invsync.operators.keyed import last_per_key
from invsync.plans import pipelines
from invsync.sources.collections import RECORD_POS
from invsync.sources.tables import read_table

# The network that contains every host of both families.
EVERYWHERE = "everywhere"


def network_key(host: Column, length: Column) -> Column:
    """The network of a host at a prefix length, as text: family, length and the masked hex digits.

    ``host`` is a host key, ``4:`` or ``6:`` before the address in hex digits.
    """
    digits = F.floor(length / 4).cast("int")
    rest = (length % 4).cast("int")
    digit = F.conv(F.substr(host, digits + 3, F.lit(1)), 16, 10).cast("int")
    step = F.element_at(F.array(F.lit(16), F.lit(8), F.lit(4), F.lit(2)), rest + 1)
    masked = F.when(rest > 0, F.lower(F.hex((digit - digit % step).cast("bigint")))).otherwise(F.lit(""))
    return F.concat(F.substr(host, F.lit(1), F.lit(2)), length.cast("string"), F.lit(":"), F.lower(F.substr(host, F.lit(3), digits)), masked)


def _in_cidr_form(c: str) -> Column:
    return F.col(c).contains("/") & is_ip_interface(c)


def fill_of_prefixes(prefixes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct hosts within each distinct network, and those that no narrower network holds.

    ``prefixes`` has id and prefix, ``addresses`` has address.  A host is counted
    once for each prefix length in use, so hosts and networks meet by equality
    and the counts are reduced before the shuffle.  Hosts held directly are the
    total less the totals of the networks right below.  The last row, without
    an id, counts the hosts outside all prefixes.
    """
    length = F.substring_index("prefix", "/", -1).try_cast("int")
    networks = prefixes.where(_in_cidr_form("prefix")).select("id", "prefix", host_key("prefix").alias("host"), length.alias("length"))
    networks = networks.withColumn("network", network_key(F.col("host"), F.col("length")))
    networks = networks.groupBy("network").agg(F.min_by(F.struct("id", "prefix", "host", "length"), "id").alias("n")).select("network", "n.*")

    # One row per address family, holding at most 129 lengths.
    lengths = networks.groupBy(F.substring("host", 1, 2).alias("family")).agg(F.collect_set("length").alias("lengths"))
    lengths = F.broadcast(lengths)
    none = F.array().cast("array<int>")

    def containing(rows: DataFrame, keep: Column) -> DataFrame:
        """Each row with every network in use that may hold its host; ``at`` is the network's length."""
        known = rows.withColumn("family", F.substring("host", 1, 2)).join(lengths, "family", "left")
        wider = F.transform(F.coalesce("lengths", none), lambda n: F.struct(n.alias("at"), network_key(F.col("host"), n).alias("within")))
        everywhere = F.array(F.struct(F.lit(-1).alias("at"), F.lit(EVERYWHERE).alias("within")))
        return known.select(*rows.columns, F.inline(F.concat(wider, everywhere))).where(keep)

    hosts = addresses.where(_in_cidr_form("address")).select(host_key("address").alias("host")).distinct()
    totals = containing(hosts, F.lit(True)).groupBy(F.col("within").alias("network")).agg(F.count(F.lit(1)).alias("total"))
    root = networks.sparkSession.range(1).select(F.lit(EVERYWHERE).alias("network"))
    every = networks.select("network", "id", "prefix").unionByName(root, allowMissingColumns=True)
    filled = every.join(totals, "network", "left").withColumn("total", F.coalesce("total", F.lit(0)))

    stored = every.select(F.col("network").alias("within"))
    parents = containing(networks.select("network", "host", "length"), F.col("at") < F.col("length")).join(stored, "within", "left_semi")
    parents = parents.groupBy("network").agg(F.max_by("within", "at").alias("parent"))
    below = filled.join(parents, "network").groupBy(F.col("parent").alias("network")).agg(F.sum("total").alias("below"))
    direct = F.col("total") - F.coalesce("below", F.lit(0))
    return filled.join(below, "network", "left").select(
        "id", "prefix", direct.alias("direct"), F.when(F.col("network") == EVERYWHERE, direct).otherwise(F.col("total")).alias("total")
    )


def prefix_utilization(spark: SparkSession, base: str) -> DataFrame:
    """How many stored addresses each stored prefix holds, directly and in all."""
    prefixes = read_table(spark, base, "inv_records").where("resource = 'prefixes'").select("id", F.col("name").alias("prefix"))
    return fill_of_prefixes(prefixes, read_table(spark, base, "inv_addresses").select("address"))


def primary_moves(attached: DataFrame, owners: DataFrame, devices: DataFrame, interfaces: DataFrame, addresses: DataFrame) -> DataFrame:
    """Primary addresses that an attachment moves to another interface.

    ``attached`` has the record position, interface name and addresses;
    ``owners`` the outcome and stored device of each source.  ``cleared`` tells
    whether the address leaves the device, which then loses its pointer; within
    the device the pointer stays.  A failed or skipped owner moves nothing.
    """
    owned = attached.join(owners.select("source_url", "outcome", F.col("device_id").alias("new_device")), "source_url", "left")
    owned = owned.where(F.coalesce(~F.col("outcome").isin("error", "skipped"), F.lit(True)))
    wanted = owned.select(*RECORD_POS, "new_device", F.col("name").alias("new_name"), F.explode("addresses").alias("address"))
    wanted = last_per_key(wanted, ["address"], RECORD_POS).drop(*RECORD_POS)
    single = addresses.groupBy("address").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct("id", "assigned_object_type", "assigned_object_id")).alias("a")
    )
    single = single.where("rows = 1 and a.assigned_object_type = 'dcim.interface'")
    held = wanted.join(single.select("address", F.col("a.id").alias("address_id"), F.col("a.assigned_object_id").alias("interface_id")), "address")
    current = interfaces.where("device_id is not null").select(F.col("id").alias("interface_id"), "device_id", F.col("name").alias("old_name"))
    held = held.join(current, "interface_id")
    stays = F.col("device_id").eqNullSafe(F.col("new_device"))
    moved = held.where(~(stays & F.col("old_name").eqNullSafe(F.col("new_name")))).select(
        "device_id", "address_id", (~stays).alias("cleared"),
        F.when(F.col("address").contains(":"), F.lit("primary_ip6")).otherwise(F.lit("primary_ip4")).alias("field"),
    )
    pointers = devices.select(
        F.col("id").alias("device_id"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("address_id")) for f in ("primary_ip4", "primary_ip6")])),
    )
    return moved.join(pointers, ["device_id", "field", "address_id"], "left_semi").select("device_id", "field", "address_id", "cleared")


def reassign_primary_ips(spark: SparkSession, base: str) -> DataFrame:
    """Primary addresses that load balancers take over, and whether the old owner's pointer is cleared."""
    return primary_moves(
        pipelines.attach_self_ips(spark, base),
        pipelines.balancer_outcomes(spark, base),
        *[read_table(spark, base, t) for t in ("inv_devices", "inv_interfaces", "inv_addresses")],
    )


def clear_moved_pointers(devices: DataFrame, moves: DataFrame) -> DataFrame:
    """The device table without the primary pointers whose address went to another device."""
    gone = moves.where("cleared").groupBy(F.col("device_id").alias("id")).agg(F.collect_set("field").alias("_gone"))
    cleared = lambda f: F.when(F.coalesce(F.array_contains("_gone", f), F.lit(False)), None).otherwise(F.col(f))
    return devices.join(gone, "id", "left").withColumns({f: cleared(f) for f in ("primary_ip4", "primary_ip6")}).select(*devices.columns)
