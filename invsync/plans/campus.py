"""Campus network controller: devices, interfaces, sites and addresses.

The controller lands ``campus_devices``, ``campus_interfaces``, ``sites``,
``site_assignments`` and ``site_members``.  Devices are keyed by
``(serial, name)`` against the stored device table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invsync.functions.network import (
    ip_family,
    is_ipv4,
    is_link_local,
    mask_to_prefix,
)
from invsync.functions.text import is_blank, title_case, trim_ws, is_single_case, short_hostname, strip_instance_port
from invsync.operators.identity import new_id
from invsync.operators.keyed import flag_last, last_per_key, stored_by_key
from invsync.operators.merge import PREVIEW, Compare, counts_by_outcome, merge_outcomes, merged_table
from invsync.operators.tree import walk_up
from invsync.session import work_dir
from invsync.sources.collections import RECORD_POS, records
from invsync.sources.tables import read_table

ORDER = RECORD_POS
DEVICE_KEY = ["serial", "name"]
SYNC_TAG = "Synced"


# Desired rows ---------------------------------------------------------------


def device_name(hostname) -> F.Column:
    """Text before the first dot of the trimmed hostname, cut to 64."""
    return F.substring(F.substring_index(trim_ws(hostname), ".", 1), 1, 64)


def desired_devices(devices: DataFrame) -> DataFrame:
    """Campus device records as desired inventory rows."""
    return devices.select(
        *RECORD_POS,
        F.col("id").alias("device_id"),
        device_name(F.col("hostname")).alias("name"),
        F.upper(trim_ws("serialNumber")).alias("serial"),
        F.when(F.coalesce(F.col("reachabilityStatus").contains("Reachable"), F.lit(False)), F.lit("active"))
        .otherwise(F.lit("offline"))
        .alias("status"),
        F.col("family"),
    )


def preview_devices(desired: DataFrame, stored: DataFrame) -> DataFrame:
    """One preview outcome per desired device record; nothing is written."""
    return merge_outcomes(
        desired,
        stored.select("id", "serial", "name", "status"),
        DEVICE_KEY,
        ORDER,
        [Compare("status")],
        labels=PREVIEW,
    )


def _preview(spark: SparkSession, base: str) -> DataFrame:
    desired = desired_devices(records(spark, base, "campus_devices"))
    return preview_devices(desired, read_table(spark, base, "inv_devices"))


def preview_device_sync(spark: SparkSession, base: str) -> DataFrame:
    """What one campus sync would change in the device inventory, per record."""
    return _preview(spark, base).select(*RECORD_POS, "name", "serial", "outcome", "reason")


# Reports over the preview ---------------------------------------------------


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """processed, created, updated, skipped and errored per object."""
    out = _preview(spark, base).withColumn("object", F.lit("devices"))
    return counts_by_outcome(out, ["object"]).select(
        "object", "processed", "created", "updated", "skipped", "errored"
    )


def source_summary(spark: SparkSession, base: str) -> DataFrame:
    """The same counters per source and object, next to per-object totals.

    One rollup computes both levels; rows of a blank source only reach totals.
    """
    out = _preview(spark, base).withColumn("object", F.lit("devices"))
    out = out.withColumn("src", F.when(~is_blank("source_url"), F.col("source_url")))
    o = F.col("outcome")
    rolled = out.rollup("object", "src").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(o == "would_create").alias("created"),
        F.count_if(o == "would_update").alias("updated"),
        F.count_if(o.isin("would_noop", "skipped")).alias("skipped"),
        F.count_if(o == "error").alias("errored"),
        F.grouping_id().alias("level"),
    )
    per_source = rolled.where((F.col("level") == 0) & F.col("src").isNotNull())
    totals = rolled.where(F.col("level") == 1)
    return per_source.unionByName(totals).select(
        F.col("src").alias("source_url"), "object", "processed", "created", "updated", "skipped", "errored"
    )


def skip_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of skip and error reasons per object."""
    out = _preview(spark, base).where(F.col("reason").isNotNull())
    return (
        out.groupBy(F.lit("devices").alias("object"), "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("object", "reason")
    )


def change_feed(outcomes: DataFrame, resource: str = "devices") -> DataFrame:
    """One sparse payload per created or updated record; none for the rest."""
    changed = outcomes.where(F.col("outcome").isin("would_create", "would_update", "created", "updated"))
    create = F.col("outcome").isin("would_create", "created")
    status_changed = F.col("status").isNotNull() & ~F.col("status").eqNullSafe(F.col("stored_status"))
    payload = F.when(create, F.to_json(F.struct("name", "serial", "status"))).otherwise(
        F.to_json(F.struct(F.when(status_changed, F.col("status")).alias("status")))
    )
    return changed.select(
        F.lit(resource).alias("resource"),
        "name",
        "serial",
        F.when(create, F.lit("create")).otherwise(F.lit("update")).alias("action"),
        payload.alias("payload"),
    )


def write_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Sparse change payloads a campus sync would send."""
    return change_feed(_preview(spark, base))


def save_change_feed(feed: DataFrame, path: str) -> None:
    """Write the feed partitioned by resource, to a new location."""
    feed.write.mode("errorifexists").partitionBy("resource").json(path)


def upsert_devices(desired: DataFrame, stored: DataFrame) -> DataFrame:
    """The new device table after a live campus sync, with an outcome per row."""
    valid = desired.where(~is_blank("name") & ~is_blank("serial"))
    winners = last_per_key(valid.select(*DEVICE_KEY, *ORDER, "status"), DEVICE_KEY, ORDER)
    return merged_table(stored, winners, DEVICE_KEY, ["status"])


def merge_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Upsert campus devices into the stored device table by (serial, name)."""
    desired = desired_devices(records(spark, base, "campus_devices"))
    table = upsert_devices(desired, read_table(spark, base, "inv_devices"))
    return table.select("id", "name", "serial", "status", "outcome")


def write_table(table: DataFrame, path: str) -> None:
    """Persist a merged table to a new location (never over its input)."""
    table.write.mode("errorifexists").parquet(path)


def find_ambiguous(spark: SparkSession, base: str) -> DataFrame:
    """Desired keys matching several stored devices, with up to ten stored ids.

    The ten smallest ids come from a ranking window capped at ten rows; Spark
    applies the cap map-side too, so a hot key never gathers all its rows.
    """
    desired = desired_devices(records(spark, base, "campus_devices"))
    keys = desired.where(~is_blank("serial") & ~is_blank("name")).select(*DEVICE_KEY).distinct()
    stored = read_table(spark, base, "inv_devices").select("id", *DEVICE_KEY).join(keys, DEVICE_KEY, "left_semi")
    counts = stored.groupBy(*DEVICE_KEY).agg(F.count(F.lit(1)).alias("matches")).where("matches >= 2")
    rank = F.row_number().over(Window.partitionBy(*DEVICE_KEY).orderBy("id"))
    first_ten = stored.withColumn("rn", rank).where("rn <= 10")
    ids = first_ten.groupBy(*DEVICE_KEY).agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return counts.join(ids, DEVICE_KEY).select("serial", "name", F.col("matches").cast("bigint"), "ids")


def fk_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Stored device id per campus record, matching only on present key parts.

    Each pattern of present parts is its own equi-join, so no OR condition
    can fall back to a nested-loop join.
    """
    desired = desired_devices(records(spark, base, "campus_devices")).select(
        *RECORD_POS,
        F.when(~is_blank("name"), F.col("name")).alias("name"),
        F.when(~is_blank("serial"), F.col("serial")).alias("serial"),
    )
    stored = read_table(spark, base, "inv_devices").select("id", "name", "serial")
    pieces = []
    for parts in (["serial", "name"], ["name"], ["serial"]):
        absent = [p for p in ["serial", "name"] if p not in parts]
        rows = desired
        for p in parts:
            rows = rows.where(F.col(p).isNotNull())
        for p in absent:
            rows = rows.where(F.col(p).isNull())
        summary = stored
        for p in parts:
            summary = summary.where(F.col(p).isNotNull())
        summary = summary.groupBy(*parts).agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("sid"))
        pieces.append(rows.join(summary, parts, "left").select(*RECORD_POS, "matches", "sid"))
    neither = desired.where(F.col("name").isNull() & F.col("serial").isNull()).select(
        *RECORD_POS, F.lit(0).cast("bigint").alias("matches"), F.lit(None).cast("bigint").alias("sid")
    )
    out = pieces[0].unionByName(pieces[1]).unionByName(pieces[2]).unionByName(neither)
    return out.select(
        *RECORD_POS,
        F.when(F.col("matches") == 1, F.col("sid")).alias("device_id"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
    )


def union_tags(*arrays) -> F.Column:
    """Concatenate tag lists: trimmed, blanks dropped, first spelling of each
    case-insensitive tag kept, in order."""
    allt = F.transform(F.concat(*arrays), lambda t: trim_ws(t))
    allt = F.filter(allt, lambda t: t.isNotNull() & (t != F.lit("")))
    lowered = F.transform(allt, lambda t: F.lower(t))
    return F.filter(allt, lambda t, i: F.array_position(lowered, F.lower(t)) == i + 1)


def tags_added(stored_tags, wanted) -> F.Column:
    """True when some wanted tag is absent, ignoring case, from the stored tags."""
    stored_low = F.transform(F.coalesce(stored_tags, F.array().cast("array<string>")), lambda t: F.lower(trim_ws(t)))
    return F.exists(wanted, lambda t: ~F.array_contains(stored_low, F.lower(t)))


def merge_tags(spark: SparkSession, base: str, sync_tag: str = SYNC_TAG) -> DataFrame:
    """Additive tag merge on stored devices matching exactly one desired key."""
    desired = desired_devices(records(spark, base, "campus_devices"))
    valid = desired.where(~is_blank("name") & ~is_blank("serial"))
    winners = last_per_key(valid.select(*DEVICE_KEY, *ORDER, "family"), DEVICE_KEY, ORDER)
    stored = read_table(spark, base, "inv_devices").select("id", *DEVICE_KEY, "tags")
    counts = stored.groupBy(*DEVICE_KEY).agg(F.count(F.lit(1)).alias("n"))
    s = stored.join(winners, DEVICE_KEY).join(counts.where("n = 1"), DEVICE_KEY, "left_semi")
    empty = F.array().cast("array<string>")
    wanted = union_tags(F.array(F.col("family")), F.array(F.lit(sync_tag)))
    return s.select(
        "id",
        union_tags(F.coalesce("tags", empty), F.array(F.col("family")), F.array(F.lit(sync_tag))).alias("tags"),
        tags_added(F.col("tags"), wanted).alias("changed"),
    )


# Interfaces -------------------------------------------------------------------


def quarantine_reason(device, name, resource: str = "interfaces") -> F.Column:
    return F.when(is_blank(device), F.lit(f"{resource}:device")).when(is_blank(name), F.lit(f"{resource}:name"))


def quarantine_keys(spark: SparkSession, base: str) -> DataFrame:
    """Campus interface records with a missing key part, named by the first."""
    ifs = records(spark, base, "campus_interfaces")
    return ifs.select(*RECORD_POS, quarantine_reason(F.col("deviceId"), F.col("portName")).alias("reason"))


def write_quarantined(rows: DataFrame, path: str) -> None:
    rows.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(path)


def interface_address(ip, mask) -> F.Column:
    """ip + '/' + prefix of a contiguous mask, else '/32'."""
    return F.concat(ip, F.lit("/"), F.coalesce(mask_to_prefix(mask), F.lit(32)).cast("string"))


def plan_interfaces(devices_preview: DataFrame, interfaces: DataFrame, stored_ifs: DataFrame) -> DataFrame:
    """Preview interface outcomes under their devices' preview outcomes.

    A device that would be created has no stored id yet; its interfaces go
    straight to would_create, which is the provisional-identity rule.
    """
    parent = last_per_key(
        devices_preview.select(
            "device_id", *ORDER, F.col("outcome").alias("parent_outcome"),
            F.when(F.col("matches") == 1, F.col("stored_id")).alias("stored_device_id"),
        ).where(F.col("device_id").isNotNull()),
        ["device_id"],
        ORDER,
    ).drop(*ORDER)
    ifs = interfaces.select(*RECORD_POS, F.col("deviceId").alias("device_id"), F.col("portName").alias("port_name"), "description")
    ifs = flag_last(ifs, ["device_id", "port_name"], ORDER)
    j = ifs.join(parent, "device_id", "left")
    sifs = stored_by_key(
        stored_ifs.where(F.col("device_id").isNotNull()).select("id", F.col("device_id").alias("stored_device_id"), "name", "description"),
        ["stored_device_id", "name"],
        ["description"],
    ).withColumnRenamed("name", "port_name")
    j = j.join(sifs, ["stored_device_id", "port_name"], "left")
    desc_differs = F.coalesce(F.col("description"), F.lit("")) != F.coalesce(F.col("stored_description"), F.lit(""))
    outcome = (
        F.when(F.col("parent_outcome").isNull(), F.lit("skipped"))
        .when(~F.col("is_last"), F.lit("skipped"))
        .when(F.col("parent_outcome").isin("error", "skipped"), F.lit("skipped"))
        .when(F.col("parent_outcome") == "would_create", F.lit("would_create"))
        .when(F.col("matches").isNull(), F.lit("would_create"))
        .when(desc_differs, F.lit("would_update"))
        .otherwise(F.lit("would_noop"))
    )
    return j.select(*RECORD_POS, "device_id", "port_name", "parent_outcome", outcome.alias("outcome"))


def plan_dry_run(spark: SparkSession, base: str) -> DataFrame:
    """Preview campus interface changes under previewed devices; writes nothing."""
    devices = _preview(spark, base)
    ifs = records(spark, base, "campus_interfaces")
    return plan_interfaces(devices, ifs, read_table(spark, base, "inv_interfaces"))


def attach_interfaces(spark: SparkSession, base: str) -> DataFrame:
    """Each campus device with its normalised interfaces nested, in input order."""
    devices = records(spark, base, "campus_devices").select("source_url", F.col("id").alias("device_id")).distinct()
    ifs = records(spark, base, "campus_interfaces").where(F.col("deviceId").isNotNull())
    item = F.struct(
        F.col("page").alias("page"),
        F.col("pos").alias("pos"),
        F.col("portName").alias("name"),
        F.coalesce(F.upper("adminStatus") == F.lit("UP"), F.lit(False)).alias("enabled"),
        F.when(~is_blank("macAddress"), F.upper("macAddress")).alias("mac"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
    )
    nested = ifs.groupBy("source_url", F.col("deviceId").alias("device_id")).agg(F.array_sort(F.collect_list(item)).alias("_ifs"))
    out = devices.join(nested, ["source_url", "device_id"], "left")
    shape = "array<struct<name:string,enabled:boolean,mac:string,description:string>>"
    interfaces = F.coalesce(
        F.transform("_ifs", lambda x: F.struct(x["name"].alias("name"), x["enabled"].alias("enabled"), x["mac"].alias("mac"), x["description"].alias("description"))),
        F.array().cast(shape),
    )
    return out.select("source_url", "device_id", interfaces.alias("interfaces"))


def candidate_addresses(ifs: DataFrame) -> DataFrame:
    """Interface records holding a valid IPv4 address, with its CIDR text."""
    return ifs.where(is_ipv4(F.col("ipv4Address"))).withColumn(
        "address", interface_address(F.col("ipv4Address"), F.col("ipv4Mask"))
    )


def elect_primary_ips(spark: SparkSession, base: str) -> DataFrame:
    """Each campus device's primary IPv4: its first interface's valid address."""
    devices = records(spark, base, "campus_devices").select(F.col("id").alias("device_id")).distinct()
    cands = candidate_addresses(records(spark, base, "campus_interfaces"))
    first = cands.groupBy(F.col("deviceId").alias("device_id")).agg(
        F.min_by("address", F.struct(*ORDER)).alias("primary_ip4")
    )
    return devices.join(first, "device_id", "left").select("device_id", "primary_ip4")


def set_primary_pointers(devices: DataFrame, elected: DataFrame, addresses: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Point each device's primary_ip4 at its elected address, after the addresses are written.

    ``elected`` has the stored ``device_id`` and the address as ``primary_ip4``.
    The address must sit on an interface of the device; where its write failed,
    the old pointer stays.  A pointer at an address that now belongs to another
    device is cleared.
    """
    ports = interfaces.where("device_id is not null").select(F.col("id").alias("assigned_object_id"), "device_id")
    held = addresses.where("assigned_object_type = 'dcim.interface'").join(ports, "assigned_object_id")
    held = held.select("device_id", "address", F.col("id").alias("address_id"))
    chosen = elected.select("device_id", F.col("primary_ip4").alias("address")).join(held, ["device_id", "address"])
    chosen = chosen.groupBy(F.col("device_id").alias("id")).agg(F.min("address_id").alias("_new"))
    owner = held.select(F.col("address_id").alias("primary_ip4"), F.col("device_id").alias("_owner"))
    joined = devices.join(chosen, "id", "left").join(owner, "primary_ip4", "left")
    kept = F.when(F.coalesce(F.col("_owner") == F.col("id"), F.lit(True)), F.col("primary_ip4"))
    return joined.withColumn("primary_ip4", F.coalesce("_new", kept)).select(*devices.columns)


def standardize_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Prefix length, CIDR, family and flags of campus interface addresses."""
    ifs = records(spark, base, "campus_interfaces").where(~is_blank("ipv4Address"))
    pairs = ifs.select(F.col("ipv4Address").alias("address"), F.col("ipv4Mask").alias("mask")).distinct()
    fam = ip_family(F.col("address"))
    plen = mask_to_prefix(F.col("mask"))
    return pairs.select(
        "address",
        "mask",
        fam.alias("family"),
        plen.alias("prefix_len"),
        F.when(fam.isNotNull() & plen.isNotNull(), F.concat("address", F.lit("/"), plen.cast("string"))).alias("cidr"),
        (fam.isNotNull() & is_link_local(F.col("address"))).alias("link_local"),
        F.coalesce(((fam == 4) & (plen == 32)) | ((fam == 6) & (plen == 128)), F.lit(False)).alias("host_route"),
    )


def synthesize_ap_interfaces(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic mgmt0 and radio0 interfaces for wireless access points."""
    aps = records(spark, base, "campus_devices").where(F.lower("family").contains("unified ap"))
    ip = trim_ws("managementIpAddress")
    mgmt_addr = F.when(
        ~is_blank(ip),
        F.when(ip.contains("/"), ip).when(ip.contains(":"), F.concat(ip, F.lit("/128"))).otherwise(F.concat(ip, F.lit("/32"))),
    )
    rows = F.array(
        F.struct(F.lit("mgmt0").alias("name"), F.lit("1000base-t").alias("type"), F.lit("Management Interface").alias("description"), mgmt_addr.alias("address")),
        F.struct(F.lit("radio0").alias("name"), F.lit("other").alias("type"), F.lit("Radio Interface").alias("description"), F.lit(None).cast("string").alias("address")),
    )
    return aps.select(*RECORD_POS, F.col("id").alias("device_id"), F.inline(rows)).select(
        *RECORD_POS, "device_id", "name", "type", "description", F.lit(True).alias("enabled"), "address"
    )


# Addresses --------------------------------------------------------------------


def stored_devices_of(spark: SparkSession, base: str) -> DataFrame:
    """The stored device of each controller device whose name exactly one stored device has."""
    devices = desired_devices(records(spark, base, "campus_devices")).where(F.col("device_id").isNotNull())
    dev_name = last_per_key(devices.select("device_id", *ORDER, "name"), ["device_id"], ORDER).drop(*ORDER)
    stored_dev = read_table(spark, base, "inv_devices").groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("stored_device_id")
    ).where("n = 1").drop("n")
    return dev_name.join(stored_dev, "name").select("device_id", "stored_device_id")


def ip_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Management address records with their target interface and outcome."""
    ifs = records(spark, base, "campus_interfaces").where(~is_blank("ipv4Address"))
    ifs = ifs.withColumn("address", interface_address(F.col("ipv4Address"), F.col("ipv4Mask")))
    stored_ifs = read_table(spark, base, "inv_interfaces").where(F.col("device_id").isNotNull()).groupBy(
        F.col("device_id").alias("stored_device_id"), F.col("name").alias("portName")
    ).agg(F.min("id").alias("interface_id"))
    target = stored_devices_of(spark, base)
    x = ifs.join(target, ifs["deviceId"] == target["device_id"], "left").drop("device_id")
    x = x.join(stored_ifs, ["stored_device_id", "portName"], "left")
    x = flag_last(x, ["address"], ORDER)
    stored_addr = read_table(spark, base, "inv_addresses").groupBy("address").agg(
        F.min_by("assigned_object_id", "id").alias("stored_object_id"), F.min("id").alias("address_id")
    )
    x = x.join(stored_addr, "address", "left")
    outcome = (
        F.when(~F.col("is_last"), F.lit("skipped"))
        .when(F.col("interface_id").isNull(), F.lit("skipped"))
        .when(F.col("address_id").isNull(), F.lit("created"))
        .when(~F.col("stored_object_id").eqNullSafe(F.col("interface_id")), F.lit("moved"))
        .otherwise(F.lit("noop"))
    )
    return x.select(*RECORD_POS, "address", "interface_id", outcome.alias("outcome"), "address_id")


def merge_ip_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Upsert management addresses by address, pointing each at its interface."""
    return ip_assignments(spark, base).select(*RECORD_POS, "address", "interface_id", "outcome")


def merged_addresses(assignments: DataFrame, stored: DataFrame) -> DataFrame:
    """The address table after the assignments: moved and created rows applied."""
    win = assignments.where(F.col("outcome").isin("created", "moved", "noop")).select(
        "address", F.col("interface_id").alias("_iface")
    )
    kept = stored.join(win, "address", "left").select(
        *[
            F.when(F.col("_iface").isNotNull(), F.col("_iface")).otherwise(F.col(c)).alias(c) if c == "assigned_object_id"
            else F.when(F.col("_iface").isNotNull(), F.lit("dcim.interface")).otherwise(F.col(c)).alias(c) if c == "assigned_object_type"
            else F.col(c)
            for c in stored.columns
        ]
    )
    new = assignments.where(F.col("outcome") == "created").select(
        new_id("addresses", "address").alias("id"), "address", F.lit(None).cast("string").alias("vrf"),
        F.lit("active").alias("status"), F.lit("dcim.interface").alias("assigned_object_type"),
        F.col("interface_id").alias("assigned_object_id"), F.lit(None).cast("string").alias("dns_name"),
        F.lit(None).cast("string").alias("description"), F.array(F.lit(SYNC_TAG)).alias("tags"),
    )
    return kept.unionByName(new)


def resolve_ip_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Classify desired addresses against stored ones with the same host."""
    from invsync.functions.network import host_key

    desired = ip_assignments(spark, base).select("address").distinct()
    stored = read_table(spark, base, "inv_addresses").select("id", "address")
    exact = stored.groupBy("address").agg(F.min("id").alias("exact_id"))
    d = desired.withColumn("host", host_key(F.col("address"))).withColumn(
        "plen", F.substring_index("address", "/", -1)
    )
    s = stored.withColumn("host", host_key(F.col("address"))).withColumn(
        "splen", F.when(F.col("address").contains("/"), F.substring_index("address", "/", -1))
    ).where(F.col("host").isNotNull())
    is_host_route = ((F.col("host").startswith("4:")) & (F.col("splen") == "32")) | (
        F.col("host").startswith("6:") & (F.col("splen") == "128")
    )
    same_host = s.groupBy("host", F.col("splen")).agg(F.min("id").alias("sid")).withColumn("hr", is_host_route)
    dj = d.join(exact, "address", "left")
    others = dj.join(same_host, "host", "left").where(
        F.col("sid").isNull() | ~F.col("splen").eqNullSafe(F.col("plen"))
    )
    summary = others.groupBy("address").agg(
        F.min(F.when(F.col("hr"), F.col("sid"))).alias("widen_id"),
        F.count("sid").alias("n_other"),
    )
    out = dj.join(summary, "address", "left")
    resolution = (
        F.when(F.col("exact_id").isNotNull(), F.lit("exact"))
        .when(is_link_local(F.col("address")), F.lit("skipped_link_local"))
        .when(F.col("widen_id").isNotNull(), F.lit("widened"))
        .when(F.col("n_other") > 0, F.lit("duplicate_conflict"))
        .otherwise(F.lit("new"))
    )
    stored_id = F.when(F.col("exact_id").isNotNull(), F.col("exact_id")).when(
        resolution == "widened", F.col("widen_id")
    )
    return out.select("address", resolution.alias("resolution"), stored_id.alias("stored_id"))


# Sites ------------------------------------------------------------------------


def _assignments(spark: SparkSession, base: str) -> DataFrame:
    """Bulk assignments with their hierarchy: inline, else by site id."""
    sa = records(spark, base, "site_assignments")
    sites = records(spark, base, "sites").where(~is_blank("siteNameHierarchy"))
    site_h = last_per_key(
        sites.select("source_url", F.col("id").alias("siteId"), *["page", "pos"], F.col("siteNameHierarchy").alias("site_h")),
        ["source_url", "siteId"],
        ["page", "pos"],
    ).drop("page", "pos")
    j = sa.join(site_h, ["source_url", "siteId"], "left")
    h = F.when(~is_blank("siteNameHierarchy"), F.col("siteNameHierarchy")).otherwise(F.col("site_h"))
    return j.select("source_url", "page", "pos", F.col("deviceId").alias("device_id"), h.alias("hierarchy")).where(
        F.col("hierarchy").isNotNull()
    )


def _bulk_winners(spark: SparkSession, base: str) -> DataFrame:
    usable = _assignments(spark, base)
    return usable.groupBy("source_url", "device_id").agg(
        F.max_by("hierarchy", F.struct("page", "pos")).alias("hierarchy")
    )


def assign_sites(spark: SparkSession, base: str) -> DataFrame:
    """Each campus device's site hierarchy from bulk assignments; unassigned
    devices are dropped."""
    devices = records(spark, base, "campus_devices").select("source_url", F.col("id").alias("device_id")).distinct()
    return devices.join(_bulk_winners(spark, base), ["source_url", "device_id"]).select(
        "source_url", "device_id", "hierarchy"
    )


def assign_sites_fallback(spark: SparkSession, base: str, strategy: str = "bulk") -> DataFrame:
    """Bulk or membership assignments, chosen per source by which yields any."""
    devices = records(spark, base, "campus_devices").select("source_url", F.col("id").alias("device_id")).distinct()
    bulk_rows = records(spark, base, "site_assignments")
    bulk_sources = bulk_rows.select("source_url").distinct().withColumn("has_bulk", F.lit(True))
    members = records(spark, base, "site_members")
    sites = records(spark, base, "sites")
    site_h = last_per_key(
        sites.select("source_url", F.col("id").alias("siteId"), "page", "pos", F.col("siteNameHierarchy").alias("hierarchy")),
        ["source_url", "siteId"],
        ["page", "pos"],
    ).drop("page", "pos")
    listed = members.select(
        "source_url", "page", "pos", "siteId", F.posexplode(F.coalesce(F.try_variant_get("rec", "$.devices", "array<variant>"), F.array().cast("array<variant>"))).alias("lpos", "dev")
    ).select("source_url", "page", "pos", "lpos", "siteId", F.try_variant_get("dev", "$.id", "string").alias("device_id"))
    listed = listed.join(site_h, ["source_url", "siteId"], "left").where(F.col("hierarchy").isNotNull())
    member_sources = members.select("source_url").distinct().withColumn("has_members", F.lit(True))
    by_members = listed.groupBy("source_url", "device_id").agg(
        F.max_by("hierarchy", F.struct("page", "pos", "lpos")).alias("hierarchy")
    ).withColumn("method", F.lit("membership"))
    by_bulk = _bulk_winners(spark, base).withColumn("method", F.lit("bulk"))
    bulk_any = members.select("source_url").union(bulk_rows.select("source_url")).union(devices.select("source_url")).distinct()
    choice = bulk_any.join(bulk_sources, "source_url", "left").join(member_sources, "source_url", "left")
    prefer_bulk = strategy != "membership"
    if prefer_bulk:
        use = F.when(F.col("has_bulk"), F.lit("bulk")).otherwise(F.lit("membership"))
    else:
        use = F.when(F.col("has_members"), F.lit("membership")).otherwise(F.lit("bulk"))
    choice = choice.select("source_url", use.alias("method"))
    assigned = by_bulk.unionByName(by_members).join(choice, ["source_url", "method"], "left_semi")
    return devices.join(assigned, ["source_url", "device_id"]).select("source_url", "device_id", "hierarchy", "method")


def dedupe_devices(spark: SparkSession, base: str) -> DataFrame:
    """First campus record per serial, else device id, else name and hierarchy."""
    devices = records(spark, base, "campus_devices")
    hier = assign_sites(spark, base)
    d = devices.join(hier, (devices["source_url"] == hier["source_url"]) & (devices["id"] == hier["device_id"]), "left").select(
        devices["source_url"], "page", "pos", F.col("id").alias("device_id"), "serialNumber", "hostname", "hierarchy"
    )
    serial = F.upper(trim_ws("serialNumber"))
    key = (
        F.when(~is_blank("serialNumber"), F.concat(F.lit("s:"), serial))
        .when(~is_blank("device_id"), F.concat(F.lit("i:"), F.col("device_id")))
        .otherwise(F.to_json(F.struct(F.col("hostname"), F.col("hierarchy"))))
    )
    d = d.withColumn("dedupe_key", key)
    first = d.groupBy("source_url", "dedupe_key").agg(F.min(F.struct("page", "pos")).alias("w"))
    return first.select("source_url", "w.page", "w.pos").join(d, ["source_url", "page", "pos"]).select(
        "source_url", "page", "pos", "device_id"
    )


def hierarchy_roots(spark: SparkSession, base: str) -> DataFrame:
    """The shallowest tier of sites per source (depth above 1) as the root set."""
    sites = records(spark, base, "sites").where(~is_blank("id"))
    segs = F.filter(F.split(F.coalesce("siteNameHierarchy", F.lit("")), "/"), lambda s: s != F.lit(""))
    s = sites.select("source_url", "id", F.col("siteNameHierarchy").alias("hierarchy"), F.size(segs).alias("depth")).distinct()
    s = s.where(F.col("depth") > 1)
    low = s.groupBy("source_url").agg(F.min("depth").alias("depth"))
    return s.join(low, ["source_url", "depth"]).select("source_url", "id", "hierarchy", F.col("depth").cast("int"))


def site_and_location(hierarchy: F.Column) -> tuple[F.Column, F.Column]:
    """The third and fourth part of a path, title-cased where they are in a single case."""
    parts = F.filter(F.split(hierarchy, "/"), lambda s: s != F.lit(""))

    def recased(name: F.Column) -> F.Column:
        return F.when(name.isNull(), name).when(is_single_case(name), title_case(name)).otherwise(name)

    return recased(F.get(parts, 2)), recased(F.get(parts, 3))


def split_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Site and location names from campus hierarchy paths."""
    h = records(spark, base, "sites").select(F.col("siteNameHierarchy").alias("hierarchy")).union(
        records(spark, base, "site_assignments").select(F.col("siteNameHierarchy").alias("hierarchy"))
    ).where(F.col("hierarchy").isNotNull()).distinct()
    site, location = site_and_location(F.col("hierarchy"))
    return h.select("hierarchy", site.alias("site"), location.alias("location"))


def standardize_hostnames(spark: SparkSession, base: str) -> DataFrame:
    """Short device names from metric instances and campus hostnames."""
    from invsync.sources.tables import read_table as rt

    inst = rt(spark, base, "metric_samples").select(F.col("labels")["instance"].alias("raw")).where(F.col("raw").isNotNull()).distinct()
    hosts = records(spark, base, "campus_devices").select(F.col("hostname").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    a = inst.select(F.lit("instance").alias("kind"), "raw", short_hostname(strip_instance_port(F.col("raw"))).alias("name"))
    b = hosts.select(F.lit("hostname").alias("kind"), "raw", short_hostname(F.col("raw")).alias("name"))
    return a.unionByName(b)


def link_parents(sites: DataFrame) -> DataFrame:
    """One site per (source, id), the last record winning, with its parent id
    when the parent exists in the same source (parents resolve before children)."""
    s = last_per_key(
        sites.select("source_url", "id", "page", "pos", "name", F.col("parentId").alias("parent_id")),
        ["source_url", "id"], ["page", "pos"],
    ).where(F.col("id").isNotNull()).drop("page", "pos")
    known = s.select("source_url", F.col("id").alias("parent_id")).withColumn("_known", F.lit(True))
    return s.join(known, ["source_url", "parent_id"], "left").withColumn(
        "parent_id", F.when(F.col("_known"), F.col("parent_id"))
    ).drop("_known")


def walk_to_roots(linked: DataFrame) -> DataFrame:
    """Depth and top ancestor of every site; both are null on a parent cycle and below it."""
    key = ["source_url", "id"]
    return linked.select(*key, "name").join(walk_up(linked, "id", "parent_id", ["source_url"]), key)


def site_tree(spark: SparkSession, base: str) -> DataFrame:
    """Each campus site's depth and top ancestor, following parent links."""
    linked = link_parents(records(spark, base, "sites"))
    work_dir(spark)  # raises where no shared folder is set
    return walk_to_roots(linked)
