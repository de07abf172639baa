"""Data-centre fabric controller: switches and their interfaces.

Switches become devices keyed by ``(name, site)``, where the site is the
fabric.  Interfaces are children of the accepted switch records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.network import is_ip_interface, speed_mbps
from invsync.functions.rules import CAMPUS_MODEL_RULES, FABRIC_MODEL_RULES, apply_all_rules
from invsync.functions.text import is_blank, slugify, title_case, trim_ws
from invsync.operators.identity import new_id, with_ids
from invsync.operators.keyed import flag_last, last_per_key, stored_by_key
from invsync.operators.merge import LIVE, Compare, merge_outcomes
from invsync.plans.ports import FABRIC_TYPES, type_of_code
from invsync.sources.collections import RECORD_POS, records
from invsync.sources.tables import read_table

ORDER = RECORD_POS
SWITCH_KEY = ["name", "site"]
SYNC_TAG = "ndfc-sync"


def standard_model(raw, rules) -> Column:
    """Every rule applied in order to the trimmed value; '' or null gives 'Unknown'."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    value = trim_ws(apply_all_rules(trim_ws(raw), rules))
    return F.when(raw.isNull() | (raw == F.lit("")), F.lit("Unknown")).otherwise(value)


def switch_role(raw) -> Column:
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(F.coalesce(raw, F.lit("")) == F.lit(""), F.lit("Network Device")).otherwise(
        title_case(F.replace(raw, F.lit("_"), F.lit(" ")))
    )


def switch_platform(release: Column) -> Column:
    text = trim_ws(F.coalesce(release, F.lit("")))
    return F.when(text == F.lit(""), F.lit("NX-OS")).otherwise(F.concat(F.lit("NX-OS "), text))


def desired_switches(switches: DataFrame) -> DataFrame:
    """Fabric switch records as desired device rows."""
    host = F.coalesce(F.col("hostName"), F.lit(""))
    name = F.substring(F.substring_index(host, ".", 1), 1, 64)
    fabric = F.col("fabricName")
    return switches.select(
        *RECORD_POS,
        F.when(name == F.lit(""), F.lit("Unknown")).otherwise(name).alias("name"),
        F.when(F.coalesce(fabric, F.lit("")) == F.lit(""), F.lit("Unknown")).otherwise(fabric).alias("site"),
        F.when(~is_blank("serialNumber"), F.upper("serialNumber")).alias("serial"),
        F.when(F.lower(F.coalesce("status", F.lit(""))).isin("alive", "ok"), F.lit("active"))
        .otherwise(F.lit("offline"))
        .alias("status"),
        switch_role(F.col("switchRole")).alias("role"),
        standard_model(F.col("model"), FABRIC_MODEL_RULES).alias("model"),
        F.col("serialNumber"),
        F.col("ipAddress"),
        F.col("fabricName"),
        F.col("switchRole"),
        F.col("release"),
    )


def switch_outcomes(desired: DataFrame, stored: DataFrame) -> DataFrame:
    """One live outcome per switch record, keyed by (name, site)."""
    return merge_outcomes(
        desired,
        stored.select("id", "name", "site", "serial", "status", "role"),
        SWITCH_KEY,
        ORDER,
        [Compare("serial"), Compare("status"), Compare("role")],
        labels=LIVE,
        key_ok=F.lit(True),
    )


def sync_fabric_switches(spark: SparkSession, base: str) -> DataFrame:
    """Merge fabric switches into the device inventory; one outcome per record."""
    desired = desired_switches(records(spark, base, "switches"))
    out = switch_outcomes(desired, read_table(spark, base, "inv_devices"))
    return out.select(*RECORD_POS, "name", "site", "outcome")


def merged_devices(outcomes: DataFrame, stored: DataFrame, sync_tag: str = SYNC_TAG) -> DataFrame:
    """The device table after the switch sync; written rows gain the sync tag.

    New devices also take their device type, manufacturer and platform.
    """
    from invsync.operators.merge import merged_table
    from invsync.plans.campus import union_tags

    winners = outcomes.where(F.col("outcome").isin("created", "updated", "noop")).select(
        *SWITCH_KEY, "serial", "status", "role",
        F.col("model").alias("device_type"), F.lit("Cisco").alias("manufacturer"), switch_platform(F.col("release")).alias("platform"),
    )
    table = merged_table(
        stored, winners, SWITCH_KEY, ["serial", "status", "role"], on_create=["device_type", "manufacturer", "platform"]
    )
    table = with_ids(table, "devices", *SWITCH_KEY)
    written = F.col("outcome").isin("created", "updated")
    empty = F.array().cast("array<string>")
    return table.withColumn(
        "tags",
        F.when(written, union_tags(F.coalesce("tags", empty), F.array(F.lit(sync_tag)))).otherwise(F.col("tags")),
    )


def ensure_device_types(spark: SparkSession, base: str) -> DataFrame:
    """Device types keyed by (manufacturer, model) from fabric switches."""
    sw = records(spark, base, "switches").select(standard_model(F.col("model"), FABRIC_MODEL_RULES).alias("model"))
    return sw.groupBy(F.lit("Cisco").alias("manufacturer"), "model").agg(
        F.count(F.lit(1)).alias("records")
    ).select("manufacturer", "model", slugify(F.col("model")).alias("slug"), "records")


def resolve_chain(steps: list[tuple[str, Column, bool]]) -> list[Column]:
    """Resolve dimension steps in order.

    A required step whose value is blank rejects the row: later steps give
    null and ``failed_step`` names it.  Values resolved before the failure
    are kept.  An optional failure gives null only.
    """
    failed = F.lit(None).cast("string")
    out = []
    for name, value, required in steps:
        usable = ~is_blank(value)
        resolved = F.when(failed.isNull() & usable, value)
        out.append(resolved.alias(name))
        if required:
            failed = F.when(failed.isNotNull(), failed).when(~usable, F.lit(name))
    out.append(failed.alias("failed_step"))
    return out


def dim_chain(spark: SparkSession, base: str) -> DataFrame:
    """Resolve each switch's dimensions in order, keeping earlier ones on failure."""
    sw = records(spark, base, "switches")
    fabric = trim_ws(F.coalesce("fabricName", F.lit("")))
    steps = [
        ("manufacturer", F.lit("Cisco"), True),
        ("device_type", standard_model(F.col("model"), FABRIC_MODEL_RULES), True),
        ("role", switch_role(F.col("switchRole")), True),
        ("site", F.when(fabric == F.lit(""), F.lit("Unknown")).otherwise(fabric), True),
        ("platform", switch_platform(F.col("release")), False),
    ]
    return sw.select(*RECORD_POS, *resolve_chain(steps))


def collapse_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """The net effect of upserting switch rows that share a key, in order."""
    d = desired_switches(records(spark, base, "switches"))
    order = F.struct(*ORDER)

    def last_non_null(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)

    ip_ok = ~is_blank("ipAddress")
    agg = d.groupBy(*SWITCH_KEY).agg(
        last_non_null("serial"),
        last_non_null("status"),
        last_non_null("role"),
        F.min_by(F.col("ipAddress"), F.when(ip_ok, order)).alias("first_ip"),
        F.count(F.lit(1)).alias("records"),
    )
    tags = d.select(
        *SWITCH_KEY, *ORDER,
        F.posexplode(F.array(trim_ws("fabricName"), trim_ws("switchRole"))).alias("tpos", "tag"),
    ).where(F.col("tag").isNotNull() & (F.col("tag") != F.lit("")))
    firsts = tags.groupBy(*SWITCH_KEY, F.lower("tag").alias("low")).agg(
        F.min(F.struct(*ORDER, "tpos", "tag")).alias("f")
    )
    tag_lists = firsts.groupBy(*SWITCH_KEY).agg(F.array_sort(F.collect_list("f")).alias("fs")).select(
        *SWITCH_KEY, F.transform("fs", lambda x: x["tag"]).alias("tags")
    )
    out = agg.join(tag_lists, SWITCH_KEY, "left")
    return out.select(
        *SWITCH_KEY, "serial", "status", "role", "first_ip", "records",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
    )


def diff_fields(spark: SparkSession, base: str) -> DataFrame:
    """One row per supplied switch field that differs from the stored device."""
    d = desired_switches(records(spark, base, "switches"))
    winners = last_per_key(d.select(*SWITCH_KEY, *ORDER, "serial", "status", "role"), SWITCH_KEY, ORDER)
    stored = stored_by_key(read_table(spark, base, "inv_devices"), SWITCH_KEY, ["serial", "status", "role"])
    j = winners.join(stored.where("matches = 1"), SWITCH_KEY)
    diffs = F.array(
        F.struct(F.lit("serial").alias("field"), F.col("stored_serial").alias("old"), F.col("serial").alias("new"),
                 (F.col("serial").isNotNull() & ~F.col("serial").eqNullSafe(F.col("stored_serial"))).alias("d")),
        F.struct(F.lit("status").alias("field"), F.col("stored_status").alias("old"), F.col("status").alias("new"),
                 (F.col("status").isNotNull() & ~F.lower("status").eqNullSafe(F.lower("stored_status"))).alias("d")),
        F.struct(F.lit("role").alias("field"), F.col("stored_role").alias("old"), F.col("role").alias("new"),
                 (F.col("role").isNotNull() & ~F.col("role").eqNullSafe(F.col("stored_role"))).alias("d")),
    )
    return j.select(*SWITCH_KEY, F.inline(F.filter(diffs, lambda x: x["d"]))).select(
        *SWITCH_KEY, "field", "old", "new"
    )


def desired_interfaces(ifs: DataFrame) -> DataFrame:
    return ifs.select(
        *RECORD_POS,
        F.upper("serialNumber").alias("serial"),
        F.col("ifName").alias("if_name"),
        (F.lower(F.coalesce("adminState", F.lit(""))) == F.lit("up")).alias("enabled"),
        F.coalesce(F.col("ifDescr"), F.lit("")).alias("description"),
        type_of_code(F.col("ifType"), FABRIC_TYPES).alias("type"),
    )


def interface_outcomes(switch_out: DataFrame, ifs: DataFrame, stored_ifs: DataFrame) -> DataFrame:
    """Interface outcomes under the chosen switch record of the same serial.

    A parent that failed or was superseded blocks its interfaces; a created
    parent creates them all; otherwise interfaces merge by (device, name).
    """
    parents = switch_out.where(F.col("is_last") & F.col("serial").isNotNull()).select(
        "serial", *ORDER, F.col("outcome").alias("parent_outcome"),
        F.when(F.col("matches") == 1, F.col("stored_id"))
        .when(F.col("outcome") == "created", new_id("devices", *SWITCH_KEY))
        .alias("device_id"),
    )
    parents = last_per_key(parents, ["serial"], ORDER).drop(*ORDER)
    d = desired_interfaces(ifs)
    d = d.withColumn("_ok", ~is_blank("if_name"))
    valid = flag_last(d.where("_ok"), ["serial", "if_name"], ORDER)
    d = valid.unionByName(d.where(~F.col("_ok")).withColumn("is_last", F.lit(False)))
    j = d.join(parents, "serial", "left")
    s = stored_by_key(
        stored_ifs.where(F.col("device_id").isNotNull()).select("id", "device_id", F.col("name").alias("if_name"), "enabled", "description"),
        ["device_id", "if_name"],
        ["enabled", "description"],
    )
    j = j.join(s, ["device_id", "if_name"], "left")
    changed = ~F.col("enabled").eqNullSafe(F.col("stored_enabled")) | (
        F.col("description") != F.coalesce(F.col("stored_description"), F.lit(""))
    )
    outcome = (
        F.when(F.col("parent_outcome").isNull() | F.col("parent_outcome").isin("error", "skipped"), F.lit("skipped"))
        .when(~F.col("_ok"), F.lit("error"))
        .when(~F.col("is_last"), F.lit("skipped"))
        .when(F.col("parent_outcome") == "created", F.lit("created"))
        .when(F.col("matches").isNull(), F.lit("created"))
        .when(changed, F.lit("updated"))
        .otherwise(F.lit("noop"))
    )
    return j.withColumn("outcome", outcome).drop("_ok")


def merge_interfaces(spark: SparkSession, base: str) -> DataFrame:
    """Upsert switch interfaces under accepted switches by device and name."""
    desired = desired_switches(records(spark, base, "switches"))
    sw_out = switch_outcomes(desired, read_table(spark, base, "inv_devices"))
    ifs = records(spark, base, "switch_interfaces")
    out = interface_outcomes(sw_out, ifs, read_table(spark, base, "inv_interfaces"))
    return out.select(*RECORD_POS, "serial", "if_name", "outcome")


def merged_interfaces(outcomes: DataFrame, stored_ifs: DataFrame, sync_tag: str = SYNC_TAG) -> DataFrame:
    """The interface table after the merge; written rows carry their parent id
    and the sync tag."""
    from invsync.plans.campus import union_tags

    w = outcomes.where(F.col("outcome").isin("created", "updated")).select(
        "device_id", "if_name", "enabled", "description", "type", "outcome"
    )
    upd = w.where(F.col("outcome") == "updated").select(
        "device_id", F.col("if_name").alias("name"), F.col("enabled").alias("_en"), F.col("description").alias("_de"), F.col("type").alias("_ty"), F.lit(True).alias("_w")
    )
    kept = stored_ifs.join(upd, ["device_id", "name"], "left").select(
        *[
            F.when(F.col("_w"), F.col("_en")).otherwise(F.col("enabled")).alias("enabled") if c == "enabled"
            else F.when(F.col("_w"), F.col("_de")).otherwise(F.col("description")).alias("description") if c == "description"
            else F.coalesce("_ty", "type").alias("type") if c == "type"
            else F.when(F.col("_w"), union_tags(F.col("tags"), F.array(F.lit(sync_tag)))).otherwise(F.col("tags")).alias("tags") if c == "tags"
            else F.col(c)
            for c in stored_ifs.columns
        ]
    )
    new = w.where(F.col("outcome") == "created").select(
        new_id("interfaces", "device_id", "if_name").alias("id"), "device_id", F.lit(None).cast("bigint").alias("vm_id"),
        F.col("if_name").alias("name"), "type", "enabled",
        F.lit(None).cast("string").alias("mac_address"), F.lit(None).cast("int").alias("mtu"), "description",
        F.lit(None).cast("string").alias("mode"), F.array().cast("array<int>").alias("tagged_vlans"),
        F.array(F.lit(sync_tag)).alias("tags"),
    )
    return kept.unionByName(new)


def gate_children(spark: SparkSession, base: str) -> DataFrame:
    """Switch interfaces kept only under switches whose record passes the gate."""
    sw = records(spark, base, "switches").select(
        F.upper("serialNumber").alias("serial"), *ORDER,
        F.coalesce(F.lower(trim_ws("systemMode")) == F.lit("normal"), F.lit(False)).alias("gate"),
    ).where(F.col("serial").isNotNull())
    gates = last_per_key(sw, ["serial"], ORDER).where("gate").select("serial")
    ifs = records(spark, base, "switch_interfaces").withColumn("serial", F.upper("serialNumber"))
    return ifs.join(gates, "serial", "left_semi").select(*RECORD_POS, "serial")


def project_fields(spark: SparkSession, base: str) -> DataFrame:
    """Sparse payloads of switch interfaces; null fields are omitted."""
    ifs = records(spark, base, "switch_interfaces")
    fields = F.struct(
        F.col("ifName").alias("name"),
        F.col("ifDescr").alias("description"),
        F.when(F.col("macAddress") != F.lit(""), F.upper("macAddress")).alias("mac_address"),
        F.when(F.col("adminState").isNotNull(), F.lower("adminState") == F.lit("up")).alias("enabled"),
    )
    p = ifs.select(*RECORD_POS, fields.alias("f"))
    empty = F.col("f.name").isNull() & F.col("f.description").isNull() & F.col("f.mac_address").isNull() & F.col("f.enabled").isNull()
    status = F.when(empty, F.lit("skipped")).when(is_blank(F.col("f.name")), F.lit("rejected")).otherwise(F.lit("ok"))
    return p.select(
        *RECORD_POS,
        status.alias("status"),
        F.when(status == "ok", F.to_json("f")).alias("payload"),
    )


def elect_oob_ip(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-band address per switch serial: the first management interface's."""
    ifs = records(spark, base, "switch_interfaces").withColumn("serial", F.upper("serialNumber"))
    mgmt = F.coalesce(F.lower("ifName").startswith("mgmt"), F.lit(False))
    per = ifs.groupBy("serial").agg(
        F.min_by(F.col("ipAddress"), F.when(mgmt, F.struct(*ORDER))).alias("cand"),
    )
    return per.select("serial", F.when(is_ip_interface(F.col("cand")), F.col("cand")).alias("oob_ip"))


def standardize_models(spark: SparkSession, base: str) -> DataFrame:
    """Model names from vendor part codes, fabric and campus rules."""
    sw = records(spark, base, "switches").select(
        F.lit("switches").alias("collection"), *RECORD_POS, standard_model(F.col("model"), FABRIC_MODEL_RULES).alias("model")
    )
    cd = records(spark, base, "campus_devices").select(
        F.lit("campus_devices").alias("collection"), *RECORD_POS,
        standard_model(F.col("platformId"), CAMPUS_MODEL_RULES).alias("model"),
    )
    return sw.unionByName(cd)


def standardize_speeds(spark: SparkSession, base: str) -> DataFrame:
    """Mbps from interface speed texts; bare numbers per source convention."""
    a = records(spark, base, "switch_interfaces").select(F.col("speedStr").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    b = records(spark, base, "campus_interfaces").select(F.col("speed").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return a.select(F.lit("switch_interfaces").alias("collection"), "raw", speed_mbps(F.col("raw"), False).alias("speed_mbps")).unionByName(
        b.select(F.lit("campus_interfaces").alias("collection"), "raw", speed_mbps(F.col("raw"), True).alias("speed_mbps"))
    )
