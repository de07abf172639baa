"""Managed servers: nodes with placement, add-in cards and components.

Node records are deeply nested (location, processors, memory modules, power
supplies, add-in cards with ports).  Nested lists are read from the record
variant with higher-order array functions, so a node's children are handled
in the task that holds the node and only explicit keyed choices shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import canonical_vendor, collapse_ws, is_blank, slugify, trim_ws, trimmed_or_null
from invsync.operators.keyed import flag_first, flag_last
from invsync.sources.collections import RECORD_POS, records
from invsync.sources.landed import varr, vlist, vstr
from invsync.sources.tables import read_table

ORDER = RECORD_POS


def empty_variants() -> Column:
    return F.array().cast("array<variant>")


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def _get(v: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, path if path.startswith("$") else f"$.{path}", kind)


def _list(v: Column, path: str) -> Column:
    """A list field of a nested variant; null or missing gives []."""
    return F.coalesce(_get(v, path, "array<variant>"), empty_variants())


def _values(v: Column, path: str) -> Column:
    """Scalar-or-list field as an array of text, nulls dropped."""
    as_list = _get(v, path, "array<string>")
    single = _get(v, path, "string")
    arr = F.coalesce(as_list, F.when(single.isNotNull(), F.array(single)), empty_strings())
    return F.filter(arr, lambda x: x.isNotNull())


def nodes(spark: SparkSession, base: str) -> DataFrame:
    return records(spark, base, "nodes")


# Nested reads -------------------------------------------------------------------


def explode_children(spark: SparkSession, base: str) -> DataFrame:
    """One row per add-in card, inheriting the node's identity and site."""
    n = nodes(spark, base)
    site = F.when(~is_blank("dataCenter"), trim_ws("dataCenter"))
    return n.select(
        *RECORD_POS, "uuid", F.col("name").alias("node_name"), site.alias("site"),
        F.posexplode(vlist("addinCards")).alias("card_pos", "card"),
    ).select(
        *RECORD_POS, "card_pos", "uuid", "node_name", "site",
        _get(F.col("card"), "productName").alias("product_name"),
        _get(F.col("card"), "slotNumber", "bigint").alias("slot"),
    )


def card_ports(card: Column) -> Column:
    """Physical ports when that list is non-empty, else the generic ports."""
    physical = _get(card, "portInfo.physicalPorts", "array<variant>")
    return F.when(F.size(physical) > 0, physical).otherwise(_list(card, "portInfo.ports"))


def port_addresses(port: Column) -> Column:
    """Every address value of a port's logical ports, in order."""
    return F.flatten(F.transform(_list(port, "logicalPorts"), lambda lp: _values(lp, "addresses")))


def flatten_ports(spark: SparkSession, base: str) -> DataFrame:
    """One row per add-in card port, with the card name copied onto it."""
    n = nodes(spark, base)
    cards = n.select(*RECORD_POS, "uuid", F.posexplode(vlist("addinCards")).alias("card_pos", "card"))
    ports = cards.select(
        *RECORD_POS, "card_pos", "uuid", _get(F.col("card"), "productName").alias("card"),
        F.posexplode(card_ports(F.col("card"))).alias("port_pos", "port"),
    )
    p = F.col("port")
    return ports.select(
        *RECORD_POS, "card_pos", "port_pos", "uuid", "card",
        F.coalesce(_get(p, "physicalPortIndex", "bigint"), _get(p, "portIndex", "bigint")).alias("port_index"),
        _get(p, "portType").alias("port_type"),
        F.upper(F.get(port_addresses(p), 0)).alias("mac"),
    )


def extract_nested(spark: SparkSession, base: str) -> DataFrame:
    """Null-safe nested paths: rack, every port MAC and processor core counts."""
    n = nodes(spark, base)
    macs = F.flatten(
        F.transform(
            vlist("addinCards"),
            lambda c: F.flatten(F.transform(_list(c, "portInfo.physicalPorts"), port_addresses)),
        )
    )
    cores = F.filter(F.transform(varr("processors"), lambda p: _get(p, "cores", "bigint")), lambda x: x.isNotNull())
    return n.select(
        *RECORD_POS,
        vstr("location.rack").alias("rack"),
        macs.alias("port_macs"),
        F.coalesce(cores, F.array().cast("array<bigint>")).alias("cores"),
    )


def fill_blanks(spark: SparkSession, base: str) -> DataFrame:
    """Server fields with fallbacks that skip null and '' but keep 0 and false."""
    n = nodes(spark, base)

    def present(c: str) -> Column:
        return F.when(F.col(c) != F.lit(""), F.col(c))

    dc = F.col("dataCenter")
    filler = F.coalesce(dc.isNull() | F.lower(dc).isin("", "n/a", "none"), F.lit(True))
    return n.select(
        *RECORD_POS,
        F.coalesce(present("name"), present("hostname"), present("serialNumber"), F.lit("Unknown")).alias("display_name"),
        F.coalesce(vstr("location.lowestRackUnit").try_cast("double").cast("bigint"), F.lit(-1).cast("bigint")).alias("rack_unit"),
        F.when(filler, F.lit("")).otherwise(dc).alias("data_center"),
        F.coalesce(F.size(varr("addinCards")) > 0, F.lit(False)).alias("has_cards"),
    )


def placement(n: DataFrame) -> DataFrame:
    """Site, location, rack and position; each part needs its prerequisites."""
    site = F.coalesce(
        F.when(~is_blank("dataCenter"), trim_ws("dataCenter")),
        F.when(~is_blank(vstr("location.location")), trim_ws(vstr("location.location"))),
    )
    room = vstr("location.room")
    rack_raw = vstr("location.rack")
    return n.withColumn("site", site).withColumn(
        "location", F.when(F.col("site").isNotNull() & ~is_blank(room), trim_ws(room))
    ).withColumn(
        "rack", F.when(F.col("site").isNotNull() & ~is_blank(rack_raw), trim_ws(rack_raw))
    ).withColumn(
        "_unit", F.floor(F.coalesce(vstr("location.lowestRackUnit").try_cast("double"), F.lit(None).cast("double")))
    ).withColumn(
        "position",
        F.when(F.col("rack").isNotNull() & (F.col("_unit") > 0), F.col("_unit").cast("int")),
    ).drop("_unit")


def resolve_placement(spark: SparkSession, base: str) -> DataFrame:
    """Each server's site, location, rack and rack position."""
    return placement(nodes(spark, base)).select(*RECORD_POS, "site", "location", "rack", "position")


_PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def base_url(url: Column) -> Column:
    """Endpoint with a scheme (default https) and explicit port, no trailing '/'."""
    has_scheme = url.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://")
    scheme = F.when(has_scheme, F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1))).otherwise(F.lit("https"))
    rest = F.when(has_scheme, F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")).otherwise(url)
    hostport = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.substring(rest, F.length(hostport) + 1, 1 << 30)
    has_port = hostport.rlike(r":[0-9]+$")
    port = F.when(scheme == F.lit("http"), F.lit("80")).otherwise(F.lit("443"))
    hp = F.when(has_port, hostport).otherwise(F.concat(hostport, F.lit(":"), port))
    full = F.concat(scheme, F.lit("://"), hp, path)
    return F.regexp_replace(full, r"/+$", "")


def render_template(template: str, id_field: str) -> Column:
    """A path template with '{field}' parts read from the record; a field the
    record lacks falls back to the id."""
    parts: list[Column] = []
    last = 0
    for m in _PLACEHOLDER.finditer(template):
        parts.append(F.lit(template[last:m.start()]))
        field = m.group(1)
        parts.append(F.coalesce(vstr(field), F.col(id_field)))
        last = m.end()
    parts.append(F.lit(template[last:]))
    return F.concat(*parts)


def detail_requests(spark: SparkSession, base: str, template: str = "/nodes/{uuid}", id_field: str = "uuid") -> DataFrame:
    """One detail URL per listed server with an id."""
    n = nodes(spark, base).where(~is_blank(id_field))
    url = F.concat(base_url(F.col("source_url")), render_template(template, id_field))
    return n.select("source_url", F.col(id_field).alias("uuid"), url.alias("url")).distinct()


# Merges ---------------------------------------------------------------------------


def desired_servers(n: DataFrame) -> DataFrame:
    return n.select(
        *RECORD_POS,
        trim_ws("name").alias("name"),
        F.upper(trim_ws("serialNumber")).alias("serial"),
        vstr("location.rack").alias("rack"),
        vstr("location.lowestRackUnit").try_cast("double").cast("int").alias("position"),
        F.lit("front").alias("face"),
    )


def merge_if_missing(spark: SparkSession, base: str) -> DataFrame:
    """Fill placement only where the stored device lacks it."""
    d = desired_servers(nodes(spark, base)).where(~is_blank("name") & ~is_blank("serial"))
    d = flag_last(d, ["serial", "name"], ORDER).where("is_last").drop("is_last", *ORDER)
    stored = read_table(spark, base, "inv_devices").select("id", "serial", "name", "rack", "position", "face")
    once = stored.groupBy("serial", "name").agg(F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    s = stored.join(once, ["serial", "name"], "left_semi")
    j = s.join(d.select("serial", "name", F.col("rack").alias("d_rack"), F.col("position").alias("d_pos"), F.col("face").alias("d_face")), ["serial", "name"])
    w_rack = is_blank("rack") & ~is_blank("d_rack")
    w_pos = F.col("position").isNull() & F.col("d_pos").isNotNull()
    w_face = is_blank("face") & ~is_blank("d_face")
    return j.select(
        "id",
        F.when(w_rack, F.col("d_rack")).otherwise(F.col("rack")).alias("rack"),
        F.when(w_pos, F.col("d_pos")).otherwise(F.col("position")).alias("position"),
        F.when(w_face, F.col("d_face")).otherwise(F.col("face")).alias("face"),
        (w_rack | w_pos | w_face).alias("changed"),
    )


def chosen_nodes(n: DataFrame) -> DataFrame:
    """Per upper-cased serial the last node record; nodes without a name dropped.

    A node without a serial repeats no other, so all of those stay."""
    keyed = n.where(~is_blank("serialNumber")).withColumn("_serial_key", F.upper("serialNumber"))
    last = flag_last(keyed, ["_serial_key"], ORDER).where("is_last").drop("is_last", "_serial_key")
    n = last.unionByName(n.where(is_blank("serialNumber")))
    return n.where(~is_blank("name")).withColumn("device", trim_ws("name"))


def merge_inventory_items(spark: SparkSession, base: str) -> DataFrame:
    """Memory modules and power supplies as inventory items under their device."""
    n = chosen_nodes(nodes(spark, base))

    def block(number: int, path: str, role: str, name: str) -> Column:
        """The items of one list; a server may lack any of its lists."""
        fields = lambda m, i: F.struct(
            F.lit(number).alias("block"), i.alias("item_pos"), F.lit(role).alias("role"),
            _get(m, name).alias("name"), _get(m, "partNumber").alias("part_id"), _get(m, "serialNumber").alias("serial"),
        )
        return F.transform(F.coalesce(varr(path), empty_variants()), fields)

    blocks = F.concat(block(0, "memoryModules", "Memory", "displayName"), block(1, "powerSupplies", "Power Supply", "name"))
    items = n.select("device", *ORDER, F.inline(blocks))
    items = items.where(~is_blank("name"))
    items = flag_first(items, ["device", "name"], [*ORDER, "block", "item_pos"]).where("is_first")
    return items.select("device", "name", "role", "part_id", F.when(~is_blank("serial"), trim_ws("serial")).alias("serial"))


def item_roles(items: DataFrame) -> DataFrame:
    """One item role per non-empty block, ensured before the items are written."""
    return items.select("role").distinct().select("role", slugify(F.col("role")).alias("slug"))


_COMPONENT = "struct<block:int,item_pos:int,bay:string,model:string,manufacturer:string,serial:string,watts:double>"


def components(n: DataFrame) -> DataFrame:
    """Processors, memory modules and power supplies of each chosen node."""
    def comp(block: int, path: str, bay: str, model: str):
        return F.transform(
            varr(path),
            lambda m, i: F.struct(
                F.lit(block).alias("block"), i.alias("item_pos"),
                _get(m, bay).alias("bay"), _get(m, model).alias("model"),
                _get(m, "manufacturer").alias("manufacturer"), _get(m, "serialNumber").alias("serial"),
                _get(m, "outputWatts", "double").alias("watts"),
            ),
        )

    arr = F.concat(
        F.coalesce(comp(0, "processors", "socket", "displayName"), F.array().cast(f"array<{_COMPONENT}>")),
        F.coalesce(comp(1, "memoryModules", "displayName", "partNumber"), F.array().cast(f"array<{_COMPONENT}>")),
        F.coalesce(comp(2, "powerSupplies", "name", "partNumber"), F.array().cast(f"array<{_COMPONENT}>")),
    )
    return n.select("device", *ORDER, F.col("manufacturer").alias("node_manufacturer"), F.inline(arr))


def merge_modules(spark: SparkSession, base: str) -> DataFrame:
    """Installed modules per device bay, with their module types."""
    c = components(chosen_nodes(nodes(spark, base)))
    c = c.withColumn("module_bay", trim_ws("bay")).withColumn("module_type", trim_ws("model"))
    c = c.where(~is_blank("module_bay") & ~is_blank("module_type"))
    maker = F.coalesce(
        F.when(~is_blank("manufacturer"), collapse_ws("manufacturer")),
        F.when(~is_blank("node_manufacturer"), collapse_ws("node_manufacturer")),
        F.lit("Unknown"),
    )
    c = c.withColumn("manufacturer", maker)
    c = flag_first(c, ["device", "module_bay"], [*ORDER, "block", "item_pos"]).where("is_first")
    return c.select(
        "device", "module_bay", "module_type", "manufacturer",
        F.when(~is_blank("serial"), trim_ws("serial")).alias("serial"), F.lit("active").alias("status"),
    )


def further_components(n: DataFrame) -> DataFrame:
    """Hard disks, expansion cards and fans of each chosen node, numbered in that order."""
    def part(profile: str, items: Column, bay: str, model: str, default_model: str | None, default_maker: str | None) -> Column:
        return F.transform(
            items,
            lambda m: F.struct(
                F.lit(profile).alias("profile"), trim_ws(_get(m, bay)).alias("module_bay"),
                F.coalesce(trimmed_or_null(_get(m, model)), F.lit(default_model)).alias("module_type"),
                F.coalesce(trimmed_or_null(_get(m, "manufacturer")), F.lit(default_maker)).alias("manufacturer"),
                trimmed_or_null(_get(m, "serialNumber")).alias("serial"),
            ),
        )

    drives = F.flatten(F.transform(vlist("raidSettings"), lambda r: _list(r, "diskDrives")))
    parts = F.concat(
        part("Hard disk", drives, "name", "model", None, None),
        part("Expansion card", vlist("addinCards"), "productName", "productName", None, "Lenovo"),
        part("Fan", vlist("fans"), "name", "partNumber", "Fan", "Lenovo"),
    )
    numbered = n.select("device", *ORDER, F.posexplode(parts).alias("item_pos", "part")).select("device", *ORDER, "item_pos", "part.*")
    return numbered.where(~is_blank("module_bay") & ~is_blank("module_type"))


def merge_component_modules(spark: SparkSession, base: str) -> DataFrame:
    """Hard disks, expansion cards and fans as installed modules, one per device bay.

    Of disks that share a bay the first stays; between that disk and other
    components the last does.  One aggregate settles both.
    """
    from invsync.plans.pipelines import detailed_nodes

    order = F.struct(*ORDER, "item_pos")
    row = F.struct(order.alias("at"), "profile", "module_type", "manufacturer", "serial")
    disk = F.col("profile") == "Hard disk"
    chosen = further_components(chosen_nodes(detailed_nodes(spark, base))).groupBy("device", "module_bay").agg(
        F.min_by(row, F.when(disk, order)).alias("disk"), F.max_by(row, F.when(~disk, order)).alias("other")
    )
    last = F.when(F.col("other").isNull() | (F.col("disk.at") > F.col("other.at")), F.col("disk")).otherwise(F.col("other"))
    return chosen.withColumn("m", last).select(
        "device", "module_bay", "m.profile", "m.module_type", "m.manufacturer", "m.serial", F.lit("active").alias("status")
    )


def module_dimensions(modules: DataFrame) -> dict[str, DataFrame]:
    """Dimensions a module merge ensures first: manufacturers, bay templates,
    bays and module types (each one row per natural key)."""
    return {
        "manufacturers": modules.select(canonical_vendor(F.col("manufacturer")).alias("name")).distinct().withColumn("slug", slugify(F.col("name"))),
        "module_types": modules.select("manufacturer", F.col("module_type").alias("model")).distinct(),
        "module_bays": modules.select("device", F.col("module_bay").alias("name")).distinct(),
    }


def derive_power_ports(spark: SparkSession, base: str) -> DataFrame:
    """One power inlet per installed supply, its connector chosen by wattage."""
    c = components(chosen_nodes(nodes(spark, base))).where(F.col("block") == 2)
    c = c.withColumn("name", trim_ws("bay")).where(~is_blank("name") & ~is_blank("model"))
    c = flag_first(c, ["device", "name"], [*ORDER, "item_pos"]).where("is_first")
    kind = F.when(F.col("watts") > 1800, F.lit("iec-60320-c20")).otherwise(F.lit("iec-60320-c14"))
    return c.select("device", "name", kind.alias("type"))


def dedupe_children(spark: SparkSession, base: str) -> DataFrame:
    """First memory module per node and serial, before validation.

    The choice is made inside each node's row with array functions, so it
    needs no shuffle: ``array_position`` finds the first module of a serial.
    """
    n = nodes(spark, base)
    serials = F.transform(varr("memoryModules"), lambda m: _get(m, "serialNumber"))
    keep = F.filter(
        F.transform(F.coalesce(serials, empty_strings()), lambda s, i: F.struct(i.alias("item_pos"), s.alias("serial"))),
        lambda x: x["serial"].isNull() | (F.array_position(F.coalesce(serials, empty_strings()), x["serial"]) == x["item_pos"] + 1),
    )
    return n.select(*RECORD_POS, F.inline(keep)).select(*RECORD_POS, "item_pos", "serial")


def profile_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Per component profile, the attribute names observed in its entries."""
    n = nodes(spark, base)
    blocks = F.array(
        F.struct(F.lit("cpu").alias("profile"), F.coalesce(varr("processors"), empty_variants()).alias("items")),
        F.struct(F.lit("memory").alias("profile"), F.coalesce(varr("memoryModules"), empty_variants()).alias("items")),
        F.struct(F.lit("psu").alias("profile"), F.coalesce(varr("powerSupplies"), empty_variants()).alias("items")),
    )
    b = n.select(F.inline(blocks)).select("profile", F.explode("items").alias("item"))
    keys = b.select("profile", F.explode(F.map_keys(_get(F.col("item"), "$", "map<string,variant>"))).alias("attr"))
    entries = b.select("profile").distinct()
    attrs = keys.distinct().groupBy("profile").agg(F.array_sort(F.collect_list("attr")).alias("attributes"))
    return entries.join(attrs, "profile", "left").select(
        "profile", F.coalesce("attributes", empty_strings()).alias("attributes")
    )


# Vendors --------------------------------------------------------------------------


def vendor_spellings(spark: SparkSession, base: str, include_stored: bool = True) -> DataFrame:
    """Raw vendor spellings with where they came from (``stored`` or not)."""
    n = nodes(spark, base).select(F.col("manufacturer").alias("raw"), F.lit(False).alias("stored"))
    m = read_table(spark, base, "metric_samples").where(F.col("name") == "node_dmi_info").select(
        F.col("labels")["sys_vendor"].alias("raw"), F.lit(False).alias("stored")
    )
    out = n.unionByName(m)
    if include_stored:
        s = read_table(spark, base, "inv_devices").select(F.col("manufacturer").alias("raw"), F.lit(True).alias("stored"))
        out = out.unionByName(s)
    return out.where(F.col("raw").isNotNull())


def canonicalize_vendors(spark: SparkSession, base: str) -> DataFrame:
    """One canonical display name and slug per raw vendor spelling."""
    raw = vendor_spellings(spark, base).select("raw").distinct()
    name = canonical_vendor(F.col("raw"))
    return raw.select("raw", name.alias("name")).withColumn("slug", slugify(F.col("name")))


def ensure_manufacturers(spark: SparkSession, base: str) -> DataFrame:
    """Get or create manufacturers by slug, insert-only; stored names never change."""
    v = vendor_spellings(spark, base).where(~is_blank("raw")).distinct()
    v = v.withColumn("name", canonical_vendor(F.col("raw"))).withColumn("slug", slugify(F.col("name")))
    per = v.groupBy("slug").agg(
        F.min(F.when(F.col("stored"), F.col("name"))).alias("stored_name"),
        F.min(F.when(~F.col("stored"), F.col("name"))).alias("new_name"),
    )
    return per.select(
        "slug",
        F.coalesce("stored_name", "new_name").alias("name"),
        F.col("stored_name").isNull().alias("created"),
    )


def manufacturer_errors(spark: SparkSession, base: str) -> DataFrame:
    """Blank vendor values requested for the dimension: each is an error row."""
    return vendor_spellings(spark, base, include_stored=False).where(is_blank("raw")).select(
        F.lit("manufacturer").alias("dimension"), "raw", F.lit("blank_name").alias("reason")
    )
