"""Managed servers as trees: a device with its interfaces, and with its components either as
inventory items or as installed modules.

Each record is parsed once; its ports and components stay in its row until its device is merged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import canonical_vendor, is_blank, trim_ws, trimmed_or_null
from invsync.functions.units import to_gb
from invsync.operators.children import apply_outcomes, merge_children, parents_from, with_object_ids
from invsync.operators.keyed import last_per_key
from invsync.operators.merge import Compare, merge_outcomes
from invsync.plans.machine_trees import DEVICE, SYNC_TAG, merge_ports, outcome_rows
from invsync.plans.pipelines import detailed_nodes
from invsync.plans.servers import card_ports, placement, port_addresses
from invsync.sources.collections import RECORD_POS
from invsync.sources.landed import vlist, vstr
from invsync.sources.tables import read_table, read_table_if_written

FILLED = ["role", "site", "location", "rack", "position", "face"]
UPDATED = ["device_type", "manufacturer", "status"]
PORT_FIELDS = ["type", "mac_address"]
ITEM_FIELDS = ["role", "part_id", "serial"]
MODULE_FIELDS = ["module_type", "manufacturer", "serial", "status"]

# A service processor adds a suffix to the name of its server.
SERVICE_PROCESSOR = r"-sp[0-9]*(\..*)?$"
# Interface types by speed in Gbit/s.
PORT_TYPES = {"1": "1000base-t", "10": "10gbase-t", "25": "25gbase-x-sfp28", "40": "40gbase-x-qsfpp", "100": "100gbase-x-qsfp28"}


def first_text(v: Column, *paths: str) -> Column:
    """The first of several fields of a variant that isn't blank, trimmed."""
    return F.coalesce(*[trimmed_or_null(F.try_variant_get(v, f"$.{path}", "string")) for path in paths])


# Components -------------------------------------------------------------------------


def _positive(number: Column) -> Column:
    return F.when(number > 0, number.cast("bigint"))


def whole(text: Column) -> Column:
    return _positive(text.try_cast("double"))


def megahertz(text: Column) -> Column:
    return _positive(text.try_cast("double") * 1000)


def gibibytes(text: Column) -> Column:
    return _positive(to_gb(text))


def flag(text: Column) -> Column:
    return text.try_cast("boolean")


def media(text: Column) -> Column:
    kind = F.upper(text)
    return F.when(kind == "ROTATIONAL", "HDD").when(kind == "FLASH", "SSD").otherwise(kind)


def current(is_ac: Column) -> Column:
    return F.when(F.lower(is_ac) == "false", "DC").otherwise("AC")


def voltage(text: Column) -> Column:
    return F.coalesce(whole(text), F.lit(120).cast("bigint"))


@dataclass(frozen=True)
class Component:
    """One class of components: where its fields stand, and its attributes with their types."""

    profile: str
    bay: tuple[str, ...]
    model: tuple[str, ...]
    attributes: dict[str, tuple[Callable[[Column], Column], tuple[str, ...]]] = field(default_factory=dict)
    default_model: str | None = None
    default_maker: str | None = None
    is_item: bool = True


CPU = Component(
    "CPU", ("socket", "productName", "description"), ("displayName", "productVersion", "model"),
    {"cores": (whole, ("cores",)), "speed": (megahertz, ("speed",)), "architecture": (trim_ws, ("architecture", "cpuFamily", "family"))},
)
MEMORY = Component(
    "Memory", ("displayName", "productName", "description"), ("partNumber", "description"),
    {
        "size": (whole, ("capacity", "size")), "class": (trim_ws, ("memoryType", "type")),
        "data_rate": (whole, ("speed",)), "ecc": (flag, ("eccEnabled", "ecc")),
    },
)
DISK = Component(
    "Hard disk", ("name", "description"), ("model", "partNumber", "description"),
    {"size": (gibibytes, ("capacity",)), "speed": (whole, ("rpm",)), "type": (media, ("mediaType", "type", "interfaceType"))},
)
CARD = Component(
    "Expansion card", ("slotName", "productName", "name"), ("productName", "name", "description"),
    {"bandwidth": (whole, ("bandwidth",)), "connector_type": (trim_ws, ("pciExpressConnectorType", "connectorType", "slotType"))},
    default_maker="Lenovo", is_item=False,
)
SUPPLY = Component(
    "Power supply", ("name", "description"), ("partNumber", "model", "productName", "fruPartNumber", "description"),
    {
        "hot_swappable": (flag, ("hotSwappable", "isHotSwappable")), "input_current": (current, ("inputVoltageIsAC",)),
        "input_voltage": (voltage, ("inputVoltage", "normalInputVoltage", "nominalVoltage")),
        "wattage": (whole, ("outputWatts", "powerAllocation.totalOutputPower")),
    },
    default_model="Unknown Power Supply",
)
FAN = Component("Fan", ("name", "description", "bay"), ("partNumber", "model"), default_model="Fan", default_maker="Lenovo", is_item=False)


def slot_labels(cards: Column, names: tuple[str, ...]) -> Column:
    """The name of each card; cards of one server that share a name carry their slots too."""
    named = F.transform(cards, lambda c: first_text(c, *names))
    return F.transform(
        cards,
        lambda c, i: F.when(
            F.size(F.filter(named, lambda n: n == F.get(named, i))) > 1,
            F.concat_ws(" Slot ", F.get(named, i), F.coalesce(first_text(c, "slotNumber", "slot"), (i + 1).cast("string"))),
        ).otherwise(F.get(named, i)),
    )


def parts_of(rank: int, kind: Component, items: Column, node_maker: Column, labels: Column | None = None) -> Column:
    """The components of one class in a server's record.

    ``unfit`` names attributes whose value has the wrong type; zero stands for an unknown number.
    """

    def part(m: Column, i: Column) -> Column:
        raw = {name: first_text(m, *paths) for name, (_, paths) in kind.attributes.items()}
        typed = {name: convert(raw[name]) for name, (convert, _) in kind.attributes.items()}
        unfit = [F.when(raw[n].isNotNull() & typed[n].isNull() & raw[n].try_cast("double").isNull(), F.lit(n)) for n in raw]
        own_maker = F.coalesce(first_text(m, "manufacturer"), F.lit(kind.default_maker), node_maker, F.lit("Unknown"))
        return F.struct(
            F.struct(F.lit(rank).alias("rank"), (-i).alias("place")).alias("at"),
            F.lit(kind.profile).alias("profile"), F.lit(kind.is_item).alias("is_item"),
            (first_text(m, *kind.bay) if labels is None else F.get(labels, i)).alias("name"),
            first_text(m, *kind.model).alias("part_id"), F.lit(kind.default_model).cast("string").alias("default_model"),
            canonical_vendor(own_maker).alias("manufacturer"), first_text(m, "serialNumber").alias("serial"),
            (F.to_json(F.struct(*[v.alias(n) for n, v in typed.items()])) if typed else F.lit(None).cast("string")).alias("attributes"),
            (F.array_compact(F.array(*unfit)) if unfit else F.array().cast("array<string>")).alias("unfit"),
        )

    return F.transform(items, part)


def ports_of(cards: Column) -> Column:
    """All ports of a server's cards, named after card and port."""
    labels = slot_labels(cards, ("productName", "name"))

    def port(p: Column, card: Column, i: Column) -> Column:
        number = F.coalesce(first_text(p, "physicalPortIndex", "portIndex"), (i + 1).cast("string"))
        kind = F.element_at(F.create_map(*[F.lit(x) for pair in PORT_TYPES.items() for x in pair]), first_text(p, "portSpeed", "speed"))
        return F.struct(
            F.coalesce(first_text(p, "portName"), F.concat_ws(" Port ", card, number)).alias("name"),
            F.upper(F.coalesce(trimmed_or_null(F.get(port_addresses(p), 0)), first_text(p, "address"))).alias("mac_address"),
            kind.alias("type"),
        )

    return F.flatten(F.transform(cards, lambda c, at: F.transform(card_ports(c), lambda p, i: port(p, F.get(labels, at), i))))


# Servers ----------------------------------------------------------------------------


def landed_servers(spark: SparkSession, base: str) -> DataFrame:
    """One row per server record: what its device should be, its ports and its components."""
    n = detailed_nodes(spark, base).withColumn("dataCenter", vstr("dataCenter"))
    rec, cards = F.col("rec"), vlist("addinCards")
    drives = F.flatten(F.transform(vlist("raidSettings"), lambda r: F.coalesce(F.try_variant_get(r, "$.diskDrives", "array<variant>"), F.array().cast("array<variant>"))))
    maker = first_text(rec, "manufacturer")
    components = F.concat(
        parts_of(0, CPU, vlist("processors"), maker), parts_of(1, MEMORY, vlist("memoryModules"), maker), parts_of(2, DISK, drives, maker),
        parts_of(3, CARD, cards, maker, slot_labels(cards, CARD.bay)), parts_of(4, SUPPLY, vlist("powerSupplies"), maker), parts_of(5, FAN, vlist("fans"), maker),
    )
    running = F.lower(first_text(rec, "powerStatus")).isin("on", "powered on", "power on", "poweredon")
    return placement(n).select(
        F.struct(*RECORD_POS).alias("owner"), F.struct(*RECORD_POS).alias("ord"),
        F.regexp_replace(first_text(rec, "name", "hostname", "uuid"), SERVICE_PROCESSOR, "").alias("name"),
        F.upper(first_text(rec, "serialNumber")).alias("serial"),
        first_text(rec, "productName", "machineType", "model").alias("device_type"), canonical_vendor(maker).alias("manufacturer"),
        F.when(running, "active").otherwise("offline").alias("status"), F.lit("Physical Server").alias("role"),
        "site", "location", "rack", "position", F.when(F.col("rack").isNotNull(), "front").alias("face"),
        ports_of(cards).alias("ports"), components.alias("components"),
    )


def device_outcomes(servers: DataFrame, stored: DataFrame) -> DataFrame:
    """Servers merged by serial and name; role and placement are only filled where the stored device has none.

    A device at the site ``Unknown`` has no site yet.
    """
    known = stored.select("id", "serial", "name", *UPDATED, *FILLED).withColumn("site", F.when(F.col("site") != "Unknown", F.col("site")))
    rules = {"status": F.lower, "manufacturer": canonical_vendor}
    compare = [Compare(f, normalise=rules.get(f)) for f in UPDATED] + [Compare(f, only_blank=True) for f in FILLED]
    merged = merge_outcomes(servers.drop("ports", "components"), known, ["serial", "name"], ["ord"], compare)
    kept = {f: F.when(is_blank(F.col(f"stored_{f}").cast("string")), F.col(f)) for f in FILLED}
    return with_object_ids(merged.withColumns(kept), "devices", ["serial", "name"])


def children_of(servers: DataFrame, column: str) -> DataFrame:
    return servers.select("owner", F.posexplode(column).alias("place", "child")).select("owner", "place", "child.*")


def device_and_ports(servers: DataFrame, devices: DataFrame, interfaces: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Outcomes of the devices and their interfaces, and the devices as parents."""
    out = {"devices": device_outcomes(servers, devices).checkpoint()}
    parents = parents_from(out["devices"], ["owner"], DEVICE)
    ports = children_of(servers, "ports").withColumn("ord", F.struct("owner", "place"))
    out["interfaces"] = merge_ports(ports, parents, interfaces, PORT_FIELDS)
    return out, parents


def item_outcomes(servers: DataFrame, parents: DataFrame, stored: DataFrame) -> DataFrame:
    """Processors, memory, disks and power supplies as inventory items; the first of a name stands."""
    items = children_of(servers, "components").where("is_item").withColumns({"ord": F.struct("at", "owner"), "role": F.col("profile")})
    known = stored.withColumnRenamed("device_id", "parent_id").select("id", "parent_id", "name", *ITEM_FIELDS)
    return merge_children(items, parents, ["owner"], "inventory_items", known, ["parent_id", "name"], [Compare(f) for f in ITEM_FIELDS])


# Modules ----------------------------------------------------------------------------


def attribute_pairs(text: Column) -> Column:
    """The attributes in JSON text, an object or a list of {name, value}, as sorted pairs without nulls; null if none."""
    parsed = F.try_parse_json(text)
    listed = F.try_variant_get(parsed, "$", "array<struct<name:string,value:string>>")
    held = F.transform(F.map_entries(F.try_variant_get(parsed, "$", "map<string,string>")), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
    pairs = F.array_sort(F.filter(F.coalesce(listed, held), lambda p: p["name"].isNotNull() & p["value"].isNotNull()))
    return F.when(F.size(pairs) > 0, pairs)


def installed_modules(servers: DataFrame) -> DataFrame:
    """Components that have a bay and a model."""
    parts = children_of(servers, "components").withColumn("module_type", F.coalesce("part_id", "default_model"))
    return parts.where("name is not null and module_type is not null").withColumns(
        {"ord": F.struct("at", "owner"), "module_bay": F.col("name"), "status": F.lit("active")}
    )


def module_type_outcomes(modules: DataFrame, stored: DataFrame) -> DataFrame:
    """Module types by manufacturer and model, with typed attributes; of several stored ones the last counts.

    ``reason`` names attributes whose landed value doesn't fit their type; they are left out.
    """
    key = ["manufacturer", "model"]
    wanted = modules.select("manufacturer", F.col("module_type").alias("model"), F.struct("owner", "at").alias("ord"), "profile", "attributes", "unfit")
    last = last_per_key(wanted, key, ["ord", "profile", "attributes", "unfit"])
    compare = [Compare("profile"), Compare("attributes", normalise=attribute_pairs)]
    merged = merge_outcomes(last, last_per_key(stored, key, ["id", "profile", "attributes"]), key, ["ord"], compare)
    unfit = F.when(F.size("unfit") > 0, F.concat(F.lit("unfit: "), F.array_join("unfit", ", ")))
    return with_object_ids(merged.withColumn("reason", F.coalesce("reason", unfit)), "module_types", key)


def module_outcomes(modules: DataFrame, parents: DataFrame, stored: DataFrame) -> DataFrame:
    known = stored.withColumnRenamed("device_id", "parent_id").select("id", "parent_id", "module_bay", *MODULE_FIELDS)
    return merge_children(modules, parents, ["owner"], "modules", known, ["parent_id", "module_bay"], [Compare(f) for f in MODULE_FIELDS])


def power_port_outcomes(modules: DataFrame, parents: DataFrame, stored: DataFrame) -> DataFrame:
    """One power inlet per installed supply; its connector follows from the wattage."""
    watts = F.try_variant_get(F.try_parse_json("attributes"), "$.wattage", "bigint")
    inlets = modules.where(F.col("profile") == SUPPLY.profile).withColumn("type", F.when(watts > 1800, "iec-60320-c20").otherwise("iec-60320-c14"))
    known = stored.withColumnRenamed("device_id", "parent_id").select("id", "parent_id", "name", "type")
    return merge_children(inlets, parents, ["owner"], "power_ports", known, ["parent_id", "name"], [Compare("type")])


def manufacturer_outcomes(modules: DataFrame, devices: DataFrame, module_types: DataFrame) -> DataFrame:
    """Manufacturers that modules name; those that no stored device or module type has are new."""
    known = devices.select("manufacturer").union(module_types.select("manufacturer")).select(canonical_vendor(F.col("manufacturer")).alias("name")).distinct()
    wanted = modules.select(F.col("manufacturer").alias("name")).distinct()
    found = wanted.join(known.withColumn("known", F.lit(True)), "name", "left")
    return found.select("name", F.lit(None).cast("bigint").alias("id"), F.when(F.col("known"), "noop").otherwise("created").alias("outcome"), F.lit(None).cast("string").alias("reason"))


# Syncs ------------------------------------------------------------------------------


def stored_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Items, modules and power ports have no rows before a first run has written them."""
    always = {name: read_table(spark, base, f"inv_{name}") for name in ("devices", "interfaces", "module_types")}
    return always | {name: read_table_if_written(spark, base, f"inv_{name}") for name in ("inventory_items", "modules", "power_ports")}


def inventory_tree(servers: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Outcomes of devices, interfaces and inventory_items."""
    out, parents = device_and_ports(servers, stored["devices"], stored["interfaces"])
    return out | {"inventory_items": item_outcomes(servers, parents, stored["inventory_items"])}


def module_tree(servers: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Outcomes of devices, interfaces, manufacturers, module_types, modules and power_ports."""
    out, parents = device_and_ports(servers, stored["devices"], stored["interfaces"])
    modules = installed_modules(servers)
    return out | {
        "manufacturers": manufacturer_outcomes(modules, stored["devices"], stored["module_types"]),
        "module_types": module_type_outcomes(modules, stored["module_types"]),
        "modules": module_outcomes(modules, parents, stored["modules"]),
        "power_ports": power_port_outcomes(modules, parents, stored["power_ports"]),
    }


def sync_server_inventory(spark: SparkSession, base: str) -> DataFrame:
    """What a sync of the servers does to devices, interfaces and inventory items."""
    return outcome_rows(inventory_tree(landed_servers(spark, base).checkpoint(), stored_tables(spark, base)))


def sync_server_modules(spark: SparkSession, base: str) -> DataFrame:
    """What a sync of the servers does to devices, interfaces, module types, installed modules and power ports."""
    return outcome_rows(module_tree(landed_servers(spark, base).checkpoint(), stored_tables(spark, base)))


def merged_tables(outcomes: dict[str, DataFrame], stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored tables after the merge, for those objects that ``outcomes`` holds."""
    new = {
        "devices": {
            "site": F.coalesce("site", F.lit("Unknown")), "device_type": F.coalesce("device_type", F.lit("Unknown")),
            "manufacturer": F.coalesce("manufacturer", F.lit("Unknown")), "custom_fields": F.create_map(), "last_updated": F.current_timestamp(),
        },
        "interfaces": {"type": F.coalesce("type", F.lit("other")), "enabled": F.lit(True), "tagged_vlans": F.array()},
    }
    fields = {
        "devices": [*UPDATED, *FILLED], "interfaces": PORT_FIELDS, "inventory_items": ITEM_FIELDS,
        "module_types": ["profile", "attributes"], "modules": MODULE_FIELDS, "power_ports": ["type"],
    }
    tables = {}
    for name in stored.keys() & outcomes.keys():
        rows = outcomes[name]
        if "parent_id" in rows.columns:
            rows = rows.withColumn("device_id", F.col("parent_id"))
        tables[name] = apply_outcomes(stored[name], rows, fields[name], SYNC_TAG, new.get(name))
    return tables
