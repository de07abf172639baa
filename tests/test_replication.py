"""Another inventory's export, its region tree and its replication; all records are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from invsync.operators.tree import walk_up
from invsync.plans import live, regions, replication
from invsync.sources.exports import exported_records
from invsync.sources.tables import SCHEMAS

TABLES = ("inv_records", "inv_vlans", "inv_addresses", "inv_devices")


def write_export(spark, folder: str, stored: dict[str, list] | None = None, **collections: list) -> str:
    """A folder with an exported page for each resource and the stored tables."""
    rows = [("http://other", f"export_{name}", 0, datetime(2026, 11, 1), 200, json.dumps({"results": records})) for name, records in collections.items()]
    spark.createDataFrame(rows, SCHEMAS["landed_extra"]).write.parquet(f"{folder}/landed_extra.parquet")
    for table in TABLES:
        spark.createDataFrame((stored or {}).get(table, []), SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


def record(id_: int, resource: str, name: str, slug: str | None = None, scope: str | None = None, description: str | None = "") -> tuple:
    return (id_, resource, name, slug, scope, None, description, ["old"])


def device(id_: int, name: str, site: str, serial: str | None = None, status: str = "active") -> tuple:
    return (id_, name, serial, "T", "M", None, site, None, None, None, None, None, status, None, None, None, ["old"], {}, datetime(2026, 1, 1))


def test_depths_of_a_forest(spark):
    chain = [(f"n{i}", f"n{i - 1}" if i else None) for i in range(70)]
    links = [*chain, ("lone", None), ("a", "b"), ("b", "c"), ("c", "a"), ("below", "a"), ("self", "self")]
    rows = spark.createDataFrame([("x", *link) for link in links] + [("y", "n1", None)], "tree string, node string, parent string")
    found = {(r["tree"], r["node"]): (r["depth"], r["root"]) for r in walk_up(rows, "node", "parent", ["tree"]).collect()}
    assert len(found) == len(links) + 1
    assert all(found["x", f"n{i}"] == (i, "n0") for i in range(70))
    assert found["x", "lone"] == (0, "lone") and found["y", "n1"] == (0, "n1")
    assert all(found["x", n] == (None, None) for n in ("a", "b", "c", "below", "self"))
    assert walk_up(rows.limit(0), "node", "parent", ["tree"]).count() == 0


def named(name: str, id_: int = 0) -> dict:
    return {"id": id_, "name": name}


@pytest.fixture
def region_folder(spark, scratch_dir) -> str:
    exported = [
        {"name": "North", "slug": "north", "parent": named("EMEA")},
        {"name": "North", "slug": "north", "parent": None},
        {"name": "Čentral East!", "slug": " ", "parent": named("North")},
        {"name": None, "slug": "bare", "parent": named("New World")},
        {"name": "Ring A", "slug": "ring-a", "parent": named("Ring B")},
        {"name": "Ring B", "slug": "ring-b", "parent": named("Ring A")},
        {"name": "In ring", "slug": "in-ring", "parent": named("Ring A")},
        {"name": "!!!", "slug": None},
        {"name": "South", "slug": "south"},
    ]
    stored = [
        record(1, "regions", "EMEA", "emea"), record(2, "regions", "South", "south", "Old Parent"), record(3, "regions", "South", "south", "EMEA"),
        record(4, "regions", "Ring A", "ring-a", "EMEA"), record(5, "sites", "North", "north", "x"),
    ]
    return write_export(spark, scratch_dir, {"inv_records": stored}, regions=exported)


def test_regions_are_linked_to_their_parents(spark, region_folder):
    found = regions.link_parent_regions(spark, region_folder)
    assert found.dtypes == [("slug", "string"), ("parent", "string"), ("depth", "int"), ("created", "boolean")]
    assert {tuple(r) for r in found.collect()} == {
        ("emea", None, 0, False),
        ("north", "emea", 1, True),
        ("čentral-east", "north", 2, True),
        ("bare", "new-world", 1, True),
        ("new-world", None, 0, True),
        ("ring-a", "ring-b", None, False),
        ("ring-b", "ring-a", None, True),
        ("in-ring", "ring-a", None, True),
        ("south", "old-parent", 1, False),
        ("old-parent", None, 0, True),
    }


def test_written_regions_stand_after_their_parents(spark, region_folder, scratch_dir):
    paths = live.region_tree(spark, region_folder, f"{scratch_dir}/out")
    written = {r["slug"]: r for r in spark.read.parquet(paths["regions"]).collect()}
    assert all(r["parent_id"] in {None, *(w["id"] for w in written.values() if w["depth"] < r["depth"])} for r in written.values())
    assert {r["slug"] for r in spark.read.parquet(paths["region_cycles"]).collect()} == {"ring-a", "ring-b", "in-ring"}
    table = {r["name"]: (r["scope"], r["resource"]) for r in spark.read.parquet(paths["records"]).where("id not in (2, 5)").collect()}
    again = regions.region_tree(exported_records(spark, region_folder, "regions"), spark.read.parquet(paths["records"]).where("resource = 'regions'"))
    assert {(r["slug"], r["depth"], r["created"]) for r in again.collect()} == {(r["slug"], r["depth"], False) for r in written.values()} | {
        (slug, None, False) for slug in ("ring-a", "ring-b", "in-ring")
    }
    assert table["North"] == ("EMEA", "regions") and table["Ring A"] == ("EMEA", "regions") and table["Ring B"] == (None, "regions")


def test_export_keeps_references_and_names_tags(spark, scratch_dir):
    tags = [{"name": "Core", "slug": "core"}, {"name": "Edge", "slug": ""}, "plain", {"slug": None}, None]
    folder = write_export(spark, scratch_dir, devices=[{"id": 4, "name": "d", "site": named("ams", 9), "status": {"value": "active"}, "tags": tags}], prefixes=[{"prefix": "10.0.0.0/8"}])
    rows = {r["resource"]: r for r in exported_records(spark, folder).collect()}
    assert rows["devices"]["tags"] == ["core", "Edge", "plain"] and rows["devices"]["site"].asDict() == named("ams", 9)
    assert rows["devices"]["status"] == "active" and rows["prefixes"]["name"] == "10.0.0.0/8" and rows["prefixes"]["tags"] == []
    assert [r["resource"] for r in exported_records(spark, folder, "prefixes").collect()] == ["prefixes"]


@pytest.fixture
def inventory(spark, scratch_dir) -> str:
    """Foreign ids differ from the stored ones on purpose."""
    stored = {
        "inv_records": [
            record(1, "regions", "EMEA", "emea"), record(2, "sites", "ams", "ams", "EMEA"), record(3, "sites", "twice", "twice", "EMEA"),
            record(4, "sites", "twice", "twice", "EMEA"), record(5, "locations", "Room", "room", "ams"), record(6, "contacts", "Ann", None, "ann@x"),
            record(7, "tenants", "Old name", "team", "Group"), record(8, "virtual_machines", "vm", None, "c"), record(9, "prefixes", "10.0.0.0/8", None, "ams", "kept"),
        ],
        "inv_vlans": [(20, 10, "users", None, []), (21, 10, None, None, [])],
        "inv_addresses": [(30, "10.0.0.1/24", None, "active", None, None, None, None, [])],
        "inv_devices": [device(40, "sw1", "ams", "S1"), device(41, "sw2", "Unknown")],
    }
    site = {"ams": named("ams", 700), "twice": named("twice", 701)}
    return write_export(
        spark, scratch_dir, stored,
        tenant_groups=[{"id": 1, "name": "Group", "slug": "group"}],
        tenants=[{"id": 1, "name": "Team", "slug": "team", "group": {"id": 1, "name": None}}],
        contacts=[{"id": 1, "name": "Ann", "email": "ann@x"}, {"id": 2, "name": "Bob", "email": ""}],
        regions=[{"id": 5, "name": "North", "slug": "north", "parent": named("EMEA", 1)}],
        sites=[{"id": 700, "name": "ams", "slug": "ams", "region": named("North", 5)}, {"id": 702, "name": "new", "slug": "new", "region": named("Nowhere", 77)}],
        locations=[{"id": 1, "name": "Room", "slug": "room", "site": site["ams"]}, {"id": 2, "name": "Room", "slug": "room", "site": site["twice"]}, {"id": 3, "name": "Loose", "slug": "loose"}],
        racks=[{"id": 1, "name": "R1", "site": named("only named", 9)}],
        vlans=[{"id": 1, "vid": 10, "name": "users", "site": site["ams"]}, {"id": 2, "vid": 20, "name": "voice"}],
        prefixes=[{"id": 1, "prefix": "10.0.0.0/8", "description": "kept", "site": site["twice"]}],
        ip_addresses=[{"id": 1, "address": "10.0.0.1/24", "status": {"value": "Active"}}, {"id": 2, "address": "10.0.0.2/24"}],
        devices=[
            {"id": 1, "name": "sw1", "site": site["ams"], "serial": "", "status": {"value": "offline"}}, {"id": 2, "name": "sw1", "site": site["ams"], "serial": "S2"},
            {"id": 3, "name": None, "site": site["ams"]}, {"id": 4, "name": "sw3", "site": site["twice"]}, {"id": 5, "name": "sw2"},
        ],
    )


def test_eleven_types_merge_with_their_references(spark, inventory):
    rows = replication.replicate_inventory(spark, inventory).collect()
    found = {(r["resource"], r["foreign_id"], r["name"]): (r["outcome"], r["reason"]) for r in rows}
    assert found == {
        ("tenant_groups", 1, "Group"): ("created", None),
        ("tenants", 1, "Team"): ("updated", None),
        ("contacts", 1, "Ann"): ("noop", None),
        ("contacts", 2, "Bob"): ("error", "missing_key"),
        ("regions", 5, "North"): ("created", None),
        ("regions", None, "EMEA"): ("noop", None),
        ("regions", None, "Nowhere"): ("created", None),
        ("sites", 700, "ams"): ("updated", None),
        ("sites", 702, "new"): ("created", None),
        ("sites", None, "twice"): ("error", "ambiguous"),
        ("sites", None, "only named"): ("created", None),
        ("sites", None, "Unknown"): ("created", None),
        ("locations", 1, "Room"): ("noop", None),
        ("locations", 2, "Room"): ("skipped", "parent_failed"),
        ("locations", 3, "Loose"): ("created", None),
        ("racks", 1, "R1"): ("created", None),
        ("vlans", 1, "users"): ("updated", None),
        ("vlans", 2, "voice"): ("created", None),
        ("prefixes", 1, "10.0.0.0/8"): ("noop", None),
        ("ip_addresses", 1, "10.0.0.1/24"): ("noop", None),
        ("ip_addresses", 2, "10.0.0.2/24"): ("created", None),
        ("devices", 1, "sw1"): ("skipped", "superseded"),
        ("devices", 2, "sw1"): ("updated", None),
        ("devices", 3, None): ("error", "missing_key"),
        ("devices", 4, "sw3"): ("skipped", "parent_failed"),
        ("devices", 5, "sw2"): ("noop", None),
    }
    at = {(r["resource"], r["name"], r["scope"]): r for r in rows}
    assert at["locations", "Room", "ams"]["parent_id"] == 2 and at["locations", "Room", "ams"]["id"] == 5
    assert at["sites", "ams", "North"]["parent_id"] == at["regions", "North", "EMEA"]["id"]
    assert at["regions", "North", "EMEA"]["parent_id"] == 1
    assert at["tenants", "Team", "Group"]["parent_id"] == at["tenant_groups", "Group", None]["id"]
    assert at["racks", "R1", "only named"]["parent_id"] == at["sites", "only named", None]["id"]
    assert at["prefixes", "10.0.0.0/8", None]["parent_id"] is None


def test_replicating_twice_changes_nothing(spark, inventory, scratch_dir):
    paths = live.replicated_inventory(spark, inventory, f"{scratch_dir}/out")
    records = {(r["resource"], r["name"], r["scope"]): r for r in spark.read.parquet(paths["records"]).collect()}
    assert records["sites", "ams", "North"]["id"] == 2 and records["sites", "ams", "North"]["tags"] == ["old", "Synced"]
    assert records["virtual_machines", "vm", "c"]["tags"] == ["old"] and records["tenants", "Team", "Group"]["id"] == 7
    assert records["contacts", "Ann", "ann@x"]["tags"] == ["old"] and ("contacts", "Bob", "") not in records
    devices = {r["name"]: r for r in spark.read.parquet(paths["devices"]).collect()}
    assert (devices["sw1"]["serial"], devices["sw1"]["status"]) == ("S2", "active") and set(devices) == {"sw1", "sw2"}
    again = f"{scratch_dir}/again"
    spark.read.parquet(f"{inventory}/landed_extra.parquet").write.parquet(f"{again}/landed_extra.parquet")
    for table in TABLES:
        spark.read.parquet(paths[table.removeprefix("inv_")]).write.parquet(f"{again}/{table}.parquet")
    second = replication.replicate_inventory(spark, again)
    assert second.where("outcome in ('created', 'updated')").collect() == []
