"""Dimensions, virtual machines, components and stale devices; all rows are made up for the tests."""

from __future__ import annotations

from invsync.plans import dimensions, machines, retirement, servers
from invsync.sources.collections import RECORD_POS
from invsync.sources.tables import SCHEMAS
from tests.test_nothing_lost import write_pages

MACHINE = "source_url string, page int, pos int, name string, cluster string, status string"


def stored(spark, *rows):
    return spark.createDataFrame([(*r, None, ["old"]) for r in rows], SCHEMAS["inv_records"])


def test_dimensions_are_created_once(spark):
    switches = spark.createDataFrame([("Leaf", "NX-OS 9", "ams1"), ("LEAF ", " ", "ams2")], "role string, platform string, site string")
    placed = spark.createDataFrame([("ams1", "Room 1", "R1"), ("ams2", "Room 1", None)], "site string, location string, rack string")
    clouds = spark.createDataFrame([("westeurope", "0123456789"), (None, None)], "location string, subscription_id string")
    devices = spark.createDataFrame([("leaf", None)], "role string, platform string")
    records = stored(spark, (1, "sites", "ams1", "ams1", "EMEA", None), (2, "locations", "Room 1", "room-1", "ams1", None), (3, "tenants", "Team", "01234567", "G", None))
    requested = dimensions.requested_dimensions(switches, placed, clouds)
    found = dimensions.resolve_dimensions(requested, dimensions.stored_dimensions(devices, records))
    assert {tuple(r) for r in found.collect()} == {
        ("role", "", "leaf", "LEAF ", False), ("platform", "", "nx-os-9", "NX-OS 9", True),
        ("site", "", "ams1", "ams1", False), ("site", "", "ams2", "ams2", True),
        ("location", "ams1", "Room 1", "Room 1", False), ("location", "ams2", "Room 1", "Room 1", True),
        ("rack", "ams1", "R1", "R1", True), ("cluster", "", "Azure westeurope", "Azure westeurope", True),
        ("tenant", "", "01234567", "01234567", False),
    }
    written = records.unionByName(dimensions.new_dimension_records(found))
    again = dimensions.resolve_dimensions(requested, dimensions.stored_dimensions(devices, written))
    assert again.where("created").count() == 0


def test_machines_merge_and_a_second_run_changes_nothing(spark):
    hypervisor = spark.createDataFrame(
        [("v", 0, 0, "a", "c1", "active"), ("v", 0, 1, "b", "c1", "active"), ("v", 0, 2, "b", "c2", "active"), ("v", 0, 3, " ", "c1", "active"), ("v", 0, 4, "a", "c1", "offline")],
        MACHINE,
    )
    cloud = spark.createDataFrame([("z", 0, 0, "w", "Azure west", "active"), ("z", 0, 1, "d", "Azure west", "active")], MACHINE)
    records = stored(
        spark, (1, "virtual_machines", "a", None, "c1", "Offline"), (2, "virtual_machines", "b", None, "c1", "offline"),
        (3, "virtual_machines", "w", None, "Azure east", "active"), (4, "virtual_machines", "d", None, "x", "active"),
        (5, "virtual_machines", "d", None, "y", "active"), (6, "clusters", "c1", None, None, None),
    )
    out = machines.machine_outcomes(hypervisor, cloud, records)
    assert [r["outcome"] for r in out.orderBy(*RECORD_POS).collect()] == ["skipped", "updated", "created", "error", "noop", "updated", "error"]
    table = machines.merged_machines(out, records)
    assert table.where("id is null").count() == 0
    assert {r["name"] for r in table.where("resource = 'clusters'").collect()} == {"c1", "c2", "Azure west"}
    again = machines.machine_outcomes(hypervisor, cloud, table)
    assert again.where("outcome in ('created', 'updated')").count() == 0


def test_components_fill_their_bays(spark, scratch_dir):
    drives = [{"name": "D0", "model": "M1", "serialNumber": " s1 "}, {"name": "D0", "model": "M2"}, {"name": "F1", "model": "M3"}, {"name": "D9"}]
    write_pages(spark, scratch_dir, nodes=[{"uuid": "u", "name": "n ", "serialNumber": "S", "addinCards": [{"productName": "Card"}]}, {"uuid": "x", "name": "bare"}])
    write_pages(spark, f"{scratch_dir}/extra", node_details=[{"uuid": "u", "raidSettings": [{"diskDrives": drives}], "fans": [{"name": "F1", "manufacturer": "Maker"}]}])
    spark.read.parquet(f"{scratch_dir}/extra/landed_pages.parquet").write.parquet(f"{scratch_dir}/landed_extra.parquet")
    assert {tuple(r) for r in servers.merge_component_modules(spark, scratch_dir).collect()} == {
        ("n", "D0", "Hard disk", "M1", None, "s1", "active"),
        ("n", "Card", "Expansion card", "Card", "Lenovo", None, "active"),
        ("n", "F1", "Fan", "Fan", "Maker", None, "active"),
    }


def test_devices_that_nobody_reports_are_stale(spark):
    devices = spark.createDataFrame([(1, "A ", "s1"), (2, "b", " S2"), (3, "Unknown", None), (4, "c", ""), (5, "a", None)], "id bigint, name string, serial string")
    reported = spark.createDataFrame(
        [("walk", "a", None), ("campus", "a", "S1"), ("campus", "a", "S1"), ("fabric", "unknown", "s2"), ("walk", None, "")], "source string, name string, serial string"
    )
    assert sorted(tuple(r) for r in retirement.match_reports(devices, reported).collect()) == [
        (1, "A ", ["campus", "walk"], False), (2, "b", ["fabric"], False), (3, "Unknown", [], True), (4, "c", [], True), (5, "a", ["campus", "walk"], False),
    ]
