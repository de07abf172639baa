"""Clusters, machines, interfaces, addresses and disks merged as a tree; all rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from invsync.plans import machine_trees
from invsync.plans.machine_trees import Landed
from invsync.sources.tables import SCHEMAS

SITE = machine_trees.SITE_OF_CLUSTER


def record(id_: int, resource: str, name: str, scope: str | None = None, status: str | None = None) -> tuple:
    return (id_, resource, name, None, scope, status, None, [])


@pytest.fixture
def stored(spark) -> dict:
    host = (10, "esx1", None, "T", "M", None, "Unknown", None, None, None, None, None, "active", None, None, None, [], {}, datetime(2026, 1, 1))
    port = lambda id_, device, vm, mac, vlans: (id_, device, vm, "eth0", "virtual", True, mac, None, None, "tagged" if vlans else None, vlans, ["synced"])
    address = lambda id_, text, kind, port: (id_, text, None, "active", kind, port, None, None, [])
    rows = {
        "records": [
            record(1, "clusters", "ams-c1", "ams"), record(2, "clusters", "ams-c2"), record(3, "clusters", "ams-c2"),
            record(10, "virtual_machines", "a", "ams-c1", "Active"), record(11, "virtual_machines", "gone", "ams-c1", "active"),
        ],
        "devices": [host],
        # A device and a machine share the id 10: only the parent's type tells their interfaces apart.
        "interfaces": [port(100, 10, None, "AA", [5]), port(101, None, 10, "BB", [])],
        "addresses": [
            address(200, "10.0.0.1/24", "virtualization.vminterface", 101), address(201, "10.0.0.2/24", "dcim.interface", 100), address(202, "10.0.0.3/24", "dcim.interface", 101),
        ],
        "vdisks": [(300, "a", "disk 1", 5, "old", [])],
    }
    return {name: spark.createDataFrame(rows[name], SCHEMAS[f"inv_{name}"]) for name in machine_trees.TABLES}


@pytest.fixture
def landed(spark) -> Landed:
    machines = [(0, "A", "a", "ams-c1", "active"), (1, "B", "b", "par-c9", "offline"), (2, "C", "c", "ams-c2", "active"), (3, "D", "d", None, "active")]
    ports = [(0, "A", "eth0", "bb", []), (1, "B", "eth0", "cc", [7, 3]), (2, "C", "eth0", None, []), (3, "H", "eth0", "AA", [6]), (4, "B", " ", None, []), (5, "?", "eth0", None, [])]
    addresses = [
        (0, "A", "eth0", "10.0.0.1/24"), (1, "A", "eth0", "10.0.0.2/24"), (2, "B", "eth0", "10.0.0.9/24"), (3, "C", "eth0", "10.0.0.8/24"), (4, "H", "eth0", "10.0.0.3/24"),
    ]
    disks = [(0, "A", "disk 1", 6, None), (1, "B", "disk 1", 1, "new"), (2, "C", "disk 1", 1, None)]
    return Landed(
        spark.createDataFrame(machines, "ord int, owner string, name string, cluster string, status string"),
        spark.createDataFrame(ports, "ord int, owner string, name string, mac_address string, tagged_vlans array<int>"),
        spark.createDataFrame(addresses, "ord int, owner string, port string, address string"),
        spark.createDataFrame(disks, "ord int, owner string, name string, size bigint, description string"),
        spark.createDataFrame([(0, "H", "esx1", "Unknown")], "ord int, owner string, name string, site string"),
    )


def test_outcomes_and_ids_pass_down_the_tree(stored, landed):
    rows = machine_trees.outcome_rows(machine_trees.merge_tree(landed, stored, ["name", "cluster"], SITE)).collect()
    assert {(r["object"], r["key"], r["outcome"], r["reason"]) for r in rows} == {
        ("clusters", "ams-c1", "noop", None),
        ("clusters", "ams-c2", "error", "ambiguous"),
        ("clusters", "par-c9", "created", None),
        ("devices", "esx1", "noop", None),
        ("virtual_machines", "a", "noop", None),
        ("virtual_machines", "b", "created", None),
        ("virtual_machines", "c", "skipped", "parent_failed"),
        ("virtual_machines", "d", "skipped", "parent_missing"),
        ("interfaces", "a/eth0", "noop", None),
        ("interfaces", "b/eth0", "created", None),
        ("interfaces", "b/ ", "error", "missing_key"),
        ("interfaces", "c/eth0", "skipped", "parent_failed"),
        ("interfaces", "esx1/eth0", "updated", None),
        ("interfaces", "eth0", "skipped", "parent_missing"),
        ("ip_addresses", "10.0.0.1/24", "noop", None),
        ("ip_addresses", "10.0.0.2/24", "moved", None),
        ("ip_addresses", "10.0.0.3/24", "moved", None),
        ("ip_addresses", "10.0.0.8/24", "skipped", "parent_failed"),
        ("ip_addresses", "10.0.0.9/24", "created", None),
        ("virtual_disks", "a/disk 1", "updated", None),
        ("virtual_disks", "b/disk 1", "created", None),
        ("virtual_disks", "c/disk 1", "skipped", "parent_failed"),
    }
    by_key = {(r["object"], r["key"]): r for r in rows}
    parents = {("virtual_machines", "b"): ("clusters", "par-c9"), ("interfaces", "b/eth0"): ("virtual_machines", "b"), ("ip_addresses", "10.0.0.9/24"): ("interfaces", "b/eth0"), ("virtual_disks", "b/disk 1"): ("virtual_machines", "b")}
    assert all(by_key[child]["parent_id"] == by_key[parent]["id"] for child, parent in parents.items())


def test_written_tables_refer_to_their_parents_and_a_second_run_changes_nothing(stored, landed):
    first = machine_trees.merge_tree(landed, stored, ["name", "cluster"], SITE)
    tables = {name: table.checkpoint() for name, table in machine_trees.merged_tables(first, stored).items()}
    records = {r["name"]: r for r in tables["records"].where("id not in (2, 3)").collect()}
    ports = {(r["device_id"], r["vm_id"]): r for r in tables["interfaces"].collect()}
    addresses = {r["address"]: (r["assigned_object_type"], r["assigned_object_id"]) for r in tables["addresses"].collect()}
    assert records["b"]["scope"] == "par-c9" and records["par-c9"]["scope"] == "par" and records["gone"]["tags"] == []
    assert set(ports) == {(10, None), (None, 10), (None, records["b"]["id"])}
    assert ports[10, None]["tagged_vlans"] == [6] and ports[10, None]["tags"] == ["synced"]
    new = ports[None, records["b"]["id"]]
    assert (new["tagged_vlans"], new["mode"], new["type"], new["enabled"], new["tags"]) == ([3, 7], "tagged", "virtual", True, ["Synced"])
    assert addresses == {
        "10.0.0.1/24": ("virtualization.vminterface", 101), "10.0.0.2/24": ("virtualization.vminterface", 101),
        "10.0.0.3/24": ("dcim.interface", 100), "10.0.0.9/24": ("virtualization.vminterface", new["id"]),
    }
    assert {(r["virtual_machine"], r["size"], r["description"]) for r in tables["vdisks"].collect()} == {("a", 6, "old"), ("b", 1, "new")}
    second = machine_trees.outcome_rows(machine_trees.merge_tree(landed, tables, ["name", "cluster"], SITE))
    assert second.where("outcome in ('created', 'updated', 'moved')").collect() == []


def test_a_machine_found_by_name_moves_to_its_new_cluster(spark, stored, landed):
    landed.machines = spark.createDataFrame([(0, "A", "a", "west-1", "active")], landed.machines.schema)
    found = machine_trees.merge_tree(landed, stored, ["name"])
    assert [(r["id"], r["outcome"]) for r in found["virtual_machines"].collect()] == [(10, "updated")]
    table = machine_trees.merged_tables(found, stored)["records"]
    assert [r["scope"] for r in table.where("id = 10").collect()] == ["west-1"]
