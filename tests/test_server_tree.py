"""Servers as trees of interfaces and components; all records are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from invsync.plans import server_tree
from invsync.sources.tables import SCHEMAS

CARD = {"productName": "NIC", "slotNumber": 1, "portInfo": {"physicalPorts": [{"physicalPortIndex": 1, "speed": 25, "logicalPorts": [{"addresses": "aa:00"}]}]}}
SERVERS = [
    {
        "uuid": "u1", "name": " web1-sp2 ", "serialNumber": "s1", "manufacturer": "LENOVO", "productName": "SR630", "powerStatus": "poweredOn",
        "location": {"location": "ams", "rack": "R1", "lowestRackUnit": 4},
        "processors": [{"socket": "CPU 1", "displayName": "Xeon", "manufacturer": "Intel", "cores": "many", "speed": 2.0}],
        "memoryModules": [{"displayName": "DIMM 1", "partNumber": "M1", "serialNumber": "first", "capacity": 32}, {"displayName": "DIMM 1", "partNumber": "M2"}],
        "powerSupplies": [{"name": "PSU 1", "partNumber": "P1", "outputWatts": 2000}, {"name": "PSU 2", "outputWatts": 750}],
        "raidSettings": [{"diskDrives": [{"name": "Drive 0", "model": "D1", "capacity": 480000000000, "rpm": 0, "mediaType": "Flash"}]}],
        "addinCards": [CARD, CARD | {"slotNumber": 2}, {"productName": "RAID", "portInfo": {"ports": [{"portName": "eth9"}]}}],
        "fans": [{"name": "Fan 1"}],
    },
    {"uuid": "u2", "name": "twice", "serialNumber": "S2", "memoryModules": [{"displayName": "DIMM 1", "partNumber": "M1"}]},
    {"uuid": "u3", "name": None, "hostname": "db1.x.net", "serialNumber": "S3", "addinCards": None, "fans": [{}]},
    {"uuid": "u4", "name": "no serial", "powerSupplies": [{"name": "PSU 1"}]},
]


@pytest.fixture
def stored(spark) -> dict:
    device = lambda id_, name, serial, site, rack: (
        id_, name, serial, "SR630", "Lenovo", "Web", site, None, rack, None, None, None, "Active", None, None, None, [], {}, datetime(2026, 1, 1)
    )
    rows = {
        "devices": [device(1, "web1", "S1", "Unknown", "R9"), device(2, "twice", "S2", "x", None), device(3, "twice", "S2", "x", None)],
        "interfaces": [(10, 1, None, "NIC Slot 1 Port 1", "25gbase-x-sfp28", True, "AA:00", None, None, None, [], [])],
        "module_types": [
            (20, "Intel", "Xeon", "CPU", '[{"name": "speed", "value": 2000}, {"name": "cores", "value": null}]'), (21, "Lenovo", "D1", "Hard disk", '{"size": 1}'),
        ],
        "inventory_items": [(30, 1, "DIMM 1", "Memory", "M1", "first", []), (31, 1, "CPU 1", "CPU", "Older", None, [])],
        "modules": [(40, 1, "CPU 1", "Xeon", "Intel", None, "active")],
        "power_ports": [(50, 1, "PSU 1", "iec-60320-c14", [])],
    }
    return {name: spark.createDataFrame(r, SCHEMAS[f"inv_{name}"]) for name, r in rows.items()}


@pytest.fixture
def servers(spark, scratch_dir):
    landed = ("u", "nodes", 0, datetime(2026, 11, 1), 200, json.dumps(SERVERS))
    for name, rows in (("landed_pages", [landed]), ("landed_extra", [])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    return server_tree.landed_servers(spark, scratch_dir).checkpoint()


def outcomes(tree: dict) -> dict:
    return {(r["object"], r["key"]): (r["outcome"], r["reason"]) for r in server_tree.outcome_rows(tree).collect() if r["reason"] != "superseded"}


def test_servers_merge_with_interfaces_and_items(servers, stored):
    tree = server_tree.inventory_tree(servers, stored)
    assert outcomes(tree) == {
        ("devices", "web1"): ("updated", None), ("devices", "twice"): ("error", "ambiguous"),
        ("devices", "db1.x.net"): ("created", None), ("devices", "no serial"): ("error", "missing_key"),
        ("interfaces", "web1/NIC Slot 1 Port 1"): ("noop", None), ("interfaces", "web1/NIC Slot 2 Port 1"): ("created", None),
        ("interfaces", "web1/eth9"): ("created", None),
        ("inventory_items", "web1/CPU 1"): ("updated", None), ("inventory_items", "web1/DIMM 1"): ("noop", None),
        ("inventory_items", "web1/Drive 0"): ("created", None), ("inventory_items", "web1/PSU 1"): ("created", None),
        ("inventory_items", "web1/PSU 2"): ("created", None), ("inventory_items", "twice/DIMM 1"): ("skipped", "parent_failed"),
        ("inventory_items", "no serial/PSU 1"): ("skipped", "parent_failed"),
    }
    devices = {r["id"]: r for r in server_tree.merged_tables(tree, stored)["devices"].collect()}
    web = devices.pop(1)
    # The stored rack and role stay; the site and position were missing.
    assert (web["site"], web["rack"], web["position"], web["face"], web["role"], web["status"]) == ("ams", "R9", 4, "front", "Web", "active")
    new = next(r for i, r in devices.items() if i > 3)
    assert (new["name"], new["serial"], new["site"], new["role"], new["status"]) == ("db1.x.net", "S3", "Unknown", "Physical Server", "offline")


def test_servers_merge_with_typed_modules(servers, stored):
    tree = server_tree.module_tree(servers, stored)
    found = {k: v for k, v in outcomes(tree).items() if k[0] not in ("devices", "interfaces")}
    created, noop, failed = ("created", None), ("noop", None), ("skipped", "parent_failed")
    assert found == {
        ("manufacturers", "Intel"): noop, ("manufacturers", "Lenovo"): noop, ("manufacturers", "Unknown"): created,
        ("module_types", "Intel/Xeon"): ("noop", "unfit: cores"), ("module_types", "Lenovo/D1"): ("updated", None),
        **{("module_types", f"Lenovo/{m}"): created for m in ("M1", "M2", "P1", "Unknown Power Supply", "NIC", "RAID", "Fan")},
        ("module_types", "Unknown/M1"): created, ("module_types", "Unknown/Unknown Power Supply"): created,
        ("modules", "web1/CPU 1"): noop,
        **{("modules", f"web1/{b}"): created for b in ("DIMM 1", "Drive 0", "NIC Slot 1", "NIC Slot 2", "RAID", "PSU 1", "PSU 2", "Fan 1")},
        ("modules", "twice/DIMM 1"): failed, ("modules", "no serial/PSU 1"): failed,
        ("power_ports", "web1/PSU 1"): ("updated", None), ("power_ports", "web1/PSU 2"): created, ("power_ports", "no serial/PSU 1"): failed,
    }
    tables = server_tree.merged_tables(tree, stored)
    attributes = {r["model"]: r["attributes"] for r in tables["module_types"].where("manufacturer = 'Lenovo'").collect()}
    assert json.loads(attributes["D1"]) == {"size": 447, "type": "SSD"} and json.loads(attributes["M1"]) == {"size": 32}
    dimm = tables["modules"].where("module_bay = 'DIMM 1'").collect()
    assert [(r["device_id"], r["module_type"], r["serial"]) for r in dimm] == [(1, "M1", "first")]


def test_second_sync_changes_nothing(servers, stored):
    for tree in (server_tree.inventory_tree, server_tree.module_tree):
        tables = stored | {n: t.checkpoint() for n, t in server_tree.merged_tables(tree(servers, stored), stored).items()}
        again = outcomes(tree(servers, tables))
        assert {k for k, (outcome, _) in again.items() if outcome in ("created", "updated")} == set()
