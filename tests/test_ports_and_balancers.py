"""Interface types, load balancers as trees, and directory contacts; all records are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from invsync.plans import balancers, directory, ports
from invsync.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **tables: list) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def page(source: str, collection: str, *records: dict) -> tuple:
    return (source, collection, 0, datetime(2026, 11, 1), 200, json.dumps(records))


def test_landed_ports_get_a_type(spark, scratch_dir):
    campus = {"Physical": "1000base-t", "SVI": "virtual", "Port-Channel": "lag", "physical": "other", None: "other"}
    fabric = {"INTERFACE_ETHERNET": "1000base-t", "INTERFACE_ST": "virtual", "port-channel": "lag", "nve": "virtual", "INTERFACE_LOOPBACK1": "other"}
    media = {
        " 100000sr4-fd": "100gbase-x-qsfp28", "40000SR4": "40gbase-x-qsfpp", "25000SR": "25gbase-x-sfp28", "10000T-FD": "10gbase-t", "10000SR-FD": "10gbase-x-sfpp",
        "1000SX-FD": "1000base-x-sfp", "1000LX": "1000base-x-sfp", "1000T-FD": "1000base-t", "100TX-FD": "100base-tx", "100FX": "100base-fx",
        "50000CR": "40gbase-x-qsfpp", "2500T": "1000base-t", "200X": "100base-tx", "10T": "other", "none": "other", "9" * 45: "other", None: "other",
    }
    balancer = [{"name": f"1.{i}", "mediaActive": m} for i, m in enumerate(media)] + [{"name": "mgmt"}, {"name": "lo0", "mediaActive": "1000T"}, {"mediaActive": "100TX"}]
    write_tables(
        spark, scratch_dir,
        landed_pages=[
            page("c", "campus_interfaces", *[{"portName": f"p{i}", "interfaceType": t} for i, t in enumerate(campus)]),
            page("f", "switch_interfaces", *[{"ifName": f"p{i}", "ifType": t} for i, t in enumerate(fabric)]),
        ],
        landed_extra=[page("b", "lb_interfaces", *balancer)],
    )
    found = ports.classify_landed_ports(spark, scratch_dir)
    assert found.columns == ["collection", "source_url", "page", "pos", "name", "type"]
    types = {}
    for row in sorted(found.collect()):
        types.setdefault(row["collection"], []).append(row["type"])
    assert types["campus_interfaces"] == list(campus.values()) and types["switch_interfaces"] == list(fabric.values())
    assert types["lb_interfaces"] == [*media.values(), "1000base-t", "virtual", "100base-tx"]


@pytest.fixture
def balancer_folder(spark, scratch_dir) -> str:
    device = lambda id_, name: (id_, name, "S", "T", "M", None, "x", None, None, None, None, None, "active", None, None, None, [], {}, datetime(2026, 1, 1))
    return write_tables(
        spark, scratch_dir,
        landed_extra=[
            page("b1", "lb_device_info", {"hostname": "lb1.x.net", "chassisId": "S"}),
            page("b2", "lb_device_info", {"hostname": "twice"}),
            page("b1", "lb_interfaces", {"name": "1.1", "mediaActive": "10000SR", "mtu": 1500, "enabled": True}, {"name": "mgmt", "enabled": False}),
            page("b2", "lb_interfaces", {"name": "1.1"}),
            page("b1", "lb_self_ips", {"address": "10.0.0.1/24", "vlan": "/Common/1.1"}, {"address": "10.0.0.2/24", "vlan": "mgmt"}, {"address": "10.0.0.3/24", "vlan": "absent"}, {"address": "", "vlan": "mgmt"}),
            page("b2", "lb_self_ips", {"address": "10.0.0.4/24", "vlan": "1.1"}),
        ],
        inv_devices=[device(1, "lb1"), device(2, "twice"), device(3, "twice")],
        inv_interfaces=[(10, 1, None, "1.1", None, True, None, 1500, None, None, [], []), (11, 2, None, "x", None, True, None, None, None, None, [], [])],
        inv_addresses=[(20, "10.0.0.1/24", None, "active", "dcim.interface", 11, None, None, [])],
    )


def test_balancers_merge_with_interfaces_and_addresses(spark, balancer_folder):
    rows = {(r["object"], r["key"]): r for r in balancers.sync_load_balancers(spark, balancer_folder).collect()}
    assert {k: (r["outcome"], r["reason"]) for k, r in rows.items()} == {
        ("devices", "lb1"): ("noop", None),
        ("devices", "twice"): ("error", "ambiguous"),
        ("interfaces", "lb1/1.1"): ("updated", None),
        ("interfaces", "lb1/mgmt"): ("created", None),
        ("interfaces", "twice/1.1"): ("skipped", "parent_failed"),
        ("ip_addresses", "10.0.0.1/24"): ("moved", None),
        ("ip_addresses", "10.0.0.2/24"): ("created", None),
        ("ip_addresses", "10.0.0.3/24"): ("skipped", "parent_missing"),
        ("ip_addresses", ""): ("error", "missing_key"),
        ("ip_addresses", "10.0.0.4/24"): ("skipped", "parent_failed"),
    }
    assert rows["ip_addresses", "10.0.0.1/24"]["parent_id"] == 10 and rows["interfaces", "lb1/mgmt"]["parent_id"] == 1
    assert rows["ip_addresses", "10.0.0.2/24"]["parent_id"] == rows["interfaces", "lb1/mgmt"]["id"]


def test_contacts_are_compared_with_stored_ones(spark, scratch_dir):
    users = {"CN=a": ("Ann", "Ann@X "), "CN=b": ("Bob", None), "CN=c": ("Cleo", "c@x"), "CN=d": ("Ann", "other@x")}
    entries = [("l", dn, attr, 0, value) for dn, (name, mail) in users.items() for attr, value in (("objectClass", "user"), ("displayName", name), ("mail", mail)) if value]
    contact = lambda id_, name, mail: (id_, "contacts", name, None, mail, None, None, [])
    stored = [contact(1, "Ann", "ann@x"), contact(2, "Bob", None), contact(3, "Cleo", "c@x"), contact(4, "Cleo", "c@x"), (5, "tenants", "Ann", None, "other@x", None, None, [])]
    write_tables(spark, scratch_dir, directory_entries=entries, inv_records=stored, inv_devices=[])
    found = {r["dn"]: r["outcome"] for r in directory.sync_directory(spark, scratch_dir).collect()}
    assert found == {"CN=a": "noop", "CN=b": "noop", "CN=c": "error", "CN=d": "created"}
