"""The campus network merged as a tree; all records are made up for the test."""

from __future__ import annotations

from datetime import datetime

from invsync.plans import campus_tree
from tests.test_ports_and_balancers import page, write_tables


def test_campus_devices_are_placed_and_merged_with_their_ports(spark, scratch_dir):
    device = lambda id_, serial, **more: {"id": id_, "hostname": f"{id_}.x.net", "serialNumber": serial, "reachabilityStatus": "Reachable", **more}
    port = lambda owner, name, address=None, **more: {"deviceId": owner, "portName": name, "ipv4Address": address, "ipv4Mask": "255.255.255.0", "interfaceType": "Physical", "adminStatus": "UP", **more}
    stored = lambda id_, serial, name, site, primary: (id_, name, serial, "T", "M", None, site, "Hall", None, None, None, None, "active", primary, None, None, [], {}, datetime(2026, 1, 1))
    folder = write_tables(
        spark, scratch_dir,
        landed_pages=[
            page("c", "campus_devices", device("sw1", "S1"), device("copy", "s1 "), device("ap1", "S2", family="Unified AP", managementIpAddress="10.0.0.9"), device("loose", "S3"), device("sw4", "S4")),
            page("c", "campus_interfaces", port("sw1", "p1", "10.0.0.1"), port("sw1", "p2", "10.0.0.2"), port("ap1", "fetched"), port("loose", "p1", "10.0.0.3"), port("sw4", "p1", "bad", adminStatus="DOWN")),
            page("c", "site_assignments", *[{"deviceId": d, "siteNameHierarchy": "Global/EMEA/ams1/HALL"} for d in ("sw1", "copy", "ap1", "sw4")]),
            page("c", "sites", {"id": "1", "siteNameHierarchy": "Global/EMEA/ams1"}),
        ],
        inv_devices=[stored(1, "S1", "sw1", "AMS1", 31), stored(4, "S4", "sw4", "par1", 30)],
        inv_interfaces=[(10, 1, None, "p1", "1000base-t", True, None, None, "", None, [], []), (11, 4, None, "p1", "1000base-t", True, None, None, "", None, [], [])],
        inv_addresses=[(30, "10.0.0.1/24", None, "active", "dcim.interface", 10, None, None, []), (31, "10.0.0.2/24", None, "active", "dcim.interface", 11, None, None, [])],
    )
    outcomes = {name: rows.checkpoint() for name, rows in campus_tree.campus_tree(spark, folder).items()}
    rows = campus_tree.outcome_rows(outcomes).collect()
    assert {(r["object"], r["key"]): (r["outcome"], r["reason"]) for r in rows} == {
        ("devices", "sw1"): ("noop", None),
        ("devices", "ap1"): ("created", None),
        ("devices", "loose"): ("skipped", "unassigned"),
        ("devices", "sw4"): ("updated", None),
        ("interfaces", "sw1/p1"): ("noop", None),
        ("interfaces", "sw1/p2"): ("created", None),
        ("interfaces", "ap1/mgmt0"): ("created", None),
        ("interfaces", "ap1/radio0"): ("created", None),
        ("interfaces", "loose/p1"): ("skipped", "parent_failed"),
        ("interfaces", "sw4/p1"): ("updated", None),
        ("ip_addresses", "10.0.0.1/24"): ("noop", None),
        ("ip_addresses", "10.0.0.2/24"): ("moved", None),
        ("ip_addresses", "10.0.0.9/32"): ("created", None),
        ("ip_addresses", "10.0.0.3/24"): ("skipped", "parent_failed"),
        ("primary_ip4", "sw1"): ("updated", None),
        ("primary_ip4", "ap1"): ("updated", None),
    }
    tables = {name: campus_tree.read_table(spark, folder, f"inv_{name}") for name in ("devices", "interfaces", "addresses")}
    written = {r["name"]: r for r in campus_tree.merged_tables(outcomes, **tables)["devices"].collect()}
    assert (written["sw1"]["site"], written["sw1"]["primary_ip4"]) == ("AMS1", 30)
    assert (written["sw4"]["site"], written["sw4"]["location"], written["sw4"]["primary_ip4"]) == ("Ams1", "Hall", None)
    assert (written["ap1"]["site"], written["ap1"]["location"], written["ap1"]["serial"]) == ("Ams1", "Hall", "S2")
