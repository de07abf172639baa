"""Broken references and repeated keys of the stored inventory; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

from invsync.plans import audit
from tests.test_ports_and_balancers import write_tables


def test_broken_rules_are_found(spark, scratch_dir):
    device = lambda id_, name, ip4=None, ip6=None, oob=None: (id_, name, None, "T", "M", None, "x", None, None, None, None, None, "active", ip4, ip6, oob, [], {}, datetime(2026, 1, 1))
    port = lambda id_, device_id, vm_id, name, vlans: (id_, device_id, vm_id, name, None, True, None, None, None, None, vlans, [])
    address = lambda id_, text, port_id: (id_, text, None, "active", None, port_id, None, None, [])
    record = lambda id_, resource, name, scope=None: (id_, resource, name, None, scope, None, None, [])
    folder = write_tables(
        spark, scratch_dir,
        inv_devices=[device(1, "a", 30, 31, 30), device(2, "b", 31, 32, 99), device(3, "b"), device(4, "B")],
        inv_interfaces=[port(10, 1, None, "p", [1, 7, 8]), port(11, 2, None, "p", [1]), port(12, None, 5, "p", []), port(13, None, 5, "p", []), port(14, 77, None, "q", [])],
        inv_addresses=[address(30, "10.0.0.1/24", 10), address(31, "fd00::1/64", 10), address(32, "10.0.0.2/24", None), address(33, "10.0.0.2/24", 98)],
        inv_vlans=[(40, 1, "one", None, []), (41, 1, "uno", None, []), (42, 1, None, "x", [])],
        inv_vdisks=[(50, "vm", "d", None, None, []), (51, "site", "d", None, None, [])],
        inv_records=[record(60, "virtual_machines", "vm"), record(61, "sites", "site"), record(62, "sites", "site"), record(63, "sites", "site", "north")],
    )
    found = audit.audit_inventory(spark, folder)
    assert found.dtypes == [("table_name", "string"), ("id", "bigint"), ("field", "string"), ("rule", "string")]
    assert sorted(tuple(r) for r in found.collect()) == sorted(
        [
            ("inv_interfaces", 14, "device_id", "dangling"),
            ("inv_interfaces", 10, "tagged_vlans", "dangling"),
            ("inv_addresses", 33, "assigned_object_id", "dangling"),
            ("inv_vdisks", 51, "virtual_machine", "dangling"),
            ("inv_devices", 2, "oob_ip", "dangling"),
            ("inv_devices", 2, "primary_ip4", "foreign"),
            ("inv_devices", 2, "primary_ip4", "family"),
            ("inv_devices", 2, "primary_ip6", "foreign"),
            ("inv_devices", 2, "primary_ip6", "family"),
            ("inv_devices", 2, "key", "duplicate"),
            ("inv_devices", 3, "key", "duplicate"),
            ("inv_interfaces", 12, "key", "duplicate"),
            ("inv_interfaces", 13, "key", "duplicate"),
            ("inv_addresses", 32, "key", "duplicate"),
            ("inv_addresses", 33, "key", "duplicate"),
            ("inv_vlans", 40, "key", "duplicate"),
            ("inv_vlans", 41, "key", "duplicate"),
            ("inv_records", 61, "key", "duplicate"),
            ("inv_records", 62, "key", "duplicate"),
        ]
    )
