"""Live runs write new tables and never touch their inputs."""

from __future__ import annotations

from pathlib import Path

import pytest

from invsync.plans import campus, live


def test_fabric_run_writes_tables_and_outcomes(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/fabric"
    paths = live.fabric_switches(spark, small_dir, out)
    devices = spark.read.parquet(paths["devices"])
    stored = spark.read.parquet(f"{small_dir}/inv_devices.parquet")
    outcomes = spark.read.parquet(paths["outcomes"])
    created = outcomes.where("object = 'devices' AND outcome = 'created'").count()
    assert devices.count() == stored.count() + created
    written = devices.where("array_contains(tags, 'ndfc-sync')").count()
    assert written >= created


def test_landing_and_campus_runs(spark, small_dir, scratch_dir):
    paths = live.land(spark, small_dir, f"{scratch_dir}/land")
    recs = spark.read.parquet(paths["records"])
    assert "collection" in recs.columns and recs.count() > 0
    paths = live.campus_devices(spark, small_dir, f"{scratch_dir}/campus")
    feed = spark.read.json(paths["changes"])
    assert set(r.action for r in feed.select("action").distinct().collect()) <= {"create", "update"}
    for fn in (live.virtual_disks, live.ip_assignments, live.server_components, live.campus_interface_quarantine):
        for p in fn(spark, small_dir, f"{scratch_dir}/{fn.__name__}").values():
            spark.read.parquet(p).count()


def next_run_folder(spark, base: str, scratch: str, **written: str) -> str:
    """The tables of ``base``, with written tables in place of the stored ones."""
    folder = Path(scratch, "next")
    folder.mkdir()
    for table in Path(base).glob("*.parquet"):
        if table.stem not in written:
            (folder / table.name).symlink_to(table)
    for name, path in written.items():
        (folder / f"{name}.parquet").symlink_to(path)
    return str(folder)


def changes(spark, path: str) -> dict:
    found = spark.read.parquet(path).where("outcome in ('created', 'updated', 'moved')")
    return {r["object"]: r["count"] for r in found.groupBy("object").count().collect()}


@pytest.mark.parametrize(
    ("run", "tables"),
    [
        (live.fabric_switches, {"inv_devices": "devices", "inv_interfaces": "interfaces"}),
        (live.virtual_disks, {"inv_vdisks": "virtual_disks"}),
        (live.ip_assignments, {"inv_addresses": "ip_addresses", "inv_devices": "devices"}),
        (live.scanned_assets, {"inv_devices": "devices"}),
        (live.address_registrations, {"inv_addresses": "ip_addresses"}),
        (live.dimensions_and_machines, {"inv_records": "records"}),
        (live.campus_devices, {"inv_devices": "devices"}),
        (live.hypervisors, {"inv_records": "records", "inv_devices": "devices", "inv_interfaces": "interfaces", "inv_vdisks": "vdisks"}),
        (live.clouds, {"inv_records": "records", "inv_interfaces": "interfaces", "inv_addresses": "addresses", "inv_vdisks": "vdisks"}),
        (live.campus_network, {"inv_devices": "devices", "inv_interfaces": "interfaces", "inv_addresses": "addresses"}),
        (live.load_balancers, {"inv_devices": "devices", "inv_interfaces": "interfaces", "inv_addresses": "addresses"}),
        (live.walked_devices, {"inv_devices": "devices", "inv_interfaces": "interfaces", "inv_addresses": "addresses"}),
        (live.servers, {"inv_devices": "devices", "inv_interfaces": "interfaces", "inv_inventory_items": "inventory_items"}),
        (
            live.server_modules,
            {"inv_devices": "devices", "inv_interfaces": "interfaces", "inv_module_types": "module_types", "inv_modules": "modules", "inv_power_ports": "power_ports"},
        ),
        (live.replicated_inventory, {"inv_records": "records", "inv_vlans": "vlans", "inv_addresses": "addresses", "inv_devices": "devices"}),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_second_run_on_its_own_output_changes_nothing(spark, small_dir, scratch_dir, run, tables):
    first = run(spark, small_dir, f"{scratch_dir}/first")
    assert changes(spark, first["outcomes"])
    written = {table: first[name] for table, name in tables.items()}
    for path in written.values():
        table = spark.read.parquet(path)
        assert table.where("id is null").count() == 0 and table.count() == table.select("id").distinct().count()
    second = run(spark, next_run_folder(spark, small_dir, scratch_dir, **written), f"{scratch_dir}/second")
    assert changes(spark, second["outcomes"]) == {}
    if {"inv_interfaces", "inv_devices"} <= set(written):
        ports, devices = spark.read.parquet(first["interfaces"]), spark.read.parquet(first["devices"])
        assert ports.where("vm_id is null").join(devices, ports["device_id"] == devices["id"], "left_anti").count() == 0


def test_primary_address_follows_the_written_addresses(spark):
    """Devices, interfaces and addresses made up for the test."""
    devices = spark.createDataFrame([(1, 10), (2, None), (3, 30), (4, 40)], "id bigint, primary_ip4 bigint")
    elected = spark.createDataFrame([(2, "a"), (3, "failed"), (4, "d")], "device_id bigint, primary_ip4 string")
    port = "dcim.interface"
    addresses = spark.createDataFrame(
        [(10, "a", port, 21), (30, "c", port, 31), (40, "x", port, 41), (41, "d", port, 42)],
        "id bigint, address string, assigned_object_type string, assigned_object_id bigint",
    )
    interfaces = spark.createDataFrame([(21, 2), (31, 3), (41, 4), (42, 4)], "id bigint, device_id bigint")
    after = campus.set_primary_pointers(devices, elected, addresses, interfaces)
    assert {tuple(r) for r in after.collect()} == {(1, None), (2, 10), (3, 30), (4, 41)}
