"""Live runs: compute a sync and write its results to a new location.

Each function reads the landed and stored tables under ``base`` and writes
below ``out_dir``, which must not exist yet; the inputs are never
overwritten.  Outcome rows are appended under ``out_dir/outcomes`` keyed by
object, so a run's report is a query over them.  Returns the written paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.operators.identity import with_ids
from invsync.sources.collections import records
from invsync.sources.tables import read_table


def _append_outcomes(outcomes: DataFrame, out_dir: str, obj: str) -> str:
    path = f"{out_dir}/outcomes"
    outcomes.withColumn("object", F.lit(obj)).write.mode("append").partitionBy("object").parquet(path)
    return path


def land(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Records of every usable page, partitioned by collection, plus the
    quarantined page copies with their reason."""
    from invsync.sources.landed import load_landed_records, quarantined_pages, read_pages, write_landed_records, write_quarantine

    pages = read_pages(spark, base)
    write_landed_records(load_landed_records(pages), f"{out_dir}/records")
    write_quarantine(quarantined_pages(pages), f"{out_dir}/quarantine")
    return {"records": f"{out_dir}/records", "quarantine": f"{out_dir}/quarantine"}


def campus_devices(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Upsert campus devices, write the new device table, the change feed and
    the outcome rows."""
    from invsync.plans import campus

    desired = campus.desired_devices(records(spark, base, "campus_devices"))
    stored = read_table(spark, base, "inv_devices")
    table = campus.upsert_devices(desired, stored)
    campus.write_table(with_ids(table, "devices", *campus.DEVICE_KEY).drop("outcome"), f"{out_dir}/devices")
    outcomes = campus.preview_devices(desired, stored)
    live = outcomes.withColumn("outcome", F.regexp_replace("outcome", "^would_", ""))
    live = live.withColumn(
        "outcome", F.when(F.col("outcome") == "create", "created").when(F.col("outcome") == "update", "updated").otherwise(F.col("outcome"))
    )
    campus.save_change_feed(campus.change_feed(live), f"{out_dir}/changes")
    paths = {"devices": f"{out_dir}/devices", "changes": f"{out_dir}/changes"}
    paths["outcomes"] = _append_outcomes(live.select("source_url", "page", "pos", "outcome", "reason"), out_dir, "devices")
    return paths


def campus_interface_quarantine(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    from invsync.plans import campus

    campus.write_quarantined(campus.quarantine_keys(spark, base), f"{out_dir}/quarantine/interfaces")
    return {"quarantine": f"{out_dir}/quarantine/interfaces"}


def fabric_switches(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge switches and their interfaces; written rows carry the sync tag
    and interfaces their parent id."""
    from invsync.plans import fabric

    desired = fabric.desired_switches(records(spark, base, "switches"))
    stored = read_table(spark, base, "inv_devices")
    sw = fabric.switch_outcomes(desired, stored)
    fabric.merged_devices(sw, stored).drop("outcome").write.mode("errorifexists").parquet(f"{out_dir}/devices")
    ifs = fabric.interface_outcomes(sw, records(spark, base, "switch_interfaces"), read_table(spark, base, "inv_interfaces"))
    fabric.merged_interfaces(ifs, read_table(spark, base, "inv_interfaces")).write.mode("errorifexists").parquet(f"{out_dir}/interfaces")
    _append_outcomes(sw.select("source_url", "page", "pos", "outcome", "reason"), out_dir, "devices")
    _append_outcomes(ifs.select("source_url", "page", "pos", "outcome"), out_dir, "interfaces")
    return {"devices": f"{out_dir}/devices", "interfaces": f"{out_dir}/interfaces", "outcomes": f"{out_dir}/outcomes"}


def virtual_disks(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    from invsync.plans import virtualization

    out = virtualization.disk_outcomes(spark, base)
    table = virtualization.merged_disk_table(out, read_table(spark, base, "inv_vdisks"))
    with_ids(table, "virtual_disks", "virtual_machine", "name").write.mode("errorifexists").parquet(f"{out_dir}/virtual_disks")
    _append_outcomes(out.select("source_url", "page", "pos", "outcome", "reason"), out_dir, "virtual_disks")
    return {"virtual_disks": f"{out_dir}/virtual_disks", "outcomes": f"{out_dir}/outcomes"}


def ip_assignments(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge campus addresses, then set the devices' primary addresses from the written table."""
    from invsync.plans import campus

    out = campus.ip_assignments(spark, base)
    campus.merged_addresses(out, read_table(spark, base, "inv_addresses")).write.mode("errorifexists").parquet(f"{out_dir}/ip_addresses")
    elected = campus.elect_primary_ips(spark, base).join(campus.stored_devices_of(spark, base), "device_id")
    elected = elected.select(F.col("stored_device_id").alias("device_id"), "primary_ip4")
    written = spark.read.parquet(f"{out_dir}/ip_addresses")
    devices = campus.set_primary_pointers(read_table(spark, base, "inv_devices"), elected, written, read_table(spark, base, "inv_interfaces"))
    devices.write.mode("errorifexists").parquet(f"{out_dir}/devices")
    _append_outcomes(out.select("source_url", "page", "pos", "outcome"), out_dir, "ip_addresses")
    return {"ip_addresses": f"{out_dir}/ip_addresses", "devices": f"{out_dir}/devices", "outcomes": f"{out_dir}/outcomes"}


def scanned_assets(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge scanned assets into the device table."""
    from invsync.plans import scanner

    stored = read_table(spark, base, "inv_devices")
    out = scanner.scanned_asset_outcomes(read_table(spark, base, "scan_assets"), stored)
    scanner.merged_devices(out, stored).write.mode("errorifexists").parquet(f"{out_dir}/devices")
    _append_outcomes(out.select("source_url", F.col("id").alias("asset_id"), "outcome", "reason"), out_dir, "devices")
    return {"devices": f"{out_dir}/devices", "outcomes": f"{out_dir}/outcomes"}


def address_registrations(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge addresses that directory computers register into the address table."""
    from invsync.plans import directory

    out = directory.sync_address_registrations(spark, base)
    table = directory.registered_addresses(out, read_table(spark, base, "inv_addresses"))
    table.write.mode("errorifexists").parquet(f"{out_dir}/ip_addresses")
    _append_outcomes(out.select("source_url", "dn", "outcome"), out_dir, "ip_addresses")
    return {"ip_addresses": f"{out_dir}/ip_addresses", "outcomes": f"{out_dir}/outcomes"}


def dimensions_and_machines(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Add the dimensions that sources name to the stored records, then merge virtual machines into them."""
    from invsync.plans import dimensions, machines

    stored = read_table(spark, base, "inv_records")
    new = dimensions.new_dimension_records(dimensions.ensure_dimensions(spark, base))
    out = machines.merge_virtual_machines(spark, base, keep_ids=True)
    machines.merged_machines(out, stored.unionByName(new)).write.mode("errorifexists").parquet(f"{out_dir}/records")
    _append_outcomes(out.select("source_url", "page", "pos", "outcome"), out_dir, "virtual_machines")
    return {"records": f"{out_dir}/records", "outcomes": f"{out_dir}/outcomes"}


def moved_primary_addresses(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write the device table without the primary addresses that load balancers take over."""
    from invsync.plans import addressing

    devices = addressing.clear_moved_pointers(read_table(spark, base, "inv_devices"), addressing.reassign_primary_ips(spark, base))
    devices.write.mode("errorifexists").parquet(f"{out_dir}/devices")
    return {"devices": f"{out_dir}/devices"}


def server_components(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Item roles, inventory items, module dimensions and installed modules."""
    from invsync.plans import servers

    items = servers.merge_inventory_items(spark, base)
    servers.item_roles(items).write.mode("errorifexists").parquet(f"{out_dir}/inventory_item_roles")
    items.write.mode("errorifexists").parquet(f"{out_dir}/inventory_items")
    modules = servers.merge_modules(spark, base)
    for name, dim in servers.module_dimensions(modules).items():
        dim.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    modules.write.mode("errorifexists").parquet(f"{out_dir}/modules")
    servers.derive_power_ports(spark, base).write.mode("errorifexists").parquet(f"{out_dir}/power_ports")
    return {n: f"{out_dir}/{n}" for n in ["inventory_item_roles", "inventory_items", "manufacturers", "module_types", "module_bays", "modules", "power_ports"]}


def servers(spark: SparkSession, base: str, out_dir: str, as_modules: bool = False) -> dict[str, str]:
    """Merge servers with their interfaces and components: inventory items, or modules with their types and power ports."""
    from invsync.plans import machine_trees, server_tree

    stored = server_tree.stored_tables(spark, base)
    tree = server_tree.module_tree if as_modules else server_tree.inventory_tree
    outcomes = {name: rows.checkpoint() for name, rows in tree(server_tree.landed_servers(spark, base).checkpoint(), stored).items()}
    tables = server_tree.merged_tables(outcomes, stored)
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    for name, rows in outcomes.items():
        _append_outcomes(machine_trees.outcome_rows({name: rows}).drop("object"), out_dir, name)
    return {name: f"{out_dir}/{name}" for name in (*tables, "outcomes")}


def server_modules(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    return servers(spark, base, out_dir, as_modules=True)


def region_tree(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write the region tree level by level, so that parents stand before their children, the regions
    on or below a cycle, and the stored records with new regions and parents."""
    from invsync.plans import regions

    exported = regions.exported_records(spark, base, regions.REGIONS)
    tree = regions.region_tree(exported, regions.stored_regions(spark, base)).checkpoint()
    deepest = tree.agg(F.max("depth")).first()[0]
    rows = tree.select("id", "slug", "name", "parent_id", "depth", "created")
    for level in range(0 if deepest is None else deepest + 1):
        rows.where(F.col("depth") == level).write.mode("append").parquet(f"{out_dir}/regions")
    rows.where("depth is null").write.mode("errorifexists").parquet(f"{out_dir}/region_cycles")
    regions.merged_regions(tree, read_table(spark, base, "inv_records")).write.mode("errorifexists").parquet(f"{out_dir}/records")
    outcome = F.when(F.col("depth").isNull(), "error").when(F.col("created"), "created").otherwise("noop")
    _append_outcomes(tree.select("slug", outcome.alias("outcome")), out_dir, "regions")
    return {name: f"{out_dir}/{name}" for name in ("regions", "region_cycles", "records", "outcomes")}


def replicated_inventory(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge another inventory's export into the stored records, VLANs, addresses and devices."""
    from invsync.plans import replication

    out = replication.replication_outcomes(spark, base).checkpoint()
    stored = {name: read_table(spark, base, f"inv_{name}") for name in ("records", "vlans", "addresses", "devices")}
    for name, table in replication.replicated_tables(out, **stored).items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    for resource in replication.RESOURCES:
        rows = out.where(F.col("resource") == resource)
        _append_outcomes(rows.select(*replication.RECORD_POS, "id", "outcome", "reason"), out_dir, resource)
    return {name: f"{out_dir}/{name}" for name in (*stored, "outcomes")}


def _write_tree(outcomes: dict[str, DataFrame], stored: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    from invsync.plans import machine_trees

    tables = machine_trees.merged_tables(outcomes, stored)
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    for name, rows in outcomes.items():
        _append_outcomes(machine_trees.outcome_rows({name: rows}).drop("object"), out_dir, name)
    return {name: f"{out_dir}/{name}" for name in (*tables, "outcomes")}


def hypervisors(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge clusters, hosts and virtual machines with their interfaces, trunk VLANs and disks."""
    from invsync.plans import machine_trees

    outcomes = {name: rows.checkpoint() for name, rows in machine_trees.hypervisor_outcomes(spark, base).items()}
    return _write_tree(outcomes, machine_trees.stored_tables(spark, base), out_dir)


def clouds(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge cloud prefixes, and machines with their interfaces, addresses and disks."""
    from invsync.plans import machine_trees

    outcomes = {name: rows.checkpoint() for name, rows in machine_trees.cloud_outcomes(spark, base).items()}
    stored = machine_trees.stored_tables(spark, base)
    stored["records"] = machine_trees.merged_prefixes(outcomes["prefixes"], stored["records"])
    return _write_tree(outcomes, stored, out_dir)


def _write_devices(module, outcomes: dict[str, DataFrame], spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write the device, interface and address tables that ``module`` merges from a tree's outcomes."""
    from invsync.plans import machine_trees

    outcomes = {name: rows.checkpoint() for name, rows in outcomes.items()}
    stored = {name: read_table(spark, base, f"inv_{name}") for name in ("devices", "interfaces", "addresses")}
    for name, table in module.merged_tables(outcomes, **stored).items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    for name, rows in outcomes.items():
        _append_outcomes(machine_trees.outcome_rows({name: rows}).drop("object"), out_dir, name)
    return {name: f"{out_dir}/{name}" for name in (*stored, "outcomes")}


def load_balancers(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge load balancers with their typed interfaces and self addresses."""
    from invsync.plans import balancers

    return _write_devices(balancers, balancers.balancer_tree(spark, base), spark, base, out_dir)


def campus_network(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge placed campus devices with their interfaces and addresses, and set primary addresses."""
    from invsync.plans import campus_tree

    return _write_devices(campus_tree, campus_tree.campus_tree(spark, base), spark, base, out_dir)


def walked_devices(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Merge walked routers and hosts with their interfaces and addresses, and set primary addresses."""
    from invsync.plans import walk_tree

    return _write_devices(walk_tree, walk_tree.stored_walk_tree(spark, base), spark, base, out_dir)
