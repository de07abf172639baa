"""Declared schemas of the landed raw tables and the stored inventory.

Reading with a declared schema skips footer-driven inference, fails fast on a
drifted export and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "landed_pages": (
        "source_url string, collection string, page int, fetched_at timestamp, status_code int, body string"
    ),
    "oid_walk": "source_url string, host string, oid string, value string, walked_at timestamp",
    "metric_samples": "source_url string, name string, labels map<string,string>, ts timestamp, value string",
    "scan_assets": (
        "id string, source_url string, ipv4 array<string>, ipv6 array<string>, fqdn array<string>, "
        "netbios_name array<string>, operating_system array<string>, mac_address array<string>, "
        "system_type array<string>, severities array<struct<level:int,count:int,name:string>>, "
        "last_seen timestamp"
    ),
    "scan_findings": (
        "asset_id string, source_url string, plugin_id bigint, plugin_name string, plugin_family string, "
        "count int, vulnerability_state string, risk_factor string, cve array<string>, "
        "cvss_base_score double, cvss3_base_score double, "
        "counts_by_severity array<struct<level:int,count:int>>, first_found timestamp, last_found timestamp"
    ),
    "directory_entries": "source_url string, dn string, attr string, pos int, value string",
    "inv_devices": (
        "id bigint, name string, serial string, device_type string, manufacturer string, role string, "
        "site string, location string, rack string, position int, face string, platform string, "
        "status string, primary_ip4 bigint, primary_ip6 bigint, oob_ip bigint, tags array<string>, "
        "custom_fields map<string,string>, last_updated timestamp"
    ),
    "inv_interfaces": (
        "id bigint, device_id bigint, vm_id bigint, name string, type string, enabled boolean, "
        "mac_address string, mtu int, description string, mode string, tagged_vlans array<int>, "
        "tags array<string>"
    ),
    "inv_addresses": (
        "id bigint, address string, vrf string, status string, assigned_object_type string, "
        "assigned_object_id bigint, dns_name string, description string, tags array<string>"
    ),
    "inv_vlans": "id bigint, vid int, name string, site string, tags array<string>",
    "inv_vdisks": (
        "id bigint, virtual_machine string, name string, size bigint, description string, tags array<string>"
    ),
    "job_runs": (
        "job_id bigint, mapping string, trigger string, dry_run boolean, queued_at timestamp, "
        "started_at timestamp, finished_at timestamp, stop_requested boolean, error string, "
        "summary string, settings map<string,string>"
    ),
}

SCHEMAS["landed_extra"] = SCHEMAS["landed_pages"]
SCHEMAS["inv_records"] = (
    "id bigint, resource string, name string, slug string, scope string, status string, description string, tags array<string>"
)
SCHEMAS["inv_module_types"] = "id bigint, manufacturer string, model string, profile string, attributes string"
SCHEMAS["inv_inventory_items"] = "id bigint, device_id bigint, name string, role string, part_id string, serial string, tags array<string>"
SCHEMAS["inv_modules"] = (
    "id bigint, device_id bigint, module_bay string, module_type string, manufacturer string, serial string, status string"
)
SCHEMAS["inv_power_ports"] = "id bigint, device_id bigint, name string, type string, tags array<string>"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed or stored table under ``base``, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_table_if_written(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table that only a sync writes; it has no rows before the first run."""
    try:
        return read_table(spark, base, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[name])
