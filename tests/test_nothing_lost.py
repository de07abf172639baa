"""Records with missing or odd fields are kept; all input here is made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from invsync.plans import directory, runs, servers, statuses
from invsync.sources.tables import SCHEMAS
from invsync.streaming import stream_sync


def write_pages(spark, folder: str, **collections) -> None:
    """A folder of part files, as Spark itself writes a table; a text is taken as a whole body."""
    rows = [
        ("http://source", name, 0, f"2026-11-0{1 + n}", 200, body if isinstance(body, str) else json.dumps(body))
        for n, (name, body) in enumerate(collections.items())
    ]
    pages = spark.createDataFrame(rows, "source_url string, collection string, page int, fetched_at string, status_code int, body string")
    pages.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")).repartition(2).write.parquet(f"{folder}/landed_pages.parquet")


def write_table(spark, folder: str, name: str, rows: list) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_server_without_power_supplies_keeps_its_memory(spark, scratch_dir):
    write_pages(spark, scratch_dir, nodes=[{"name": "a", "serialNumber": "S1", "memoryModules": [{"displayName": "DIMM 1", "partNumber": "P"}]}])
    assert [tuple(r) for r in servers.merge_inventory_items(spark, scratch_dir).collect()] == [("a", "DIMM 1", "Memory", "P", None)]


def test_servers_without_serials_stay_apart(spark, scratch_dir):
    supply = [{"name": "PSU", "partNumber": "P"}]
    nodes = [{"name": n, "serialNumber": s, "powerSupplies": supply} for n, s in (("a", None), ("b", None), ("c", "x"), ("d", "X"))]
    write_pages(spark, scratch_dir, nodes=nodes)
    assert sorted(r["device"] for r in servers.derive_power_ports(spark, scratch_dir).collect()) == ["a", "b", "d"]


def test_repeated_json_key_does_not_lose_the_page(spark, scratch_dir):
    write_pages(spark, scratch_dir, nodes='[{"name": "a", "powerStatus": "off", "powerStatus": "on"}, {"name": "b"}]')
    assert [r["status"] for r in statuses.recode_values(spark, scratch_dir).orderBy("pos").collect()] == ["active", "offline"]


def test_statuses_follow_the_first_power_code(spark, scratch_dir):
    codes = [["x", "PowerState/unheard", "PowerState/stopped"], ["PowerState/Failed"], [], ["PowerState/deallocated"]]
    write_pages(spark, scratch_dir, cloud_vms=[{"statuses": c} for c in codes], switches=[{"status": s} for s in ("Alive", "OK", "down", None)])
    found = statuses.recode_values(spark, scratch_dir)
    assert found.columns == ["collection", "source_url", "page", "pos", "status"]
    assert [r["status"] for r in found.orderBy("collection", "pos").collect()] == [
        "active", "failed", "active", "offline", "active", "active", "offline", "offline"
    ]


def test_user_without_mail_becomes_a_contact(spark, scratch_dir):
    attributes = {"objectClass": "user", "displayName": "Made Up", "userAccountControl": "512"}
    write_table(spark, scratch_dir, "directory_entries", [("ldap://x", "CN=m", a, 0, v) for a, v in attributes.items()])
    write_table(spark, scratch_dir, "inv_records", [])
    write_table(spark, scratch_dir, "inv_devices", [])
    assert [(r["name"], r["outcome"]) for r in directory.sync_directory(spark, scratch_dir).collect()] == [("Made Up", "created")]


@pytest.mark.parametrize(
    ("url", "masked"),
    [
        ("https://u:p@ss@h:1/x?a=1&api_key=k&b=2", "https://u:********@h:1/x?a=1&api_key=********&b=2"),
        ("see /x?token=abc", "see /x?token=abc"),
        ("https://h/x?page=2", "https://h/x?page=2"),
    ],
)
def test_urls_are_masked_whole(spark, url, masked):
    assert spark.range(1).select(runs.sanitize_url(F.lit(url))).first()[0] == masked


def test_stream_reads_a_folder_of_part_files(spark, scratch_dir):
    device = {"id": "1", "hostname": "core-1", "serialNumber": "S9", "reachabilityStatus": "Reachable"}
    write_pages(spark, scratch_dir, campus_devices=[device])
    write_table(spark, scratch_dir, "inv_devices", [])
    assert [(r["serial"], r["status"]) for r in stream_sync.stream_sync(spark, scratch_dir).collect()] == [("S9", "active")]
