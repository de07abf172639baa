"""The streaming sync: batches in any order give the final inventory, and a
replayed page changes nothing."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq

from invsync.sources.tables import SCHEMAS
from invsync.streaming.stream_sync import run_stream_sync

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)
STORED = "id bigint, name string, serial string, status string"


def device(host, serial, reach):
    # Made-up campus device record.
    return {"id": host, "hostname": host + ".campus.example.net", "serialNumber": serial, "reachabilityStatus": reach}


def land(spark, folder, name, rows):
    """Land one Parquet file of pages directly in the landing folder."""
    table = spark.createDataFrame(rows, SCHEMAS["landed_pages"]).toArrow()
    Path(f"{folder}/landing").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, f"{folder}/landing/{name}.parquet")


def test_latest_record_wins_whatever_the_arrival_order(spark, scratch_dir):
    newer = [("u", "campus_devices", 0, T0 + dt.timedelta(hours=1), 200, json.dumps({"response": [device("sw1", "S1", "Unreachable")]}))]
    older = [
        ("u", "campus_devices", 1, T0, 200, json.dumps({"response": [device("sw1", "S1", "Reachable"), device("sw2", "S2", "Reachable")]})),
        ("u", "campus_devices", 2, T0, 503, "{}"),
    ]
    # The newer snapshot lands first, the older one second.
    land(spark, scratch_dir, "a", newer)
    land(spark, scratch_dir, "b", older)
    stored = spark.createDataFrame([(1, "sw1", "S1", "active"), (2, "sw3", "S3", "active"), (3, "sw9", "S9", "x"), (4, "sw9", "S9", "y")], STORED)
    final = run_stream_sync(
        spark, f"{scratch_dir}/landing", stored, f"{scratch_dir}/out", file_glob="*.parquet", files_per_batch=1
    )
    got = sorted(((r.id, r.name, r.serial, r.status) for r in final.collect()), key=str)
    assert got == sorted([(1, "sw1", "S1", "offline"), (2, "sw3", "S3", "active"), (3, "sw9", "S9", "x"), (4, "sw9", "S9", "y"), (None, "sw2", "S2", "active")], key=str)


def test_replayed_page_changes_nothing(spark, scratch_dir):
    page = [("u", "campus_devices", 0, T0, 200, json.dumps([device("sw1", "S1", "Reachable")]))]
    land(spark, scratch_dir, "a", page)
    land(spark, scratch_dir, "b", page)
    stored = spark.createDataFrame([(1, "sw1", "S1", "offline")], STORED)
    final = run_stream_sync(spark, f"{scratch_dir}/landing", stored, f"{scratch_dir}/out", files_per_batch=1)
    assert [(r.id, r.status) for r in final.collect()] == [(1, "active")]
    outcomes = spark.read.parquet(f"{scratch_dir}/out/outcomes").orderBy("batch_id").collect()
    assert [r.outcome for r in outcomes] == ["updated", "skipped"]
