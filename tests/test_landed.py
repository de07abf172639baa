"""Landed pages: usable copies, retries, envelopes and quarantine."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from invsync.sources import collections
from invsync.sources.landed import load_landed_records, quarantined_pages
from invsync.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)


def pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["landed_pages"])


def test_unwrap_and_choose_copies(spark):
    rows = [
        ("u1", "c", 0, T0, 200, json.dumps([{"a": 1}, {"a": 2}])),
        ("u1", "c", 1, T0, 200, json.dumps({"data": [{"a": "late"}], "response": [{"a": "first key wins"}]})),
        ("u1", "c", 2, T0, 200, json.dumps({"version": "1.0", "name": "whole object"})),
        ("u1", "c", 3, T0, 200, json.dumps({"response": [], "version": "1.0"})),
        # A retried page: the later usable copy counts.
        ("u1", "c", 4, T0, 200, json.dumps([{"v": "old"}])),
        ("u1", "c", 4, T0 + dt.timedelta(seconds=5), 200, json.dumps([{"v": "new"}])),
        # A later copy that was cut short does not replace the usable one.
        ("u1", "c", 5, T0, 200, json.dumps([{"v": "kept"}])),
        ("u1", "c", 5, T0 + dt.timedelta(seconds=5), 200, '[{"v": "cut'),
        # Identical retries count once.
        ("u1", "c", 6, T0, 200, json.dumps([{"v": "same"}])),
        ("u1", "c", 6, T0, 200, json.dumps([{"v": "same"}])),
        ("u1", "c", 7, T0, 503, json.dumps({"error": "retry later"})),
    ]
    df = pages(spark, rows)
    got = sorted((r.page, r.pos, json.loads(r.record)) for r in load_landed_records(df).collect())
    assert got == [
        (0, 0, {"a": 1}), (0, 1, {"a": 2}),
        (1, 0, {"a": "first key wins"}),
        (2, 0, {"version": "1.0", "name": "whole object"}),
        (4, 0, {"v": "new"}),
        (5, 0, {"v": "kept"}),
        (6, 0, {"v": "same"}),
    ]
    q = sorted((r.page, r.reason) for r in quarantined_pages(df).collect())
    assert q == [(5, "bad_json"), (7, "bad_status")]


def test_records_keep_their_text(spark):
    # Made-up record with edge white space, mixed case and non-ASCII letters.
    rec = {"hostName": "  Ärzte-SW01.Example.NET ", "n": None}
    df = pages(spark, [("u", "c", 0, T0, 200, json.dumps({"DATA": [rec]}))])
    (row,) = load_landed_records(df).select("record").collect()
    assert json.loads(row.record) == rec
    assert df.where(F.col("page") == 0).count() == 1


def test_unknown_collection_is_an_error(spark, small_dir):
    with pytest.raises(ValueError, match="unknown collection 'switchs'"):
        collections.records(spark, small_dir, "switchs")
