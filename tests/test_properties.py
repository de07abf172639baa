"""Properties of the reports: one outcome per record, counters that add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from invsync.plans import campus, fabric, landing


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_record_has_one_outcome(spark, request, folder):
    base = request.getfixturevalue(folder)
    recs = landing.load_landed_records(spark, base).where(F.col("collection") == "campus_devices")
    preview = campus.preview_device_sync(spark, base)
    assert preview.count() == recs.count()
    assert preview.select("source_url", "page", "pos").distinct().count() == preview.count()
    switches = landing.load_landed_records(spark, base).where(F.col("collection") == "switches")
    assert fabric.sync_fabric_switches(spark, base).count() == switches.count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_counters_add_up(spark, request, folder):
    base = request.getfixturevalue(folder)
    (row,) = campus.run_summary(spark, base).collect()
    assert row.processed == row.created + row.updated + row.skipped + row.errored
    summary = campus.source_summary(spark, base)
    totals = summary.where(F.col("source_url").isNull()).collect()
    assert len(totals) == 1
    sums = summary.where(F.col("source_url").isNotNull()).agg(*[F.sum(c).alias(c) for c in ["processed", "created", "updated", "skipped", "errored"]]).first()
    blank_sources = campus.preview_device_sync(spark, base).where(F.trim(F.coalesce("source_url", F.lit(""))) == "").count()
    assert totals[0].processed == sums.processed + blank_sources
    assert totals[0].processed == row.processed
    reasons = {r.reason: r.rows for r in campus.skip_reasons(spark, base).collect()}
    assert sum(reasons.values()) == campus.preview_device_sync(spark, base).where("reason IS NOT NULL").count()
