"""Stored devices that no source reports any more, as candidates to retire."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import trim_ws
from invsync.plans import campus, fabric, metrics, pipelines, scanner, servers, walk
from invsync.sources.collections import records
from invsync.sources.tables import read_table


def _match_key(c: Column | str) -> Column:
    """Names and serials are compared trimmed and in lower case."""
    return F.lower(trim_ws(c))


def reported_devices(spark: SparkSession, base: str) -> DataFrame:
    """Every device record of every source: source, name, serial."""
    no_serial = F.lit(None).cast("string").alias("serial")
    scanned = read_table(spark, base, "scan_assets").where(trim_ws("id") != "")
    reports = {
        "campus": campus.desired_devices(records(spark, base, "campus_devices")).select("name", "serial"),
        "fabric": fabric.desired_switches(records(spark, base, "switches")).select("name", "serial"),
        "servers": servers.nodes(spark, base).select("name", F.col("serialNumber").alias("serial")),
        "balancers": pipelines.desired_balancers(spark, base).select("name", "serial"),
        "metrics": metrics.sync_metric_hosts(spark, base).select("name", "serial"),
        "walk": walk.pivot_walk_devices(spark, base).select("name", no_serial),
        "scanner": scanned.select(scanner.asset_name(scanned).alias("name"), no_serial),
    }
    return reduce(DataFrame.unionByName, [rows.select(F.lit(source).alias("source"), "*") for source, rows in reports.items()])


def match_reports(devices: DataFrame, reported: DataFrame) -> DataFrame:
    """Each stored device with the sources that report its name or serial.

    Reports are reduced to one row per name and per serial first, each with at
    most one entry per source, so repeated records cannot multiply devices.
    """
    def sources_by(field: str, *nobody: str) -> DataFrame:
        per_key = reported.groupBy(_match_key(field).alias(f"{field}_key")).agg(F.collect_set("source").alias(f"by_{field}"))
        return per_key.where(~F.col(f"{field}_key").isin("", *nobody))

    keyed = devices.select("id", "name", _match_key("name").alias("name_key"), _match_key("serial").alias("serial_key"))
    found = keyed.join(sources_by("name", "unknown"), "name_key", "left").join(sources_by("serial"), "serial_key", "left")
    none = F.array().cast("array<string>")
    sources = F.array_sort(F.array_union(F.coalesce("by_name", none), F.coalesce("by_serial", none)))
    return found.select("id", "name", sources.alias("sources")).withColumn("stale", F.size("sources") == 0)


def find_stale_devices(spark: SparkSession, base: str) -> DataFrame:
    """Which sources still report each stored device; a device that none reports is stale."""
    return match_reports(read_table(spark, base, "inv_devices"), reported_devices(spark, base))
