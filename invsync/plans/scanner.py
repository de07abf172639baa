"""Vulnerability scanner: assets, findings and their grades.

Findings are Zipf-skewed by plugin and one asset can hold a large share of
them.  Findings are therefore reduced to one row per (asset, plugin) with a
partial aggregate before they meet the asset table, and severity sums over
the per-asset severity arrays use higher-order ``aggregate`` (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.network import is_ipv4, is_ipv6
from invsync.functions.text import is_blank
from invsync.operators.identity import with_ids
from invsync.operators.keyed import number_repeats
from invsync.operators.merge import LIVE, Compare, merge_outcomes, merged_table
from invsync.plans.campus import SYNC_TAG, union_tags
from invsync.sources.tables import read_table

# Severity levels of the scanner, lowest to highest.
SEVERITY_NAMES = ["info", "low", "medium", "high", "critical"]


def severity_name(level: Column) -> Column:
    """Name of a severity level; null for anything outside 0 to 4."""
    expr = None
    for i, name in enumerate(SEVERITY_NAMES):
        expr = F.when(level == i, F.lit(name)) if expr is None else expr.when(level == i, F.lit(name))
    return expr


def severity_level(name: Column) -> Column:
    expr = None
    for i, n in enumerate(SEVERITY_NAMES):
        expr = F.when(name == n, F.lit(i)) if expr is None else expr.when(name == n, F.lit(i))
    return expr


def level_sum(arr: Column, level: int) -> Column:
    """Sum of ``count`` over entries of one level; nulls add nothing."""
    return F.aggregate(
        F.coalesce(arr, F.array().cast("array<struct<level:int,count:int,name:string>>")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.when(x["level"] == level, F.coalesce(x["count"], F.lit(0))).otherwise(0).cast("bigint"),
    )


def severity_counts(assets: DataFrame) -> DataFrame:
    return assets.select(
        "*",
        level_sum(F.col("severities"), 4).alias("critical"),
        level_sum(F.col("severities"), 3).alias("high"),
        level_sum(F.col("severities"), 2).alias("medium"),
        level_sum(F.col("severities"), 1).alias("low"),
    )


def _assets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scan_assets").where(~is_blank("id"))


def asset_severity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Critical, high, medium and low totals per scanned asset."""
    a = severity_counts(_assets(spark, base))
    return a.select("source_url", F.col("id").alias("asset_id"), "critical", "high", "medium", "low")


def grade(findings: DataFrame) -> DataFrame:
    """Severity, vulnerability id and score of each finding row."""
    risk = F.lower("risk_factor")
    positive = F.filter(F.coalesce("counts_by_severity", F.array().cast("array<struct<level:int,count:int>>")), lambda x: x["count"] > 0)
    top = F.array_max(F.transform(F.filter(positive, lambda x: x["level"].between(0, 4)), lambda x: x["level"]))
    by_level = F.coalesce(severity_name(top), F.lit("info"))
    severity = F.when(risk.isin("critical", "high", "medium", "low", "info"), risk).when(risk == "none", F.lit("info")).otherwise(by_level)
    cve = F.get(F.col("cve"), 0)
    return findings.select(
        "*",
        severity.alias("severity"),
        F.coalesce(cve, F.concat(F.lit("NESSUS-"), F.col("plugin_id").cast("string"))).alias("cve_id"),
        F.when(F.col("cvss_base_score").isNotNull() & (F.col("cvss_base_score") != 0), F.col("cvss_base_score"))
        .otherwise(F.col("cvss3_base_score"))
        .alias("cvss_score"),
    )


def _findings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scan_findings").distinct()


def vulnerability_severity(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct finding graded: severity, vulnerability id and score."""
    return grade(_findings(spark, base)).select("asset_id", "plugin_id", "severity", "cve_id", "cvss_score")


def asset_name(assets: DataFrame) -> Column:
    """First FQDN, else NetBIOS name, else IPv4, else the id; a non-IP name is
    cut at its first dot; at most 64 characters."""
    first = F.coalesce(F.get("fqdn", 0), F.get("netbios_name", 0), F.get("ipv4", 0), F.col("id"))
    ip = is_ipv4(first) | is_ipv6(first)
    return F.substring(F.when(ip, first).otherwise(F.substring_index(first, ".", 1)), 1, 64)


def _rank() -> Column:
    return severity_level(F.col("severity"))


def asset_findings(spark: SparkSession, base: str) -> DataFrame:
    """One row per scanned asset and plugin, graded, with its finding count."""
    g = grade(_findings(spark, base)).where(F.col("asset_id").isNotNull())
    per = g.groupBy("source_url", "asset_id", "plugin_id").agg(
        F.max(_rank()).alias("rank"),
        F.max("cvss_score").alias("cvss_score"),
        F.count(F.lit(1)).alias("findings"),
    )
    assets = _assets(spark, base)
    names = assets.groupBy("source_url", F.col("id").alias("asset_id")).agg(
        F.max_by(asset_name(assets), F.struct("last_seen")).alias("name")
    )
    j = per.join(names, ["source_url", "asset_id"])
    return j.select(
        "source_url", "asset_id", "plugin_id", "name",
        severity_name(F.col("rank")).alias("severity"),
        "cvss_score", "findings",
    )


def findings_by_asset(pairs: DataFrame) -> DataFrame:
    """The same pairs nested per asset (one array entry per plugin)."""
    item = F.struct("plugin_id", "severity", "cvss_score", "findings")
    return pairs.groupBy("source_url", "asset_id", "name").agg(F.array_sort(F.collect_list(item)).alias("findings"))


def scanned_asset_outcomes(assets: DataFrame, stored: DataFrame) -> DataFrame:
    a = severity_counts(number_repeats(assets.where(~is_blank("id"))))
    a = a.withColumn("row", F.xxhash64(*assets.columns))
    a = a.withColumn("name", asset_name(a)).withColumn("role", F.coalesce(F.get("system_type", 0), F.lit("Server")))
    comments = F.when(
        F.col("critical") > 0,
        F.concat(
            F.lit("Critical vulns: "), F.col("critical").cast("string"),
            F.lit("  High: "), F.col("high").cast("string"),
            F.lit("  Medium: "), F.col("medium").cast("string"),
        ),
    ).otherwise(F.lit(""))
    a = a.withColumn("comments", comments)
    return merge_outcomes(
        a, stored.select("id", "name", "role"), ["name"], ["last_seen", "id", "row", "repeat"], [Compare("role")],
        labels=LIVE, key_ok=F.lit(True),
    )


def merged_devices(outcomes: DataFrame, stored: DataFrame, sync_tag: str = SYNC_TAG) -> DataFrame:
    """The device table after the scanned assets are merged; written rows gain the sync tag."""
    winners = outcomes.where("outcome in ('created', 'updated')").select("name", "role", F.lit("active").alias("status"), F.lit("Unknown").alias("site"))
    table = with_ids(merged_table(stored, winners, ["name"], ["role"], on_create=["status", "site"]), "devices", "name")
    tagged = union_tags(F.coalesce("tags", F.array().cast("array<string>")), F.array(F.lit(sync_tag)))
    written = F.col("outcome").isin("created", "updated")
    return table.withColumn("tags", F.when(written, tagged).otherwise(F.col("tags"))).drop("outcome")


def sync_scanned_assets(spark: SparkSession, base: str) -> DataFrame:
    """Merge scanned assets into devices by name, with severity counts."""
    out = scanned_asset_outcomes(read_table(spark, base, "scan_assets"), read_table(spark, base, "inv_devices"))
    return out.select(
        F.col("id").alias("asset_id"), "name", "critical", "high", "medium", "low", "comments", "outcome"
    )
