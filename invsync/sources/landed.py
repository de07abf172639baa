"""Landed REST pages: validate, deduplicate retries and unwrap into records.

A collector lands one row per fetched page.  Retries land the same page again
with a later ``fetched_at``; error pages and truncated bodies land too.  This
module keeps, per ``(source_url, collection, page)``, the latest copy that has
status 200 and a body that parses as JSON, and explodes its records with their
0-based position.  Records stay Spark ``VARIANT`` values so that each body is
parsed exactly once and fields are read lazily by path.

Scale: the only shuffle is the copy deduplication, keyed by page, which never
concentrates: each key holds the few copies of one page.  Unwrapping and the
explode are narrow, so a page's records stay in the task that parsed it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.sources.tables import read_table

# Envelope keys that may hold the record list, in the order they are tried.
RECORD_KEYS = ["DATA", "response", "nodeList", "value", "items", "results", "data", "records"]

# Collections that are landed in ``landed_extra``: details, tags, load balancers and cloud appliances.
EXTRA_COLLECTIONS = frozenset(
    """vms tag_associations node_details lb_device_info lb_hardware lb_interfaces lb_self_ips cloud_security_groups
    cloud_app_gateways cloud_load_balancers cloud_firewalls cloud_vpn_gateways""".split()
)

PAGE_KEY = ["source_url", "collection", "page"]


def read_pages(spark: SparkSession, base: str, collections: Iterable[str] | None = None) -> DataFrame:
    """Landed pages, optionally only some collections (pushed into the scan)."""
    pages = read_table(spark, base, "landed_pages")
    if collections is not None:
        pages = pages.where(F.col("collection").isin(list(collections)))
    return pages


def classify_copies(pages: DataFrame) -> DataFrame:
    """Parse every page copy once and say whether it is usable, and if not why.

    Where an object repeats a key, its last value counts, as in other JSON readers."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json("body")
    return pages.select(
        *PAGE_KEY,
        "fetched_at",
        "status_code",
        F.xxhash64("body").alias("body_hash"),
        doc.alias("doc"),
    ).withColumn(
        "reason",
        F.when(F.coalesce(F.col("status_code") != 200, F.lit(True)), F.lit("bad_status")).when(
            F.col("doc").isNull(), F.lit("bad_json")
        ),
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Every unusable page copy with its reason: bad_status or bad_json."""
    return classify_copies(pages).where(F.col("reason").isNotNull()).select(
        *PAGE_KEY, "fetched_at", "status_code", "reason"
    )


def latest_usable_pages(pages: DataFrame) -> DataFrame:
    """One row per page: its latest usable copy, parsed.

    Ordering by (usable, fetched_at, body hash) lets one aggregate both prefer
    usable copies and break ties between identical retries deterministically;
    pages whose winner is unusable have no usable copy at all and are dropped.
    """
    copies = classify_copies(pages).withColumn("usable", F.col("reason").isNull())
    order = F.struct("usable", "fetched_at", "body_hash")
    return (
        copies.groupBy(*PAGE_KEY)
        .agg(
            F.max_by("doc", order).alias("doc"),
            F.max_by("fetched_at", order).alias("fetched_at"),
            F.max("usable").alias("usable"),
        )
        .where("usable")
        .drop("usable")
    )


def unwrap(doc: Column) -> Column:
    """The record list of a body: a bare array, else the first envelope key that
    holds an array, else the whole object as one record."""
    candidates = [F.try_variant_get(doc, "$", "array<variant>")]
    candidates += [F.try_variant_get(doc, f"$.{key}", "array<variant>") for key in RECORD_KEYS]
    whole = F.when(F.try_variant_get(doc, "$", "map<string,variant>").isNotNull(), F.array(doc))
    return F.coalesce(*candidates, whole)


def records_of(pages: DataFrame) -> DataFrame:
    """Records of the usable pages: one row per record with its position."""
    usable = latest_usable_pages(pages)
    return usable.select(
        *PAGE_KEY, "fetched_at", F.posexplode(unwrap(F.col("doc"))).alias("pos", "rec")
    )


def collection_records(spark: SparkSession, base: str, *collections: str) -> DataFrame:
    """Records of collections of one table: ``source_url, collection, page, fetched_at, pos, rec``."""
    if EXTRA_COLLECTIONS.issuperset(collections):
        extra = read_table(spark, base, "landed_extra")
        return records_of(extra.where(F.col("collection").isin(*collections)))
    return records_of(read_pages(spark, base, collections))


def load_landed_records(pages: DataFrame) -> DataFrame:
    """Records as JSON text, exactly as landed, keyed by page and position."""
    return records_of(pages).select(*PAGE_KEY, "pos", F.to_json("rec").alias("record"))


def write_landed_records(records: DataFrame, path: str) -> None:
    """Persist records partitioned by collection, so later jobs prune by folder."""
    records.write.mode("errorifexists").partitionBy("collection").parquet(path)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    quarantine.write.mode("errorifexists").parquet(path)


# Field access on a record ------------------------------------------------------


def vstr(path: str, col: str = "rec") -> Column:
    """A scalar field as text (null when missing, null or not a scalar)."""
    return F.try_variant_get(F.col(col), _path(path), "string")


def vlong(path: str, col: str = "rec") -> Column:
    return F.try_variant_get(F.col(col), _path(path), "bigint")


def vdouble(path: str, col: str = "rec") -> Column:
    return F.try_variant_get(F.col(col), _path(path), "double")


def vbool(path: str, col: str = "rec") -> Column:
    return F.try_variant_get(F.col(col), _path(path), "boolean")


def vvar(path: str, col: str = "rec") -> Column:
    return F.try_variant_get(F.col(col), _path(path), "variant")


def varr(path: str, col: str = "rec") -> Column:
    """A list field as ``array<variant>`` (null when missing or not a list)."""
    return F.try_variant_get(F.col(col), _path(path), "array<variant>")


def vlist(path: str, col: str = "rec") -> Column:
    """A field that may be a list or a single object: always an array.

    Null or missing gives an empty array; one object gives one element.
    """
    v = vvar(path, col)
    as_list = F.try_variant_get(v, "$", "array<variant>")
    single = F.when(v.isNotNull() & ~F.is_variant_null(v), F.array(v))
    return F.coalesce(as_list, single, F.array().cast("array<variant>"))


def vkeys(col: str = "rec") -> Column:
    """Keys of an object record (null for anything else)."""
    return F.map_keys(F.try_variant_get(F.col(col), "$", "map<string,variant>"))


def _path(path: str) -> str:
    return path if path.startswith("$") else f"$.{path}"
