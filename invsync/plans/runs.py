"""Run history: final statuses, paging, per-object totals and redaction.

A run's summary is JSON text mapping each object to its counters.  It is
parsed once into a ``VARIANT`` and read with typed paths; malformed text
gives null and counts as no summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invsync.functions.text import is_blank
from invsync.sources.tables import read_table

COUNTERS = ["processed", "created", "updated", "skipped", "errored"]

# Mask written over secret values, and key fragments that mark a setting secret.
MASK = "********"
SENSITIVE_KEY_FRAGMENTS = ["pass", "token", "secret", "api_key"]
URL_WITH_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*@)?[^/?#@:]"


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "job_runs")


def summary_objects(summary: Column) -> Column:
    """The summary's object map (``map<string, variant>``), null unless an object."""
    return F.try_variant_get(F.try_parse_json(summary), "$", "map<string,variant>")


def counter(v: Column, name: str) -> Column:
    """An integer counter of one object; missing or non-integer gives 0."""
    raw = F.try_variant_get(v, f"$.{name}", "string")
    return F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def with_status(runs: DataFrame) -> DataFrame:
    objs = summary_objects(F.col("summary"))
    errs = F.transform(F.map_values(objs), lambda v: counter(v, "errored"))
    errored_rows = F.coalesce(F.aggregate(errs, F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(0).cast("bigint"))
    any_error = F.coalesce(F.exists(errs, lambda x: x > 0), F.lit(False))
    status = (
        F.when(F.col("started_at").isNull(), F.lit("queued"))
        .when(F.col("finished_at").isNull(), F.lit("running"))
        .when(~is_blank("error"), F.lit("failed"))
        .when(F.coalesce("stop_requested", F.lit(False)), F.lit("stopped"))
        .when(any_error, F.lit("partial"))
        .otherwise(F.lit("success"))
    )
    return runs.withColumn("status", status).withColumn("errored_rows", errored_rows)


def run_status(spark: SparkSession, base: str) -> DataFrame:
    """Each run's final status and its errored row count."""
    return with_status(_runs(spark, base)).select("job_id", "mapping", "status", "errored_rows")


def recent_runs(
    spark: SparkSession,
    base: str,
    status: str | None = None,
    mapping: str | None = None,
    after_id: int | None = None,
    limit: int = 100,
) -> DataFrame:
    """Most recent runs first, filtered, one bounded page (1 to 500 rows)."""
    page = max(1, min(500, int(limit)))
    r = with_status(_runs(spark, base))
    if status is not None:
        r = r.where(F.col("status") == status)
    if mapping is not None:
        r = r.where(F.col("mapping") == mapping)
    if after_id is not None:
        r = r.where(F.col("job_id") > after_id)
    top = r.orderBy(F.col("queued_at").desc(), F.col("job_id").desc()).limit(page)
    ranked = top.select(
        "job_id", "mapping", "status", "queued_at",
        F.row_number().over(Window.orderBy(F.col("queued_at").desc(), F.col("job_id").desc())).alias("rank"),
    )
    return ranked.select(F.col("rank").cast("int"), "job_id", "mapping", "status", "queued_at")


def run_history_totals(spark: SparkSession, base: str) -> DataFrame:
    """Counter totals per mapping and object over finished live runs."""
    r = _runs(spark, base).where(F.col("finished_at").isNotNull() & ~F.col("dry_run"))
    r = r.select("mapping", F.explode(summary_objects(F.col("summary"))).alias("object", "v"))
    return r.groupBy("mapping", "object").agg(
        F.count(F.lit(1)).alias("runs"), *[F.sum(counter(F.col("v"), c)).alias(c) for c in COUNTERS]
    )


def _secret_key(k: Column) -> Column:
    low = F.lower(k)
    cond = F.lit(False)
    for frag in SENSITIVE_KEY_FRAGMENTS:
        cond = cond | low.contains(frag)
    return cond


def sanitize_url(v: Column) -> Column:
    """Mask a URL's password and the values of secret-looking query keys; other text stays."""
    frags = "|".join(SENSITIVE_KEY_FRAGMENTS)
    # The user part ends at the last @ before the path, so a password may hold one itself.
    no_password = F.regexp_replace(v, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/:@?#]*):[^/?#]+@", f"$1:{MASK}@")
    masked = F.regexp_replace(no_password, rf"(?i)([?&][^=&#]*({frags})[^=&#]*=)[^&#]*", f"$1{MASK}")
    return F.when(v.rlike(URL_WITH_HOST), masked).otherwise(v)


def redact_settings(settings: Column) -> Column:
    """Settings map with secret values masked and URLs sanitised."""
    return F.transform_values(
        settings,
        lambda k, v: F.when(_secret_key(k) & v.isNotNull() & (v != F.lit("")), F.lit(MASK))
        .when(k == F.lit("url"), sanitize_url(v))
        .otherwise(v),
    )


def redact_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Run settings with secrets masked: secret keys, URL passwords, secret
    query values."""
    return _runs(spark, base).select("job_id", redact_settings(F.col("settings")).alias("settings"))
