"""Apply landed campus snapshots to the device inventory as they arrive.

The landing folder is read as a file stream.  Each micro-batch keeps usable
page copies, turns campus device records into desired rows and applies them
to the inventory written by the previous batch.  The inventory is the only
state; each row remembers the input order ``(fetched_at, page, pos)`` of the
record last applied to it, so an older record arriving late never overrides
a newer one and a replayed page changes nothing.

Exactly-once effect: batch ``n`` reads the inventory of batch ``n - 1`` and
overwrites only its own folder ``inventory/batch_id=n``; outcome rows go to
``outcomes/batch_id=n``.  A batch retried after a failure rewrites the same
folders with the same content, and the checkpoint makes a restarted query
resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import is_blank
from invsync.plans.campus import desired_devices
from invsync.sources.collections import FIELDS
from invsync.sources.landed import records_of, vstr
from invsync.sources.tables import SCHEMAS

KEY = ["serial", "name"]
INVENTORY_COLUMNS = ["id", "name", "serial", "status"]


def batch_winners(pages: DataFrame) -> DataFrame:
    """Per key, the desired row of the record with the greatest (fetched_at, page, pos)."""
    recs = records_of(pages.where(F.col("collection") == "campus_devices"))
    flat = recs.select(
        "source_url", "page", "pos", "fetched_at", "rec",
        *[vstr(f).alias(f) for f in FIELDS["campus_devices"]],
    )
    d = desired_devices(flat).join(
        flat.select("source_url", "page", "pos", "fetched_at"), ["source_url", "page", "pos"]
    )
    d = d.where(~is_blank("name") & ~is_blank("serial"))
    order = F.struct("fetched_at", "page", "pos")
    return d.groupBy(*KEY).agg(F.max_by("status", order).alias("new_status"), F.max(order).alias("new_order"))


def apply_batch(inventory: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The inventory after one batch, and one outcome row per desired key."""
    counts = inventory.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    inv = inventory.join(counts, KEY, "left").join(winners, KEY, "left")
    newer = F.col("new_order").isNotNull() & (F.col("applied").isNull() | (F.col("new_order") > F.col("applied")))
    apply = (F.col("_n") == 1) & newer
    updated = inv.select(
        "id", "name", "serial",
        F.when(apply, F.col("new_status")).otherwise(F.col("status")).alias("status"),
        F.when(apply, F.col("new_order")).otherwise(F.col("applied")).alias("applied"),
    )
    fresh = winners.join(counts, KEY, "left_anti").select(
        F.lit(None).cast("bigint").alias("id"), "name", "serial", F.col("new_status").alias("status"), F.col("new_order").alias("applied")
    )
    outcome = (
        F.when(F.col("_n") >= 2, F.lit("error"))
        .when(~newer, F.lit("skipped"))
        .when(F.col("status").eqNullSafe(F.col("new_status")), F.lit("noop"))
        .otherwise(F.lit("updated"))
    )
    seen = inv.where(F.col("new_order").isNotNull()).groupBy(*KEY).agg(F.max_by(outcome, F.col("id")).alias("outcome"))
    outcomes = seen.unionByName(fresh.select(*KEY, F.lit("created").alias("outcome")))
    return updated.unionByName(fresh), outcomes


def initial_inventory(stored: DataFrame) -> DataFrame:
    return stored.select(*INVENTORY_COLUMNS, F.lit(None).cast("struct<fetched_at:timestamp,page:int,pos:int>").alias("applied"))


def run_stream_sync(
    spark: SparkSession,
    landing_dir: str,
    stored: DataFrame,
    out_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the stream until every landed file is applied; return the final inventory."""
    reader = spark.readStream.schema(SCHEMAS["landed_pages"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    base_inventory = initial_inventory(stored)

    def inventory_path(batch_id: int) -> str:
        return f"{out_dir}/inventory/batch_id={batch_id}"

    def previous(batch_id: int) -> DataFrame:
        if batch_id == 0:
            return base_inventory
        return spark.read.parquet(inventory_path(batch_id - 1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        inventory, outcomes = apply_batch(previous(batch_id), batch_winners(batch))
        inventory.write.mode("overwrite").parquet(inventory_path(batch_id))
        outcomes.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/outcomes/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        done = spark.read.parquet(f"{out_dir}/inventory")
    except AnalysisException:
        return base_inventory.select(*INVENTORY_COLUMNS)
    latest = done.agg(F.max("batch_id")).first()[0]
    return done.where(F.col("batch_id") == latest).select(*INVENTORY_COLUMNS)


def stream_sync(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed pages of ``base``, a file or a folder of part files, into its device inventory."""
    from invsync.session import fresh_dir
    from invsync.sources.tables import read_table, table_path

    out = fresh_dir(spark, "stream-sync")
    # A pattern may match a file or a folder, where a plain path must be a folder.
    landed = table_path(base, "landed_pages").removesuffix("t") + "[t]"
    return run_stream_sync(spark, landed, read_table(spark, base, "inv_devices"), out)
