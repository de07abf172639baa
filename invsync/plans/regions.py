"""The region tree: regions of another inventory's export and stored ones, linked to their parents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import nonblank, slugify
from invsync.operators.identity import new_id
from invsync.operators.tree import walk_up
from invsync.sources.exports import exported_records
from invsync.sources.tables import read_table

REGIONS = "regions"


def slug_of(name: str | Column) -> Column:
    """The slug that a name gives, or null if none is left of it."""
    return nonblank(slugify(name))


def own_slug() -> Column:
    """A record's slug as it is, else that of its name."""
    return F.coalesce(nonblank("slug"), slug_of("name"))


def region_id(slug: Column | str) -> Column:
    return new_id(REGIONS, slug, F.lit(""))


def linked_regions(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per region: ``slug, name, parent, parent_name, stored_id``.

    The last exported record that names a parent decides, then the first stored
    one; a region that is only named as a parent gets a row too.  ``exported``
    has ``source_url, page, pos, slug, name, parent``, with the parent's name in
    ``parent.name``; ``stored`` has ``id, slug, name, scope``.
    """
    link = lambda name: F.when(slug_of(name).isNotNull(), F.struct(slug_of(name).alias("slug"), name.alias("name")))
    new = exported.select(own_slug().alias("slug"), nonblank("name").alias("name"), link(F.col("parent.name")).alias("link"), F.struct("source_url", "page", "pos").alias("at"))
    old = stored.select(own_slug().alias("slug"), nonblank("name").alias("stored_name"), link(F.col("scope")).alias("stored_link"), F.col("id").alias("stored_id"))
    rows = new.unionByName(old, allowMissingColumns=True)
    named = rows.select(F.explode(F.array_compact(F.array("link", "stored_link"))).alias("named")).select("named.slug", F.col("named.name").alias("as_parent"))
    at = lambda value: F.when(F.col(value).isNotNull(), F.col("at"))
    stored_at = lambda value: F.when(F.col(value).isNotNull(), F.col("stored_id"))
    per_slug = rows.unionByName(named, allowMissingColumns=True).where("slug is not null").groupBy("slug").agg(
        F.coalesce(F.max_by("name", at("name")), F.min_by("stored_name", stored_at("stored_name")), F.min("as_parent")).alias("name"),
        F.coalesce(F.max_by("link", at("link")), F.min_by("stored_link", stored_at("stored_link"))).alias("link"),
        F.min("stored_id").alias("stored_id"),
    )
    return per_slug.select("slug", "name", F.col("link.slug").alias("parent"), F.col("link.name").alias("parent_name"), "stored_id")


def region_tree(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Linked regions with their ``depth`` and the ids of rows and parents; null depth marks a cycle."""
    linked = linked_regions(exported, stored).checkpoint()
    ids = linked.select(F.col("slug").alias("parent"), F.coalesce("stored_id", region_id("slug")).alias("parent_id"))
    depths = walk_up(linked.select("slug", "parent"), "slug", "parent").select("slug", "depth")
    return linked.join(depths, "slug").join(ids, "parent", "left").select(
        F.coalesce("stored_id", region_id("slug")).alias("id"), "slug", "name", "parent", "parent_name", "parent_id", "depth",
        F.col("stored_id").isNull().alias("created"),
    )


def stored_regions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inv_records").where(F.col("resource") == REGIONS)


def link_parent_regions(spark: SparkSession, base: str) -> DataFrame:
    """Each region's parent and depth in the tree of exported and stored regions, and whether it is new."""
    tree = region_tree(exported_records(spark, base, REGIONS), stored_regions(spark, base))
    return tree.select("slug", "parent", "depth", "created")


def merged_regions(tree: DataFrame, stored_records: DataFrame) -> DataFrame:
    """The stored records with new regions and new parents.

    A missing parent never clears a stored one, and regions on a cycle or below one
    stay as they are stored; new ones among them are written without a parent.
    """
    sound = F.when(F.col("depth").isNotNull(), F.col("parent_name"))
    parents = tree.select("slug", sound.alias("new_scope"))
    is_region = F.col("resource") == REGIONS
    kept = stored_records.where(is_region).withColumn("tree_slug", own_slug()).join(parents.withColumnRenamed("slug", "tree_slug"), "tree_slug", "left")
    kept = kept.withColumn("scope", F.coalesce("new_scope", "scope")).select(*stored_records.columns)
    new = tree.where("created").select(
        "id", F.lit(REGIONS).alias("resource"), "name", "slug", sound.alias("scope"), F.array().cast("array<string>").alias("tags")
    )
    return stored_records.where(~F.coalesce(is_region, F.lit(False))).unionByName(kept).unionByName(new, allowMissingColumns=True)
