"""Another inventory's export: one typed row per record, references still nested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import nonblank
from invsync.sources.landed import records_of, varr, vlong, vstr, vvar
from invsync.sources.tables import read_table

PREFIX = "export_"

# A reference names a record of this resource in the exporting inventory.
REFERENCES = {"group": "tenant_groups", "parent": "regions", "region": "regions", "site": "sites", "role": "roles"}


def _plain(value: Column) -> Column:
    """The value if it is a text; an object would be cast to JSON."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _tags() -> Column:
    """Each tag's slug, else its name; a plain text is a name."""

    def text(tag: Column) -> Column:
        slug, name = (nonblank(F.try_variant_get(tag, f"$.{field}", "string")) for field in ("slug", "name"))
        return F.coalesce(slug, name, nonblank(_plain(tag)))

    return F.array_compact(F.transform(F.coalesce(varr("tags"), F.array().cast("array<variant>")), text))


def exported_records(spark: SparkSession, base: str, *resources: str) -> DataFrame:
    """Records of an inventory's landed export, of all resources or of those named.

    ``foreign_id`` and the ids in references are those of the exporting inventory.
    A prefix or an address is its record's ``name``.
    """
    pages = read_table(spark, base, "landed_extra")
    wanted = F.col("collection").isin(*[PREFIX + r for r in resources]) if resources else F.col("collection").startswith(PREFIX)
    reference = "struct<id:bigint,name:string>"
    return records_of(pages.where(wanted)).select(
        "source_url",
        F.substring("collection", len(PREFIX) + 1, 100).alias("resource"),
        "page",
        "pos",
        vlong("id").alias("foreign_id"),
        F.coalesce(vstr("name"), vstr("prefix"), vstr("address")).alias("name"),
        *[vstr(field).alias(field) for field in ("slug", "description", "email", "serial")],
        vlong("vid").cast("int").alias("vid"),
        F.coalesce(vstr("status.value"), _plain(vvar("status"))).alias("status"),
        *[F.try_variant_get(vvar(field), "$", reference).alias(field) for field in REFERENCES],
        _tags().alias("tags"),
    )
