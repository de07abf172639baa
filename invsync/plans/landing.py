"""Landed pages as records: the first step of every REST-sourced job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invsync.sources.landed import load_landed_records as records_as_text
from invsync.sources.landed import quarantined_pages, read_pages


def load_landed_records(spark: SparkSession, base: str) -> DataFrame:
    """Every usable landed page unwrapped into one row per record, as JSON text."""
    return records_as_text(read_pages(spark, base))


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Page copies that cannot be used, with reason bad_status or bad_json."""
    return quarantined_pages(read_pages(spark, base))
