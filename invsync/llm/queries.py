"""Corpus jobs over a folder of Parquet tables: ``documents``, ``pages``, ``benchmark`` and ``embeddings``.

Each function takes (spark, folder) and runs one operator over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from invsync.llm import (
    decontamination,
    html_extraction,
    language_id,
    lexical_search,
    license_scan,
    near_duplicates,
    packing,
    quality_rules,
    secret_scan,
    sentence_pieces,
    sharding,
    vector_codes,
    warc,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, a row for each place."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's ids and decoded text."""
    return sentence_pieces.encoding_digest(read(spark, folder, "documents"), piece_model())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text metrics of each document and whether it is kept."""
    judged = quality_rules.judge(read(spark, folder, "documents"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as written to WARC archives and read back, with repeated payloads as revisits."""
    return warc.archive_pages(read(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, by a model that learns from two thirds of them."""
    return language_id.identify_languages(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return html_extraction.extract_main_text(read(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document."""
    return secret_scan.span_digest(read(spark, folder, "documents"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents declare."""
    return license_scan.scan_licenses(read(spark, folder, "documents"), license_scan.license_templates(spark))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 40 shards."""
    return sharding.shard_documents(read(spark, folder, "documents"))


def item_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return lexical_search.search_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' tokens as sequences of power-of-two length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.packing_digest(read(spark, folder, "documents"), tokenizer)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code of four codebook entries, with its error."""
    return vector_codes.compress_vectors(read(spark, folder, "embeddings"))
