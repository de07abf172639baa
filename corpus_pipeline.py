"""Prepares documents for training: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the documents of the next stage, so a lost executor never
sets the job back by more than one stage.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invsync.llm import decontamination, near_duplicates, quality_rules, secret_scan, sentence_pieces
from invsync.llm.queries import piece_model, read
from invsync.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.drop_leaked(docs, read(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets in the texts; every document stays."""
    return secret_scan.mask_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts as SentencePiece ids with the source span of each piece."""
    return sentence_pieces.encode_documents(docs, piece_model())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaked),
    ("secret masking", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``; results between stages go to the shared work folder."""
    docs, work = read(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return STAGES[-1][1](spark, docs, folder)
