"""WARC archives in which repeated payloads are kept once, as revisits of one response.

Only headers are shuffled by payload digest to choose the response of each payload.
Archives are written by Spark's text writer: a record is its headers, an empty line
and its block, and the separator that ends each row is the one that ends a WARC record.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.session import fresh_dir

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 4000
_FLUSH_BYTES = 8 << 20
END_OF_RECORD = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(digest, response_id) for each payload of at least ``min_bytes`` that several pages share.

    Takes (page_id, digest, bytes); the page with the largest id keeps the payload."""
    large = pages.where(F.col("bytes") >= min_bytes).groupBy("digest")
    return large.agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n")


def _record_id(page_id: Column, digest: Column) -> Column:
    """A URN whose UUID follows from the page and its payload."""
    name = F.md5(F.concat_ws(" ", page_id.cast("string"), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _records(written: Column) -> Column:
    """The text of each record, with fresh headers."""
    revisit = F.col("response_id").isNotNull()
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.when(revisit, F.lit(HTTP_HEADERS)).otherwise(F.concat(F.lit(HTTP_HEADERS), F.col("payload")))
    # Line ends in an address would break the header.
    address = F.regexp_replace("url", r"[\r\n]+", "%0A")
    headers = [
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        field("WARC-Date", F.date_format(written, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(field("WARC-Target-URI", address), F.lit("")),
        F.coalesce(field("X-Page-ID", F.col("page_id").cast("string")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                field("WARC-Refers-To", _record_id(F.col("response_id"), F.col("digest"))), field("WARC-Profile", F.lit(REVISIT_PROFILE))
            ),
        ).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    ]
    return F.concat(*headers)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Writes a record for each page below a new folder, as gzipped WARC files of bounded size.

    A null page body is an empty payload.  Pages with equal ids and payloads are each
    written; a page without an id never becomes the response of another."""
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload")
    ).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    shared = resolve_revisits(rows.select("page_id", "digest", F.octet_length("payload").alias("bytes")))
    linked = rows.join(shared, "digest", "left").withColumn(
        "response_id", F.when(F.col("page_id") != F.col("response_id"), F.col("response_id"))
    )
    writer = linked.select(_records(F.current_timestamp())).write.option("lineSep", END_OF_RECORD)
    writer.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def _parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of each record of one gzipped archive; blocks are taken by their stated lengths."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while file.readline():
            headers = {}
            while line := file.readline().decode().rstrip("\r\n"):
                name, _, value = line.partition(": ")
                headers[name] = value
            block = file.read(int(headers["Content-Length"]))
            file.read(len(END_OF_RECORD))
            yield headers, block.partition(b"\r\n\r\n")[2]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, record_type, page_id, url, payload_digest, refers_to_record, payload) of each record below a folder."""
    fields = ("WARC-Record-ID", "WARC-Type", "X-Page-ID", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Refers-To")
    names = ["record_id", "record_type", "page_id", "url", "payload_digest", "refers_to_record", "payload"]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, payload in _parse(content.as_py()):
                    rows.append((*[headers.get(f) for f in fields], payload))
                    size += len(payload)
                    if size > _FLUSH_BYTES:
                        yield _batch(rows, names)
                        rows, size = [], 0
                yield _batch(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(records, ", ".join(f"{n} string" for n in names[:-1]) + ", payload binary")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [pa.string()] * (len(names) - 1) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def archive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold for each page, with revisits resolved to their responses.

    Lengths and digests of responses are taken from the payloads read; a revisit takes
    those of the response that it refers to."""
    is_response = F.col("record_type") == "response"
    headers = (
        read_archives(spark, folder)
        .select(
            F.col("page_id").cast("bigint").alias("page_id"),
            F.when(is_response, F.octet_length("payload")).cast("long").alias("payload_bytes"),
            F.when(is_response, F.sha1("payload")).alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to_record",
        )
        .checkpoint()
    )
    responses = headers.where("record_type = 'response'")
    # Repeated pages write the same record more than once.
    originals = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.first("page_id").alias("refers_to"), F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest")
    )
    revisits = headers.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to_record").join(originals, "refers_to_record", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).select(columns).union(revisits.select(columns))


def archive_pages(pages: DataFrame, folder: str | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes the archives, by default to a new folder in the shared work folder, and returns their summary."""
    spark = pages.sparkSession
    folder = folder or fresh_dir(spark, "warc")
    write_archives(pages, folder, page_id, url, html)
    return archive_summary(spark, folder)
