"""A content-addressed web archive: every payload stored once, record headers kept apart, records rebuilt by a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.common import column
from cinetally.session import new_run_dir
from cinetally.sources.tables import read_table

BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in base32, as WARC headers give it: 20 bits at a time from the hexadecimal form."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), BASE32_DIGITS, BASE32_LETTERS)


def _record_headers(crawled: str) -> Column:
    """The WARC and HTTP headers of a record, up to where its payload begins."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("_bytes"), F.lit("\r\n\r\n"))
    revisit = F.col("record_type") == "revisit"
    record = lambda page: F.concat(F.lit("<urn:x-page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    one_line = F.replace(F.replace(F.col("_url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), record(F.col("page_id"))),
        F.lit(f"WARC-Date: {crawled}"),
        F.concat(F.lit("WARC-Target-URI: "), one_line),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("_sha1")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record(F.col("_first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("_bytes"))),
    ]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *fields), F.lit("\r\n\r\n"), http)


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                  crawled: str = "1970-01-01T00:00:00Z") -> None:
    """Archive pages (page_id, url, html) under the new folder ``path``.

    ``<path>/payloads`` holds each distinct payload once, addressed by its
    SHA-256 digest.  Length and a second hash of all payloads under one digest
    must agree, else the job fails.  ``<path>/records`` holds the exact headers
    of every record and the digest of its payload.  Of the records that share
    a payload of at least ``min_revisit_bytes``, the one with the largest
    page_id is a response and the others revisit it.

    A null html is an empty payload; a record without url has no target field;
    rows repeated with their page_id are all responses, and records without
    page_id revisit those with one.
    """
    payload = F.coalesce(column("html"), F.lit("")).cast("binary")
    rows = pages.select(column("page_id").alias("page_id"), column("url").alias("_url"), payload.alias("payload"))
    digest = F.unhex(F.sha2("payload", 256)).alias("sha256")
    check = F.struct(F.octet_length("payload").alias("bytes"), F.xxhash64("payload").alias("hash"))
    one = F.when(F.min("_check") == F.max("_check"), F.first("payload")).otherwise(
        F.raise_error(F.lit("different payloads share a SHA-256 digest")).cast("binary"))
    (rows.select(digest, check.alias("_check"), "payload").groupBy("sha256").agg(one.alias("payload"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))

    described = rows.select("page_id", "_url", digest, F.octet_length("payload").alias("_bytes"),
                            sha1_base32(F.col("payload")).alias("_sha1"))
    firsts = described.groupBy("sha256").agg(F.max("page_id").alias("_first"))
    alone = F.col("page_id").eqNullSafe(F.col("_first")) | (F.col("_bytes") < min_revisit_bytes)
    (described.join(firsts, "sha256").withColumn("record_type", F.when(alone, "response").otherwise("revisit"))
     .select("page_id", _record_headers(crawled).alias("headers"), "sha256").write.parquet(f"{path}/records"))


def full_record(headers: Column, record_type: Column, payload: Column) -> Column:
    """The bytes of a record as they stand in a WARC file."""
    block = F.when(record_type == "revisit", F.lit("").cast("binary")).otherwise(payload)
    return F.concat(headers.cast("binary"), block, F.lit("\r\n\r\n").cast("binary"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: page_id, headers, record_type, refers_to, payload and record, its bytes in a WARC file.

    Records meet their payloads by address.  A revisit has no payload in its
    record; ``payload`` is then that of the response.  A payload that doesn't
    match its address, or headers that state another digest, fail the job.
    """
    intact = F.when(F.unhex(F.sha2("payload", 256)) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.lit("a payload does not match its address")).cast("binary"))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "sha256", intact.alias("payload"), sha1_base32(F.col("payload")).alias("_sha1"))
    found = spark.read.parquet(f"{path}/records").join(payloads, "sha256", "left")
    field = lambda pattern: F.regexp_extract("headers", pattern, 1)
    stated = field(r"\r\nWARC-Payload-Digest: sha1:(\w+)\r\n") == F.col("_sha1")
    headers = F.when(F.coalesce(stated, F.lit(False)), F.col("headers")).otherwise(
        F.raise_error(F.lit("a record and its payload do not belong together")))
    return found.withColumn("headers", headers).select(
        field(r"\r\nWARC-Record-ID: <urn:x-page:([^>]*)>\r\n").try_cast("long").alias("page_id"), "headers",
        field(r"^WARC/1\.1\r\nWARC-Type: (\w+)\r\n").alias("record_type"),
        field(r"\r\nWARC-Refers-To: <urn:x-page:(-?\d+)>\r\n").try_cast("long").alias("refers_to"), "payload").withColumn(
        "record", full_record(F.col("headers"), F.col("record_type"), F.col("payload")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, rebuild all records from the archive, and list them with the payloads that they hold or revisit."""
    path = new_run_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    begin = F.octet_length("headers") + 1
    block = F.substring("record", begin, F.octet_length("record") - begin - 3)
    payload = F.when(F.col("record_type") == "revisit", F.col("payload")).otherwise(block)
    return read_archive(spark, path).select(
        "page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), sha1_base32(payload).alias("payload_digest"),
        "record_type", "refers_to")
