"""A content-addressed archive of WARC records.

``payloads`` holds each distinct payload once, under its SHA-256 digest. ``records`` holds
the exact header of every record with the digest of its payload. A join gives back the
original records, revisits included, and checks each payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import landed
from chargewatch.session import work_dir
from chargewatch.sources.tables import read_table

#: Records with equal payloads of at least so many bytes are stored as revisits of one of them.
LEAST_BYTES = 0
#: Used where the crawl time of a page isn't known.
NO_DATE = "1970-01-01T00:00:00Z"

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest as base32 text: each 10 of its 40 hex digits are 8 characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _CONV32, BASE32)


def _line(name: str, value: Column | str) -> Column:
    value = F.lit(value) if isinstance(value, str) else F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), "[\r\n]+", " ")
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Store one record for each row of ``pages`` (page_id, url, html) under ``path``.

    The payload is the html in UTF-8, empty for null. Of the records with equal payloads,
    that with the largest page_id is the response and the others revisit it. A page without
    an id refers to others, but none to it; repeated rows give repeated records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_key", F.unhex(F.sha2("payload", 256)))
    rows.groupBy("payload_key").agg(F.first("payload").alias("payload")).write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/payloads")

    heads = rows.select("page_id", "url", "payload_key", F.length("payload").alias("bytes"), sha1_base32(F.col("payload")).alias("digest"))
    shared = heads.where(F.col("bytes") >= least_bytes).groupBy("payload_key").agg(F.max("page_id").alias("response_id"))
    # stored, so that Spark can split the join where very many pages share a payload
    shared = landed(shared, "shared_payloads")
    heads = heads.join(shared, "payload_key", "left")
    revisit = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    name = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", name(F.col("page_id"))), _line("WARC-Date", NO_DATE), _line("WARC-Target-URI", F.col("url")),
        F.when(revisit, _line("WARC-Refers-To", name(F.col("response_id")))).otherwise(""),
        F.when(revisit, _line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")).otherwise(""),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("Content-Type", "text/html; charset=utf-8"), _line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))), F.lit("\r\n"))
    heads.select("payload_key", header.alias("header")).write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: its exact header, the header's fields, and the payload that it had.

    Sizes and digests are taken from the payloads themselves. A payload that doesn't match
    its key ends the read with an error.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.unhex(F.sha2("payload", 256)) == F.col("payload_key"), sha1_base32(F.col("payload")))
    stored = stored.select("payload_key", "payload", F.length("payload").cast("long").alias("payload_bytes"),
                           F.coalesce(sound, F.raise_error(F.lit("a stored payload doesn't match its digest"))).alias("payload_digest"))
    field = lambda name, value: F.regexp_extract("header", f"\r\n{name}: {value}\r\n", 1)
    number = lambda name: field(name, "<urn:page:([^>]*)>").try_cast("long")
    records = spark.read.parquet(f"{path}/records").select(
        "payload_key", "header", number("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI", "([^\r]*)").alias("url"),
        field("WARC-Type", "([a-z]+)").alias("record_type"), number("WARC-Refers-To").alias("refers_to"))
    return records.join(stored, "payload_key")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records of ``read_archive`` as gzipped WARC files, revisits without their payload."""
    body = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    whole = F.concat(F.col("header").cast("binary"), body).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    path = work_dir(spark, "web_archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
