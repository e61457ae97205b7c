"""The archive must give back what was stored, on small made-up pages."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

import pytest

from chargewatch.llm import warc

PAGES = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c\r\nX: y", None), (4, "http://d", ""), (5, "http://e", "once\r\n\r\nWARC/1.1"), (None, None, "once\r\n\r\nWARC/1.1")]


def test_records_round_trip(spark, scratch_dir):
    path = f"{scratch_dir}/archive"
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    rows = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("revisit", 5)}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), rows[page_id]
        assert bytes(row.payload) == payload and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()

    files = f"{scratch_dir}/files"
    warc.write_warc_files(warc.read_archive(spark, path).where("page_id = 5").coalesce(1), files)
    raw = b"".join(gzip.open(f).read() for f in glob.glob(f"{files}/part-*"))
    head, _, rest = raw.partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\n") and b"Content-Length: 16" in head and rest == PAGES[4][2].encode() + b"\r\n\r\n"


def test_small_payloads_are_all_responses(spark, scratch_dir):
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), scratch_dir, least_bytes=10)
    kinds = {r.page_id: r.record_type for r in warc.read_archive(spark, scratch_dir).collect()}
    assert kinds == {1: "response", 2: "response", 3: "response", 4: "response", 5: "response", None: "revisit"}


def test_damaged_payload_is_found(spark, scratch_dir):
    warc.write_archive(spark.createDataFrame(PAGES[:1], "page_id long, url string, html string"), scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/payloads").selectExpr("payload_key", "cast('other' as binary) payload").collect()
    spark.createDataFrame(stored, "payload_key binary, payload binary").write.mode("overwrite").parquet(f"{scratch_dir}/payloads")
    with pytest.raises(Exception, match="doesn't match its digest"):
        warc.read_archive(spark, scratch_dir).collect()
