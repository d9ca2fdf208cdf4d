"""Archives give back every page, store equal payloads once, and honour filters."""

import base64
import hashlib

from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from roadrisk.session import run_folder
from roadrisk.llm.warc import WarcReader, archived_pages, read_warc, with_copies, write_warc

PAGES = [(1, "http://a.example/x y\r\nz", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, None, "same"),
         (5, "u", "same"), (3, "v", "same"), (None, "w", "same"), (7, "e", None), (8, "f", ""),
         (9, "long", "x" * 300_000), (9, "long", "x" * 300_000), (None, "n", "alone"),
         (None, "n", "alone"), (10, "after", "z")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_and_filters(spark):
    path = run_folder(spark, "test-archive")
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").coalesce(2)
    write_warc(pages, path)
    rows = read_warc(spark, path).collect()
    assert len(rows) == len(PAGES)
    payloads = {r.record_id: r.payload for r in rows if r.record_type == "response"}
    assert sorted(r.payload for r in rows if r.record_type == "response") == sorted(
        [PAGES[0][2], "same", "", "x" * 300_000, "x" * 300_000, "alone", "alone", "z"])
    for r in rows:
        full = payloads[r.refers_to or r.record_id]
        assert r.payload_digest == "sha1:" + digest(full)
        assert r.payload_bytes == len(full.encode())
    assert {r.refers_to for r in rows if r.record_type == "revisit"} == {
        "<urn:page:5>", "<urn:page:8>"}
    one = read_warc(spark, path).where("record_type = 'response' and record_id = '<urn:page:10>'")
    assert [r.payload for r in one.collect()] == ["z"]
    reader = WarcReader(path, ["record_type"])
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit")])) == []
    assert [r for p in reader.partitions() for r in reader.read(p)] == [("revisit",)] * 4


def test_pages(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet").collect()
    largest = {}
    for p in pages:
        largest[p.html] = max(largest.get(p.html, -1), p.page_id)
    want = {(p.page_id, len(p.html.encode()), digest(p.html),
             "response" if largest[p.html] == p.page_id else "revisit",
             None if largest[p.html] == p.page_id else largest[p.html]) for p in pages}
    assert {tuple(r) for r in archived_pages(spark, sf_small).collect()} == want


def test_copies_are_found_whatever_the_size_of_the_bitmap(spark):
    rows = spark.range(1000).selectExpr("id AS page_id", "sha1(string(id % 990)) AS digest")
    copied = rows.groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias(
        "n")).where("n > 1").drop("n")
    want = rows.join(copied, "digest", "left").select("page_id", "digest", "largest")
    for bits in (1 << 26, 64, 1):  # with one bit, every row has to be looked up
        got = with_copies(rows, copied, bits).select(want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
