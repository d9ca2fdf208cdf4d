"""Web archives (WARC): written by Spark's text writer, read by a Python data source.

Pages with equal payloads are stored once: one record holds the payload, the others are revisits
that name it. The reader plans one task per group of archive files, evaluates filters on headers
before it looks at a record's block, and passes over payloads that nobody asked for.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull)
from pyspark.sql.types import StructType

from roadrisk.llm.storage import stored
from roadrisk.session import run_folder
from roadrisk.sources.tables import read_table

END = "\r\n\r\n"  # ends a header block, and a record
ID = "urn:page:"
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID",
           "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
           "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes bigint")
GROUP_BYTES = 128 << 20  # small archives are read together up to about this size
MARK_BITS = 1 << 26  # size of the bitmap (8 MB) that finds pages which may have copies


def base32_sha1(text: Column) -> Column:
    """The SHA-1 digest of a string's UTF-8 bytes in upper-case base32."""
    digits = F.sha1(text.cast("binary"))
    parts = (F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_copies(rows: DataFrame, copied: DataFrame, bits: int = MARK_BITS) -> DataFrame:
    """``rows`` with the columns that ``copied`` has for their ``digest``, null where it has none.

    A bitmap of fixed size marks the digests in ``copied``. Only marked rows are shuffled with their
    payloads; all others can't have a match.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(bits))
    bit = F.bitmap_bit_position(place)
    marks = copied.groupBy(F.bitmap_bucket_number(place).alias("__bucket")).agg(
        F.bitmap_construct_agg(bit).alias("__marks"))
    byte = F.conv(F.hex(F.substring("__marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    marked = F.coalesce(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1, F.lit(False))
    checked = rows.withColumn("__bucket", F.bitmap_bucket_number(place)).join(
        F.broadcast(marks), "__bucket", "left").withColumn("__marked", marked)
    found = checked.where("__marked").select(rows.columns).join(copied, "digest", "left")
    return found.unionByName(checked.where("NOT __marked").select(rows.columns),
                             allowMissingColumns=True)


def write_warc(pages: DataFrame, path: str, fetched: str | None = None) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into the new folder ``path``.

    Of pages with equal payloads, those with the largest ``page_id`` are ``response`` records and
    the others ``revisit`` records; a payload that only pages without an id have is a response each
    time. A null html is an empty payload. ``fetched`` is the records' date (default: now).
    """
    fetched = fetched or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
                        .alias("url"), html.alias("html"), base32_sha1(html).alias("digest"))
    copied = stored(rows.groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias(
        "n")).where("n > 1").drop("n"), "copied-pages")
    rows = with_copies(rows, copied)
    again = F.col("largest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("largest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.octet_length("html"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{ID}"), page, F.lit(f">\r\nWARC-Date: {fetched}"),
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-"
                  f"digest\r\nWARC-Refers-To: <{ID}"), F.col("largest").cast("string"),
            F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


@dataclass
class WarcFiles(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``: one row per record of all archives in a folder.

    With a ``payload`` column in the given schema, a record's payload is read and decoded as UTF-8;
    without it, payloads are passed over. ``payload_bytes`` is the length of the full payload, for
    revisits too.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.fieldNames())


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality filters on headers; all others stay with Spark."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In | IsNotNull) else None
            if name not in HEADERS or isinstance(f, IsNotNull):
                yield f
                continue
            values = set(f.value) if isinstance(f, In) else {f.value}
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> Sequence[InputPartition]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(self.path)
        groups, held = [[]], 0
        for info in store.get_file_info(fs.FileSelector(folder)):
            if info.is_file and info.size and not info.base_name.startswith(("_", ".")):
                if groups[-1] and held + info.size > GROUP_BYTES:
                    groups.append([])
                    held = 0
                groups[-1].append(info.path)
                held += info.size
        return [WarcFiles(g) for g in groups]

    def read(self, partition: WarcFiles) -> Iterator[tuple]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                yield from self._records(raw)

    def _records(self, file) -> Iterator[tuple]:
        scan = _Scan(file)
        while (first := scan.line()) is not None:
            if not first.startswith(b"WARC/"):
                raise ValueError(f"no WARC record at byte {scan.at}")
            header = scan.fields()
            end = scan.at + int(header["content-length"])
            row = {k: header.get(v.lower()) for k, v in HEADERS.items()}
            if all(row[k] in values for k, values in self.wanted.items()):
                scan.line()  # the HTTP status
                http = scan.fields()
                row["payload_bytes"] = int(http.get("content-length", end - scan.at))
                if "payload" in self.columns:
                    row["payload"] = scan.take(end - scan.at).decode("utf-8", "replace")
                yield tuple(row[c] for c in self.columns)
            scan.skip_to(end + len(END))


class _Scan:
    """Lines and byte ranges of a file, read in blocks; skipped ranges aren't read."""

    def __init__(self, file, block: int = 1 << 16):
        self.file, self.block = file, block
        self.start, self.buffer, self.at = 0, b"", 0

    def _more(self, size: int) -> bool:
        new = self.file.read(size)
        self.buffer, self.start = self.buffer[self.at - self.start:] + new, self.at
        return bool(new)

    def line(self) -> bytes | None:
        while (end := self.buffer.find(b"\r\n", self.at - self.start)) < 0:
            if not self._more(self.block):
                return None
        found = self.buffer[self.at - self.start:end]
        self.at = self.start + end + 2
        return found

    def fields(self) -> dict[str, str]:
        """Header fields up to the blank line, by name in lower case."""
        found = {}
        while line := self.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    def take(self, size: int) -> bytes:
        missing = size - (self.start + len(self.buffer) - self.at)
        if missing > 0:
            self._more(missing + self.block)
        found = self.buffer[self.at - self.start:][:size]
        self.at += size
        return found

    def skip_to(self, at: int) -> None:
        self.at = at
        if at > self.start + len(self.buffer):
            self.file.seek(at)
            self.start, self.buffer = at, b""


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives in ``path``; turns on filter push-down to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    schema = SCHEMA + (", payload string" if payload else "")
    return spark.read.format("warc").schema(schema).load(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the archive's records with their payloads' size and digest."""
    path = run_folder(spark, "archive")
    write_warc(read_table(spark, tables_dir, "pages"), path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, rf"^<{ID}(-?\d+)>$", 1).try_cast("bigint")

    records = read_warc(spark, path).where(F.col("record_type").isin("response", "revisit"))
    # Figures come from the payload itself. A revisit has none: its header describes the one that it
    # refers to.
    own = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(own, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast(
            "bigint").alias("payload_bytes"),
        F.when(own, base32_sha1(F.col("payload"))).otherwise(
            F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
