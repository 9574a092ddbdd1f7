"""Web archives: one gzip member per record, written and read as splits.

Spark's text writer puts the members into files, so commits and retries are
Spark's own.  The reader looks for the gzip magic in each task's byte range; a
record belongs to the range that it starts in.  The magic can also occur
within compressed data, so a candidate counts only if it unpacks to a record
header, and a member that was cut is put together again, across ranges too.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
VISIBLE_DATE = "2026-01-01T00:00:00Z"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, " \
         "payload_digest string, payload binary"
_FRAGMENT = "path string, range long, fragment binary, head boolean"


def _member(record: bytes) -> bytes:
    """A gzip member whose last byte is 0, followed by an empty one where the
    record is so long that its size field ends in another byte."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    return member if member[-1] == 0 else member + _member(b"")


def _record(page_id, url, html: bytes, original, revisit: bool, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = head if revisit else head + html
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{original}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str = VISIBLE_DATE) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) below ``path``.

    A null html is empty.  Of rows with equal html of at least
    ``least_revisit_bytes`` bytes, that with the largest page_id is the
    response (each, if the row is repeated); the others refer to it.  Rows
    without a page_id refer to the largest there is, if any.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("html")) \
        .withColumn("digest", F.unhex(F.sha1("html")))
    copied = rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1 and original is not null")
    joined = rows.join(copied.drop("n"), "digest", "left").drop("digest")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                made = [_member(_record(page, url, html, original, original is not None and page != original, date))[:-1]
                        for page, url, html, original in zip(*(c.to_pylist() for c in batch.slice(i, 500).columns))]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    # The writer ends each value with the separator, here the member's own last byte.
    joined.mapInArrow(members, "value binary").select(F.col("value").cast("string")) \
        .write.option("lineSep", "\0").text(path)


def _parsed(data: bytes, payloads: bool) -> tuple:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")

    def page(name):
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    kind = fields["WARC-Type"]
    if kind == "revisit":
        size = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), size, digest,
            payload if payloads and kind != "revisit" else None)


class _Assembler:
    """Takes the pieces between two magics in order and gives whole records."""

    def __init__(self) -> None:
        self.raw, self.packer, self.text = [], None, b""

    def add(self, piece: bytes) -> bytes | None | bool:
        """The record that ``piece`` ends, None if more is needed, False if it belongs to no open member."""
        if self.packer is not None:
            try:
                return self._feed(piece)
            except zlib.error:
                self.packer = None  # the open member is damaged
        self.raw, self.packer, self.text = [], zlib.decompressobj(31), b""
        try:
            record = self._feed(piece)
        except zlib.error:
            record = False
        if record is False or not (record or self.text).startswith(b"WARC/"[:len(record or self.text) or 5]):
            self.packer = None
            return b"" if record == b"" else False
        return record

    def _feed(self, piece: bytes) -> bytes | None:
        self.raw.append(MAGIC + piece)
        self.text += self.packer.decompress(MAGIC + piece)
        if self.packer.eof:
            self.packer = None
            return self.text
        return None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives below ``path``; see RECORD for the columns.

    ``refers_to`` is the page that a revisit refers to.  ``payload`` is null
    for revisits, and for all if ``payloads`` is false.  File names must not
    end in .gz, which Spark would unpack whole.
    """
    pieces = spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path) \
        .select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")
    names = [c.split()[0] for c in f"{RECORD}, {_FRAGMENT}".split(", ")]
    schema = pa.schema([(n, pa.int64() if n in ("page_id", "refers_to", "payload_bytes", "range") else pa.binary()
                         if n in ("payload", "fragment") else pa.bool_() if n == "head" else pa.string()) for n in names])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, maker, rows = None, _Assembler(), []

        def cut():
            if maker.packer is not None:
                rows.append((None,) * 7 + (*place, b"".join(maker.raw), True))

        for batch in batches:
            for piece, file, start in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, start) != place:
                    cut()
                    place, maker = (file, start), _Assembler()
                if not piece:
                    continue
                record = maker.add(piece)
                if record:
                    rows.append(_parsed(record, payloads) + (None,) * 4)
                elif record is False:
                    rows.append((None,) * 7 + (*place, MAGIC + piece, False))
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
        if place:
            cut()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def stitched(fragments: pd.DataFrame) -> pd.DataFrame:
        made, maker = [], _Assembler()
        # Within a range, what belongs to the member before it comes first, the cut one last.
        for piece in fragments.sort_values(["range", "head"], kind="stable")["fragment"]:
            if record := maker.add(bytes(piece)[3:]):
                made.append(_parsed(record, payloads))
        return pd.DataFrame(made, columns=names[:7])

    found = pieces.mapInArrow(records, f"{RECORD}, {_FRAGMENT}").persist(StorageLevel.DISK_ONLY)
    whole = found.where("fragment is null").select(*names[:7])
    return whole.unionByName(found.where("fragment is not null").groupBy("path").applyInPandas(stitched, RECORD))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, and report each record as it reads back."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
