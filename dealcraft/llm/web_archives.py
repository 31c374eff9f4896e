"""Write pages as WARC records in ZIP-packaged archives, and read such archives by range.

An archive holds the records, each compressed on its own, in ``archive/data.warc.gz`` and
an index of them in ``indexes/index.cdxj``, both stored in the ZIP file as they are.  A
page whose content another record has already is written as a revisit without content.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.llm import archive_zip
from dealcraft.llm.storage import stored
from dealcraft.session import scratch_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 8 << 20
_NO_ID = 1 << 127
_DATE = "2000-01-01T00:00:00Z"  # pages carry no time of capture


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, also of one like ``file:/folder``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _record_id(page_id: int | None) -> str:
    return uuid.UUID(int=_NO_ID if page_id is None else page_id & (1 << 64) - 1).urn


def _page_id(record_id: str) -> int | None:
    value = uuid.UUID(record_id.strip("<>")).int
    return None if value == _NO_ID else value - (1 << 64) * (value >> 63)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which keeps the HTTP header only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    target = "".join(c for c in url or "urn:unknown" if c > " ")
    fields = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_record_id(page_id)}>",
              f"WARC-Date: {_DATE}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        fields += [f"WARC-Refers-To: <{_record_id(refers_to)}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(fields) + "\r\n\r\n").encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    def fields(head: bytes) -> dict[str, str]:
        return {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``; returns their paths as ``archive``.

    Of pages with equal content of at least ``min_shared_bytes`` bytes, the one with the
    smallest number keeps it.  Null content is empty.  Only archives of tasks that ended
    are in the result, so a repeated task leaves no double record.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = (pages.where(F.octet_length("payload") >= min_shared_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(0, batch.num_rows, 64) for row in batch.slice(k, 64).to_pylist())
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            system, place = _open(path)
            system.create_dir(place.rpartition("/")[0])
            with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                index, offset = [], 0
                with archive.open(RECORDS, "w", force_zip64=True) as data:
                    while row is not None and offset < ARCHIVE_BYTES:
                        refers_to = row["first"] if row["first"] != row["page_id"] else None
                        record = gzip.compress(warc_record(row["page_id"], row["url"], row["payload"], row["digest"], refers_to), 6, mtime=0)
                        data.write(record)
                        index.append(json.dumps({"url": row["url"], "digest": f"sha256:{row['digest']}", "offset": offset,
                                                 "length": len(record), "filename": "data.warc.gz"}))
                        offset += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])

    return stored(pages.join(first, "digest", "left").select("page_id", "url", "payload", "digest", "first")
                  .mapInArrow(write, "archive string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives named by the column ``archive``, in the order of their index.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page whose content a
    revisit repeats), ``payload_bytes`` and ``payload_digest`` of the full content, and
    ``payload``, null for a revisit.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def records(path: str) -> Iterator[tuple]:
        system, place = _open(path)
        with system.open_input_file(place) as source:
            held = {m.name: m for m in archive_zip.members(source, source.size())}
            start = archive_zip.stored_start(source, held[INDEX])
            source.seek(start)
            index = [json.loads(line) for line in source.read(held[INDEX].size).decode().split("\n") if line]
            base = archive_zip.stored_start(source, held[RECORDS])
            low = 0
            while low < len(index):  # neighbouring records in one read
                high, begin = low + 1, index[low]["offset"]
                while high < len(index) and index[high]["offset"] + index[high]["length"] - begin <= READ_BYTES:
                    high += 1
                source.seek(base + begin)
                data = source.read(index[high - 1]["offset"] + index[high - 1]["length"] - begin)
                for entry in index[low:high]:
                    at = entry["offset"] - begin
                    warc, http, payload = parse_record(gzip.decompress(data[at:at + entry["length"]]))
                    page = _page_id(warc["warc-record-id"])
                    if warc["warc-type"] == "revisit":
                        yield (page, entry["url"], "revisit", _page_id(warc["warc-refers-to"]), int(http["content-length"]),
                               warc["warc-payload-digest"].partition(":")[2], None)
                    else:
                        yield page, entry["url"], "response", None, len(payload), hashlib.sha256(payload).hexdigest(), payload
                low = high

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                for row in records(path):
                    rows.append(row)
                    size += row[4]
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.repartition(max(archives.count(), 1)).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored page and list the records as they are read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_archives(pages, scratch_path(spark, "web-archives"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
