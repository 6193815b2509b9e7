"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own so that it can
be read alone.  A page whose payload another page already holds becomes a
revisit record.  The index lists every record under its URL with the host
reversed, sorted, in compressed blocks; a sparse directory names the first
key of each block.  A look-up searches the directory, reads one block or few,
and then reads the records themselves by their byte ranges.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import run_folder

#: Payloads of fewer bytes are always written in full.
LEAST_SHARED_BYTES = 100

#: Size after which a new archive is begun, and index entries of one block.
ARCHIVE_BYTES = 256_000_000
BLOCK_ENTRIES = 3000

#: Bytes of archives that one task reads back.
READ_BYTES = 16_000_000

ENTRIES_SCHEMA = "key string, file string, offset long, size long"
DIRECTORY_SCHEMA = "first_key string, file string, offset long, size long"
RECORDS_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The URL without scheme, its host reversed: ``com,example,www)/path?query``; null gives ``)/``."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # a malformed host: keep the text as a path
        return ")/" + quote(url, safe="/?=&%:")
    path = quote(parts.path or "/", safe="/%:") + ("?" + quote(parts.query, safe="/?=&%:") if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path


def target_uri(url: str | None) -> str:
    """The URL as records state it."""
    return quote(url or "about:blank", safe=":/?#[]@!$&()*+,;=%~")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; with ``refers_to`` a revisit without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {target_uri(url)}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of one compressed record; a response's size and digest are taken from its payload."""
    head, body = gzip.decompress(data).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: None if (found := fields[name][10:-1]) == "None" else int(found)
    out = {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"], "payload": payload}
    if fields["WARC-Type"] == "revisit":
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
        return out | {"payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"][7:], "refers_to": page("WARC-Refers-To")}
    return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "refers_to": None}


class _Parts:
    """Files of one task attempt in a shared folder; a new one begins after ``limit`` bytes."""

    def __init__(self, folder: str, ending: str, limit: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.root, recursive=True)
        self.ending, self.limit, self.out, self.at = ending, limit, None, 0

    def write(self, data: bytes) -> tuple[str, int, int]:
        """Append ``data``; returns file, offset and size."""
        if self.out is None or self.at >= self.limit:
            self.close()
            self.file, self.at = uuid.uuid4().hex + self.ending, 0
            self.out = self.store.open_output_stream(f"{self.root}/{self.file}", compression=None)
        self.out.write(data)
        self.at += len(data)
        return self.file, self.at - len(data), len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def _read_ranges(folder: str, rows: Iterator[tuple[str, int, int]]) -> Iterator[bytes]:
    """The bytes at (file, offset, size), keeping the last file open."""
    store, root = fs.FileSystem.from_uri(folder)
    name, source = None, None
    for file, offset, size in rows:
        if file != name:
            name, source = file, store.open_input_file(f"{root}/{file}")
        yield source.read_at(size, offset)


def _rows(batches: Iterator[pa.RecordBatch], size: int = 200) -> Iterator[list[tuple]]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield list(zip(*(c.to_pylist() for c in batch.slice(start, size).columns)))


def write_archives(pages: DataFrame, folder: str, least_shared_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write a record per page under ``folder``, and the index of all records.

    The payload is the ``html`` in UTF-8, null counting as empty.  Of equal
    payloads of at least ``least_shared_bytes`` the page with the smallest
    ``page_id`` is written in full, as are rows that repeat its id; the others
    refer to it.  Files of failed task attempts stay behind unlisted.  An
    empty table gives an empty index.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    with_digest = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    shared = (
        with_digest.where(F.octet_length("html") >= least_shared_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _Parts(f"{folder}/archives", ".warc.gz", ARCHIVE_BYTES)
        for rows in _rows(batches):
            places = [parts.write(record(page, url, text.encode(), digest, first, date)) for page, url, text, digest, first in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([url_key(r[1]) for r in rows]), *map(pa.array, zip(*places))], names=["key", "file", "offset", "size"]
            )
        parts.close()

    def write_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _Parts(f"{folder}/index", ".idx", ARCHIVE_BYTES)
        for rows in _rows(batches, BLOCK_ENTRIES):
            place = parts.write(zlib.compress("\n".join(map(json.dumps, rows)).encode()))
            yield pa.RecordBatch.from_pydict(dict(zip(["first_key", "file", "offset", "size"], ([x] for x in (rows[0][0], *place)))))
        parts.close()

    (
        with_digest.join(shared, "digest", "left")
        .select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
        .mapInArrow(write_records, ENTRIES_SCHEMA)
        .write.parquet(f"{folder}/entries")
    )
    (
        spark.read.schema(ENTRIES_SCHEMA).parquet(f"{folder}/entries")
        .repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
        .mapInArrow(write_index, DIRECTORY_SCHEMA)
        .write.parquet(f"{folder}/directory")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record back through the index: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Entries are sorted by their place first, so each archive is read from front to back.
    """

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in _read_ranges(f"{folder}/index", (row for rows in _rows(batches) for row in rows)):
            entries = [json.loads(line) for line in zlib.decompress(data).decode().split("\n")]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*entries))), names=["key", "file", "offset", "size"])

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for rows in _rows(batches):
            found = list(map(parse_record, _read_ranges(f"{folder}/archives", iter(rows))))
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names=names)

    # the rows are small, but each stands for many bytes to read
    directory = spark.read.schema(DIRECTORY_SCHEMA).parquet(f"{folder}/directory").select("file", "offset", "size")
    tasks = lambda places: 1 + (places.agg(F.sum("size")).first()[0] or 0) // READ_BYTES
    return (
        directory.repartition(tasks(directory), "file", "offset")
        .mapInArrow(read_blocks, ENTRIES_SCHEMA)
        .select("file", "offset", "size")
        .repartitionByRange(tasks(spark.read.schema(ENTRIES_SCHEMA).parquet(f"{folder}/entries")), "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_records, RECORDS_SCHEMA)
    )


class CaptureIndex:
    """Look-ups of single URLs.  Holds the directory, one short row per few thousand records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        rows = spark.read.schema(DIRECTORY_SCHEMA).parquet(f"{folder}/directory").orderBy("first_key", "file", "offset").toArrow()
        self.blocks = list(zip(*(rows[c].to_pylist() for c in ("file", "offset", "size"))))
        self.keys = rows["first_key"].to_pylist()

    def captures(self, url: str) -> list[dict]:
        """All records of exactly this URL, as ``parse_record`` gives them; a key can stand for several URLs."""
        key = url_key(url)
        # entries of the key may begin in the block before the first that starts with it
        blocks = self.blocks[max(0, bisect.bisect_left(self.keys, key) - 1) : bisect.bisect_right(self.keys, key)]
        entries = [json.loads(line) for b in _read_ranges(f"{self.folder}/index", iter(blocks)) for line in zlib.decompress(b).decode().split("\n")]
        found = map(parse_record, _read_ranges(f"{self.folder}/archives", (tuple(e[1:]) for e in entries if e[0] == key)))
        return [r for r in found if r["url"] == target_uri(url)]


def page_archives(spark: SparkSession, source: str) -> DataFrame:
    """Write the ``pages`` table under ``source`` as web archives and read them back."""
    folder = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{source}/pages.parquet"), folder)
    return read_archives(spark, folder)
