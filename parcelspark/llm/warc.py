"""WARC archives of web pages, with a two-level index of their captures.

``write_archives`` writes one archive for each task, a gzip member for each record;
a payload seen before becomes a revisit record without body. ``build_index`` sorts
the captures by url key (host reversed, so a domain's pages stand together) into
compressed blocks, and keeps of each block only its first key and place: the
directory. Blocks grow with the number of captures, so the directory has at most
``DIRECTORY_BLOCKS`` entries for any input and fits every task. A look-up searches
the directory by halving, reads the blocks that may have the key, and then the record's own bytes.

Archives and blocks lie in the shared work folder and are written through Arrow's
file systems. A task that runs again writes files under new names, and the index
lists only those of the task that ended well.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.tables import new_folder, open_folder, written
from parcelspark.sources.tables import read_table

BLOCK_CAPTURES = 1000
DIRECTORY_BLOCKS = 20_000
KEY_CHARS = 200

CAPTURE = "key string, page_id bigint, file string, at bigint, size bigint"


def url_key(url: str | None, page_id: int | None) -> str:
    """Sort key of a capture: host labels reversed, then the path; the page's id tells captures of one url apart."""
    try:
        parts = urlsplit(url or "")
        host, rest = parts.netloc.lower(), f"{parts.path}?{parts.query}"
    except ValueError:
        host, rest = "", url or ""
    return f"{','.join(reversed(host.split('.')))}){rest}"[:KEY_CHARS] + f" {page_id}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(url: str | None, page_id: int | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One gzip member. A revisit keeps the HTTP header, with the full payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = "".join((url or "").splitlines())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {target}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def read_record(member: bytes) -> dict:
    """Headers of a record under their names, with the HTTP header's under ``http`` and the ``payload``."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    headers["http"] = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    headers["payload"] = payload
    return headers


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write each row of ``pages`` as a WARC record below ``folder``; returns the captures
    (``CAPTURE``), which are written once and so name each archive that counts.

    Of records with equal payloads the one with the smallest id holds the payload,
    the others refer to it. A null payload is empty. Of repeated rows with the
    smallest id each holds it. Rows without an id refer to others, but are never
    referred to.
    """
    page = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    page = page.withColumn("digest", F.unhex(F.sha1("payload")))
    copied = page.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "first")
    marked = page.join(written(copied, "copied-payloads"), "digest", "left")
    refers_to = F.when(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = marked.select("page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), F.octet_length("payload").alias("size"), "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            if out is None:
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            captures = []
            for page_id, url, payload, size, digest, first in zip(*(c for c in batch.columns)):
                page_id, url = page_id.as_py(), url.as_py()
                member = warc_record(url, page_id, (payload.as_py() or "").encode(), size.as_py(), base64.b32encode(digest.as_py()).decode(), first.as_py())
                out.write(member)
                captures.append((url_key(url, page_id), page_id, name, at, len(member)))
                at += len(member)
            if captures:
                yield captures_batch(captures)
        if out is not None:
            out.close()

    return written(rows.mapInArrow(write, CAPTURE), "captures")


def captures_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["key", "page_id", "file", "at", "size"])


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted blocks below ``folder``; returns the directory (key, file, at, size), one row for each block."""
    in_block = max(BLOCK_CAPTURES, math.ceil(2 * captures.count() / DIRECTORY_BLOCKS))
    parts = max(1, min(int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")), DIRECTORY_BLOCKS // 2))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, at, held = f"{uuid.uuid4().hex}.cdx.gz", 0, []
        out = None

        def block(rows: list[dict]) -> pa.RecordBatch:
            nonlocal at
            data = gzip.compress("\n".join(json.dumps(r) for r in rows).encode(), mtime=0)
            out.write(data)
            at += len(data)
            return captures_batch([(rows[0]["key"], None, name, at - len(data), len(data))])

        for batch in batches:
            if out is None:
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            held += batch.to_pylist()
            while len(held) >= in_block:
                yield block(held[:in_block])
                held = held[in_block:]
        if held:
            yield block(held)
        if out is not None:
            out.close()

    ordered = captures.repartitionByRange(parts, "key").sortWithinPartitions("key")
    return written(ordered.mapInArrow(write, CAPTURE), "capture-directory").select("key", "file", "at", "size")


def fetch(wanted: DataFrame, directory: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The records of ``wanted`` (id, url) as read from the archives: ``(page_id, record_type,
    payload_bytes, payload_digest, refers_to, payload)``. What has no capture gives no row."""
    blocks = sorted((r["key"], r["file"], r["at"], r["size"]) for r in directory.collect())
    first_keys = [b[0] for b in blocks]
    index = wanted.sparkSession.sparkContext.broadcast((first_keys, blocks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        keys, places = index.value
        files: dict[str, pa.NativeFile] = {}
        block_at, block = -1, {}

        def read_range(name: str, at: int, size: int) -> bytes:
            if name not in files:
                if len(files) > 100:
                    files.pop(next(iter(files))).close()
                files[name] = system.open_input_file(f"{path}/{name}")
            return files[name].read_at(size, at)

        for batch in batches:
            captures = []
            for key in batch.column("key").to_pylist():
                # Captures of one key may begin in the block before those that start with it.
                for i in range(max(bisect_left(keys, key) - 1, 0), bisect_right(keys, key)):
                    if i != block_at:
                        lines = gzip.decompress(read_range(*places[i][1:])).decode().split("\n")
                        block_at, block = i, {}
                        for row in map(json.loads, lines):
                            block.setdefault(row["key"], []).append(row)
                    captures += block.get(key, ())
            captures.sort(key=lambda r: (r["file"], r["at"]))
            for i in range(0, len(captures), 256):
                rows = []
                for c in captures[i : i + 256]:
                    r = read_record(read_range(c["file"], c["at"], c["size"]))
                    first = r.get("WARC-Refers-To")
                    digest = r["WARC-Payload-Digest"].removeprefix("sha1:")
                    if first is None and payload_digest(r["payload"]) != digest:
                        raise ValueError(f"damaged record at {c['file']}:{c['at']}")
                    rows.append((c["page_id"], r["WARC-Type"], int(r["http"]["Content-Length"]), digest, first and int(first[len("<urn:page:") : -1]), r["payload"]))
                types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])
        for file in files.values():
            file.close()

    columns = "page_id bigint, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
    @F.arrow_udf("string")
    def key_of(urls: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array([url_key(url.as_py(), page_id.as_py()) for url, page_id in zip(urls, ids)], pa.string())

    # Repeated rows are one look-up, which finds all their captures. In the order of the index
    # each of its blocks is read about once. Keys are small, the records behind them aren't, so
    # the number of tasks doesn't follow the bytes here.
    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = written(wanted.select(key_of(F.col(url_col), F.col(id_col)).alias("key")).distinct(), "wanted-keys")
    return keys.repartitionByRange(parts, "key").sortWithinPartitions("key").mapInArrow(read, columns)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched page as read back from the archives written of them."""
    pages, folder = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]), new_folder(spark, "warc")
    directory = build_index(write_archives(pages, folder), folder)
    return fetch(pages, directory, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
