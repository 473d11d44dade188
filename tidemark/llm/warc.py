"""Write pages as WARC archives and read archives back in parallel.

Every record is a gzip member of its own, as the format asks.  The reader cuts
archives into byte ranges.  A task looks for the gzip magic in its range, takes
a place for a member only if it decodes to a WARC header, and reads each record
that starts inside its range to the end, so every record has one reader.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import saved, table
from tidemark.session import work_path

MIN_SHARED_BYTES = 100
SPLIT_BYTES = 16 << 20
_MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 15
_BUFFER = 1 << 20
_BATCH_BYTES = 8 << 20


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file, also by the names that only Hadoop's file systems use."""
    scheme, _, rest = uri.partition(":")
    if scheme in ("s3a", "s3n"):
        uri = f"s3:{rest}"
    elif scheme == "dbfs":  # mounted on every machine of such a cluster
        uri = f"file:///dbfs/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(uri)


def _record_id(page_id, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _record(date: str, page_id, url, payload: bytes, digest: str, refers_to, is_revisit: bool) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if is_revisit else http + payload
    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", _record_id(page_id, digest)),
              ("WARC-Date", date), ("WARC-Target-URI", "".join((url or "").split())), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if is_revisit:
        fields[2:2] = [("WARC-Refers-To", _record_id(refers_to, digest)),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, captured: dt.datetime | None = None) -> DataFrame:
    """Write (page_id, url, html) rows to archives under ``folder``; returns (path, size) of each.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest
    id holds the payload, and the others refer to it.  A NULL html is an empty
    payload.  Rows that repeat the smallest id all hold it; a page without an id
    refers to one with an id, if any.  Only archives in the returned table count:
    a failed attempt can leave a partial file beside them.  A record is named by
    its page id and digest, so only rows equal in both share a name.  All carry
    the time ``captured``, which has a time zone; now, if not given.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = saved(rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
                   .select("digest", "first"), "shared-payloads")
    is_revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "first", is_revisit.alias("revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        name, out, size = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz", None, 0
        for batch in batches:
            for row in zip(*batch.columns):
                record = _record(date, *(x.as_py() for x in row))
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record)
                size += len(record)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return saved(rows.mapInArrow(run, "path string, size bigint"), "archives")


def _members(file, start: int, end: int) -> Iterator[tuple[int, bytearray]]:
    """(offset, content) of the WARC members that start in ``start`` to ``end``."""
    at, base, held = start, start, b""

    def piece(place: int, least: int = 1) -> bytes:
        """Bytes from ``place`` on, ``least`` of them if the file has so many; what is held is not read again."""
        nonlocal base, held
        if not base <= place <= base + len(held) - least:
            file.seek(place)
            base, held = place, file.read(_BUFFER)
        return held[place - base:place - base + _STEP]

    while at < end:
        data = piece(at, len(_MAGIC))
        found = data.find(_MAGIC)
        if found != 0:
            at += found if found > 0 else max(1, len(data) - len(_MAGIC) + 1)
            continue
        unpack, content, read = zlib.decompressobj(wbits=31), bytearray(), 0
        try:
            while data and not unpack.eof and content[:6] == b"WARC/1"[:len(content)]:
                content += unpack.decompress(data)
                read += len(data)
                if not unpack.eof:
                    data = piece(at + read)
        except zlib.error:
            pass
        if unpack.eof and content.startswith(b"WARC/1"):
            yield at, content
            at += read - len(unpack.unused_data)
        else:  # the magic by chance, or a damaged record: look on behind it
            at += 1


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """(path, size) rows as one row per record: its place, headers and payload (behind the HTTP headers)."""
    splits = archives.where("size > 0").select("path", "size", F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias("start"))
    schema = "path string, offset bigint, headers map<string, string>, payload binary"
    arrow = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = _file_system(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for offset, content in _members(file, start, min(start + split_bytes, size)):
                        head, _, block = content.partition(b"\r\n\r\n")
                        headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
                        block = block[:int(headers.get("Content-Length", len(block)))]
                        if headers.get("Content-Type", "").startswith("application/http"):
                            http, _, block = block.partition(b"\r\n\r\n")
                            headers |= {f"HTTP {k}": v for k, _, v in (x.partition(": ") for x in http.decode("latin-1").split("\r\n")[1:])}
                        rows.append({"path": path, "offset": offset, "headers": list(headers.items()), "payload": block})
                        held += len(block)
                        if held >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    n = archives.agg(F.sum(F.ceil(F.col("size") / split_bytes))).first()[0] or 1
    return splits.repartition(int(n), "path", "start").mapInArrow(run, schema)


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table, read the archives back, and return what each record says about its page."""
    archives = write_archives(table(spark, data_dir, "pages"), _uri(work_path(spark, "warc")))
    records = read_archives(archives)
    header = lambda name: F.col("headers")[name]
    page = lambda name: F.regexp_extract(header(name), "<urn:page:(.*):", 1).try_cast("long")
    whole = header("WARC-Type") == "response"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(whole, F.octet_length("payload")).otherwise(header("HTTP Content-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.substring_index(header("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        header("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def _uri(path: str) -> str:
    return path if ":/" in path else f"file://{path}"
