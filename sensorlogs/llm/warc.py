"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed by itself, so one record can be read by
its offset. The index holds one line for each capture, sorted by the page's URL with its
host reversed (``com,example,www)/path``), which keeps a site's pages together. Its lines lie
in compressed blocks, and each index file ends with a sparse directory: the first key of
every block and where it starts. A look-up binary-searches the files' key ranges, then a
file's directory, reads only the blocks that can hold the key, and from there the records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlogs.session import ship_package, work_dir
from sensorlogs.sources.files import resolve
from sensorlogs.store import stored

#: Smaller payloads are always stored: a reference would save nothing.
LEAST_SHARED_BYTES = 1000
BLOCK_CAPTURES = 3000
#: Compressed bytes of records that one task reads.
TASK_BYTES = 8 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "key string, page_id long, record_type string, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, without scheme and fragment. A missing URL gives an
    empty key, one that can't be parsed stands for itself."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    if not host:
        return url or ""
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _keys(url: Column) -> Column:
    @F.arrow_udf("string")
    def keys(urls: pa.Array) -> pa.Array:
        return pa.array([url_key(u) for u in urls.to_pylist()], pa.string())
    return keys(url)


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the response with its payload or, where an equal payload is stored
    elsewhere, a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What a record says: ids, type, URL, the payload (null for a revisit), and the size and
    SHA-1 of the full payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != stated):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
            "refers_to": number("WARC-Refers-To"), "payload_bytes": size, "payload_digest": stated,
            "payload": payload if response else None}


def _new_file(folder: str, part: int, suffix: str):
    """An open file under a name that no other attempt of the task uses, and its full path."""
    fs, base = resolve(folder)
    fs.create_dir(base, recursive=True)
    name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}{suffix}"
    return fs.open_output_stream(f"{base}/{name}", compression=None), f"{folder}/{name}"


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, not null; ``url``; ``html``)
    and returns the captures: URL key, page, record type, and where the record lies.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id is
    stored and the others refer to it. A null payload counts as empty. Other columns are
    ignored. Each task writes its own file, named by the attempt that counted."""
    spark = pages.sparkSession
    ship_package(spark)
    root = (folder or work_dir(spark, "archives")).rstrip("/")
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html"))
    large = F.octet_length("html") >= LEAST_SHARED_BYTES
    shared = stored(pages.where(large).groupBy(F.sha1("html").alias("_digest"))
                    .agg(F.max("page_id").alias("_stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                    "shared-payloads")
    planned = (pages.join(shared, F.when(large, F.sha1("html")) == F.col("_digest"), "left")
               .select("page_id", "url", "html", F.when(F.col("_stored") != F.col("page_id"), F.col("_stored")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        out, path, at = None, None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c for c in batch.columns), strict=True):
                if out is None:
                    out, path = _new_file(root, TaskContext.get().partitionId(), ".warc.gz")
                refers_to = refers_to.as_py()
                data = gzip.compress(record(page_id.as_py(), url.as_py(), html.as_py(), refers_to, date), 6, mtime=0)
                out.write(data)
                rows.append((url_key(url.as_py()), page_id.as_py(), "response" if refers_to is None else "revisit", path, at, len(data)))
                at += len(data)
            yield _batch(rows, _CAPTURE_FIELDS)
        if out is not None:
            out.close()

    return stored(planned.mapInArrow(write, CAPTURES), "captures")


_CAPTURE_FIELDS = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
                             ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def write_index(captures: DataFrame, folder: str | None = None, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Sorts the captures by key into index files and returns one row for each file:
    ``file, first_key, last_key``. A key with very many captures spreads over several files."""
    spark = captures.sparkSession
    ship_package(spark)
    root = (folder or work_dir(spark, "capture-index")).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        rows = (tuple(r.values()) for batch in batches for r in batch.to_pylist())
        out, path, at, directory, last = None, None, 0, [], None
        for _, block in groupby(enumerate(rows), lambda x: x[0] // block_captures):
            block = [row for _, row in block]
            if out is None:
                out, path = _new_file(root, TaskContext.get().partitionId(), ".cdx")
            data = zlib.compress("\n".join(map(json.dumps, block)).encode())
            out.write(data)
            directory.append((block[0][0], at, len(data)))
            at, last = at + len(data), block[-1][0]
        if out is not None:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "little"))
            out.close()
            yield _batch([(path, directory[0][0], last)], pa.schema([(n, pa.string()) for n in ("file", "first_key", "last_key")]))

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInArrow(write, "file string, first_key string, last_key string"), "capture-index-files")


def look_up(index: DataFrame, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """The captures of all given URLs. Equal keys are looked up once; null URLs find the
    captures without one. Each task reads the blocks that can hold its keys, in order."""
    spark = index.sparkSession
    ship_package(spark)
    files = sorted((r.first_key, r.last_key, r.file) for r in index.collect())  # one row for each index file
    ranges = spark.sparkContext.broadcast(files)

    @F.arrow_udf("array<string>")
    def files_of(keys: pa.Array) -> pa.Array:
        firsts, lasts = [f[0] for f in ranges.value], [f[1] for f in ranges.value]
        return pa.array([[f[2] for f in ranges.value[bisect_left(lasts, k):bisect_right(firsts, k)]] for k in keys.to_pylist()],
                        pa.list_(pa.string()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, firsts, directory, at, block = None, None, [], [], None, []
        for batch in batches:
            for wanted, key in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted != path:
                    if file is not None:
                        file.close()
                    fs, name = resolve(wanted)
                    path, file, at = wanted, fs.open_input_file(name), None
                    size = file.size()
                    n = int.from_bytes(file.read_at(8, size - 8), "little")
                    directory = json.loads(zlib.decompress(file.read_at(n, size - 8 - n)))
                    firsts = [d[0] for d in directory]
                for k in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    if k != at:
                        _, offset, length = directory[k]
                        at, block = k, [json.loads(x) for x in zlib.decompress(file.read_at(length, offset)).decode().split("\n")]
                        names = [row[0] for row in block]
                    if found := block[bisect_left(names, key):bisect_right(names, key)]:
                        yield _batch(found, _CAPTURE_FIELDS)
        if file is not None:
            file.close()

    keys = urls.select(_keys(F.col(url_col)).alias("key")).distinct()
    placed = keys.select(F.explode(files_of("key")).alias("file"), "key")
    return placed.repartitionByRange("file", "key").sortWithinPartitions("file", "key").mapInArrow(read, CAPTURES)


def read_records(captures: DataFrame, payload: bool = True) -> DataFrame:
    """The records of the given captures, each read by its offset: ``page_id, record_type,
    url, refers_to, payload_bytes, payload_digest`` and, if asked for, the ``payload``.

    The captures are stored first. They are small, but the records behind them are not, so the
    number of tasks follows from the records' lengths. A capture given twice is read twice."""
    ship_package(captures.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), *[("payload", pa.binary())] * payload])
    ddl = ("page_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string"
           + ", payload binary" * payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # so that few payloads are held at once
                rows = []
                for wanted, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    if wanted != path:
                        if file is not None:
                            file.close()
                        fs, name = resolve(wanted)
                        path, file = wanted, fs.open_input_file(name)
                    found = parse_record(gzip.decompress(file.read_at(length, offset)))
                    rows.append(tuple(found[n] for n in schema.names))
                yield _batch(rows, schema)
        if file is not None:
            file.close()

    wanted = stored(captures.select("file", "offset", "length"), "wanted-captures")
    tasks = (wanted.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    return (wanted.repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, ddl))
