"""Token ids in files of fixed-width bit-packed blocks.

A file holds the ids of a run of documents one after another, each id in as few bits as
the vocabulary needs. Layout, all numbers little-endian:

* 16 bytes: ``PACKIDS1``, bits per id (uint32), ids per block (uint32);
* the blocks: ids, lowest bit first; the last block may be shorter, and each block ends on
  a whole byte;
* the byte offset of each block (uint64), then the number of blocks and of ids (uint64).

Any run of ids can be read by fetching just its blocks; numpy unpacks a block at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.llm.word_cache import ids_bytes, worker_cache
from sensorlogs.session import ship_package, work_dir
from sensorlogs.sources.files import resolve
from sensorlogs.store import stored

MAGIC = b"PACKIDS1"
BLOCK_IDS = 65_536
INDEX_SCHEMA = "doc_id long, part int, file string, first long, n_tokens long"


def bits_needed(vocabulary: int) -> int:
    """The fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, lowest bit first, filled up to a whole byte."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {int(ids.max())} needs more than {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits].ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of what ``pack`` made."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype("<u4")
    each = np.zeros((n, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits,
                                   bitorder="little").reshape(n, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class PackedWriter:
    """Writes one file, a block as soon as it is full."""

    def __init__(self, out, bits: int, block_ids: int = BLOCK_IDS):
        self.out, self.bits, self.block_ids = out, bits, block_ids
        self.waiting, self.n_waiting, self.n_ids, self.offsets = [], 0, 0, []
        self.at = self._write(MAGIC + np.array([bits, block_ids], "<u4").tobytes())

    def _write(self, data: bytes) -> int:
        self.out.write(data)
        return len(data)

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.at)
        self.at += self._write(pack(ids, self.bits))

    def append(self, ids: np.ndarray) -> int:
        """Adds a document's ids; returns how many ids lie before them."""
        first = self.n_ids
        self.n_ids += len(ids)
        self.n_waiting += len(ids)
        self.waiting.append(ids)
        if self.n_waiting >= self.block_ids:
            whole = np.concatenate(self.waiting)
            full = len(whole) // self.block_ids * self.block_ids
            for k in range(0, full, self.block_ids):
                self._block(whole[k:k + self.block_ids])
            self.waiting, self.n_waiting = [whole[full:]], len(whole) - full
        return first

    def close(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        self._write(np.array([*self.offsets, len(self.offsets), self.n_ids], "<u8").tobytes())
        self.out.close()


class PackedReader:
    """Random access to one file; keeps the last block it unpacked."""

    def __init__(self, file):
        self.file = file
        head = self._at(0, 16)
        if head[:8] != MAGIC:
            raise ValueError("not a file of packed ids")
        self.bits, self.block_ids = (int(x) for x in np.frombuffer(head, "<u4", 2, 8))
        size = file.size()
        blocks, self.n_ids = (int(x) for x in np.frombuffer(self._at(size - 16, 16), "<u8"))
        end = size - 16 - 8 * blocks
        self.offsets = [*np.frombuffer(self._at(end, 8 * blocks), "<u8").tolist(), end]
        self.last = (-1, np.empty(0, "<u4"))

    def _at(self, offset: int, n: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(n)

    def _block(self, k: int) -> np.ndarray:
        if self.last[0] != k:
            n = min(self.block_ids, self.n_ids - k * self.block_ids)
            data = self._at(self.offsets[k], self.offsets[k + 1] - self.offsets[k])
            self.last = (k, unpack(data, self.bits, n))
        return self.last[1]

    def read(self, first: int, n: int) -> np.ndarray:
        """The ``n`` ids from the ``first`` on."""
        if not n:
            return np.empty(0, "<u4")
        size = self.block_ids
        parts = [self._block(k)[max(0, first - k * size):first + n - k * size]
                 for k in range(first // size, (first + n - 1) // size + 1)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_packed(docs: DataFrame, tokenizer_json: str, vocabulary: int, end_id: int | None = None,
                 key_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Encodes every whole text, appends ``end_id`` to each, and writes the ids in files of
    packed blocks under ``folder``, in ascending order of the key. Returns the index, one row
    for each document: ``doc_id, part, file, first`` (ids before it in its file), ``n_tokens``.

    Files follow the order of ``part``. A null text has no ids of its own; null keys come
    first, and repeated keys stay repeated rows. Other columns are ignored. A task that runs
    again writes a new file; the index names the file of the attempt that counted."""
    spark = docs.sparkSession
    ship_package(spark)
    root = (folder or work_dir(spark, "packed-ids")).rstrip("/")
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    bits = bits_needed(vocabulary)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, out, path = TaskContext.get().partitionId(), None, None
        cache = worker_cache(tokenizer.value, ids_bytes)
        for batch in batches:
            if out is None and batch.num_rows:
                fs, base = resolve(root)
                fs.create_dir(base, recursive=True)
                path = f"part-{part:06d}-{uuid.uuid4().hex[:8]}.ids"
                out = PackedWriter(fs.open_output_stream(f"{base}/{path}"), bits)
            firsts, counts = [], []
            for text in batch.column(1):
                ids = np.frombuffer(b"".join([*cache.values(text.as_py() or ""), end]), "<u4")
                firsts.append(out.append(ids))
                counts.append(len(ids))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * n, pa.int32()), pa.array([f"{root}/{path}"] * n, pa.string()),
                 pa.array(firsts, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "part", "file", "first", "n_tokens"])
        if out is not None:
            out.close()

    ordered = (docs.select(F.col(key_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, INDEX_SCHEMA), "packed-ids-index")


def with_global_start(index: DataFrame) -> DataFrame:
    """The index with ``start``: all ids of the documents before each one, over all files.

    Only one total for each file passes through Spark's driver."""
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before, bases = 0, []
    for row in totals:
        bases.append((row["part"], before))
        before += row["n"]
    base = index.sparkSession.createDataFrame(bases, "part int, base long")
    return index.join(F.broadcast(base), "part").withColumn("start", F.col("base") + F.col("first")).drop("base")


def read_packed(index: DataFrame, name: str, use: Callable[[np.ndarray], int]) -> DataFrame:
    """Reads each indexed document's ids back from its file. ``use`` makes of them (a numpy
    array of uint32) the whole number in the new column ``name``; the index's columns stay."""

    @F.arrow_udf("long")
    def read(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        path, file, reader = None, None, None
        for columns in batches:
            out = []
            for p, first, n in zip(*(c.to_pylist() for c in columns), strict=True):
                if p != path:
                    if file is not None:
                        file.close()
                    fs, at = resolve(p)
                    path, file = p, fs.open_input_file(at)
                    reader = PackedReader(file)
                out.append(use(reader.read(first, n)))
            yield pa.array(out, pa.int64())
        if file is not None:
            file.close()

    return index.withColumn(name, read("file", "first", "n_tokens"))
