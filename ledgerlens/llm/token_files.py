"""Token ids in binary files of patched frame-of-reference blocks.

A block holds ``BLOCK`` ids (the last one is filled up). Its smallest id is
taken from all, and the rest is packed at a width that most values fit; the
high bits of the others stand in an exception list. File layout, all numbers
little-endian:

    magic "PFOR1" and three zero bytes
    5 longs: documents, ids, blocks, exceptions, bytes of packed ids
    per document: id (long), number of ids (long)
    per block: minimum (uint32), start in the packed ids (uint32, bytes), width (uint8)
    exceptions: position (uint32), high bits (uint32)
    packed ids

Files hold documents in ascending order of id, and so do the files by name.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import limit_batches
from ledgerlens.llm.tokens import token_ids, token_table

MAGIC = b"PFOR1\0\0\0"
BLOCK = 1024
FILE_IDS = 8 << 20
NO_ID = -(1 << 63)


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of values packed at ``width`` bits each, as rows of bytes."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(*values.shape, 4), axis=2, bitorder="little")
    return np.packbits(bits[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def _values(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed), BLOCK, 32), np.uint8)
    bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), BLOCK, width)
    return np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]


def _by_width(width: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of equal width, at most a thousand at a time, as they take 32 bytes a value when unpacked."""
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        for i in range(0, len(rows), 1000):
            yield w, rows[i : i + 1000]


def encode_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, fitting: float = 0.95) -> bytes:
    """The file for documents with ``counts`` ids each; a share ``fitting`` of a block sets its width."""
    blocks = np.resize(np.append(ids, np.full(-len(ids) % BLOCK, ids[-1] if len(ids) else 0, ids.dtype)), (-(-len(ids) // BLOCK), BLOCK))
    low = blocks.min(axis=1, initial=2**32 - 1).astype(np.uint32)
    rest = blocks - low[:, None]
    nth = min(BLOCK - 1, int(fitting * BLOCK))
    width = np.frexp(np.partition(rest, nth, axis=1)[:, nth].astype(float))[1].astype(np.uint8)
    high = rest >> width[:, None].astype(np.uint32)
    over = np.flatnonzero(high)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w, rows in _by_width(width):
        packed[starts[rows][:, None] + np.arange(w * BLOCK // 8)] = _bits(rest[rows], w)
    head = np.array([len(doc_ids), len(ids), len(blocks), len(over), len(packed)], "<i8")
    parts = [head, doc_ids.astype("<i8"), counts.astype("<i8"), low.astype("<u4"), starts.astype("<u4"), width]
    parts += [over.astype("<u4"), high.ravel()[over].astype("<u4"), packed]
    return MAGIC + b"".join(x.tobytes() for x in parts)


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers of ids and all ids of a file."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    docs, n, blocks, exceptions, size = np.frombuffer(content, "<i8", 5, 8).tolist()
    at = 48

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(content, kind, count, at)
        at += out.nbytes
        return out

    doc_ids, counts = take("<i8", docs), take("<i8", docs)
    low, starts, width = take("<u4", blocks), take("<u4", blocks), take("u1", blocks)
    over, high, packed = take("<u4", exceptions), take("<u4", exceptions), take("u1", size)
    rest = np.zeros((blocks, BLOCK), np.uint32)
    for w, rows in _by_width(width):
        rest[rows] = _values(packed[starts[rows].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)], w)
    rest.ravel()[over] |= high << width[over // BLOCK].astype(np.uint32)
    return doc_ids, counts, (rest + low[:, None]).ravel()[:n]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to files in ``folder``, a URI that all executors reach.

    NULL text is empty; every document ends with ``end_id``. Rows are sorted
    by document id, those with the same id by text, NULL first (a NULL id is
    stored as the smallest long). A file is
    written under a name of its own and then renamed, so a task that runs
    again leaves the same files. Returns the files' names and numbers of ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, files, held, table = TaskContext.get().partitionId(), 0, [], token_table(tokenizer)

        def flush() -> pa.RecordBatch:
            nonlocal files
            doc_ids, counts, ids = (np.concatenate(x) for x in zip(*held))
            held.clear()
            name = f"{part:06d}-{files:04d}.pfor"
            files += 1
            with store.open_output_stream(own := f"{root}/_{name}.{uuid.uuid4().hex}") as out:
                out.write(encode_file(doc_ids, counts, ids))
            store.move(own, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "ids": [len(ids)]})

        for batch in batches:
            doc_ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, ids, limits in token_ids(batch.column(1), table):
                ids = np.insert(ids, limits[1:], end_id)
                held.append((doc_ids[first : first + len(limits) - 1], np.diff(limits) + 1, ids))
                if sum(len(x[2]) for x in held) >= FILE_IDS:
                    yield flush()
        if held:
            yield flush()

    limit_batches(docs.sparkSession)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "file string, ids long")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``files`` is what :func:`write_token_files` returned, computed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, counts, ids = decode_file(content.as_py())
                ends, raw = np.cumsum(counts), memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                own = pa.array(doc_ids, mask=doc_ids == NO_ID)
                columns = [pa.array([path.rsplit("/", 1)[-1]] * len(doc_ids)), own, *map(pa.array, (ends - counts, counts, np.array(crc, np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "inside", "n_tokens", "ids_crc32"])

    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.pfor").load(folder).select("path", "content")
    found = content.mapInArrow(read, "file string, doc_id long, inside long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("_before"))
    return found.join(starts, "file").select("doc_id", (F.col("_before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
