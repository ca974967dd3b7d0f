"""Token files: the ids of a corpus in compressed files that can be read document by document.

A file follows the seekable Zstandard format. Every document is a frame of its own, holding its ids
as little-endian unsigned 32-bit integers. A skippable frame after them lists the documents' keys,
and a seek table closes the file: the sizes and a checksum of every frame. A reader takes the table
from the end of the file and then reads and decompresses only the frames it was asked for; plain
Zstandard tools see one stream of ids.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm import bpe
from playmart.llm.columns import quoted, slices, text_buffer

#: A task begins a new file when the last one has reached so many bytes.
FILE_BYTES = 64 << 20
#: Ids that a reading task hands over at once, in bytes.
BATCH_BYTES = 4 << 20
#: Numbers of the seekable format: skippable frames with keys and with the seek table, the mark at the
#: end of the file, and the flag for checksums.
KEYS_MAGIC, TABLE_MAGIC, END_MAGIC, WITH_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER_BYTES = 9


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], "<u4").tobytes() + content


class Writer:
    """Writes one file, frame by frame."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.out, self.written = system.open_output_stream(path, compression=None), 0
        self.keys, self.entries, self.compressor = [], [], zstandard.ZstdCompressor(level=3)

    def add(self, key: str | None, content: bytes) -> None:
        self._put(self.compressor.compress(content), content)
        self.keys.append(key)

    def _put(self, frame: bytes, content: bytes) -> None:
        self.out.write(frame)
        self.written += len(frame)
        self.entries.append((len(frame), len(content), checksum(content)))

    def close(self) -> None:
        self._put(skippable(KEYS_MAGIC, json.dumps(self.keys).encode()), b"")
        footer = np.array([len(self.entries)], "<u4").tobytes() + bytes([WITH_CHECKSUMS]) + np.array([END_MAGIC], "<u4").tobytes()
        self.out.write(skippable(TABLE_MAGIC, np.array(self.entries, ENTRY).tobytes() + footer))
        self.out.close()


def read_file(system: fs.FileSystem, path: str, wanted: set[str] | None = None) -> Iterator[tuple[str | None, int, bytes]]:
    """Key, number of ids before it in this file, and ids of every document, or of those `wanted`.

    Raises ValueError where the file or one of the frames read is damaged.
    """
    with system.open_input_file(path) as file:
        def part(start: int, size: int) -> bytes:
            file.seek(start)
            return file.read(size)

        size = file.size()
        footer = part(max(0, size - FOOTER_BYTES), FOOTER_BYTES)
        if len(footer) < FOOTER_BYTES or int.from_bytes(footer[5:], "little") != END_MAGIC or footer[4] != WITH_CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        n = int.from_bytes(footer[:4], "little")
        table = np.frombuffer(part(size - FOOTER_BYTES - n * ENTRY.itemsize, n * ENTRY.itemsize), ENTRY)
        starts = np.cumsum(table["stored"], dtype=np.int64) - table["stored"]
        before = (np.cumsum(table["size"], dtype=np.int64) - table["size"]) // 4
        keys = json.loads(part(int(starts[-1]) + 8, int(table["stored"][-1]) - 8))
        decompressor = zstandard.ZstdDecompressor()
        for i, key in enumerate(keys):
            if wanted is None or key in wanted:
                content = decompressor.decompress(part(int(starts[i]), int(table["stored"][i])), max_output_size=int(table["size"][i]))
                if checksum(content) != table["checksum"][i]:
                    raise ValueError(f"{path}: frame {i} does not match its checksum")
                yield key, int(before[i]), content


def write(docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encodes every text, appends `end_id`, and writes the ids in ascending order of the keys.

    `path` is a new folder that all executors reach. A null or empty text is only the end id; null
    keys come first, and rows that repeat a key are documents of their own, in the order of their
    texts. Each attempt of a task writes files of its own; the table `files`, which Spark commits at
    the end, names those that count.
    """
    definition = bpe.read_definition(tokenizer_path)
    system_path = f"{path.rstrip('/')}/data"

    def run(batches: Iterable[pa.RecordBatch]):
        system, folder = fs.FileSystem.from_uri(system_path)
        system.create_dir(folder, recursive=True)
        task, own = TaskContext.get(), bpe.codec(definition)
        end, done, file, first, tokens = np.array([end_id], "<u4").tobytes(), 0, None, None, 0

        def finish() -> pa.RecordBatch:
            file.close()
            row = [name, task.partitionId(), done, len(file.keys), tokens, first, file.keys[-1]]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        for batch in slices(batches):
            for k, ids in zip(batch.column(0).to_pylist(), own.encode(*text_buffer(batch.column(1)))):
                if file is None:
                    name = f"tokens-{task.partitionId():06d}-{done:04d}-{task.taskAttemptId()}.zst"
                    file, first, tokens = Writer(system, posixpath.join(folder, name)), k, 0
                file.add(k, ids + end)
                tokens += len(ids) // 4 + 1
                if file.written >= FILE_BYTES:
                    yield finish()
                    file, done = None, done + 1
        if file is not None:
            yield finish()

    names = ["name", "part", "file_no", "documents", "tokens", "first_key", "last_key"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    rows = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).cast("string").alias("text"))
    (rows.repartitionByRange("key").sortWithinPartitions("key", "text").select(F.col("key").cast("string"), "text")
     .mapInArrow(run, "name string, part int, file_no int, documents bigint, tokens bigint, first_key string, last_key string")
     .write.parquet(f"{path.rstrip('/')}/files"))


def read(spark: SparkSession, path: str, wanted: list | None = None) -> DataFrame:
    """The documents of the files below `path`: `key` (as text), `start` and `token_ids`.

    `start` counts the ids of all documents before it. With `wanted`, a list of keys, only their frames
    are read and decompressed.
    """
    files = spark.read.parquet(f"{path.rstrip('/')}/files")
    earlier = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("name", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    system_path, keys = f"{path.rstrip('/')}/data", None if wanted is None else {None if k is None else str(k) for k in wanted}

    def run(batches):
        system, folder = fs.FileSystem.from_uri(system_path)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                for key, before, ids in read_file(system, posixpath.join(folder, name), keys):
                    rows.append((key, start + before, ids))
                    size += len(ids)
                    if size >= BATCH_BYTES:
                        yield to_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield to_batch(rows)

    to_batch = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.int64(), pa.binary()])], names=["key", "start", "token_ids"])
    return placed.repartition(max(1, files.count())).mapInArrow(run, "key string, start bigint, token_ids binary")
