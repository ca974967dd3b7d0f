"""Running batch functions over a text column, with every other column carried along."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes handled at once inside a task; one longer text is handled alone.
SLICE_BYTES = 1 << 20
INPUT = "__input_text"


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets of each text (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: int = -1,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold at most `limit` bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.columns[column]), 0).to_numpy(False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def free_name(names: Iterable[str], wanted: str) -> str:
    """`wanted`, with underscores added until no column has that name."""
    taken = {n.lower() for n in names}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def append_columns(docs: DataFrame, text: str, ddl: str,
                   compute: Callable[[pa.Array], list[pa.Array]], keep_text: bool = True) -> DataFrame:
    """`docs` with the columns of `ddl`, computed from the text column batch by batch.

    A column of `docs` with the name of a new one is replaced. `keep_text=False` leaves the
    text column out of the result, so that it doesn't travel back from the Python workers.
    """
    fields = T.StructType.fromDDL(ddl).fields
    gone = {f.name.lower() for f in fields} | (set() if keep_text else {text.lower()})
    source = docs.select(*[F.col(quoted(c)) for c in docs.columns if c.lower() not in gone],
                         F.col(quoted(text)).cast("string").alias(INPUT))
    schema = T.StructType(source.schema.fields[:-1] + fields)
    names = schema.names

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *compute(batch.columns[-1])], names=names)

    return source.mapInArrow(run, schema)
