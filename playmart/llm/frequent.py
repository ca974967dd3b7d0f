"""Which fingerprints occur often in a corpus, found with little traffic.

Fingerprints are counted by their last `PLACE_BITS` bits, their place. Tasks hand over their counts as
sorted places, two bytes each and one for the count, so a distinct fingerprint costs about three bytes.
The result is a bitmap of fixed size. It has the bit of every frequent fingerprint, and by chance that
of some others, so whoever uses it counts once more what it lets through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE_BITS = 32
#: Places of a part differ in this many bits, and those of a run in 16. A part is summed in one task.
PART_BITS = 22
#: Bits of the bitmap (8 MB).
FILTER_BITS = 1 << 26
#: Places that a task counts before it hands them over.
PLACES_AT_ONCE = 1 << 21


def add_up(places: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places, sorted, and the sum of each one's counts (below 2 ** 32)."""
    both = np.sort(places.astype(np.uint64) << np.uint64(32) | n.astype(np.uint64))
    places, n = (both >> np.uint64(32)).astype(np.uint32), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1])) if len(places) else np.zeros(0, np.int64)
    return places[first], np.add.reduceat(n, first) if len(first) else n


def packed(places: np.ndarray, n: np.ndarray, least: int) -> pa.RecordBatch:
    """Counted places, one row for each part. Counts beyond `least` don't matter."""
    ends = np.searchsorted(places, np.arange(1 << 16, (1 << PLACE_BITS) + 1, 1 << 16, dtype=np.uint64))
    runs = np.diff(ends, prepend=0).astype(np.uint32).reshape(-1, 1 << PART_BITS - 16)
    bounds = np.append(0, ends[runs.shape[1] - 1::runs.shape[1]])
    low, n = places.astype(np.uint16), np.minimum(n, least).astype(np.min_scalar_type(least))
    used = np.flatnonzero(np.diff(bounds))
    cut = lambda x: pa.array([x[bounds[i]:bounds[i + 1]].tobytes() for i in used], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([runs[i].tobytes() for i in used], pa.binary()), cut(low), cut(n)],
                                      names=["part", "runs", "low", "n"])


def bitmap(rows: DataFrame, marks: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]], least: int) -> np.ndarray:
    """The bitmap of fingerprints that occur at least `least` times; `marks` gives those of a batch of
    `rows` and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for names, n in marks(batch):
                held.append((names.astype(np.uint32), n))
                size += len(names)
                if size > PLACES_AT_ONCE:
                    held = [add_up(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                    if size > PLACES_AT_ONCE // 2:
                        yield packed(*held.pop(), least)
                        size = 0
        if held:
            yield packed(*add_up(*map(np.concatenate, zip(*held))), least)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size = None, [], 0
        for batch in batches:
            for i, own in enumerate(batch.column(0).to_pylist()):
                if own != part and size > PLACES_AT_ONCE:
                    yield enough(held)
                    held, size = [], 0
                part = own
                runs, low, n = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in ((1, np.uint32), (2, np.uint16), (3, np.min_scalar_type(least))))
                held.append((np.repeat(np.arange(len(runs), dtype=np.uint32) << 16, runs) + low + np.uint32(own << PART_BITS), n))
                size += len(low)
                if size > 2 << PART_BITS:
                    held = [add_up(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
        if held:
            yield enough(held)

    def enough(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        places, n = add_up(*map(np.concatenate, zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(places[n >= least].astype(np.int64))], names=["place"])

    places = (rows.mapInArrow(count, "part int, runs binary, low binary, n binary").repartition("part").sortWithinPartitions("part")
              .mapInArrow(total, "place bigint"))
    bit = F.col("place").bitwiseAND(FILTER_BITS - 1)
    # At most FILTER_BITS / 32768 rows of 4 KB, however many fingerprints there are.
    found = (places.select(F.shiftright(bit, 15).cast("int").alias("part"), bit.bitwiseAND(32767).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in found:
        out[part * 4096:(part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return out


def passes(frequent: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which fingerprints have their bit in the bitmap."""
    place = marks & np.uint64(FILTER_BITS - 1)
    return (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
