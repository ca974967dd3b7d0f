"""Finding every window of consecutive words or bytes that occurs more than once in a corpus.

Comparing all windows would move many times the corpus. Instead each window is stood for by its
anchor: of the short seeds inside it, that with the smallest fingerprint. Equal windows have
their anchor at the same place, and neighbouring windows mostly share one, so there are few
stretches (runs of windows with one anchor) to compare:

1. Stretches meet by the fingerprint of their seed. Equal stretches repeat as a whole.
2. Where different stretches share a seed, a part of them may still be equal. Only for these,
   the fingerprints of single windows are compared.

Equal stretches inside one task are found there, so that a passage of any frequency sends one
row per task. Fingerprints have 64 bits, seed and stretch together 128.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import slices, text_buffer
from playmart.llm.hashing import BYTE_VALUES, Runs, byte_runs, words
from playmart.session import new_scratch_dir

#: Stretches per group of the shuffle, on average, and kept in a task before they are sent.
GROUP_STRETCHES = 400_000
STRETCH = np.dtype([("seed", "u8"), ("run", "u8"), ("doc", "i8"), ("at", "i4"), ("n", "i4")])
WINDOW = np.dtype([("run", "u8"), ("doc", "i8"), ("at", "i4")])
#: `n` windows of a document, from the one that starts at unit `at`.
FOUND = "doc bigint, at int, n int, bucket int"


@dataclass(frozen=True)
class Rule:
    """`window` units make a repeat; `seed` units an anchor. `by_word`: units are words, not bytes.
    `spare_first`: the first occurrence (smallest key, then place) doesn't count as a repeat."""

    window: int
    seed: int
    by_word: bool
    spare_first: bool

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Runs, np.ndarray]:
        """Fingerprints over the units of all texts, and the first unit of each text."""
        if not self.by_word:
            return Runs(BYTE_VALUES[data]), offsets
        starts, ends, first = words(data, offsets)
        return Runs(byte_runs(data).of(starts, ends)), first


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def stretches(runs: Runs, first: np.ndarray, keys: np.ndarray, rule: Rule) -> np.ndarray:
    """All windows of the texts, as stretches that share an anchor."""
    size = int(first[-1])
    if size < rule.window:
        return np.zeros(0, STRETCH)
    seeds = runs.every(rule.seed)
    low = np.uint64((1 << max(26, size.bit_length())) - 1)
    place = np.arange(len(seeds), dtype=np.uint64)
    anchor = (sliding_minimum((seeds & ~low) | place, rule.window - rule.seed + 1) & low).astype(np.int64)
    inside = np.zeros(size + 1, np.int32)  # 0 where a whole window fits into the text
    np.add.at(inside, np.maximum(first[:-1], first[1:] - rule.window + 1), 1)
    np.add.at(inside, first[1:], -1)
    starts = np.flatnonzero(np.cumsum(inside[:len(anchor)]) == 0)
    if not len(starts):
        return np.zeros(0, STRETCH)
    own = anchor[starts]
    head = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    begin, n = starts[head], np.diff(np.append(head, len(starts)))
    text = np.searchsorted(first, begin, "right") - 1
    out = np.zeros(len(begin), STRETCH)
    out["seed"], out["run"] = seeds[own[head]], runs.of(begin, begin + n + rule.window - 1)
    out["doc"], out["at"], out["n"] = keys[text], begin - first[text], n
    return out


def equal_neighbours(rows: np.ndarray, *names: str) -> np.ndarray:
    """For each row but the first: does it equal the one before in all these fields?"""
    same = np.ones(max(0, len(rows) - 1), bool)
    for name in names:
        same &= rows[name][1:] == rows[name][:-1]
    return same


def repeated(rows: np.ndarray, spare_first: bool, *names: str) -> tuple[np.ndarray, np.ndarray]:
    """Rows that repeat another in the named fields, and one row (the first) of each kind.

    The same place of the same document, delivered twice, is one occurrence.
    """
    rows = rows[np.lexsort((rows["at"], rows["doc"], *(rows[n] for n in reversed(names))))]
    rows = rows[np.append(True, ~equal_neighbours(rows, *names, "doc", "at"))[:len(rows)]]
    same = equal_neighbours(rows, *names)
    later = np.append(False, same)[:len(rows)]
    return rows[later if spare_first else later | np.append(same, False)[:len(rows)]], rows[~later]


def packed(rows: np.ndarray, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with its rows field by field."""
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[:len(bucket)]
    data = [b"".join(np.ascontiguousarray(part[n]).tobytes() for n in rows.dtype.names) for part in np.split(rows, cuts[1:])] if len(rows) else []
    yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts], pa.int32()), pa.array(data, pa.large_binary()).cast(pa.binary())], names=["bucket", "rows"])


def unpacked(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    parts = []
    for value in column:
        data, at = value.as_buffer(), 0
        part = np.zeros(data.size // kind.itemsize, kind)
        for name in kind.names:
            part[name] = np.frombuffer(data, kind[name], len(part), at)
            at += part[name].nbytes
        parts.append(part)
    return np.concatenate(parts)


def found(rows: np.ndarray, bucket: int) -> pa.Table:
    return pa.table([pa.array(rows["doc"]), pa.array(rows["at"]), pa.array(rows["n"]), pa.array(np.full(len(rows), bucket, np.int32))], names=["doc", "at", "n", "bucket"])


def joined(rows: np.ndarray) -> np.ndarray:
    """Windows that start at consecutive units of a document become one stretch."""
    rows = rows[np.lexsort((rows["at"], rows["doc"]))]
    head = np.flatnonzero(np.append(True, ~((rows["doc"][1:] == rows["doc"][:-1]) & (rows["at"][1:] - rows["at"][:-1] == 1)))[:len(rows)])
    out = np.zeros(len(head), STRETCH)
    out["doc"], out["at"], out["n"] = rows["doc"][head], rows["at"][head], np.diff(np.append(head, len(rows)))
    return out


Resolve = Callable[[np.ndarray, bool], tuple[np.ndarray, np.ndarray]]


def by_sorting(rows: np.ndarray, spare_first: bool) -> tuple[np.ndarray, np.ndarray]:
    return repeated(rows, spare_first, "seed", "run")


def repeated_windows(docs: DataFrame, rule: Rule, resolve: Resolve = by_sorting) -> DataFrame:
    """Every repeated window of `docs` (doc bigint, body string), as rows of `FOUND`; they may overlap.

    `resolve` parts the stretches of one bucket into repeats and one of each kind.
    """
    spark = docs.sparkSession
    units = docs.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = 1 + int(units * 2 / (rule.window - rule.seed + 2) / (6 if rule.by_word else 1) / GROUP_STRETCHES)
    scratch = new_scratch_dir(spark, "repeats")

    def send(batches):
        kept, size = [], 0
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column(1))
            kept.append(stretches(*rule.units(data, offsets), batch.column(0).to_numpy(False), rule))
            size += len(kept[-1])
            if size > GROUP_STRETCHES:
                yield from combined(np.concatenate(kept))
                kept, size = [], 0
        if size:
            yield from combined(np.concatenate(kept))

    def combined(rows):
        again, one = repeated(rows, rule.spare_first, "seed", "run")
        one = one[np.lexsort((one["at"], one["doc"]))]  # documents and places in order compress well
        yield from packed(one, (one["seed"] % np.uint64(buckets)).astype(np.int32))
        # What is known here passes through the groups with negative numbers.
        yield from packed(again, -1 - (again["doc"] % buckets).astype(np.int32))

    def compare(table):
        bucket, rows = table["bucket"][0].as_py(), unpacked(table["rows"], STRETCH)
        if bucket < 0:
            return found(rows, -1)
        again, one = resolve(rows, rule.spare_first)
        one = one[np.argsort(one["seed"], kind="stable")]
        same = equal_neighbours(one, "seed")
        partly = one[np.append(False, same)[:len(one)] | np.append(same, False)[:len(one)]]
        return pa.concat_tables([found(again, -1), found(partly, bucket)])

    (docs.select("doc", "body").mapInArrow(send, "bucket int, rows binary")
     .groupBy("bucket").applyInArrow(compare, FOUND).write.parquet(f"{scratch}/stretches"))
    first = spark.read.parquet(f"{scratch}/stretches")

    def send_windows(batches):
        for batch in slices(batches, 1):
            data, offsets = text_buffer(batch.column(1))
            runs, begin = rule.units(data, offsets)
            asked = batch.column(2)
            at, n, bucket = (asked.values.field(i).to_numpy(False) for i in range(3))
            offset = asked.offsets.to_numpy(False)
            text = np.repeat(np.arange(batch.num_rows), np.diff(offset))
            at, n, bucket = (x[offset[0]:offset[-1]] for x in (at, n, bucket))
            which = np.repeat(np.arange(len(n)), n)
            place = at[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            rows = np.zeros(len(which), WINDOW)
            start = begin[text[which]] + place
            rows["run"], rows["doc"], rows["at"] = runs.of(start, start + rule.window), batch.column(0).to_numpy(False)[text[which]], place
            yield from packed(rows, bucket[which])

    def compare_windows(table):
        return found(joined(repeated(unpacked(table["rows"], WINDOW), rule.spare_first, "run")[0]), -1)

    asked = first.where("bucket >= 0").groupBy("doc").agg(F.collect_list(F.struct("at", "n", "bucket")).alias("asked"))
    # What is asked grows with the corpus, so it is never broadcast.
    (docs.select("doc", "body").join(asked.hint("merge"), "doc").mapInArrow(send_windows, "bucket int, rows binary")
     .groupBy("bucket").applyInArrow(compare_windows, FOUND).write.parquet(f"{scratch}/windows"))
    return first.where("bucket < 0").unionByName(spark.read.parquet(f"{scratch}/windows"))


def covered(windows: pa.ListArray, first: np.ndarray, window: int) -> np.ndarray:
    """For every unit of the texts: does a repeated window cover it?"""
    offset = windows.offsets.to_numpy(False)
    at, n = (windows.values.field(i).to_numpy(False)[offset[0]:offset[-1]].astype(np.int64) for i in range(2))
    start = first[np.repeat(np.arange(len(windows)), np.diff(offset))] + at
    edges = np.zeros(int(first[-1]) + 1, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + n + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0
