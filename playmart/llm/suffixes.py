"""Removing byte strings that occurred earlier in a corpus, with a family of suffix arrays.

The suffixes of new documents are sorted into an array of their own. It is merge-scanned against
the arrays of all earlier documents for long matches, and joins them as the newest level; levels
of equal size merge, so that there are never more levels than the logarithm of the batches.

The arrays are sparse and spread over the cluster: of the suffixes, those at anchor positions are
kept, which every long match is sure to contain, and they are ordered by fingerprints of their
leading bytes, so that suffixes with a common beginning are neighbours within one shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import repeats
from playmart.llm.columns import free_name, quoted, slices, text_buffer

#: Bytes that make a match, and leading bytes by which suffixes are ordered.
MATCH_BYTES, LEADING_BYTES = 100, 32
#: Suffixes of a shard that are sorted at once.
BATCH_SUFFIXES = 1 << 16


class SuffixLevels:
    """Suffix arrays of one shard, oldest and largest first."""

    def __init__(self):
        self.levels: list[tuple[int, np.ndarray]] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Takes in suffixes that are later than all before; returns those that match an earlier one."""
        repeat, new = repeats.repeated(batch, True, "seed", "run")
        again = [repeat]
        for _, level in self.levels:
            known = matches(level, new)
            again.append(new[known])
            new = new[~known]
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            new = merge(self.levels.pop()[1], new)
            rank += 1
        self.levels.append((rank, new))
        return np.concatenate(again)

    def all(self) -> np.ndarray:
        return np.concatenate([level for _, level in self.levels])


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both = np.concatenate([a, b])
    return both[np.lexsort((both["run"], both["seed"]))]


def matches(level: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row: does the level, ordered by seed and run, have an equal one? A search for the
    seed gives a range, and halving it finds the run."""
    low, high = (np.searchsorted(level["seed"], rows["seed"], side) for side in ("left", "right"))
    end = high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = open_ & (level["run"][np.minimum(middle, len(level) - 1)] < rows["run"])
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return (low < end) & (level["run"][np.minimum(low, len(level) - 1)] == rows["run"]) if len(level) else np.zeros(len(rows), bool)


def by_levels(rows: np.ndarray, spare_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Feeds a shard's suffixes to the levels in the order of documents and places."""
    rows = rows[np.lexsort((rows["at"], rows["doc"]))]
    rows = rows[np.append(True, ~repeats.equal_neighbours(rows, "doc", "at"))[:len(rows)]]
    family = SuffixLevels()
    again = [family.add(rows[i:i + BATCH_SUFFIXES]) for i in range(0, len(rows), BATCH_SUFFIXES)]
    return np.concatenate(again), family.all()


def remove_earlier(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = MATCH_BYTES) -> DataFrame:
    """`docs` with `n_bytes`, `n_removed`, `n_spans` and `kept_bytes`.

    A UTF-8 byte goes if a string of `length` bytes that covers it also starts earlier: in a
    document with a smaller key, or before it in the same one. `n_spans` counts maximal removed
    runs. Cuts may part a character, so what is kept is binary. A null text is empty. Keys are
    integers that name documents: equal rows are one document. Columns of the new names are replaced.
    """
    rule = repeats.Rule(length, min(LEADING_BYTES, length), by_word=False, spare_first=True)
    new = ("n_bytes", "n_removed", "n_spans", "kept_bytes")
    doc, body = free_name(docs.columns, "doc"), free_name(docs.columns, "body")
    keyed = F.coalesce(F.col(quoted(key)).cast("bigint"), F.lit(-1 << 63))
    windows = repeats.repeated_windows(docs.select(keyed.alias("doc"), F.col(quoted(text)).cast("string").alias("body")), rule, by_levels)
    own = windows.groupBy(F.col("doc").alias(doc)).agg(F.collect_list(F.struct("at", "n")).alias("__windows"))
    source = (docs.select(*[F.col(quoted(c)) for c in docs.columns if c.lower() not in new], keyed.alias(doc), F.col(quoted(text)).cast("string").alias(body))
              .join(own.hint("merge"), doc, "left").drop(doc))
    source = source.select(*[c for c in source.columns if c not in (body, "__windows")], "__windows", body)
    kept = source.columns[:-2]

    def run(batches):
        for batch in slices(batches):
            data, offsets = text_buffer(batch.columns[-1])
            gone = repeats.covered(batch.columns[-2], offsets, length)
            rows = [(b - a, int(g.sum()), int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()), data[a:b][~g].tobytes())
                    for a, b in zip(offsets.tolist(), offsets[1:].tolist()) for g in (gone[a:b],)]
            values = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *values], names=[*kept, *new])

    schema = source.select(*kept, *[F.lit(0).cast("bigint").alias(c) for c in new[:3]], F.lit(b"").alias(new[3])).schema
    return source.mapInArrow(run, schema)
