"""Importance resampling: drawing the documents that look most like a target collection.

Both collections are reduced to counts of hashed word n-grams. A feature's gain is the logarithm of
how much more frequent its bucket is in the target, a document's weight the mean gain of its
features, and adding Gumbel noise to the weights turns "the highest scores" into a random draw
without replacement that favours high weights.

A byte table lower-cases a UTF-8 text and blanks everything that parts words, so that one split
yields the words; the CRC-32 of an n-gram is carried on to the next longer one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import quoted, slices
from playmart.operators.keys import with_sequence
from playmart.session import new_scratch_dir

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else 0x20 for b in range(256))
#: A long text is split piece by piece of about so many bytes.
BLOCK_BYTES = 1 << 20


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded length."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES) if len(text) - start > BLOCK_BYTES else -1
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def features(text: bytes, longest: int) -> Iterator[tuple[int, list[int]]]:
    """Length and CRC-32 of every run of 1 to `longest` words, joined by one space; in lists, for each
    block of the text one per length."""
    before = []
    for block in words(text.translate(WORD_BYTES)):
        block = before + block
        runs = list(map(crc32, block))
        yield 1, runs[len(before):]
        for length in range(2, longest + 1):
            runs = [crc32(b" " + word, run) for run, word in zip(runs, block[length - 1:])]
            yield length, runs[max(0, len(before) - length + 1):]
        before = block[len(block) - min(longest - 1, len(block)):]


def texts(column: pa.Array) -> list[bytes]:
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> dict[int, int]:
    """How many features of all texts fall into each bucket; at most `buckets` rows reach the driver."""
    def run(batches):
        total = Counter()
        for batch in slices(batches):
            found = Counter()
            for t in texts(batch.column(0)):
                for _, runs in features(t, longest):
                    found.update(runs)
            for crc, n in found.items():
                total[crc % buckets] += n
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], names=["bucket", "n"])

    counted = docs.select(F.col(quoted(text)).cast("string").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    return dict(counted.groupBy("bucket").agg(F.sum("n")).collect())


def gains(source: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """1000 times the logarithm of each bucket's share in the target over that in the source, rounded
    down; every bucket counts one more than it holds."""
    of_source, of_target = float(sum(source.values()) + buckets), float(sum(target.values()) + buckets)
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * of_source / ((source.get(b, 0) + 1) * of_target))) for b in range(buckets)]


def noise(seed: int, key: str | None) -> int:
    """1000 times a standard Gumbel number that depends only on the seed and the key."""
    h = int(sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", longest: int = 1,
             buckets: int = 10000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draws `percent` of the documents with at least `least_words` words, by similarity to `target`.

    Returns one row per document: `doc` (its key), `n_features`, `weight`, `score` and `rank`, from 1
    for the highest score; null if not drawn. Equal scores rank by key, null first. A null or empty
    text has no features and weight 0. Rows that repeat a key get the same noise and compete on their
    own. An empty table gives no rows; an empty target makes rare features count as much as they can.
    """
    weigh = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets), buckets)

    def run(batches):
        for batch in slices(batches, 1):
            rows = []
            for name, t in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                n_words = n = total = 0
                for length, runs in features(t, longest):
                    n_words += len(runs) if length == 1 else 0
                    n += len(runs)
                    total += sum([weigh[crc % buckets] for crc in runs])
                weight = total // n if n else 0
                rows.append((n_words, n, weight, weight + noise(seed, name)))
            yield pa.RecordBatch.from_arrays([batch.column(2), *(pa.array(c, pa.int64()) for c in zip(*rows))], names=names)

    names = ["doc", "n_words", "n_features", "weight", "score"]
    own = docs.select(F.col(quoted(key)).cast("string").alias("name"), F.col(quoted(text)).cast("string").alias("text"), F.col(quoted(key)).alias("doc"))
    schema = f"doc {own.schema['doc'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint, score bigint"
    path = new_scratch_dir(docs.sparkSession, "weights")
    own.mapInArrow(run, schema).write.parquet(path)
    scored = docs.sparkSession.read.schema(schema).parquet(path)
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    placed = with_sequence(scored, "place", [enough.desc(), F.col("score").desc(), F.col("doc").asc()])
    return placed.select("doc", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
