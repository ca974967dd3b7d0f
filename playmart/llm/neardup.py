"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its shingles. BagMinHash signatures find candidates: every shingle
has a Poisson process of points over its weight, made of independent processes over the weight
levels [0, 1), [1, 2), [2, 4), ..., and only points below the shingle's count are kept. The
earliest point in each component of the signature is the same for two documents with the
probability of their weighted Jaccard similarity. Documents that agree on a band of components
form clusters, inside which the true overlap of the multisets decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import quoted, slices, text_buffer
from playmart.llm.hashing import Runs, byte_runs, mix, words
from playmart.llm.repeats import packed, unpacked
from playmart.operators.graph import connected_components
from playmart.session import new_scratch_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At the similarity 0.8, all bands fail together with a probability of 5e-8.
BANDS, BAND_ROWS = 32, 4
#: Documents of a cluster that are compared in one task; larger clusters are compared by pairs of blocks.
BLOCK_DOCUMENTS = 1000
_STEP, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BAND = np.dtype([("key", "u8"), ("doc", "i8")])


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts: (text, fingerprint, count), ordered.
    A text of fewer words, but not none, is one shingle."""
    starts, ends, first = words(data, offsets)
    runs = Runs(byte_runs(data).of(starts, ends))
    n = np.diff(first)
    many = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), many)
    begin = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    value = runs.of(begin, np.minimum(begin + size, first[text + 1]))
    order = np.argsort(value)
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(n))), kind="stable")]
    text, value = text[order], value[order]
    head = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[:len(text)])
    return text[head], value[head], np.diff(np.append(head, len(text)))


def signatures(text: np.ndarray, value: np.ndarray, count: np.ndarray, texts: int, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """BagMinHash: for each text, the time of the earliest point in each of `size` components."""
    levels = 1 + np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64)
    own = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(own)) - np.repeat(np.cumsum(levels) - levels, levels)
    bottom = np.where(level > 0, 2.0**(level - 1), 0.0)
    height = np.maximum(bottom, 1.0)
    text, limit = text[own], count[own]
    seed, time = mix(value[own] + level.astype(np.uint64) * _SECOND), np.zeros(len(own))
    best, drawn = np.full(texts * size, np.inf), 0
    while len(seed):
        # Few processes outlast their first points; those take many points at once. The steps depend
        # on nothing but the number of points drawn, so a process is the same in every document.
        points = np.arange(drawn + 1, drawn + 1 + (1 if drawn < 4 else 16), dtype=np.uint64)
        drawn += len(points)
        draw = mix(seed[:, None] + points * _STEP)
        times = time[:, None] + np.cumsum(np.log1p((draw >> np.uint64(11)) * -2.0**-53) / -height[:, None], axis=1)
        draw = mix(draw ^ _SECOND)
        inside = bottom[:, None] + (draw & np.uint64(0xFFFFFFFF)) * 2.0**-32 * height[:, None] < limit[:, None]
        component = text[:, None] * size + ((draw >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(best, component[inside], times[inside])
        time = times[:, -1]
        some, own = np.unique(text, return_inverse=True) if drawn > 4 else (slice(None), text)
        going = np.flatnonzero(time < best.reshape(texts, size)[some].max(axis=1)[own])
        seed, time, text, limit, bottom, height = (x[going] for x in (seed, time, text, limit, bottom, height))
    return best.reshape(texts, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each text and band."""
    rows = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)[None] * _SECOND
    for i in range(BAND_ROWS):
        key = mix(key + rows[:, :, i])
    return key


def linked(texts: np.ndarray, offsets: np.ndarray, cluster: np.ndarray, similarity: float) -> np.ndarray:
    """For each text, the first text of its cluster that it is linked to, directly or through others.

    From one text after another, all texts that are still free are compared at once, and those
    similar enough follow in turn. So each pair is compared at most once, and no pair is left out.
    """
    text, value, count = shingles(texts, offsets)
    own = np.repeat(np.arange(len(text)), count)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
    _, element = np.unique(mix(value[own] + nth.astype(np.uint64) * _STEP), return_inverse=True)
    size = np.bincount(text[own], minlength=len(cluster))
    bounds = np.append(0, np.cumsum(size))
    marked, root = np.zeros(len(element) and element.max() + 1, np.int32), np.arange(len(cluster))
    order = np.argsort(cluster, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        free = members[size[members] > 0]
        while len(free) > 1:
            start, queue, free = free[0], [free[0]], free[1:]
            while queue and len(free):
                at = queue.pop()
                near = free[np.minimum(size[free], size[at]) >= similarity * np.maximum(size[free], size[at])]
                if not len(near):
                    continue
                marked[element[bounds[at]:bounds[at + 1]]] = 1
                each = np.concatenate([element[bounds[i]:bounds[i + 1]] for i in near])
                both = np.add.reduceat(marked[each], np.cumsum(size[near]) - size[near])
                marked[element[bounds[at]:bounds[at + 1]]] = 0
                found = near[both >= similarity * (size[near] + size[at] - both) - 1e-9]
                root[found] = start
                queue += found.tolist()
                free = np.setdiff1d(free, found, assume_unique=True)
    return root


def stars(pairs: np.ndarray) -> np.ndarray:
    """Links with the same components as `pairs`: each document to the smallest of its component."""
    ids, ends = np.unique(pairs, return_inverse=True)
    ends, least = ends.reshape(-1, 2), np.arange(len(ids))
    while True:
        low, lower = least[ends], least.copy()
        smallest = np.repeat(low.min(axis=1), 2)
        np.minimum.at(lower, low.ravel(), smallest)
        np.minimum.at(lower, ends.ravel(), smallest)
        lower = lower[lower]
        if np.array_equal(lower, least):
            break
        least = lower
    more = least != np.arange(len(ids))
    return np.stack([ids[more], ids[least[more]]], 1)


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per key: `doc` and `class_id`, the smallest key of its class.

    Classes are the connected components of the links between documents whose weighted Jaccard
    similarity is at least `similarity`. Documents without words, and null texts, are alone.
    Keys are integers that name documents; rows that repeat a key are one document with the class
    of either, and null keys are left out.
    """
    spark = docs.sparkSession
    scratch = new_scratch_dir(spark, "neardup")
    own = docs.select(F.col(quoted(key)).cast("bigint").alias("doc"), F.col(quoted(text)).cast("string").alias("body")).where("doc is not null")

    def sign(batches):
        for batch in slices(batches):
            found, value, count = shingles(*text_buffer(batch.column(1)))
            texts = batch.num_rows
            some = np.unique(found)
            keys = band_keys(signatures(np.searchsorted(some, found), value, count, len(some)))
            sums = [np.zeros(texts, np.uint64) for _ in range(2)]
            for i, s in enumerate(sums):
                np.add.at(s, found, mix(value ^ np.uint64(i * int(_SECOND))) * count.astype(np.uint64))
            offsets = np.zeros(texts + 1, np.int32)
            offsets[some + 1] = BANDS
            content = pa.array([b"%016x%016x" % (a, b) for a, b in zip(*(s.tolist() for s in sums))]).cast(pa.string())
            bands = pa.ListArray.from_arrays(np.cumsum(offsets, dtype=np.int32), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), content, bands], names=["doc", "content", "bands"])

    own.mapInArrow(sign, "doc bigint, content string, bands array<bigint>").write.parquet(f"{scratch}/signed")
    signed = spark.read.parquet(f"{scratch}/signed").where(F.size("bands") > 0)
    # Equal multisets are one class from the start; one document stands for all.
    first = signed.groupBy("content").agg(F.min("doc").alias("first"))
    signed.select("doc", "content").join(first, "content").select("doc", "first").write.parquet(f"{scratch}/copies")
    copies = spark.read.parquet(f"{scratch}/copies")
    alone = signed.join(first.select(F.col("first").alias("doc")).distinct(), "doc", "left_semi")
    buckets = 1 + int(signed.count() * BANDS / 2_000_000)

    def star(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that share a key are linked to the first of them; one row per key goes on."""
        rows = rows[np.lexsort((rows["doc"], rows["key"]))]
        head = np.append(True, rows["key"][1:] != rows["key"][:-1])[:len(rows)]
        leader = rows["doc"][np.flatnonzero(head)[np.cumsum(head) - 1]]
        return stars(np.stack([rows["doc"], leader], 1)[rows["doc"] != leader]), rows[head]

    def send(batches):
        for batch in batches:
            rows = np.zeros(batch.num_rows * BANDS, BAND)
            bands = batch.column(1)
            rows["key"] = bands.flatten().to_numpy(False).view(np.uint64)
            rows["doc"] = np.repeat(batch.column(0).to_numpy(False), BANDS)
            pairs, rest = star(rows)
            # A link that is known already travels as a key that its two documents share.
            known = np.zeros(2 * len(pairs), BAND)
            known["doc"] = pairs.ravel()
            known["key"] = np.repeat(mix(mix(pairs[:, 0].astype(np.uint64)) + pairs[:, 1].astype(np.uint64)), 2)
            rest = np.concatenate([rest, known])
            yield from packed(rest, (rest["key"] % np.uint64(buckets)).astype(np.int32))

    def meet(table):
        pairs = star(unpacked(table["rows"], BAND))[0]
        return pa.table({"src": pa.array(pairs[:, 0]), "dst": pa.array(pairs[:, 1])})

    (alone.select("doc", "bands").mapInArrow(send, "bucket int, rows binary").groupBy("bucket")
     .applyInArrow(meet, "src bigint, dst bigint").write.parquet(f"{scratch}/candidates"))
    pairs = spark.read.parquet(f"{scratch}/candidates")
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    connected_components(ends, pairs).write.parquet(f"{scratch}/clusters")
    clusters = spark.read.parquet(f"{scratch}/clusters")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    tasks = 1 + int(clusters.count() / BLOCK_DOCUMENTS)
    placed = (clusters.join(sizes, "component").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select(F.col("id").alias("doc"), "component", F.when(blocks == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                      .otherwise(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))).alias("task")))

    def verify(table):
        table = table.combine_chunks()
        doc = table["doc"].to_numpy()
        root = linked(*text_buffer(table["body"]), table["component"].to_numpy(), similarity)
        more = root != np.arange(len(root))
        pairs = stars(np.stack([doc[more], doc[root[more]]], 1))
        return pa.table({"src": pa.array(pairs[:, 0]), "dst": pa.array(pairs[:, 1])})

    # The clusters grow with the corpus, so they are never broadcast.
    own.join(placed.hint("merge"), "doc").groupBy("task").applyInArrow(verify, "src bigint, dst bigint").write.parquet(f"{scratch}/links")
    links = spark.read.parquet(f"{scratch}/links")
    classes = connected_components(copies.select(F.col("first").alias("id")).distinct(), links)
    named = copies.join(classes.select(F.col("id").alias("first"), "component"), "first").groupBy("doc").agg(F.min("component").alias("class_id"))
    return own.select("doc").distinct().join(named, "doc", "left").select("doc", F.coalesce("class_id", "doc").alias("class_id"))
