"""Collocations: phrases whose words occur together far more often than apart.

Texts are cut into pieces at punctuation, and the words of all pieces form a relation of occurrences,
sorted by piece and position. Longer phrases are mined from shorter ones level by level. Joining the
relation with itself on the piece and the next position gives the occurrences one word longer; they are
grouped and counted, and only occurrences of frequent groups go on to the next level. Each level is
stored, as blocks of about a megabyte of text, so the join is a merge inside a block.

Groups are first counted by fingerprint, and a bitmap of fixed size carries the frequent ones to the
blocks. Whatever it lets through in error is removed by the count of the phrases themselves.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm import frequent
from playmart.llm.columns import quoted, slices
from playmart.llm.hashing import mix
from playmart.session import new_scratch_dir

#: Text bytes of a block. A block ends with a piece, so one very long piece is a block of its own.
BLOCK_BYTES = 1 << 20
#: Bytes that a task holds back for all languages together before it closes their blocks.
PENDING_BYTES = 32 << 20
#: Stands for the end of a piece; as it parts pieces, no word contains it.
END = b"."
#: Lower case for ASCII letters, a blank for the tab, and the end mark for what parts pieces.
PIECE_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b == 0x09 else END[0] if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
BLOCK = "lang string, words array<binary>, codes binary, starts binary, n_starts bigint, phrases array<string>, counts array<bigint>"


def word_codes(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a block, and its words in order as numbers from 1; 0 ends a piece."""
    coded = pa.array(text.replace(END, b" . ").split(), pa.binary()).dictionary_encode()
    end = pc.index(coded.dictionary, END).as_py()
    codes = coded.indices.to_numpy(False).astype(np.uint32) + 1
    if end >= 0:
        codes[codes == end + 1] = 0
    return coded.dictionary, codes


def occurrences(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """The first level: blocks of words of one language, in which every word starts a phrase."""
    def close(name: str, parts: list[bytes]) -> pa.RecordBatch:
        words, codes = word_codes(END.join(parts))
        return to_batch(name, words, codes, np.flatnonzero(codes), [], [])

    def run(batches):
        pending, sizes = {}, {}
        for batch in slices(batches):
            for name, t in zip(batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "").cast(pa.large_binary()).to_pylist()):
                t, start = t.translate(PIECE_BYTES), 0
                while start < len(t):
                    stop = t.find(END, start + BLOCK_BYTES - sizes.get(name, 0)) if len(t) - start + sizes.get(name, 0) > BLOCK_BYTES else -1
                    stop = len(t) if stop < 0 else stop
                    pending.setdefault(name, []).append(t[start:stop])
                    sizes[name] = sizes.get(name, 0) + stop - start
                    start = stop
                    if sizes[name] >= BLOCK_BYTES:
                        yield close(name, pending.pop(name))
                        del sizes[name]
            if sum(sizes.values()) > PENDING_BYTES:
                yield from (close(*x) for x in pending.items())
                pending, sizes = {}, {}
        yield from (close(*x) for x in pending.items())

    own = docs.select(F.coalesce(F.col(quoted(lang)).cast("string"), F.lit("und")), F.col(quoted(text)).cast("string"))
    return own.mapInArrow(run, BLOCK)


def to_batch(lang: str, words: pa.Array, codes: np.ndarray, starts: np.ndarray, phrases: list, counts) -> pa.RecordBatch:
    """One block as a row. Starts are kept as one bit for each place."""
    bits = np.zeros(len(codes), bool)
    bits[starts] = True
    row = [pa.array([lang]), pa.array([words], pa.list_(pa.binary())), pa.array([codes.tobytes()], pa.binary()),
           pa.array([np.packbits(bits).tobytes()], pa.binary()), pa.array([len(starts)], pa.int64()), pa.array([phrases], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(row, names=[c.split()[0] for c in BLOCK.split(", ")])


class Block:
    """A stored block, joined up to phrases of `length` words."""

    def __init__(self, batch: pa.RecordBatch, i: int, length: int):
        self.lang, self.words = batch.column(0)[i].as_py(), batch.column(1)[i].values
        self.codes, self.length = np.frombuffer(batch.column(2)[i].as_buffer(), np.uint32), length
        there = np.unpackbits(np.frombuffer(batch.column(3)[i].as_buffer(), np.uint8), count=len(self.codes)).view(bool)
        if length > 1:
            # A place and the next one both start a shorter phrase; the end of a piece starts none.
            there = there[:-1] & there[1:]
        self.starts = np.flatnonzero(there)
        self.lang_mark = np.array([xxhash.xxh64_intdigest(self.lang)], np.uint64)
        self.word_marks = np.array([0, *map(xxhash.xxh64_intdigest, self.words.to_pylist())], np.uint64)

    def extended(self, marks: np.ndarray, codes: np.ndarray | slice) -> np.ndarray:
        """Fingerprints of phrases one word longer."""
        return mix(marks * np.uint64(0x9E3779B97F4A7C15) + self.word_marks[codes])

    def fingerprints(self) -> np.ndarray:
        """One for each start, from the language and the words of its phrase."""
        out = self.lang_mark
        for i in range(self.length):
            out = self.extended(out, self.codes[self.starts + i])
        return out

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct fingerprints and how often each occurs."""
        if self.length > 1:
            return np.unique(self.fingerprints(), return_counts=True)
        return self.extended(self.lang_mark, slice(1, None)), np.bincount(self.codes, minlength=len(self.words) + 1)[1:]

    def kept(self, groups: np.ndarray) -> pa.RecordBatch:
        """The block with only the starts whose bit in the bitmap is set, and its phrases counted."""
        if self.length == 1:
            spelled = np.flatnonzero(frequent.passes(groups, self.extended(self.lang_mark, slice(1, None))))[:, None] + 1
            counts = np.bincount(self.codes, minlength=len(self.words) + 1)[spelled[:, 0]]
            starts = np.flatnonzero(np.isin(np.arange(len(self.words) + 1), spelled)[self.codes])
        else:
            starts = self.starts[frequent.passes(groups, self.fingerprints())]
            own = self.codes[starts].astype(np.int64)
            for i in range(1, self.length):
                own = np.unique(own * (len(self.words) + 1) + self.codes[starts + i], return_inverse=True)[1]
            first, counts = np.zeros(own.max(initial=-1) + 1, np.int64), np.bincount(own)
            first[own] = starts
            spelled = self.codes[first[:, None] + np.arange(self.length)]
        words = [b"", *self.words.to_pylist()]
        phrases = [b" ".join([words[c] for c in g]) for g in spelled.tolist()] if self.length > 1 else [words[c] for c in spelled[:, 0].tolist()]
        # Words outside all phrases are forgotten, and the others numbered anew.
        used = np.zeros(len(self.codes), bool)
        for i in range(self.length):
            used[starts + i] = True
        codes = self.codes * used
        there = np.zeros(len(words), bool)
        there[codes] = True
        there[0] = False
        return to_batch(self.lang, pa.array([words[c] for c in np.flatnonzero(there).tolist()], pa.binary()), (np.cumsum(there) * there).astype(np.uint32)[codes],
                        starts, pa.array(phrases, pa.binary()).cast(pa.string()), counts)


def frequent_groups(level: DataFrame, length: int, least: int) -> np.ndarray:
    """The bitmap of fingerprints that occur at least `least` times as phrases of `length` words."""
    return frequent.bitmap(level, lambda batch: (Block(batch, i, length).counted() for i in range(batch.num_rows)), least)


def phrase_counts(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to `longest` words that occur at least `least` times in a language, and all words.

    Returns (lang, length, phrase, n), and (lang, n) with the number of word occurrences.
    """
    spark, path = docs.sparkSession, new_scratch_dir(docs.sparkSession, "phrases")
    store = lambda df, name: df.write.option("compression", "zstd").parquet(f"{path}/{name}")
    store(occurrences(docs, lang, text), "0")
    for length in range(1, longest + 1):
        level = spark.read.parquet(f"{path}/{length - 1}").select("lang", "words", "codes", "starts")
        groups = frequent_groups(level, length, least)

        def keep(batches, length=length, groups=groups):
            for batch in batches:
                for i in range(batch.num_rows):
                    yield Block(batch, i, length).kept(groups)

        store(level.mapInArrow(keep, BLOCK), str(length))
        counted = (spark.read.parquet(f"{path}/{length}").select("lang", F.explode(F.arrays_zip("phrases", "counts")).alias("x"))
                   .groupBy("lang", F.col("x.phrases").alias("phrase")).agg(F.sum("x.counts").alias("n")).where(F.col("n") >= least))
        store(counted.select("lang", F.lit(length).alias("length"), "phrase", "n"), f"counts-{length}")
    found = reduce(DataFrame.unionByName, [spark.read.parquet(f"{path}/counts-{i}") for i in range(1, longest + 1)])
    return found, spark.read.parquet(f"{path}/0").groupBy("lang").agg(F.sum("n_starts").alias("n"))


def mine(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 4, least: int = 30, top: int = 2000,
         explained_percent: int = 80) -> DataFrame:
    """The `top` collocations of 2 to `longest` words of every language.

    A phrase that occurs `a` times is cut in two where 2000000 * a / (l + r), rounded down, is lowest; l
    and r are the occurrences of the parts, and of equal cuts the first counts. A phrase is left out if a
    longer frequent one contains it and has at least `explained_percent` of its occurrences. Returns
    `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`. Equal scores
    rank by occurrences, then by phrase. A null language is "und"; null and empty texts have no phrases.
    """
    found, words = phrase_counts(docs, lang, text, longest, least)
    spelled = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    phrases = found.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), "length", spelled.alias("words"))
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right")))
    of = lambda side, n: found.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    # Decimals, as the products may pass 64 bits.
    score = F.expr("cast(a as decimal(28, 0)) * 2000000 div cast(l + r as decimal(28, 0))")
    lowest = (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = (phrases.where("length > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
             .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    explained = F.expr(f"cast(longer as decimal(28, 0)) * 100 >= cast(a as decimal(28, 0)) * {int(explained_percent)}")
    left = lowest.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(explained, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase"))
    ranked = left.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
