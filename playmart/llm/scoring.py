"""Scoring texts with a probabilistic suffix tree learned from a corpus.

A text is a sequence of lower-case words and an end, and a word a sequence of bytes. The tree's
states are contexts of up to `DEPTH` bytes inside a word. A context is kept where its next-byte
distribution diverges from that of its longest proper suffix, with all its suffixes. Every
distribution is smoothed by the next shorter state's, and the longest suffix state of what was
read gives the next byte's probability. Whole words are the last level: a word's count is smoothed
by its probability in the tree, so a word that was never seen gets the probability of its bytes.

Above the words, states reach back over the preceding word, or over the end before a text's first
word. Every pair that occurs `LEAST_PAIR` times is an entry, so a larger corpus gives a larger model.
A preceding word is kept as a state by the same test of divergence, and smoothed by the words' own
probabilities. So its part of a text's score is one term for each time it occurs, and one for each
of its entries that occurs.

Contexts of bytes count from a fixed share of all bytes on, so the tree has at most (DEPTH + 1) /
LEAST_SHARE entries whatever the corpus; that bound allows sending it to every task. So do the
words that make up a fixed share of all tokens, of which there are at most 1 / COMMON_SHARE:
documents count them on the spot. Pairs are dealt with alike. The counts of all other words and pairs have no bound and stay spread over
the cluster, where documents are joined to them; none of these is frequent enough to weigh on one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import frequent
from playmart.llm.columns import quoted, slices, text_buffer
from playmart.llm.hashing import BASE, byte_runs, mix, words
from playmart.session import new_scratch_dir

DEPTH = 6
LEAST_SHARE = 2e-6
#: Evidence in bits, beyond its suffix, from which a context is kept; weight of the shorter state.
EVIDENCE_BITS, PRIOR = 24.0, 4.0
#: Share of all tokens from which a word is sent to every task, and that for a pair.
COMMON_SHARE, COMMON_PAIR_SHARE = 1e-5, 1e-6
#: Occurrences from which a word is remembered after the one before it.
LEAST_PAIR = 50
#: Text handled at once when words are counted, and bytes of words when they are scored.
TEXT_BYTES, WORD_BYTES = 4 << 20, 1 << 20
#: What stands before and after every word, and in place of a text's end; neither is in a word.
EDGE, END = 0x20, 0x0A
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: The fingerprint that stands for a text's end among those of words.
END_NAME = byte_runs(np.array([END], np.uint8)).of(np.array([0]), np.array([1]))[0]


def padded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with an edge on both sides, one after another, and each one's start there."""
    size = ends - starts + 2
    begin = np.cumsum(size) - size
    out = np.full(int(size.sum()), EDGE, np.uint8)
    inner = np.arange(int((size - 2).sum()))
    word = np.repeat(np.arange(len(size)), size - 2)
    nth = inner - np.repeat(np.cumsum(size - 2) - (size - 2), size - 2)
    out[begin[word] + 1 + nth] = data[starts[word] + nth]
    return out, begin


def pieces(data: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Stretches of padded words: where each begins, its bytes, and their places in their words.
    Each repeats the last bytes of the one before as context, with the place -1."""
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
    for start in range(0, len(data), WORD_BYTES):
        first = max(0, start - DEPTH)
        own = place[first:start + WORD_BYTES].copy()
        own[:start - first] = -1
        yield first, data[first:start + WORD_BYTES], own


def context_keys(data: np.ndarray, place: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte with `order` bytes of its word before it: its index, context and entry (context
    with the byte). Numbers hold the bytes from the low end; their order stands on top."""
    at = np.flatnonzero(place >= max(order, 1))
    context = np.full(len(at), order, np.uint64) << np.uint64(56)
    for i in range(order):
        context |= data[at - 1 - i].astype(np.uint64) << np.uint64(8 * i + 8)
    return at, context, context | data[at].astype(np.uint64)


def shorter(key: np.ndarray, order: int) -> np.ndarray:
    """Entries or contexts of an order without the byte that lies farthest back."""
    return key & np.uint64((1 << (8 * order)) - 1) | np.uint64(order - 1) << np.uint64(56)


def before(entry: np.ndarray, order: int) -> np.ndarray:
    """Entries of an order without the last byte: the entry that ends where their context ends."""
    return (entry & np.uint64((1 << 56) - 1)) >> np.uint64(8) | np.uint64(order - 1) << np.uint64(56)


@dataclass
class SuffixTree:
    """Entries (context and next byte) and contexts as sorted numbers; see `context_keys`."""

    entries: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray

    def scores(self, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """log10 of the probability of each padded word after its first edge."""
        score = np.zeros(len(data))
        for first, part, place in pieces(data, begin):
            factor, value, own = np.ones(len(part)), np.zeros(len(part)), place >= 1
            open_ = own.copy()
            for order in range(DEPTH, -1, -1):
                at, context, entry = context_keys(part, place, order)
                keep = open_[at]
                at, context, entry = at[keep], context[keep], entry[keep]
                found, where = lookup(self.entries, entry)
                value[at[found]] = factor[at[found]] * self.chances[where[found]]
                open_[at[found]] = False
                found_context, where = lookup(self.contexts, context)
                less = found_context & ~found
                factor[at[less]] *= self.rest[where[less]]
            value[open_] = factor[open_] / 256
            score[first + np.flatnonzero(own)] = np.log10(value[own])
        return np.add.reduceat(score, begin) if len(begin) else np.zeros(0)


def lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    where = np.minimum(np.searchsorted(table, keys), max(0, len(table) - 1))
    return (table[where] == keys if len(table) else np.zeros(len(keys), bool)), where


def grow(entries: np.ndarray, counts: np.ndarray, totals: dict[int, int]) -> SuffixTree:
    """Builds the tree from the counts of entries; `totals` holds each context's count of all bytes."""
    order = np.argsort(entries)
    entries, counts = entries[order], counts[order].astype(float)
    chance = np.zeros(len(entries))
    context = entries & ~np.uint64(0xFF)
    names, own = np.unique(context, return_inverse=True)
    total = np.array([totals[int(c)] for c in names], float)
    level = (names >> np.uint64(56)).astype(int)
    left = total - np.bincount(own, counts, len(names))  # of bytes too rare for an entry
    rest = (PRIOR + left) / (total + PRIOR)
    kept = level == 0
    evidence = np.zeros(len(names))

    for k in range(DEPTH + 1):
        rows = np.flatnonzero(level[own] == k)
        if k == 0:
            below = np.full(len(rows), 1 / 256)
        else:
            found, where = lookup(entries, shorter(entries[rows], k))
            below = np.where(found, chance[where], 1 / 256 * LEAST_SHARE)
        raw = counts[rows] / total[own[rows]]
        np.add.at(evidence, own[rows], counts[rows] * np.log2(raw / np.maximum(below, 1e-12)))
        chance[rows] = (counts[rows] + PRIOR * below) / (total[own[rows]] + PRIOR)
        if left.any():
            chance[rows] = (counts[rows] + (PRIOR + left[own[rows]]) * below) / (total[own[rows]] + PRIOR)
    kept |= evidence >= EVIDENCE_BITS
    for k in range(DEPTH, 0, -1):
        rows = np.flatnonzero(kept & (level == k))
        found, where = lookup(names, shorter(names[rows], k))
        kept[where[found]] = True
    stays = kept[own]
    return SuffixTree(entries[stays], chance[stays], names[kept], rest[kept])


def score_documents(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per key: `doc`, `trained`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and
    `score`, the last two as log10.

    Words are parted by ASCII white space and lower-cased in A-Z; each text has one end more. Rows
    where `train` holds are learned from. The base is a unigram model with one added to each count.
    A null text is empty. Keys are integers; the texts of rows that repeat a key count together,
    and rows with a null key are left out.
    """
    spark = docs.sparkSession
    scratch = new_scratch_dir(spark, "scoring")
    own = docs.select(F.col(quoted(key)).cast("bigint").alias("doc"), F.coalesce(train, F.lit(False)).alias("trained"),
                      F.col(quoted(text)).cast("string").alias("body")).where("doc is not null")
    ends = own.where("trained").count()
    own.where("trained").select("body").mapInArrow(count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{scratch}/words")
    learned = spark.read.parquet(f"{scratch}/words")
    tokens, types, symbols = learned.agg(*[F.coalesce(x, F.lit(0)) for x in (F.sum("n"), F.count("*"), F.sum(F.col("n") * (F.octet_length("word") + 1)))]).first()
    tree = learn(learned, symbols, ends)
    tokens, types = tokens + ends, types + (ends > 0)
    weight = types + 1

    def smoothed(count, chance):
        return np.log10((count + weight * 10.0**chance) / (tokens + weight))

    end = float(smoothed(ends, tree.scores(np.array([EDGE, END], np.uint8), np.array([0]))[0]))
    novel = float(np.log10(weight / (tokens + weight)))  # with a word's chance, smoothed(0, chance); long words don't underflow

    def judge(batches):
        for batch in slices(batches, 0, WORD_BYTES):
            data, offsets = text_buffer(batch.column(0))
            count, chance = batch.column(1).to_numpy(False), tree.scores(*padded(data, offsets[:-1], offsets[1:]))
            name = byte_runs(data).of(offsets[:-1], offsets[1:]).view(np.int64)
            yield record(name=name, n=count, base=np.log10(count + 1.0), score=smoothed(count, chance), spelled=chance + novel)

    learned.mapInArrow(judge, "name bigint, n bigint, base double, score double, spelled double").write.parquet(f"{scratch}/judged")
    judged = spark.read.parquet(f"{scratch}/judged")
    counted, often = count_pairs(own.where("trained").select("body"))
    counted.write.parquet(f"{scratch}/pairs")
    learned_tokens = judged.select("name", "n", "score").unionByName(
        spark.range(int(ends > 0)).select(F.lit(int(END_NAME.view(np.int64))).alias("name"), F.lit(ends).alias("n"), F.lit(end).alias("score")))
    states, follows = word_states(spark.read.parquet(f"{scratch}/pairs"), learned_tokens.where(F.col("n") >= LEAST_PAIR), scratch)
    judged = judged.join(states, "name", "left").withColumn("score", F.col("score") + F.coalesce("rest", F.lit(0.0))).drop("rest")
    after_end = states.where(F.col("name") == int(END_NAME.view(np.int64))).first()
    is_common, is_common_pair = F.col("n") >= COMMON_SHARE * tokens, F.col("n") >= COMMON_PAIR_SHARE * tokens
    common = judged.where(is_common).select("name", "base", "score").toArrow()
    names, base, score = by_name(common)
    pair_names, gain = by_name(follows.where(is_common_pair).select("name", "score").toArrow())

    def tell(batches):
        for batch in slices(batches, limit=TEXT_BYTES):
            data, starts, stops, first = lower_words(batch.column(2))
            n = batch.num_rows
            name, in_text = byte_runs(data).of(starts, stops), np.repeat(np.arange(n), np.diff(first))
            known, where = lookup(names, name)
            n_known = np.bincount(in_text[known], minlength=n)
            sums = [np.bincount(in_text[known], x[where[known]], n).astype(float) for x in (base, score)]
            others, example, word = np.unique(name[~known], return_index=True, return_inverse=True)
            # Any word of a text that wasn't learned from may be new, so it counts by its bytes at first.
            new = ~batch.column(1).to_numpy(False)[in_text[~known]]
            needed = np.unique(word[new])
            spelled = np.zeros(len(others))
            spelled[needed] = tree.scores(*padded(data, starts[~known][example[needed]], stops[~known][example[needed]])) + novel
            sums[1] += np.bincount(in_text[~known][new], spelled[word[new]], n)
            follow, follow_text = pair_marks(*pairs(name, first)), np.repeat(np.arange(n), np.diff(first) + 1)
            common_pair, where = lookup(pair_names, follow)
            sums[1] += np.bincount(follow_text[common_pair], gain[where[common_pair]], n)
            rare = ~common_pair & frequent.passes(often, follow)
            follow, which = np.unique(follow[rare], return_inverse=True)
            in_text, word = np.append(in_text[~known], follow_text[rare]), np.append(word, which + len(others))
            others = np.append(others, follow)
            pair, times = np.unique(in_text * max(1, len(others)) + word, return_counts=True)
            in_text, word = np.divmod(pair, max(1, len(others)))
            bounds = pa.array(np.searchsorted(in_text, np.arange(n + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (others[word].view(np.int64), times)]
            yield record(doc=batch.column(0), trained=batch.column(1), words=np.diff(first), known=n_known, base=sums[0], score=sums[1], names=lists[0], times=lists[1])

    own.mapInArrow(tell, "doc bigint, trained boolean, words bigint, known bigint, base double, score double, names array<bigint>, times array<bigint>").write.parquet(f"{scratch}/texts")
    texts = spark.read.parquet(f"{scratch}/texts")
    parts = (judged.where(~is_common).select("name", F.lit(1).alias("known"), "base", "score", "spelled")
             .unionByName(follows.where(~is_common_pair).select("name", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "score", F.lit(0.0).alias("spelled"))))
    # Both sides grow with the corpus, so neither is broadcast. What a word counted by its bytes goes where it is known.
    others = (texts.select("doc", "trained", F.explode(F.arrays_zip("names", "times")).alias("word")).select("doc", "trained", F.col("word.names").alias("name"), F.col("word.times").alias("times"))
              .join(parts.hint("merge"), "name")
              .withColumn("score", F.col("score") - F.when(F.col("trained"), 0.0).otherwise(F.col("spelled")))
              .select("doc", F.lit(False).alias("trained"), F.lit(0).alias("texts"), F.lit(0).alias("words"), (F.col("times") * F.col("known")).alias("known"), *[(F.col("times") * F.col(c)).alias(c) for c in ("base", "score")]))
    sums = (texts.select("doc", "trained", F.lit(1).alias("texts"), "words", "known", "base", "score").unionByName(others)
            .groupBy("doc").agg(F.bool_or("trained").alias("trained"), *[F.sum(c).alias(c) for c in ("texts", "words", "known", "base", "score")]))
    end += after_end.rest if after_end else 0.0
    n_tokens = F.col("words") + F.col("texts")
    return sums.select(
        "doc", "trained", n_tokens.alias("n_tokens"), (F.col("known") + F.col("texts") * int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.col("texts") * float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("score") + F.col("texts") * end).alias("score"))


def record(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def by_name(table: pa.Table) -> list[np.ndarray]:
    """The columns as arrays, sorted by the first, which holds fingerprints."""
    names, *values = (c.to_numpy() for c in table.columns)
    order = np.argsort(names.view(np.uint64))
    return [names.view(np.uint64)[order], *[v[order] for v in values]]


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes of all texts, their words' starts and ends, and each text's first word."""
    data, offsets = text_buffer(texts)
    data = _LOWER[data]
    return data, *words(data, offsets)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of a batch of texts and its count."""
    for batch in slices(batches, limit=TEXT_BYTES):
        data, starts, stops, _ = lower_words(batch.column(0))
        _, example, count = np.unique(byte_runs(data).of(starts, stops), return_index=True, return_counts=True)
        starts, size = starts[example], (stops - starts)[example]
        offsets = np.append(0, np.cumsum(size)).astype(np.int32)
        spelled = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)]
        yield record(word=pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(spelled)), n=count)


def pairs(name: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What stands before each word and end of the texts, and these words and ends themselves."""
    token = np.insert(name, first, END_NAME)
    return token[:-1], token[1:]


def pair_marks(previous: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(previous * BASE + token)


def count_pairs(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The pairs of neighbours that occur `LEAST_PAIR` times (previous, name, n), and a bitmap that has them all."""
    def neighbours(batch):
        for part in slices([batch], limit=TEXT_BYTES):
            data, starts, stops, first = lower_words(part.column(0))
            yield pairs(byte_runs(data).of(starts, stops), first)

    often = frequent.bitmap(texts, lambda batch: (np.unique(pair_marks(*x), return_counts=True) for x in neighbours(batch)), LEAST_PAIR)

    def count(batches):
        for batch in batches:
            for previous, token in neighbours(batch):
                mark = pair_marks(previous, token)
                kept = np.flatnonzero(frequent.passes(often, mark))
                _, example, n = np.unique(mark[kept], return_index=True, return_counts=True)
                yield record(previous=previous[kept[example]].view(np.int64), name=token[kept[example]].view(np.int64), n=n)

    counted = texts.mapInArrow(count, "previous bigint, name bigint, n bigint").groupBy("previous", "name").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= LEAST_PAIR), often


def word_states(counted: DataFrame, known: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """The preceding words that are states, and their entries, from the counted pairs and the `known`
    words (name, n, score).

    A state (name, rest) adds `rest` to a text's score for each time it occurs: what it leaves to the
    words' own probabilities. An entry (name, n, score) is named by the pair and adds `score`.
    """
    spark = counted.sparkSession
    entries = counted.join(known.select("name", "score"), "name")
    bits = F.sum(F.col("n") * (F.log2("n") - F.col("score") * float(np.log2(10))))
    (entries.groupBy("previous").agg(F.sum("n").alias("followed"), bits.alias("bits"))
     .join(known.select(F.col("name").alias("previous"), F.col("n").alias("total")), "previous")
     .where(F.col("bits") - F.col("followed") * F.log2("total") >= EVIDENCE_BITS)
     .select("previous", "total", (F.col("total") - F.col("followed") + PRIOR).alias("left")).write.parquet(f"{scratch}/states"))
    states = spark.read.parquet(f"{scratch}/states")

    def name_pairs(batches):
        for batch in batches:
            previous, token, n, score, left = (c.to_numpy(False) for c in batch.columns)
            mark = pair_marks(previous.view(np.uint64), token.view(np.uint64))
            yield record(name=mark.view(np.int64), n=n, score=np.log10(n / (left * 10.0**score) + 1))

    (entries.join(states, "previous").select("previous", "name", "n", "score", "left")
     .mapInArrow(name_pairs, "name bigint, n bigint, score double").write.parquet(f"{scratch}/follows"))
    return (states.select(F.col("previous").alias("name"), F.log10(F.col("left") / (F.col("total") + PRIOR)).alias("rest")),
            spark.read.parquet(f"{scratch}/follows"))


def learn(counted: DataFrame, symbols: int, ends: int) -> SuffixTree:
    """The tree of the counted words, which have `symbols` bytes with one edge each, and of `ends`
    text ends, which follow a word's edge.

    An entry is at most as frequent as the two that lack its first or last byte, so each order
    counts only what the order before leaves possible.
    """
    least = max(2.0, LEAST_SHARE * (symbols + ends))
    counts, total = {}, {0: symbols}
    shared = np.zeros(0, np.uint64)
    for order in range(DEPTH + 1):
        def candidates(batches, order=order, shared=shared):
            for batch in slices(batches, 0, WORD_BYTES):
                data, offsets = text_buffer(batch.column(0))
                data, begin = padded(data, offsets[:-1], offsets[1:])
                weight = np.repeat(batch.column(1).to_numpy(False), np.diff(np.append(begin, len(data))))
                for first, part, place in pieces(data, begin):
                    at, _, entry = context_keys(part, place, order)
                    if order:
                        possible = lookup(shared, shorter(entry, order))[0] & lookup(shared, before(entry, order))[0]
                        at, entry = at[possible], entry[possible]
                    keys, where = np.unique(entry, return_inverse=True)
                    yield record(key=keys.view(np.int64), n=np.bincount(where, weight[first + at], len(keys)).astype(np.int64))

        found = counted.mapInArrow(candidates, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
        keys, n = (c.to_numpy() for c in found.columns)
        shared = np.sort(keys.view(np.uint64))
        counts |= zip(keys.tolist(), n.tolist())
        # A context is followed as often as the entry that ends with it occurs.
        total |= {(order + 1) << 56 | (k & (1 << 56) - 1) << 8: c for k, c in zip(keys.tolist(), n.tolist())}
    for context in (0, 1 << 56 | EDGE << 8):
        counts[context | END] = counts.get(context | END, 0) + max(ends, 1)
        total[context] = total.get(context, 0) + max(ends, 1)
    return grow(np.array(list(counts), np.uint64), np.array(list(counts.values()), np.int64), total)
