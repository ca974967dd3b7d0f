"""Removing long passages that recur anywhere in a corpus, with phrase automata.

First, recurring passages are confirmed over the whole corpus. The passages of a group of
documents are then compiled into an Aho-Corasick automaton; one automaton per group keeps each
small however many passages the corpus has. The group's documents are streamed through it,
which locates every occurrence by its very words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import repeats
from playmart.llm.columns import free_name, quoted, slices, text_buffer
from playmart.llm.hashing import words

#: Consecutive words that make a passage, and the words of a seed by which passages meet.
PASSAGE_WORDS, SEED_WORDS = 35, 12
#: Text per automaton.
SHARD_BYTES = 1 << 20


def tiles(covered: np.ndarray, first: np.ndarray, length: int) -> set[tuple[int, int]]:
    """Passages of `length` words that together cover each stretch of recurring words exactly."""
    opens, closes = covered.copy(), covered.copy()
    opens[1:] &= ~covered[:-1]
    closes[:-1] &= ~covered[1:]
    inner = first[(first > 0) & (first < len(covered))]  # a stretch never goes on into the next text
    opens[inner], closes[inner - 1] = covered[inner], covered[inner - 1]
    out = set()
    for a, b in zip(np.flatnonzero(opens).tolist(), (np.flatnonzero(closes) + 1).tolist()):
        out.update((i, i + length) for i in range(a, b - length + 1, length))
        out.add((b - length, b))
    return out


class PhraseAutomaton:
    """Locates passages, given as words joined by spaces, in texts of words."""

    def __init__(self, passages: set[bytes]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for p in passages:
            self.automaton.add_word(f" {p.decode('latin-1')} ", len(p))
        self.automaton.make_automaton()

    def cover(self, found: list[bytes], length: int) -> np.ndarray:
        """For each word: is it inside an occurrence? All passages have `length` words."""
        edges = np.zeros(len(found) + 1, np.int32)
        ends = np.cumsum([len(w) + 1 for w in found])  # of the space after each word
        hits = [end for end, _ in self.automaton.iter(f" {b' '.join(found).decode('latin-1')} ")]
        last = np.searchsorted(ends, hits) + 1
        np.add.at(edges, last - length, 1)
        np.add.at(edges, last, -1)
        return np.cumsum(edges[:-1]) > 0


def remove_recurring(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = PASSAGE_WORDS) -> DataFrame:
    """`docs` with `n_words`, `n_removed` and `kept_text`, the words outside recurring passages.

    A word goes if any run of `length` words that covers it also starts elsewhere in the corpus.
    Kept words are joined by one space. A null text has no words. Keys are integers that name
    documents: equal rows are one document. Existing columns of the new names are replaced.
    """
    rule = repeats.Rule(length, min(SEED_WORDS, length), by_word=True, spare_first=False)
    new = ("n_words", "n_removed", "kept_text")
    doc, body = free_name(docs.columns, "doc"), free_name(docs.columns, "body")
    keyed = F.coalesce(F.col(quoted(key)).cast("bigint"), F.lit(-1 << 63))
    windows = repeats.repeated_windows(docs.select(keyed.alias("doc"), F.col(quoted(text)).cast("string").alias("body")), rule)
    own = windows.groupBy(F.col("doc").alias(doc)).agg(F.collect_list(F.struct("at", "n")).alias("__windows"))
    source = (docs.select(*[F.col(quoted(c)) for c in docs.columns if c.lower() not in new], keyed.alias(doc), F.col(quoted(text)).cast("string").alias(body))
              .join(own.hint("merge"), doc, "left").drop(doc))
    source = source.select(*[c for c in source.columns if c not in (body, "__windows")], "__windows", body)
    kept = source.columns[:-2]

    def run(batches):
        for batch in slices(batches, limit=SHARD_BYTES):
            data, offsets = text_buffer(batch.columns[-1])
            starts, ends, first = words(data, offsets)
            raw = data.tobytes()
            every = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            recurring = repeats.covered(batch.columns[-2], first, length)
            passages = {b" ".join(every[a:b]) for a, b in tiles(recurring, first, length)}
            automaton = PhraseAutomaton(passages) if passages else None
            counts, removed, texts = [], [], []
            for a, b in zip(first.tolist(), first[1:].tolist()):
                own = every[a:b]
                gone = automaton.cover(own, length) if automaton and b - a >= length else np.zeros(b - a, bool)
                counts.append(b - a)
                removed.append(int(gone.sum()))
                texts.append(b" ".join([w for w, g in zip(own, gone.tolist()) if not g] if removed[-1] else own).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], names=[*kept, *new])

    schema = source.select(*kept, F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"), F.lit("").alias("kept_text")).schema
    return source.mapInArrow(run, schema)
