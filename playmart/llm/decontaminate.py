"""Benchmark decontamination with a generalised suffix automaton of the test items.

The normalised words of all items go into one automaton. Every document is streamed through it,
which gives for each word the length of the longest item passage that ends there. Words inside
an occurrence of a whole window of an item are hit.

The automaton is built on the driver for one block of items at a time, whose size is bounded by
a number of words, so that a benchmark of any size works: further blocks are further passes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import append_columns, free_name, quoted

#: Consecutive words that count as a passage of an item; a shorter item counts as a whole.
WINDOW_WORDS = 10
#: Item words per automaton, which bounds its size on the driver and in every task.
BLOCK_WORDS = 200_000
#: Lower-cases A-Z; characters below 0x80 that are neither letters nor digits part words.
NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class SuffixAutomaton:
    """Generalised suffix automaton over word numbers; each state knows the items it occurs in."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.items = [i for i, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: list[set[int]] = [set()]
        ends = []
        for k, (_, words) in enumerate(items):
            last = 0
            for w in words:
                last = self._extend(last, self.vocabulary.setdefault(w, len(self.vocabulary)))
                self.owners[last].add(k)
            if words and len(words) < window:
                ends.append((last, k, len(words)))
        for v in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[v] > 0:
                self.owners[self.link[v]] |= self.owners[v]
        whole: dict[int, list[tuple[int, int]]] = {}
        for v, k, n in ends:
            whole.setdefault(v, []).append((n, k))
        self.short = [()] * len(self.link)
        for v in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.short[v] = self.short[self.link[v]] + tuple(whole.get(v, ()))
        self.shortest = min([window, *(n for _, _, n in ends)])

    def _extend(self, last: int, c: int) -> int:
        q = self.next[last].get(c)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, c, q)
        new = self._state(self.length[last] + 1)
        p = last
        while p >= 0 and c not in self.next[p]:
            self.next[p][c] = new
            p = self.link[p]
        if p < 0:
            self.link[new] = 0
        else:
            q = self.next[p][c]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, c, q)
        return new

    def _state(self, length: int) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        self.owners.append(set())
        return len(self.link) - 1

    def _split(self, p: int, c: int, q: int) -> int:
        """The part of state q that is reached from p gets a state of its own."""
        copy = self._state(self.length[p] + 1)
        self.next[copy], self.link[copy] = dict(self.next[q]), self.link[q]
        self.owners[copy] = set(self.owners[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(c) == q:
            self.next[p][c] = copy
            p = self.link[p]
        return copy

    def matches(self, numbers: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, longest length) for each word where some passage ends."""
        state = length = 0
        step, link, lengths = self.next, self.link, self.length
        for i, c in enumerate(numbers):
            if c < 0:
                state = length = 0
                continue
            while state and c not in step[state]:
                state = link[state]
                length = lengths[state]
            state = step[state].get(c, 0)
            length = length + 1 if state else 0
            if length:
                yield i, state, length

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int], int]:
        """Hit spans of words, the items whose windows occur, and the longest match."""
        get = self.vocabulary.get
        numbers = [get(w, -1) for w in words]
        known = np.array(numbers) >= 0
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False)).reshape(-1, 2)
        spans, items, longest = [], set(), 0
        for a, b in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            for i, state, length in self.matches(numbers[a:b]):
                longest = max(longest, length)
                end = a + i + 1
                if length >= self.window:
                    v = state
                    while self.length[self.link[v]] >= self.window:
                        v = self.link[v]
                    items |= self.owners[v]
                    spans.append((end - self.window, end))
                for n, k in self.short[state]:
                    if n <= length:
                        items.add(k)
                        spans.append((end - n, end))
        return spans, items, longest


def item_blocks(benchmark: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with at least one word, in blocks of about `block_words` words."""
    block, n = [], 0
    rows = benchmark.select(F.col(quoted(item_id)).cast("string"), F.col(quoted(text)).cast("string"))
    for name, body in rows.where(F.col(rows.columns[0]).isNotNull()).toLocalIterator():
        if found := normal_words(body.encode() if body else None):
            block.append((name, found))
            n += len(found)
        if n >= block_words:
            yield block
            block, n = [], 0
    if block:
        yield block


def mark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
         item_text: str = "text", window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS,
         keep_text: bool = True, rest: str | None = None) -> DataFrame:
    """Adds `n_words`, `hit_spans` (flat array of word starts and ends, merged and ordered) and
    `hit_items` (item ids as strings, ordered) to every document.

    Null and empty texts have no words. Items without a word or an id match nothing; items that
    repeat an id count once. An empty benchmark leaves every document clean. With `rest`, a column of
    that name has the text without its hit passages.
    """
    automata = [SuffixAutomaton(b, window) for b in item_blocks(benchmark, item_id, item_text, block_words)]
    ddl = "n_words bigint, hit_spans array<int>, hit_items array<string>"

    def compute_with(automaton: SuffixAutomaton | None):
        def compute(column: pa.Array) -> list[pa.Array]:
            counts, spans, items = [], [], []
            for body in column.cast(pa.binary()).to_pylist():
                found = normal_words(body)
                hit, own, _ = automaton.scan(found) if automaton and found else ([], set(), 0)
                counts.append(len(found))
                spans.append(merged(hit))
                items.append(sorted({automaton.items[k] for k in own}) if own else [])
            return [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
        return compute

    def compute_all(column: pa.Array) -> list[pa.Array]:
        parts = [compute_with(a)(column) for a in automata]
        spans = [merged([p for s in row for p in zip(s[::2], s[1::2])]) for row in zip(*(p[1].to_pylist() for p in parts))]
        items = [sorted(set().union(*row)) for row in zip(*(p[2].to_pylist() for p in parts))]
        return [parts[0][0], pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

    compute = compute_all if len(automata) > 1 else compute_with(automata[0] if automata else None)
    if not rest:
        return append_columns(docs, text, ddl, compute, keep_text)

    def compute_rest(column: pa.Array) -> list[pa.Array]:
        found = compute(column)
        own = [cut(t, s) if s else t for t, s in zip(column.to_pylist(), found[1].to_pylist())]
        return [*found, pa.array(own, pa.string())]

    return append_columns(docs, text, f"{ddl}, {quoted(rest)} string", compute_rest, keep_text)


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping and touching spans joined, as a flat list of starts and ends."""
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                     item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """`docs` with every benchmark passage cut out of the text, from its first word to its last.

    Texts without such passages, null ones too, stay as they are.
    """
    rest = free_name(docs.columns, "rest")
    marked = mark(docs, benchmark, text, item_id, item_text, window, keep_text=False, rest=rest)
    return marked.select(*[F.col(quoted(rest)).alias(text) if c == text else F.col(quoted(c)) for c in docs.columns
                           if c == text or c.lower() not in ("n_words", "hit_spans", "hit_items")])


def cut(text: str, spans: list[int]) -> str:
    """The text without the words of the spans (flat starts and ends) and what stands between them."""
    places = [m.span() for m in _WORD.finditer(re.sub("[A-Z]", lambda m: m[0].lower(), text))]
    out, at = [], 0
    for a, b in zip(spans[::2], spans[1::2]):
        out.append(text[at:places[a][0]])
        at = places[b - 1][1]
    return "".join([*out, text[at:]])
