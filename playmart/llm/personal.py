"""Personal data in text: generators propose spans, boosted trees select among them.

Well-formed e-mail addresses, IP addresses, card and phone numbers are always found, and so are
tokens after a word that announces a secret. Beyond these, generators with high recall propose
overlapping spans: addresses with a spelled-out `@`, phone numbers without `+`, and long tokens.
Trees judge each by its format and context. They learn from what is always found, rewritten
without the sign that gave it away, so that they know the forms which lack it. Other candidates
stand for what isn't private, save those that look like the rewritten ones: their nature is
unknown. Thresholds are calibrated per kind on candidates that the trees haven't seen.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import trees
from playmart.llm.columns import append_columns, quoted, slices

#: The order of kinds among spans with the same start.
KINDS = ("email", "ip", "card", "phone", "secret")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PROPOSALS = {
    "email": re.compile(r"[\w.%+-]{1,64}(?:@| ?[(\[]at[)\]] ?)[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+"),
    "phone": re.compile(r"[+(]?(?<![0-9])[0-9][0-9 ().-]{6,20}[0-9](?![0-9])"),
    "secret": re.compile(r"[A-Za-z0-9+/_=-]{16,}"),
}
_ANNOUNCED = re.compile(r"(?:token|secret|passw\w*|api[ _-]?key|auth\w*|credential\w*)\W{1,6}$", re.I)
#: Documents whose candidates the trees are fitted on, and the characters read of each.
FIT_DOCUMENTS, FIT_CHARS = 4000, 6000
#: Share of accepted candidates that must be right among those held back.
PRECISION = 0.99
#: Share of the rewritten examples that may look less private than a candidate of unknown nature.
DOUBT = 0.05
#: Passes that set candidates of unknown nature aside, and how many features tell the format.
PASSES, FORMAT = 4, 14

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    d = [int(c) for c in reversed(digits)]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost addresses that don't overlap. The name's start is sought backwards from each `@`,
    which takes time in proportion to the text even where long runs have no `@`."""
    out, free = [], 0
    for m in _DOMAIN.finditer(text):
        begin = m.start()
        while begin > free and not _NOT_LOCAL.match(text, begin - 1):
            begin -= 1
        if begin < m.start():
            out.append((begin, m.end(), "email"))
            free = m.end()
    return out


def certain(text: str) -> list[Span]:
    """Spans of the four checked kinds, ordered by start and kind."""
    out = emails(text) if "@" in text else []
    if not _DIGIT.search(text):
        return out
    out += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            out.append((*m.span(), "card"))
    if "+" in text:
        out += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return ordered(out)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def candidates(text: str) -> list[Span]:
    """Possible spans of every kind; they may overlap. Only e-mail addresses can lack a digit.
    A secret is a whole run of its characters, however long and wherever its digits stand."""
    has_digit, has_at = _DIGIT.search(text), any(a in text for a in ("@", "(at)", "[at]"))
    return [(*m.span(), kind) for kind, pattern in _PROPOSALS.items() if (has_at if kind == "email" else has_digit) for m in pattern.finditer(text)
            if kind != "secret" or _DIGIT.search(text, *m.span())]


class Covered:
    """Stretches of a text, to be asked for overlaps in logarithmic time."""

    def __init__(self, spans: Iterable[Span] = ()):
        self.starts, self.ends = [], []
        for a, b, _ in sorted(spans):
            if self.ends and a < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], b)
            else:
                self.starts.append(a)
                self.ends.append(b)

    def touches(self, span: Span) -> bool:
        i = bisect_left(self.starts, span[1])
        return i > 0 and self.ends[i - 1] > span[0]

    def add(self, span: Span) -> None:
        """Adds a span that touches none."""
        i = bisect_left(self.starts, span[0])
        self.starts.insert(i, span[0])
        self.ends.insert(i, span[1])


def announced(text: str, span: Span) -> re.Match | None:
    """The announcing word right before a possible secret."""
    return _ANNOUNCED.search(text[max(0, span[0] - 24):span[0]]) if span[2] == "secret" else None


def features(text: str, span: Span) -> list[float]:
    """Of format: lengths, shares of character classes, changes of class, groups of digits. Of
    context: what stands right before and after."""
    a, b, _ = span
    s, before, after = text[a:b], text[max(0, a - 24):a], text[b:b + 1]
    groups = [len(g) for g in re.findall("[0-9]+", s)] or [0]
    classes = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", s)))
    n, digits = len(s), sum(groups)
    return [n, digits, digits / n, sum(c in "abcdefABCDEF0123456789" for c in s) / n, classes.count("A") / n,
            sum(x != y for x, y in zip(classes, classes[1:])) / n, len(set(s)) / n, s.count("."), s.count(" ") + s.count("-"), s.count("/") + s.count("_"),
            len(groups), groups[0], groups[-1], max(groups), before[-1:].isalnum(), after.isalnum(), before[-1:] in "\"'", after in "\"'",
            before.rstrip(" \"'")[-1:] in ":=" and bool(before.strip())]


def rewritten(found: str, kind: str) -> list[tuple[str, bool]]:
    """Forms of an e-mail address or phone number that the strict checks miss, and, with False,
    the digits of the number as a date and time."""
    if kind == "email":
        return [(found.replace("@", at), True) for at in (" (at) ", "(at)", " [at] ")]
    if kind == "phone":
        d = re.sub("[^0-9]", "", found)
        area, middle, last = d[-10:-7], d[-7:-4], d[-4:]
        return [(x, True) for x in (f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}", f"{area} {middle} {last}", found[1:])] + [
            (f"{d[-10:-6]}-{d[-6:-4]}-{d[-4:-2]} {d[-2:]}", False)]
    return []


def examples(text: str) -> list[tuple[str, bool | None, list[float]]]:
    """Kind, nature (None: unknown) and features of what a text shows about spans to be judged."""
    sure, out = certain(text), []
    known = Covered(sure)

    def put(span: Span, before: str, found: str, after: str, private: bool | None) -> None:
        out.append((span[2], private, features(before + found + after, (len(before), len(before) + len(found), span[2]))))

    for span in sure:
        for form, private in rewritten(text[span[0]:span[1]], span[2]):
            put(span, text[max(0, span[0] - 24):span[0]], form, text[span[1]:span[1] + 1], private)
    for span in candidates(text):
        a, b, _ = span
        if known.touches(span):
            continue
        before, word = text[max(0, a - 24):a], announced(text, span)
        put(span, before, text[a:b], text[b:b + 1], True if word else None)
        if word:
            put(span, before[:word.start()], text[a:b], " ", True)
    return out


@dataclass
class Selector:
    """Each kind's trees and the probability from which a candidate counts. Of a kind without trees,
    only announced secrets do."""

    models: dict[str, trees.BoostedTrees]
    thresholds: dict[str, float]

    def add_to(self, text: str, found: list[Span]) -> list[Span]:
        """The given spans and the accepted candidates that touch none of them or each other."""
        known = Covered(found)
        proposed = [c for c in candidates(text) if not known.touches(c)]
        told = {c for c in proposed if announced(text, c)}
        judged = [c for c in proposed if self.thresholds.get(c[2], 2) <= 1 and c not in told]
        likely = []
        for kind in {c[2] for c in judged}:
            own = [c for c in judged if c[2] == kind]
            chance = self.models[kind].probability(np.array([features(text, c) for c in own], float))
            likely += [(p, c) for p, c in zip(chance.tolist(), own) if p >= self.thresholds[kind]]
        out, added = list(found), Covered()
        for _, c in sorted([(2.0, c) for c in told] + likely, key=lambda x: (-x[0], x[1])):
            if not added.touches(c):
                out.append(c)
                added.add(c)
        return ordered(out)


def fit(docs: DataFrame, text: str = "text") -> Selector:
    """Fits trees on the examples in up to `FIT_DOCUMENTS` documents that can have any, taken in the
    order of a hash of their text, `FIT_CHARS` characters of each; thresholds come from every third
    example, which the trees don't see. A kind with few examples, or none that is private, has no trees."""
    body = F.col(quoted(text)).cast("string")
    picked = (docs.select(F.substring(body, 1, FIT_CHARS).alias("body"), F.xxhash64(body).alias("mark"))
              .where(F.col("body").rlike(r"[0-9@]|[(\[]at[)\]]")).orderBy("mark", "body").limit(FIT_DOCUMENTS).select("body"))

    def run(batches):
        for batch in slices(batches):
            rows = [x for t in batch.column(0).to_pylist() for x in examples(t)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.bool_()),
                                              pa.array([r[2] for r in rows], pa.list_(pa.float64()))], names=["kind", "private", "x"])

    rows = picked.mapInArrow(run, "kind string, private boolean, x array<double>").collect()
    rows = sorted(((r.x, r.private is not None, bool(r.private), r.kind) for r in rows))
    x, sure, y, kinds = (np.array([r[i] for r in rows], t) for i, t in enumerate((float, bool, float, object)))
    selector = Selector({}, {})
    for kind in KINDS:
        own = np.flatnonzero(kinds == kind)
        if len(own) < 30 or not y[own].any():
            continue
        own = own[settled(x[own], y[own], sure[own])]
        held = np.arange(len(own)) % 3 == 2
        selector.models[kind] = model = trees.fit(x[own[~held]], y[own[~held]])
        selector.thresholds[kind] = threshold(model.probability(x[own[held]]), y[own[held]])
    return selector


def settled(x: np.ndarray, y: np.ndarray, sure: np.ndarray) -> np.ndarray:
    """Which examples have a nature to learn: the sure ones, and of the others those that look less
    private than nearly all private ones. Of others with the same format, one counts.

    Small trees tell how an example looks, and only to examples they haven't seen, so that they
    don't learn single ones by heart. Each pass leaves out what the one before made recognisable.
    """
    _, first = np.unique(np.column_stack([x[:, :FORMAT], sure]), axis=0, return_index=True)
    clear = sure.copy()
    clear[first] = True
    for _ in range(PASSES):
        at = np.flatnonzero(clear)
        third, chance = np.arange(len(at)) % 3, np.zeros(len(at))
        for k in range(3):
            chance[third == k] = trees.fit(x[at[third != k]], y[at[third != k]], trees=12, depth=2).probability(x[at[third == k]])
        least = np.quantile(chance[y[at] == 1], DOUBT, method="lower")
        clear[at[~sure[at] & (chance >= least)]] = False
    return clear


def threshold(chance: np.ndarray, truth: np.ndarray) -> float:
    """The lowest probability from which `PRECISION` of candidates are right, moved halfway to the
    next candidate below; 2 if there is none."""
    order = np.argsort(-chance, kind="stable")
    right = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    last = np.append(np.diff(chance[order]) != 0, True)
    good = np.flatnonzero((right >= PRECISION) & last)
    below = np.append(chance[order], 0.0)
    return float(max((below[good[-1]] + below[good[-1] + 1]) / 2, 0.5)) if len(good) else 2.0


def find(docs: DataFrame, selector: Selector | None, text: str = "text", keep_text: bool = True, redacted: str | None = None) -> DataFrame:
    """Adds `certain_spans` and `private_spans`, arrays of (start, end, kind) in code points.

    The second holds the first and what the selector adds. With `redacted`, a column of that name
    has the text with each span replaced by its kind in angle brackets. Null texts have no spans
    and stay null there. Existing columns of these names are replaced.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    ddl = "{0} array<struct<start:int,end:int,kind:string>>, {1} array<struct<start:int,end:int,kind:string>>".format("certain_spans", "private_spans")
    named = lambda rows: pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in rows], spans)

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = column.to_pylist()
        sure = [certain(t) if t else [] for t in texts]
        every = [selector.add_to(t, s) if selector and t else s for t, s in zip(texts, sure)]
        out = [named(sure), named(every)]
        return out + [pa.array([t and redact(t, s) for t, s in zip(texts, every)], pa.string())] if redacted else out

    return append_columns(docs, text, ddl + (f", {quoted(redacted)} string" if redacted else ""), compute, keep_text)


def redact(text: str, spans: list[Span]) -> str:
    """Where spans overlap, the first one's kind stands for all that they cover."""
    out, at = [], 0
    for a, b, kind in spans:
        if a >= at:
            out += [text[at:a], f"<{kind.upper()}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])
