"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of the normalised text, each filter
keeps its largest response, and a softmax over these gives the language. The network is trained
with numpy on labelled excerpts and then applied to every window of every text; a text's
language has the largest mean log-probability over its windows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.columns import append_columns, quoted

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
#: Labelled excerpts per language that the network is fitted on, and their length in characters.
EXCERPTS = 800
EXCERPT_CHARS = 400
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters that aren't letters carry no language; each becomes a space.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def normal_bytes(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_PLAIN).split()) + b" "


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte windows that together cover every text, and the text that each belongs to."""
    size = np.array([len(t) for t in texts])
    count = np.maximum(1, -(-size // WINDOW))
    owner = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.minimum(nth * WINDOW, np.maximum(0, size[owner] - WINDOW))
    base = np.cumsum(size) - size
    data = np.frombuffer(b"".join(texts) + b" " * WINDOW, np.uint8)
    at = (base[owner] + begin)[:, None] + np.arange(WINDOW)
    return np.where(np.arange(WINDOW) < size[owner][:, None], data[at], 0x20), owner


@dataclass
class ByteNetwork:
    labels: list[str]
    embedding: np.ndarray
    kernels: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, x: np.ndarray) -> np.ndarray:
        """Of every filter at every place; narrow filters are wide ones with zeros at the end."""
        wide = max(WIDTHS)
        matrix = np.concatenate([np.pad(k, ((0, wide - len(k)), (0, 0), (0, 0))) for k in self.kernels], axis=2)
        x = np.pad(x, ((0, 0), (0, wide - 1)), constant_values=0x20)
        seen = np.lib.stride_tricks.sliding_window_view(self.embedding[x].reshape(len(x), -1), wide * EMBEDDING, axis=1)
        return seen[:, ::EMBEDDING] @ matrix.reshape(wide * EMBEDDING, -1)

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        best = np.concatenate([self.responses(x[i:i + 128]).max(axis=1) for i in range(0, len(x), 128)])
        return log_softmax(np.maximum(best + self.bias, 0) @ self.out + self.out_bias)

    def classify(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the number of its label and that label's probability."""
        x, owner = windows(texts)
        score = np.zeros((len(texts), len(self.labels)))
        np.add.at(score, owner, self.log_probabilities(x))
        score /= np.bincount(owner, minlength=len(texts))[:, None]
        score = np.exp(log_softmax(score))
        best = score.argmax(axis=1)
        return best, score[np.arange(len(texts)), best]


def log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def train(texts: list[str], labels: list[str], epochs: int = 6, seed: int = 7) -> ByteNetwork:
    """Fits the network by Adam on the windows of the texts; the same input gives the same network."""
    names = sorted(set(labels))
    x, owner = windows([normal_bytes(t) for t in texts])
    y = np.array([names.index(c) for c in labels])[owner]
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(np.prod(shape[:-1])), shape).astype(np.float32)
    p = {"e": rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32), "b": np.zeros(FILTERS * len(WIDTHS), np.float32),
         "o": draw(FILTERS * len(WIDTHS), len(names)), "ob": np.zeros(len(names), np.float32)}
    p |= {w: draw(w, EMBEDDING, FILTERS) for w in WIDTHS}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    step, rate = 0, 0.01
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), 64):
            rows = order[start:start + 64]
            grads = gradients(p, x[rows], y[rows])
            step += 1
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p[k] -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return ByteNetwork(names, p["e"], [p[w] for w in WIDTHS], p["b"], p["o"], p["ob"])


def gradients(p: dict, x: np.ndarray, y: np.ndarray) -> dict:
    """Of the mean cross-entropy; only the window under each filter's largest response counts."""
    net = ByteNetwork([], p["e"], [p[w] for w in WIDTHS], p["b"], p["o"], p["ob"])
    rows, all_responses = np.arange(len(x)), net.responses(x)
    place = all_responses.argmax(axis=1)
    hidden = np.maximum(all_responses.max(axis=1) + p["b"], 0)
    x = np.pad(x, ((0, 0), (0, max(WIDTHS) - 1)), constant_values=0x20)
    d = np.exp(log_softmax(hidden @ p["o"] + p["ob"]))
    d[rows, y] -= 1
    d /= len(x)
    back = (d @ p["o"].T) * (hidden > 0)
    out = {"o": hidden.T @ d, "ob": d.sum(0), "b": back.sum(0), "e": np.zeros_like(p["e"])}
    for i, w in enumerate(WIDTHS):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        g = back[:, own]
        out[w] = np.zeros_like(p[w])
        for o in range(w):
            byte = x[rows[:, None], place[:, own] + o]
            out[w][o] = np.einsum("bfe,bf->ef", p["e"][byte], g)
            np.add.at(out["e"], byte, g[:, :, None] * p[w][o].T[None])
    return out


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", excerpts: int = EXCERPTS) -> ByteNetwork | None:
    """Trains on up to `excerpts` labelled texts per language, chosen by a hash of the text; one
    excerpt of `EXCERPT_CHARS` characters from a hashed place in each. Rows without a label or a
    letter don't count; None if nothing is left."""
    body, mark = F.col("body"), F.xxhash64("body")
    picked = (labelled.select(F.col(quoted(text)).cast("string").alias("body"), F.col(quoted(label)).cast("string").alias("label"))
              .where("label is not null and body is not null")
              .select("label", mark.alias("mark"), F.substring(body, (F.pmod(mark, F.greatest(F.length(body) - EXCERPT_CHARS, F.lit(0)) + 1) + 1).cast("int"), F.lit(EXCERPT_CHARS)).alias("excerpt"))
              .where(F.col("excerpt").rlike(r"\p{L}"))
              .withColumn("nth", F.row_number().over(Window.partitionBy("label").orderBy("mark", "excerpt")))
              .where(F.col("nth") <= excerpts))
    rows = sorted((r.label, r.mark, r.excerpt) for r in picked.collect())
    return train([r[2] for r in rows], [r[0] for r in rows]) if rows else None


def identify(docs: DataFrame, network: ByteNetwork | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds `lang_pred` and `lang_score` (0 to 1).

    A text that is null or has no letter gets `und` and 0, and so does every text if there is no
    network. Existing columns of these names are replaced.
    """
    def compute(column: pa.Array) -> list[pa.Array]:
        texts = column.to_pylist()
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if network and t and _LETTER.search(t)]
        if known:
            best, score = network.classify([normal_bytes(texts[i]) for i in known])
            scores[known] = np.clip(score, 0, 1)
            for i, k in zip(known, best.tolist()):
                names[i] = network.labels[k]
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return append_columns(docs, text, "lang_pred string, lang_score double", compute, keep_text)
