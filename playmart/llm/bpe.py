"""Byte-pair encoding by forced boundaries.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can never be merged
across, so a text may be cut there. The fragments are encoded independently and concatenated.
Cuts are made only where the vocabulary's pre-tokenizer gives the same pieces on both sides:
between two ASCII letters, between two ASCII digits, and before white space that follows a
visible ASCII character. Such places are frequent, so a text of any length falls into fragments
of about `FRAGMENT_BYTES`, which bounds the work and memory of one merge run.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.columns import append_columns, text_buffer

#: A fragment ends at the first forced boundary after so many bytes.
FRAGMENT_BYTES = 4096
#: How byte-level vocabularies of this format part a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that are merged as one piece without the pattern, whose matcher has to step back
#: through them and gives up on very long ones.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")
_LETTER, _DIGIT, _VISIBLE, _BLANK = (np.zeros(256, bool) for _ in range(4))
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_DIGIT[0x30:0x3A] = True
_VISIBLE[0x21:0x7F] = True
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def byte_of_symbol() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters stand for themselves, the other bytes in order for characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ForcedBoundaryCodec:
    """Encodes and decodes texts with a byte-level BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, definition: str):
        import tiktoken

        spec, symbols = json.loads(definition), byte_of_symbol()
        special = {a["content"]: a["id"] for a in spec["added_tokens"]}
        ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.special = tuple(special)
        self.merger = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.token_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.cuts = self._forced_pairs(tokens.values())

    @staticmethod
    def _forced_pairs(tokens) -> np.ndarray:
        """By first * 256 + second byte: true if a text may be cut between them."""
        inside = np.zeros(65536, bool)
        for token in tokens:
            b = np.frombuffer(token, np.uint8).astype(np.int64)
            inside[b[:-1] * 256 + b[1:]] = True
        same = np.outer(_LETTER, _LETTER) | np.outer(_DIGIT, _DIGIT) | np.outer(_VISIBLE, _BLANK)
        return same.ravel() & ~inside

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """For each text, its ids as little-endian unsigned 32-bit integers."""
        pair = data[:-1].astype(np.uint16) << 8
        pair |= data[1:]
        cuts, raw, out = np.flatnonzero(self.cuts[pair]) + 1, data.tobytes(), []
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            ids = []
            while start < end:
                nth = np.searchsorted(cuts, start + FRAGMENT_BYTES)
                stop = min(end, int(cuts[nth])) if nth < len(cuts) else end
                ids += self._merge(raw[start:stop].decode())
                start = stop
            out.append(b"".join(ids))
        return out

    def _merge(self, text: str) -> list[bytes]:
        merged = lambda part: self.merger.encode_to_numpy(part, allowed_special="all").astype("<u4", copy=False).tobytes()
        ids, start = [], 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= 20000 else ():
            # The last blank of a run belongs to what follows it, unless that is a special token.
            end = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            ids.append(merged(text[start:run.start()]))
            ids.append(np.array(self.merger._encode_single_piece(text[run.start():end]), "<u4").tobytes())
            start = end
        return [*ids, merged(text[start:])]

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> ForcedBoundaryCodec:
    """One codec per vocabulary and Python worker."""
    return ForcedBoundaryCodec(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds `token_ids` (binary, little-endian unsigned 32-bit ids) and `decoded_text`.

    A null or empty text has no ids and decodes to the empty string. The vocabulary file is read
    on the driver and travels with the job. Existing columns of these names are replaced.
    """
    definition = read_definition(tokenizer_path)

    def compute(column: pa.Array) -> list[pa.Array]:
        own = codec(definition)
        ids = own.encode(*text_buffer(column))
        return [pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())]

    return append_columns(docs, text, "token_ids binary, decoded_text string", compute, keep_text)
