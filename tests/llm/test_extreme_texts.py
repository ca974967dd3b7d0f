"""Texts that strain a single step: very long runs, and very many spans. All made up for the tests."""

import os
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playmart.llm import bpe, personal
from playmart.llm.columns import text_buffer


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_long_blank_runs_are_encoded_like_any_text(vocabulary):
    own, tokenizer = bpe.codec(bpe.read_definition(vocabulary)), Tokenizer.from_file(vocabulary)
    ids = lambda t: np.frombuffer(own.encode(*text_buffer(pa.array([t])))[0], "<u4").tolist()
    for text in ("a" + " " * 21000 + "b c", " " * 30000, "x\n" + "\t" * 25000 + "!", "é" + " 　\n" * 9000 + "<|endoftext|>" + "\n" * 20000 + "7"):
        assert ids(text) == tokenizer.encode(text, add_special_tokens=False).ids
    for blank in " \t\n":
        text = "a" + blank * 2_000_000 + "b"
        assert own.decode(np.array(ids(text), "<u4").tobytes()) == text


def test_long_zero_runs_are_numbers():
    assert personal.certain("0" * 5000 + ".1.1.1 and 1.2.3." + "0" * 5000 + "256") == [(0, 5006, "ip")]


def test_time_grows_with_the_number_of_spans():
    selector = personal.Selector({}, {})

    def seconds(n):
        text = " ".join(f"name{i}@example.org token: abcdef0123456789x{i}" for i in range(n))
        start = time.process_time()
        found = selector.add_to(text, personal.certain(text))
        assert len(found) == 2 * n
        return time.process_time() - start

    seconds(1000)
    assert seconds(50_000) < 40 * max(seconds(5_000), 0.05)


def test_covered_stretches_match_brute_force():
    spans = [(5, 9, ""), (7, 12, ""), (20, 21, ""), (12, 14, "")]
    covered = personal.Covered(spans)
    for a in range(25):
        for b in range(a + 1, 26):
            assert covered.touches((a, b, "")) == any(a < y and x < b for x, y, _ in spans)
