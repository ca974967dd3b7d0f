"""Resampling, token files and collocations against brute-force versions.

All texts here are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.fs
import pytest
from tokenizers import Tokenizer

from playmart.llm import collocations, frequent, resampling, tokenfiles


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["Data", "lake", "é", "好", "spark", "the", "a", "of", "x1", "tab\tbed"]
    texts = [rng.choice([" ", ". ", "  ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [texts[0], None, "", " \n.", "<|endoftext|> the a", "New York city " * 40, "the, " * 30_000]
    return [(i * 3 % 157, t, [None, "en", "de"][i % 3], "old") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names clash with results."""
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, rank string").repartition(3).cache()


def test_crc_runs_go_on_across_blocks(monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 10)
    text = "One two-three é4 FIVE   six\tseven 好8 nine"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    want = Counter((n, zlib.crc32(" ".join(words[i:i + n]).encode())) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert Counter((n, crc) for n, runs in resampling.features(text.encode(), 3) for crc in runs) == want


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_brute_force(spark, rows, docs, longest):
    target = spark.createDataFrame([("the lake of data",), (None,), ("spark spark é",)], "text string")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    runs = lambda t: [zlib.crc32(" ".join(run).encode()) % 50 for w in [words(t)] for n in range(1, longest + 1) for run in zip(*[w[i:] for i in range(n)])]
    s, t = (Counter(b for x in part for b in runs(x)) for part in ([r[1] for r in rows], ["the lake of data", "spark spark é"]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = {}
    for doc, text, *_ in rows:
        f = runs(text)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        want[doc] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((-want[doc][2], doc) for doc, text, *_ in rows if len(words(text)) >= 20)
    for i, (_, doc) in enumerate(able[:len(able) * 30 // 100]):
        want[doc][3] = i + 1
    got = resampling.resample(docs, target, longest=longest, buckets=50, percent=30)
    assert {r.doc: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == want


def test_draw_from_odd_tables(spark, docs):
    none = docs.limit(0)
    assert resampling.resample(none, none).count() == 0
    twice = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, "a " * 30)], "doc_id bigint, text string")
    assert sorted(r["rank"] for r in resampling.resample(twice, none, percent=100).collect()) == [1, 2, 3]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_give_back_every_document(spark, rows, docs, vocabulary, tmp_path, monkeypatch):
    path = f"file://{tmp_path}/tokens"
    tokenfiles.write(docs, path, vocabulary, end_id=7)
    tokenizer, start, want = Tokenizer.from_file(vocabulary), 0, []
    for doc, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        want.append((str(doc), start, b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert sorted(map(tuple, tokenfiles.read(spark, path).collect()), key=lambda r: r[1]) == want
    some = tokenfiles.read(spark, path, wanted=[5, 9, 99999]).collect()
    assert sorted(map(tuple, some)) == sorted(w for w in want if w[0] in ("5", "9"))


def test_token_files_of_odd_tables(spark, docs, vocabulary, tmp_path):
    tokenfiles.write(docs.limit(0), f"{tmp_path}/none", vocabulary)
    assert tokenfiles.read(spark, f"{tmp_path}/none").count() == 0
    twice = spark.createDataFrame([(None, "b"), (2, "b"), (2, "a"), (None, None)], "doc_id int, text string")
    tokenfiles.write(twice, f"{tmp_path}/twice", vocabulary)
    assert [(r.key, len(r.token_ids)) for r in tokenfiles.read(spark, f"{tmp_path}/twice").orderBy("start").collect()] == [
        (None, 4), (None, 8), ("2", 8), ("2", 8)]


def test_only_wanted_frames_are_read_and_damage_is_found(tmp_path):
    system, path = pyarrow.fs.LocalFileSystem(), str(tmp_path / "a.zst")
    file = tokenfiles.Writer(system, path)
    for key, content in (("a", b"1234" * 9), (None, b""), ("b", b"5678")):
        file.add(key, content)
    size = file.entries[0][0]
    file.close()
    assert [(k, n) for k, n, _ in tokenfiles.read_file(system, path)] == [("a", 0), (None, 9), ("b", 9)]
    with open(path, "r+b") as f:  # damage the first frame
        f.seek(size - 2)
        f.write(b"\x00\x01")
    assert list(tokenfiles.read_file(system, path, {"b"})) == [("b", 9, b"5678")]
    with pytest.raises((ValueError, tokenfiles.zstandard.ZstdError)):
        list(tokenfiles.read_file(system, path))
    with open(path, "r+b") as f:
        f.truncate(size)
    with pytest.raises(ValueError):
        list(tokenfiles.read_file(system, path))


def brute_collocations(rows, least, top):
    f, n = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out, frequent = [], {p: a for p, a in f.items() if a >= least}
    for (lang, *p), a in frequent.items():
        if len(p) < 2:
            continue
        score, k = min((2000000 * a // (f[lang, *p[:k]] + f[lang, *p[k:]]), k) for k in range(1, len(p)))
        if not any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for (other, *q), b in frequent.items() if other == lang):
            out.append((lang, -score, -a, " ".join(p).encode(), f[lang, *p[:k]], f[lang, *p[k:]]))
    want, place = set(), Counter()
    for lang, score, a, p, left, right in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            want.add((lang, place[lang], p.decode(), -a, left, right, n[lang], -score))
    return want


@pytest.mark.parametrize("least,top,block", [(5, 2000, 1 << 20), (3, 20, 200)])
def test_collocations_match_brute_force(rows, docs, least, top, block):
    docs = docs.drop("rank").withColumnsRenamed({"text": "n", "lang": "phrase"})
    collocations.BLOCK_BYTES, before = block, collocations.BLOCK_BYTES
    try:
        assert {tuple(r) for r in collocations.mine(docs, "phrase", "n", least=least, top=top).collect()} == brute_collocations(rows, least, top)
    finally:
        collocations.BLOCK_BYTES = before


def test_collocations_of_an_empty_table(docs):
    assert collocations.mine(docs.limit(0)).count() == 0


def test_frequent_fingerprints_take_few_bytes(spark):
    rng = np.random.default_rng(5)
    places, n = frequent.add_up(rng.integers(0, 1 << 32, 1 << 20), np.ones(1 << 20, np.int64))
    assert frequent.packed(places, n, 30).nbytes < 4 * len(places)

    marks = lambda batch: [((batch.column(0).to_numpy() % 1000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.ones(batch.num_rows, np.int64))]
    often = np.arange(500, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # 6 times each; the others 5 times
    found = frequent.bitmap(spark.range(0, 5500, 1, 3), marks, 6)
    assert frequent.passes(found, often).all()
    assert np.unpackbits(found).sum() == len(np.unique(often & np.uint64(frequent.FILTER_BITS - 1)))
