"""Document operations against brute-force versions on small rows, odd ones included.

All texts here are made up for the tests, personal data and tokens too.
"""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from playmart.llm import bpe, decontaminate, language, neardup, personal, phrases, quality, scoring, suffixes, trees, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ta ri mo ne ku la so vi pe du é ß 好".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, periodic text, null, empty and blank texts."""
    rng = random.Random(5)
    passage, long = prose(rng, 60), prose(rng, 3000)
    near = long.split()
    near[100] = near[2000] = "changed"
    base = [prose(rng, rng.randint(1, 200)) for _ in range(20)]
    return [*base, base[3], base[3] + " more", f"{prose(rng, 30)} {passage} {prose(rng, 9)}", f"{passage}\n{prose(rng, 50)}", long, " ".join(near),
            passage + " " + passage, "a" * 700, "ab " * 200, None, "", " \n\t ", "x", "one two three"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names clash with results."""
    rows = [(i, t, "old", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept_text string, N_WORDS bigint").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_recurring_passages_match_brute_force(docs, texts, empty):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in phrases.remove_recurring(docs).collect()}
    for k, w in enumerate(words):
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                gone |= set(range(i, i + 35))
        assert (got[k].n_words, got[k].n_removed, got[k].kept_text) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert phrases.remove_recurring(empty).count() == 0


def test_earlier_strings_match_brute_force(docs, texts, empty):
    seen, got = set(), {r.doc_id: r for r in suffixes.remove_earlier(docs).collect()}
    for k, t in enumerate(texts):
        b = (t or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - 99):
            if b[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(b[i:i + 100])
        want = (len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(b, gone) if not g))
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans, bytes(got[k].kept_bytes)) == want
    assert suffixes.remove_earlier(empty).count() == 0


def test_suffix_levels_stay_few():
    family, rng = suffixes.SuffixLevels(), np.random.default_rng(1)
    for i in range(13):
        rows = np.zeros(50, suffixes.repeats.STRETCH)
        rows["seed"], rows["run"], rows["doc"] = rng.integers(0, 9, 50), rng.integers(0, 30, 50), i
        rows["at"] = np.arange(50)
        before = {(r["seed"], r["run"]) for r in (family.all() if i else [])}
        again = family.add(rows)
        kinds = Counter((r["seed"], r["run"]) for r in rows)
        assert len(again) == sum(n if k in before else n - 1 for k, n in kinds.items())
        assert len(family.levels) == bin(i + 1).count("1")


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    bags = []
    for t in texts:
        w = WORD.findall(t or "")
        bags.append(Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else None)
    root = list(range(len(texts)))
    for _ in root:
        for a in range(len(bags)):
            for b in range(a):
                if bags[a] and bags[b] and 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
                    root[a] = root[b] = min(root[a], root[b])
    assert dict(neardup.duplicate_classes(docs).collect()) == dict(enumerate(root))
    assert neardup.duplicate_classes(empty).count() == 0


def test_signatures_estimate_weighted_similarity():
    value = np.arange(40, dtype=np.uint64)
    a, b = np.full(40, 6), np.concatenate([np.full(20, 3), np.full(20, 6)])
    sign = neardup.signatures(np.repeat([0, 1], 40), np.tile(value, 2), np.concatenate([a, b]), 2, 4096)
    assert abs((sign[0] == sign[1]).mean() - 0.75) < 0.04


def test_scoring_base_and_normalisation(spark, docs, texts, empty):
    trained = lambda k: k % 7 != 2
    words = [[*WORD.findall((t or "").lower()), None] for t in texts]
    seen = Counter(w for k, ws in enumerate(words) if trained(k) for w in ws)
    n, v = seen.total(), len(seen)
    got = {r.doc: r for r in scoring.score_documents(docs, docs.doc_id % 7 != 2).collect()}
    for k, ws in enumerate(words):
        r = got[k]
        assert (r.trained, r.n_tokens, r.n_known, r.train_tokens) == (trained(k), len(ws), sum(seen[w] > 0 for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0
    # After any bytes, the probabilities of all next bytes sum to one.
    once = spark.createDataFrame([("aa", 20), ("ab", 10), ("b", 9)], "word string, n bigint")
    tree = scoring.learn(once, 20 * 3 + 10 * 3 + 9 * 2, 39)
    for start in (b" ", b" a", b" aa", b" z"):
        rows = np.array([[*start, x] for x in range(256)], np.uint8)
        after = tree.scores(rows.ravel(), np.arange(256) * rows.shape[1])
        before = tree.scores(np.frombuffer(start, np.uint8), np.array([0]))[0]
        assert math.isclose((10 ** (after - before)).sum(), 1, abs_tol=1e-6)
    assert scoring.score_documents(empty, empty.doc_id > 0).count() == 0


def test_new_words_score_by_their_bytes(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("ta ri mo ne ku la".split(), k=4))
    learned = [(i, " ".join(word() for _ in range(50))) for i in range(100)]
    seen = {w for _, t in learned for w in t.split()}
    fresh = [w for w in (word() for _ in range(500)) if w not in seen][:20]
    junk = ["".join(rng.choices("qxzjvwkg0123456789", k=8)) for _ in fresh]
    probes = [(200, " ".join(fresh)), (201, " ".join(junk)), (202, learned[0][1]), (203, "q7" * 5000), (204, fresh[0]), (205, ""), (206, f"{learned[0][1]} {fresh[0]}")]
    docs = spark.createDataFrame(learned + probes, "doc_id bigint, text string")
    got = {r.doc: r for r in scoring.score_documents(docs, docs.doc_id < 200).collect()}
    per_word = lambda k: got[k].score / got[k].n_tokens
    assert per_word(202) > per_word(200) > per_word(201) + 3 and got[200].n_known == 1
    assert -math.inf < got[203].score < -5000
    # Held-out and learned texts score known words alike, and a new word adds its own part.
    assert math.isclose(got[202].score, got[0].score, rel_tol=1e-9)
    assert math.isclose(got[206].score - got[202].score, got[204].score - got[205].score, rel_tol=1e-9)


def test_scores_depend_on_the_order_of_words(spark, monkeypatch):
    chain = "one two three four five six".split()
    rng = random.Random(3)
    mixed = lambda: " ".join(rng.sample(chain, 6))
    learned = [(i, " ".join(chain)) for i in range(90)] + [(i, mixed()) for i in range(90, 120)]
    probes = [(200, " ".join(chain)), (201, " ".join(chain[::-1])), (202, "two"), (203, "")]
    docs = spark.createDataFrame(learned + probes, "doc_id bigint, text string")
    scores = lambda: {r.doc: r.score for r in scoring.score_documents(docs, docs.doc_id < 200).collect()}
    got = scores()
    assert got[200] > got[201] + 3 and math.isclose(got[200], got[0], rel_tol=1e-9)
    # Each word follows the one before it in most texts, so a whole text is likely.
    seen = Counter(p for _, t in learned for p in zip(["", *t.split()], [*t.split(), ""]))
    assert got[200] > sum(math.log10(seen[p] / 120) for p in zip(["", *chain], [*chain, ""])) - 0.5
    # Pairs that are looked up where they are stored count like those that every task has.
    monkeypatch.setattr(scoring, "COMMON_PAIR_SHARE", 1)
    assert all(math.isclose(x, got[k], rel_tol=1e-9) for k, x in scores().items())
    monkeypatch.setattr(scoring, "COMMON_SHARE", 1)
    assert all(math.isclose(x, got[k], rel_tol=1e-9) for k, x in scores().items())


def test_codec_equals_the_library(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["<|endoftext|>a", "'s 's!'s x'sq", "\n\n T", "x" * 9000 + " \n y" * 3000, "\x00 \xa0 1"]
    extra = docs.sparkSession.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id bigint, text string")
    for r in bpe.encode_documents(docs.select("doc_id", "text").unionByName(extra), path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.token_ids) == np.array(ids, "<u4").tobytes() and r.decoded_text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, path).count() == 0


@pytest.mark.parametrize("block_words", [1, 10**6])
def test_benchmark_passages_match_brute_force(spark, docs, texts, empty, block_words):
    items = [(1, texts[24][:400].upper()), (2, "One, two"), (3, None), (4, ""), (5, texts[24][200:600]), (5, texts[24][200:600]), (None, "x")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = {r.doc_id: r for r in decontaminate.mark(docs, bench, block_words=block_words).collect()}
    for k, t in enumerate(texts):
        w, hit, found = split(t), set(), set()
        for name, body in items:
            v = split(body)
            n = min(10, len(v))
            for i in range(len(v) - n + 1 if v and name else 0):
                for j in range(len(w) - n + 1):
                    if w[j:j + n] == v[i:i + n]:
                        hit |= set(range(j, j + n))
                        found.add(str(name))
        s = got[k].hit_spans
        assert {i for a, b in zip(s[::2], s[1::2]) for i in range(a, b)} == hit and got[k].hit_items == sorted(found) and got[k].n_words == len(w)
    assert decontaminate.mark(empty, bench).count() == 0
    assert decontaminate.mark(docs, bench.limit(0)).where("size(hit_spans) > 0").count() == 0
    left = {r.doc_id: r.text for r in decontaminate.without_passages(docs, bench).collect()}
    assert left[len(texts) - 1] == " three" and left[0] == texts[0]


def test_language_on_held_out_texts(spark, empty):
    rng = random.Random(3)
    parts = {"aa": "the ing and tion er".split(), "bb": "ung der ein sch ü".split(), "cc": "que ción la ñ os".split()}
    rows = [(i, " ".join("".join(rng.choices(parts[c], k=2)) for _ in range(rng.randint(3, 300))), c) for i, c in enumerate(list(parts) * 60)]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 34 !!", "bb")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    net = language.fit(docs.where("doc_id % 4 != 2"))
    got = {r.doc_id: r for r in language.identify(docs, net).collect()}
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(got[i].lang_pred == c for i, _, c in held) > 0.95 * len(held)
    assert all((got[i].lang_pred, got[i].lang_score) == ("und", 0) for i in (900, 901, 902))
    assert language.fit(docs.limit(0)) is None and {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "WARC/1.1\r\n\r\nx\r\n\r\n", "é好\r\n", None, "", "<p>a</p>", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://h/{i} \r\nx: y" if i else None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/w")
    rows = warc.captures(warc.read_records(spark, f"{tmp_path}/w")).withColumn("page", warc.metadata_field("page-id").cast("int")).collect()
    assert sorted(r.page for r in rows) == list(range(7)) and all(r.request and r.metadata for r in rows)
    for r in rows:
        body = (html[r.page] or "").encode()
        first = r.page in (1, 2, 4, 6)
        assert r.response.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.response.record_type == ("response" if first else "revisit") and (not first or bytes(r.response.payload) == body)


def test_personal_data(spark, docs, empty):
    text = "é a.b@c.de_x@d.ef 10.0.0.1, 1.2.3.400, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999. @x"
    want = [("email", "a.b@c.de"), ("email", "_x@d.ef"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [(k, text[a:b]) for a, b, k in personal.certain(text)] == want
    assert personal.certain("a" * 200_000 + "@") == [] and personal.redact("x a@b.cd", personal.certain("x a@b.cd")) == "x <EMAIL>"
    found = personal.find(docs, personal.fit(docs), redacted="clean").collect()
    assert all(r.clean == r.text for r in found if not r.private_spans)
    assert personal.find(empty, None).count() == 0


def test_secrets_are_proposed_whole():
    for token in ("aB3/" * 86, "q" * 60 + "7" + "z" * 300, "x" * 16 + "1"):
        text = f'token = "{token}" {"y" * 50}'
        assert [text[a:b] for a, b, k in personal.candidates(text) if k == "secret"] == [token]


def test_personal_data_in_forms_without_their_sign(spark):
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    token = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    known = [lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: f"{prose(rng, 1)[:2]}x.{digits(2)}@mail.example.com", lambda: f'token = "{token()}"',
             lambda: digits(22), lambda: f"20{digits(2)}-10-{digits(2)} 1{digits(1)}:30", lambda: "_".join(rng.choices("some long names of a part".split(), k=8)) + digits(1)]
    other = [lambda: f"({digits(3)}) 555-{digits(4)}", lambda: "jo.doe (at) example.com", token]
    rows = [(i, f"{prose(rng, 9)} {known[i % 6]()} {prose(rng, 9)}") for i in range(600)]
    rows += [(600 + i, f"{prose(rng, 9)} {other[i % 3]()} {prose(rng, 9)}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kinds = {r.doc_id: [s.kind for s in r.private_spans] for r in personal.find(docs, personal.fit(docs)).collect()}
    want = [["phone"], ["email"], ["secret"], [], [], []]
    assert all(kinds[i] == want[i % 6] for i in range(600))
    assert sum(kinds[600 + i] == want[i % 3] for i in range(90)) >= 87


def test_trees_learn_a_rule():
    x = np.random.default_rng(0).normal(size=(2000, 4))
    y = ((x[:, 0] > 0) & (x[:, 2] < 0.5)).astype(float)
    model = trees.fit(x[:1000], y[:1000])
    assert ((model.probability(x[1000:]) > 0.5) == y[1000:]).mean() > 0.97


def test_quality_counts_and_bound(spark, docs, texts, empty):
    from pyspark.sql import functions as F

    got = {r.doc_id: r for r in quality.measure(docs).collect()}
    for k, t in enumerate(texts):
        w, places, again = WORD.findall(t or ""), {}, set()
        for i in range(len(w) - 7):
            places.setdefault(tuple(w[i:i + 8]), []).append(i)
        for at in places.values():
            again |= {i + j for i in at for j in range(8)} if len(at) > 1 else set()
        assert (got[k].n_words, got[k].word_chars, got[k].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
    for n, share, risk in ((50, 0.1, 0.05), (700, 0.0125, 0.003), (10, 0.01, 0.01)):
        tail = np.cumsum([math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(n // 2)])
        most = spark.range(1).select(quality.allowed_rejections(F.lit(n), share, F.lit(risk))).first()[0]
        assert most == int((tail <= risk).sum()) - 1
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(30)) + (" ###" * 30 if i % 10 == 0 else ""), "aa") for i in range(3000)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = corpus.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    kept = {r.doc_id: r.kept for r in quality.judge(corpus, labels).collect()}
    assert not any(kept[i] for i in range(0, 3000, 10)) and sum(kept.values()) > 0.95 * 2700
    assert quality.judge(empty.withColumn("lang", F.lit("aa")), labels).count() == 0


def test_links_become_stars():
    pairs = np.array([[7, 3], [3, 9], [9, 2], [5, 5], [11, 10], [10, 11]])
    assert neardup.stars(pairs).tolist() == [[3, 2], [7, 2], [9, 2], [11, 10]]
    assert neardup.stars(pairs[:0]).tolist() == []
