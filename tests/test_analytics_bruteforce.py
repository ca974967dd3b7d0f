"""Queries without a SQL statement, checked against brute-force Python versions."""

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.plans import activity, colisten, star


@pytest.fixture(scope="module")
def plays_rows(spark, sf001):
    return [r.asDict() for r in jobs.songplay_fact(spark, sf001).collect()]


def test_pagerank_matches_power_iteration(spark, sf001, plays_rows):
    got = {r.p_artist_id: r.rank for r in jobs.artist_colisten_rank(spark, sf001).collect()}
    users = defaultdict(set)
    for r in plays_rows:
        users[r["p_artist_id"]].add(r["p_user_id"])
    ids = sorted(users)
    idx = {a: i for i, a in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a in ids:
        for b in ids:
            if a != b:
                w[idx[a], idx[b]] = len(users[a] & users[b])
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        nz = out > 0
        flow = (r[nz] / out[nz]) @ w[nz]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-12:
            r = new
            break
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in ids:
        assert abs(got[a] - r[idx[a]]) < 1e-8


def test_components_match_union_find(spark, sf001, plays_rows):
    m = 3
    got = {r.p_artist_id: (r.component, r.component_size) for r in jobs.artist_communities(spark, sf001, m).collect()}
    users = defaultdict(set)
    for r in plays_rows:
        users[r["p_artist_id"]].add(r["p_user_id"])
    parent = {a: a for a in users}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    ids = sorted(users)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if len(users[a] & users[b]) >= m:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in ids:
        groups[find(a)].append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    assert got == want


def test_cooccurrence_and_transitions(spark, sf001, plays_rows):
    sets = defaultdict(set)
    for r in plays_rows:
        sets[(r["p_user_id"], r["p_session_id"])].add(r["p_song_id"])
    pairs = Counter()
    for s in sets.values():
        ss = sorted(s)
        for i, a in enumerate(ss):
            for b in ss[i + 1:]:
                pairs[(a, b)] += 1
    want = {k: v for k, v in pairs.items() if v >= 5}
    got = {(r.song_a, r.song_b): r.sessions for r in jobs.song_cooccurrence(spark, sf001).collect()}
    assert got == want
    seq = defaultdict(list)
    for r in plays_rows:
        seq[(r["p_user_id"], r["p_session_id"])].append((r["p_start_time"], r["p_songplay_id"], r["p_song_id"]))
    trans = Counter()
    for v in seq.values():
        v.sort()
        for x, y in zip(v, v[1:]):
            trans[(x[2], y[2])] += 1
    got_t = {(r.from_song_id, r.to_song_id): r.transitions for r in jobs.next_song_transitions(spark, sf001).collect()}
    assert got_t == dict(trans)


def test_estimates_are_within_bounds(spark, sf001):
    ev = jobs._events(spark, sf001)
    daily = jobs.approx_daily_listeners(spark, sf001).collect()
    truth = {r.day: r.active for r in jobs.daily_active_users(spark, sf001).select(
        "day", F.col("active_users").alias("active")).collect()}
    for r in daily:
        assert abs(r.listeners_est - truth[r.day]) <= 0.05 * truth[r.day]
    plays = ev.filter((F.col("se_page") == "NextSong") & F.col("se_artist").isNotNull()
                      & F.col("se_song").isNotNull())
    total = plays.count()
    counts = {(r.se_artist, r.se_song): r.n for r in plays.groupBy("se_artist", "se_song")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    hh = {(r.se_artist, r.se_song): r.plays_est for r in jobs.approx_heavy_hitter_songs(spark, sf001).collect()}
    for pair, n in counts.items():
        if n >= 0.01 * total:
            assert pair in hh and abs(hh[pair] - n) <= 0.01 * n
        if n < 0.005 * total:
            assert pair not in hh


def test_near_miss_matches(spark, sf001):
    def norm(s):
        return unicodedata.normalize("NFC", s).strip().lower()
    ev = jobs._events(spark, sf001).filter("se_page = 'NextSong'").select("se_artist", "se_song").collect()
    cat = {(r.ss_artist_name, r.ss_title) for r in jobs._songs(spark, sf001).collect()}
    plays = Counter((r.se_artist, r.se_song) for r in ev
                    if r.se_artist is not None and r.se_song is not None and (r.se_artist, r.se_song) not in cat)
    by_norm = defaultdict(set)
    for a, t in cat:
        if a is not None and t is not None:
            by_norm[(norm(a), norm(t))].add((a, t))
    want = {(a, s, ca, ct): n for (a, s), n in plays.items() for ca, ct in by_norm.get((norm(a), norm(s)), ())}
    got = {(r.se_artist, r.se_song, r.ss_artist_name, r.ss_title): r.plays
           for r in jobs.near_miss_matches(spark, sf001).collect()}
    assert got == want and got


def test_fact_dimension_integrity_is_empty(spark, sf001):
    assert jobs.fact_dimension_integrity(spark, sf001).count() == 0


def test_dense_ids_survive_repartitioning(spark, sf001):
    ev = jobs._events(spark, sf001).repartition(13)
    plays = star.build_plays(ev, jobs._songs(spark, sf001))[0]
    ids = sorted(r.p_songplay_id for r in plays.select("p_songplay_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    base = sorted(map(tuple, jobs.songplay_fact(spark, sf001).collect()))
    assert sorted(map(tuple, plays.collect())) == base


def test_colisten_rank_sums_to_one(spark, sf001):
    total = colisten.artist_colisten_rank(jobs._plays(spark, sf001)).agg(F.sum("rank")).first()[0]
    assert abs(total - 1.0) < 1e-9


def test_components_of_a_path_a_loop_and_single_vertices(spark):
    from playmart.operators.graph import connected_components
    edges = [(i, i + 1) for i in range(20)] + [(25, 25), (30, 31), (31, 32), (32, 30), (30, 31)]
    got = connected_components(spark.range(33), spark.createDataFrame(edges, "src long, dst long"))
    assert {r.id: r.component for r in got.collect()} == {i: 0 if i <= 20 else min(i, 30) for i in range(33)}


def test_feedback_goes_to_the_play_that_had_started(spark):
    # made-up events: three plays share position 4; the one at time 90 starts after the first action
    row = lambda item, page, ts, song=None, session=1: dict(se_userId=1, se_sessionId=session, se_itemInSession=item, se_page=page,
                                                 se_ts=ts, se_artist=song and "X", se_song=song)
    rows = [row(4, "NextSong", 10, "B"), row(4, "NextSong", 20, "A"), row(4, "NextSong", 90, "Z"), row(2, "NextSong", 40, "Q"),
            row(5, "Thumbs Up", 50), row(5, "Thumbs Up", 50), row(2500, "Thumbs Down", 95), row(2, "Thumbs Up", 60),
            row(6, "Add to Playlist", None), row(9, "Thumbs Up", 50, session=2)]
    events = spark.createDataFrame(rows, "se_userId int, se_sessionId int, se_itemInSession int, se_page string, se_ts long,"
                                         " se_artist string, se_song string")
    assert {tuple(r) for r in activity.song_feedback(events).collect()} == {("X", "A", 1, 0, 0), ("X", "Z", 0, 1, 1)}


def test_communities_apart_from_the_most_played_artists(spark, monkeypatch):
    monkeypatch.setattr(colisten, "HUBS", 1)
    # made-up plays: the hit h, its circle, two artists of one other circle, a chain, and artists alone
    circles = [("h", "a", 5), ("h", "b", 3), ("b", "c", 3), ("x", "w", 3), ("p", "q", 4), ("q", "r", 3), ("r", "s", 2)]
    plays, user = [(None, "h"), (None, "x"), (None, None), (None, "t")], 0
    for one, other, listeners in circles:
        for user in range(user + 1, user + 1 + listeners):
            plays += [(user, one), (user, other), (user, one)]
    found = colisten.artist_communities(spark.createDataFrame(plays, "p_user_id int, p_artist_id string"))
    assert {r.p_artist_id: (r.component, r.component_size) for r in found.collect()} == {
        "h": ("a", 4), "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "x": ("w", 2), "w": ("w", 2),
        "p": ("p", 3), "q": ("p", 3), "r": ("p", 3), "s": ("s", 1), "t": ("t", 1)}
