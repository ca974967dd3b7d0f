"""Radio plays: loading them beside the star, listener segments and recommendations."""

import datetime as dt
from collections import defaultdict

import duckdb
import numpy as np
from pyspark.sql import functions as F

from playmart import jobs
from playmart.plans import radio


def test_segments_do_not_depend_on_order(spark, sf001):
    plays = jobs._radio_plays(spark, sf001)
    first = radio.listener_segments(plays).collect()
    shares = np.bincount([r.segment for r in first]) / len(first)
    assert np.abs(shares - [0.35, 0.25, 0.18, 0.13, 0.09]).max() < 0.011
    again = radio.listener_segments(plays.repartition(7).orderBy(F.rand(3))).collect()
    assert {r.listener_id: r.segment for r in again} == {r.listener_id: r.segment for r in first}


def test_recommendations_meet_held_out_plays(spark, sf001):
    found, songs = defaultdict(list), defaultdict(set)
    for r in jobs.song_recommendations_als(spark, sf001).orderBy("rank").collect():
        found[r.listener_id].append((r["rank"], r.song_id, r.score))
    cut = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000
    for listener, song, late in duckdb.sql(f"SELECT listener_id, song_id, played_at >= {cut} FROM '{sf001}/radio_plays.parquet' "
                                           "WHERE listener_id IS NOT NULL AND played_at IS NOT NULL").fetchall():
        songs[listener, late].add(song)
    for listener, rows in found.items():
        assert [r[0] for r in rows] == list(range(1, 11)) and len({r[1] for r in rows}) == 10
        assert not {r[1] for r in rows} & songs[listener, False] and rows == sorted(rows, key=lambda r: -r[2])
    both = [x for x in found if songs[x, True]]
    assert np.mean([bool({r[1] for r in found[x]} & songs[x, True]) for x in both]) >= 0.72
