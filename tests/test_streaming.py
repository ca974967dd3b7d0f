"""Streaming jobs: same result as the batch loader, and a restart adds nothing."""

import os
from collections import Counter
import tempfile

from playmart import schemas
from playmart.sources import ingest
from playmart.streaming import log_stream

PATHS = ["$." + f.name[3:] for f in schemas.STAGE_EVENTS.schema.fields]

# Made-up log lines for the test.
FILES = {
    "2026/01/25/a.json": ['{"userId":1,"ts":1769300000000,"page":"NextSong","artist":"X","song":"Y"}',
                          '{"userId":1,"ts":1769300000000,"page":"NextSong","artist":"X","song":"Y"}',
                          '{"userId":"bad"}', ''],
    "2026/01/26/b.json": ['{"userId":2,"ts":1769390000000,"page":"Home"}',
                          '{"userId":1,"ts":1769200000000,"page":"NextSong","artist":"X","song":"Z"}'],
}


def _write(root):
    for rel, lines in FILES.items():
        path = os.path.join(root, "log_data", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")


def test_stream_ingest_equals_batch_and_restarts_cleanly(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    _write(root)
    out, ck = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    got = log_stream.ingest_log_stream(spark, root, PATHS, out, ck, max_files_per_trigger=1)
    batch = ingest.load_events_by_paths(spark, root, PATHS)[0]
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, batch.collect()))
    again = log_stream.ingest_log_stream(spark, root, PATHS, out, ck, max_files_per_trigger=1)
    assert again.count() == got.count() == 4


def test_stream_hourly_counts_and_dedupe(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    _write(root)
    hours = log_stream.hourly_plays_stream(spark, root, PATHS, tempfile.mkdtemp(), tempfile.mkdtemp())
    assert sorted((r.plays, r.listeners) for r in hours.collect()) == [(1, 1), (2, 1)]
    recs = log_stream.dedupe_records_stream(spark, root, PATHS, tempfile.mkdtemp(), tempfile.mkdtemp())
    rows = recs.collect()
    assert len(rows) == 3
    assert {(r.first_file, r.first_line) for r in rows} == {
        ("log_data/2026/01/25/a.json", 1), ("log_data/2026/01/26/b.json", 1), ("log_data/2026/01/26/b.json", 2)}


def test_stream_top_songs_hourly(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    _write(root)
    top = log_stream.top_songs_hourly_stream(spark, root, PATHS, tempfile.mkdtemp(), tempfile.mkdtemp())
    assert sorted((r["rank"], r.artist, r.song, r.plays) for r in top.collect()) == [(1, "X", "Y", 2), (1, "X", "Z", 1)]


def test_stream_top_songs_hourly_counts_records_of_later_batches_however_old(spark):
    root, out, ck = (tempfile.mkdtemp() for _ in range(3))
    _write(root)
    log_stream.top_songs_hourly_stream(spark, root, PATHS, out, ck)
    # Made-up plays: one more of a song in an hour already counted, and one from 50 days earlier.
    with open(os.path.join(root, "log_data", "late.json"), "w") as fh:
        fh.write('{"userId":3,"ts":1769300000001,"page":"NextSong","artist":"X","song":"Y"}\n'
                 '{"userId":3,"ts":1764980000000,"page":"NextSong","artist":"X","song":"Old"}\n')
    top = log_stream.top_songs_hourly_stream(spark, root, PATHS, out, ck)
    assert sorted((r["rank"], r.artist, r.song, r.plays) for r in top.collect()) == [(1, "X", "Old", 1), (1, "X", "Y", 3), (1, "X", "Z", 1)]
