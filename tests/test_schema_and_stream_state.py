"""Schema reset, the load-time table, and state that a stream carries from batch to batch."""

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest

from playmart import schemas
from playmart.operators.graph import co_membership_pagerank
from playmart.plans import audits, star
from playmart.streaming import log_stream

PATHS = ["$." + f.name[3:] for f in schemas.STAGE_EVENTS.schema.fields]


def test_load_time_table_has_one_row(spark):
    # 2026-02-01 is a Sunday in ISO week 5.
    assert [tuple(r) for r in star.build_load_time(spark, dt.datetime(2026, 2, 1)).collect()] == [
        (dt.datetime(2026, 2, 1), 0, 1, 5, 2, 2026, 0)]


def test_missing_times_are_told_without_a_zone(spark):
    # 02:30 doesn't exist on this day in the session's time zone.
    plays = spark.sql("SELECT timestamp_ntz '2026-03-08 02:30:00.5' p_start_time, 1 p_user_id, 's' p_song_id, 'a' p_artist_id")
    none = lambda spec: spark.createDataFrame([], spec.schema)
    found = audits.fact_dimension_integrity(plays, none(schemas.USERS), none(schemas.SONGS), none(schemas.ARTISTS), none(schemas.TIME_TABLE))
    assert {r.column_name: (r.missing_value, r.fact_rows) for r in found.collect()} == {
        "p_user_id": ("1", 1), "p_song_id": ("s", 1), "p_artist_id": ("a", 1), "p_start_time": ("2026-03-08 02:30:00.500", 1)}


def test_ranks_that_do_not_settle_raise(spark):
    path = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (2, "c")], "group int, id string")
    with pytest.raises(RuntimeError):
        co_membership_pagerank(path, max_iter=2)


def _logs(records):
    """Made-up log records, one file each."""
    root = tempfile.mkdtemp(prefix="logs-")
    for i, r in enumerate(records):
        os.makedirs(f"{root}/log_data/2026/01/{i + 10}")
        with open(f"{root}/log_data/2026/01/{i + 10}/e.json", "w") as f:
            f.write(json.dumps(r) + "\n")
    return root


@pytest.mark.parametrize("levels", [("free", "paid"), ("paid", "free")])
@pytest.mark.parametrize("same_file", [True, False])
def test_tied_user_records_keep_the_smaller_columns(spark, levels, same_file):
    tied = [{"userId": 1, "ts": 5, "sessionId": 1, "itemInSession": 1, "level": level} for level in levels]
    root = _logs(tied)
    if same_file:
        root = _logs([{}])
        with open(f"{root}/log_data/2026/01/10/e.json", "w") as f:
            f.write("".join(json.dumps(r) + "\n" for r in tied))
    older = spark.createDataFrame([], schemas.STAGE_EVENTS.schema)
    users = log_stream.user_state_stream(spark, root, PATHS, older, tempfile.mkdtemp(), tempfile.mkdtemp())
    assert [(r.u_user_id, r.u_level) for r in users.collect()] == [(1, "free")]


def test_appended_plays_go_on_from_the_stored_ids(spark):
    play = {"userId": 1, "sessionId": 1, "artist": "X", "song": "Y", "page": "NextSong"}
    root = _logs([play | {"ts": t} for t in (30, 10, 20)] + [play | {"ts": None}])
    song = spark.createDataFrame([(1, "AR1", None, None, None, "X", "SO1", "Y", 1.0, 2000)],
                                 "ss_num_of_songs int, ss_artist_id string, ss_artist_latitude string, ss_artist_longitude string,"
                                 " ss_artist_location string, ss_artist_name string, ss_song_id string, ss_title string, ss_duration double, ss_year int")
    out, progress = tempfile.mkdtemp(), tempfile.mkdtemp()
    for _ in range(2):  # a restart appends nothing
        plays = log_stream.fact_append_stream(spark, root, PATHS, song, 8, out, progress, max_files_per_trigger=1)
        assert sorted(r.p_songplay_id for r in plays.collect()) == [8, 9, 10]
