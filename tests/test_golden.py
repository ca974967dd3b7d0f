"""A small catalog and log written as JSON files, loaded and built end to end.

All records are invented for the test. They cover a repeated catalog record, an artist
whose records disagree, a title shared by two artists, one artist and title under two
ids, near misses in case and trailing blank, and events without a user id.
"""

import json
import os
import tempfile

import pytest

from playmart.plans import star
from playmart.sources import ingest

CATALOG = [
    {"num_of_songs": 1, "artist_id": "A1", "artist_latitude": 35.5, "artist_longitude": -90.25, "artist_location": "Northport", "artist_name": "Ada Lane", "song_id": "S1", "title": "Blue Hour", "duration": 200.5, "year": 2001},
    {"num_of_songs": 1, "artist_id": "A1", "artist_latitude": 35.5, "artist_longitude": -90.25, "artist_location": "Northport", "artist_name": "Ada Lane", "song_id": "S1", "title": "Blue Hour", "duration": 200.5, "year": 2001},
    {"num_of_songs": 1, "artist_id": "A1", "artist_latitude": None, "artist_longitude": None, "artist_location": "", "artist_name": "Ada Lane", "song_id": "S2", "title": "Red Dawn", "duration": 180.0, "year": 0},
    {"num_of_songs": 1, "artist_id": "A2", "artist_name": "Zoë Nord", "song_id": "S3", "title": "Blue Hour", "duration": 240.25, "year": 1999},
    {"num_of_songs": 1, "artist_id": "A3", "artist_name": "The Twins", "song_id": "S4", "title": "Echo", "duration": 100.0, "year": 2010},
    {"num_of_songs": 1, "artist_id": "A3", "artist_name": "The Twins", "song_id": "S5", "title": "Echo", "duration": 101.0, "year": 2012},
    {"num_of_songs": 1, "artist_id": "A4", "artist_name": "Quiet Room", "song_id": "S6", "title": "Unplayed", "duration": 60.0, "year": 2018, "extra": "ignored"},
]

EVENTS = [
    '{"artist":"Ada Lane","song":"Blue Hour","userId":"1","firstName":"Kim","level":"free","sessionId":10,"itemInSession":0,"ts":1541289600123,"registration":1.540919166796E12}',
    '{"artist":"Ada Lane","song":"Red Dawn","userId":"1","firstName":"Kim","level":"paid","sessionId":11,"itemInSession":0,"ts":1541412000000}',
    '{"artist":"Zoë Nord","song":"Blue Hour","userId":2,"firstName":"Lou","level":"free","sessionId":20,"itemInSession":0,"ts":1541412000000}',
    '{"artist":"The Twins","song":"Echo","userId":"2","firstName":"Lou","level":"free","sessionId":21,"itemInSession":0,"ts":1546300799999}',
    '{"artist":"Ada Lane","song":"Blue Hour","userId":"3","firstName":"Max","level":"paid","sessionId":30,"itemInSession":0,"ts":1609588800000}',
    '{"artist":"ada lane","song":"blue hour","userId":"3","firstName":"Max","level":"paid","sessionId":30,"itemInSession":1,"ts":1609588860000}',
    '{"artist":"Ada Lane","song":"Blue Hour ","userId":"3","firstName":"Max","level":"paid","sessionId":30,"itemInSession":2,"ts":1609588920000}',
    '{"artist":null,"song":null,"userId":"4","firstName":"Noa","level":"free","sessionId":40,"itemInSession":0,"ts":1609589000000}',
    '{"artist":null,"song":null,"userId":"","level":"free","sessionId":50,"itemInSession":0,"ts":1609589100000}',
    '{"artist":"Ada Lane","song":"Red Dawn","userId":"","level":"free","sessionId":50,"itemInSession":1,"ts":1609589200000}',
]

PATHS = ["$.artist", "$.auth", "$.firstName", "$.gender", "$.itemInSession", "$.lastName",
         "$.length", "$.level", "$.location", "$.method", "$.page", "$.registration",
         "$.sessionId", "$.song", "$.status", "$.ts", "$.userAgent", "$.userId"]


@pytest.fixture(scope="module")
def feeds():
    root = tempfile.mkdtemp(prefix="golden-")
    logs, songs = os.path.join(root, "log_data"), os.path.join(root, "song_data")
    os.makedirs(os.path.join(logs, "2018", "11", "04"))
    with open(os.path.join(logs, "2018", "11", "04", "events.json"), "w") as fh:
        fh.write("\n".join(EVENTS) + "\n")
    for i, rec in enumerate(CATALOG):
        d = os.path.join(songs, "A", str(i), "B")
        os.makedirs(d)
        with open(os.path.join(d, f"TR{i}.json"), "w") as fh:
            json.dump(rec, fh, indent=2 if i == 0 else None)
    return logs, songs


@pytest.fixture(scope="module")
def staged(spark, feeds):
    ev, ev_rej = ingest.load_events_by_paths(spark, feeds[0], PATHS)
    so, so_rej = ingest.load_songs_by_name(spark, feeds[1])
    assert ev_rej.count() == 0 and so_rej.count() == 0
    return ev, so


def test_fact_rows(staged):
    plays = star.build_plays(*staged)[0].orderBy("p_songplay_id").collect()
    got = [(r.p_songplay_id, str(r.p_start_time), r.p_user_id, r.p_level, r.p_song_id,
            r.p_artist_id, r.p_session_id) for r in plays]
    assert got == [
        (1, "2018-11-04 00:00:00.123000", 1, "free", "S1", "A1", 10),
        (2, "2018-11-05 10:00:00", 1, "paid", "S2", "A1", 11),
        (3, "2018-11-05 10:00:00", 2, "free", "S3", "A2", 20),
        (4, "2018-12-31 23:59:59.999000", 2, "free", "S4", "A3", 21),
        (5, "2018-12-31 23:59:59.999000", 2, "free", "S5", "A3", 21),
        (6, "2021-01-02 12:00:00", 3, "paid", "S1", "A1", 30),
    ]


def test_time_dimension(staged):
    t = star.build_time(star.build_plays(*staged)[0]).orderBy("t_start_time").collect()
    assert [tuple(r)[1:] for r in t] == [(0, 4, 44, 11, 2018, 0), (10, 5, 45, 11, 2018, 1),
                                         (23, 31, 1, 12, 2018, 1), (12, 2, 53, 1, 2021, 6)]


def test_dimensions(staged):
    ev, so = staged
    users = star.build_users(ev)[0].orderBy("u_user_id").collect()
    assert [(r.u_user_id, r.u_first_name, r.u_level) for r in users] == [
        (1, "Kim", "paid"), (2, "Lou", "free"), (3, "Max", "paid"), (4, "Noa", "free")]
    assert star.build_users(ev)[1].count() == 2
    assert star.build_songs(so)[0].count() == 6
    artists = star.build_artists(so)[0].orderBy("a_artist_id").collect()
    assert tuple(artists[0]) == ("A1", "Ada Lane", "Northport", "35.5", "-90.25")
    assert [r.a_name for r in artists[1:]] == ["Zoë Nord", "The Twins", "Quiet Room"]
