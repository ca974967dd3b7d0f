"""Taking back a delivery, and comparing stored versions. All rows here are made up for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest

from playmart import jobs, schemas
from playmart.plans import  star

PATHS = ["$." + f.name[3:] for f in schemas.STAGE_EVENTS.schema.fields]
TABLES = ("stage_events", "songplay", "users", "time_table", "quarantine", "loaded_files")


def log_lines(spark, files):
    rows = [(path, i + 1, line if isinstance(line, str) else json.dumps(dict(auth="Logged In", page="NextSong", artist="X", song="A", method="PUT",
                                                                              status=200, sessionId=1, itemInSession=1, level="free") | line))
            for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def bag(df, *without):
    return Counter(map(tuple, df.select(sorted(set(df.columns) - set(without))).collect()))


GOOD = {"log_data/2026/01/28/a.json": [dict(userId="1", ts=2000), dict(userId="2", ts=3000), "{"],
        "log_data/2026/01/30/b.json": [dict(userId="2", ts=2500, level="paid")]}
# equal to the staged event and to one of another file, a user's later event, a new user, and a refused line
FAULTY = {"log_data/2026/01/29/c.json": [dict(userId="1", ts=1000), dict(userId="1", ts=2000), dict(userId="2", ts=9000, level="paid"), dict(userId="3", ts=3000), "{x"],
          "log_data/2026/01/29/c-resent.json": [dict(userId="1", ts=1000)]}


def test_compared_versions_add_up(spark, sf0001):
    found = {r.table_name: r for r in jobs.compare_star_versions(spark, sf0001).collect()}
    assert set(found) == set(schemas.STAR)
    for r in found.values():
        assert r.rows_old == r.rows_same + r.rows_changed + r.rows_removed and r.rows_new == r.rows_same + r.rows_changed + r.rows_added
    old = bag(star.build_users(jobs._events(spark, sf0001))[0])
    new = bag(star.build_users(jobs._events(spark, sf0001).unionByName(jobs._batch_events(spark, sf0001)))[0])
    assert found["users"].rows_same == (old & new).total() and found["users"].rows_new == new.total()
