"""JSON loading rules: typing, malformed records, nested folders, whole files."""

import json
import os
import re
import tempfile

import duckdb
import pytest

from playmart import schemas
from playmart.sources import ingest

PATHS = ["$." + f.name[3:] for f in schemas.STAGE_EVENTS.schema.fields]


def _one(spark, line):
    df = spark.createDataFrame([("f", 1, line)], "file_path string, line_no int, line string")
    return ingest.parse_log_lines(df, PATHS).first()


@pytest.mark.parametrize("line,status,value", [
    ('{"userId":"39"}', "ok", 39), ('{"userId":""}', "ok", None), ('{"userId":null}', "ok", None),
    ('{"userid":5}', "ok", None), ('{"userId":"abc"}', "bad_value", None),
    ('{"userId":1.5}', "bad_value", None), ('{"userId":3000000000}', "bad_value", None),
    ('{"userId":', "malformed", None), ('{"userId":1}{"userId":2}', "malformed", None),
    ('[1,2]', "malformed", None), ("   ", "blank", None),
])
def test_user_id_typing(spark, line, status, value):
    row = _one(spark, line)
    assert row.status == status
    if status == "ok":
        assert row.se_userId == value
    if status == "bad_value":
        assert row.column_name == "se_userId"


def test_text_and_number_forms(spark):
    row = _one(spark, '{"artist":35.50,"registration":"1.5E12","ts":"1769","song":"a\\u00e9 "}')
    assert (row.se_artist, row.se_registration, row.se_ts, row.se_song) == ("35.5", 1.5e12, 1769, "aé ")


def test_path_list_length_is_checked_before_reading(spark):
    with pytest.raises(ValueError):
        ingest.load_events_by_paths(spark, "/nonexistent-folder", PATHS[:-1])


def test_nested_folders_blank_lines_and_whole_files(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    deep = os.path.join(root, "logs", "a", "b", "c")
    os.makedirs(deep)
    with open(os.path.join(deep, "x.json"), "w") as fh:
        fh.write('{"userId":1}\n\n  \n{"userId":"x"}\n{"userId":2}\n')
    open(os.path.join(deep, "empty.json"), "w").close()
    rows, rejects = ingest.load_events_by_paths(spark, os.path.join(root, "logs"), PATHS)
    assert sorted(r.se_userId for r in rows.collect()) == [1, 2]
    rej = rejects.collect()
    assert [(r.file_path, r.line_no, r.reason, r.column_name) for r in rej] == [
        ("a/b/c/x.json", 4, "bad_value", "se_userId")]
    songs = os.path.join(root, "songs", "A", "B")
    os.makedirs(songs)
    with open(os.path.join(songs, "s.json"), "w") as fh:
        json.dump({"song_id": "S1", "artist_id": "A1", "year": "2001", "artist_latitude": 35.50}, fh, indent=2)
    with open(os.path.join(songs, "blank.json"), "w") as fh:
        fh.write("  \n")
    with open(os.path.join(songs, "bad.json"), "w") as fh:
        fh.write('{"song_id": "S2", "year": "unknown"}')
    srows, srej = ingest.load_songs_by_name(spark, os.path.join(root, "songs"))
    got = srows.collect()
    assert [(r.ss_song_id, r.ss_year, r.ss_artist_latitude) for r in got] == [("S1", 2001, "35.5")]
    assert [(r.reason, r.column_name) for r in srej.collect()] == [("bad_value", "ss_year")]


INT_RE = re.compile(r"^-?[0-9]+$")
NUM_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _reference_status(line: str) -> tuple[str, str | None]:
    """Brute-force classification of one log line with Python's json module."""
    if line.strip() == "":
        return "blank", None
    try:
        dec = json.JSONDecoder(object_pairs_hook=lambda p: (dict(p) if len({k for k, _ in p}) == len(p)
                                                            else (_ for _ in ()).throw(ValueError())))
        obj, end = dec.raw_decode(line.lstrip())
        if line.lstrip()[end:].strip():
            return "malformed", None
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    for f, p in zip(schemas.STAGE_EVENTS.schema.fields, PATHS):
        v = obj.get(p[2:])
        if v is None or isinstance(v, str) and v == "" and f.dataType.simpleString() != "string":
            continue
        t = f.dataType.simpleString()
        if t in ("int", "bigint"):
            txt = str(v) if not isinstance(v, bool) else "x"
            lim = 2**31 if t == "int" else 2**63
            if isinstance(v, float) and v.is_integer() and "." not in str(v).rstrip("0"):
                txt = str(int(v))
            if not INT_RE.match(txt) or not -lim <= int(txt) < lim:
                return "bad_value", f.name
        elif t == "double":
            if isinstance(v, bool) or isinstance(v, (dict, list)) or (isinstance(v, str) and not NUM_RE.match(v)):
                return "bad_value", f.name
        elif isinstance(v, (dict, list)):
            return "bad_value", f.name
    return "ok", None


def test_statuses_match_a_brute_force_parser(spark, sf001):
    path = os.path.join(sf001, "log_lines.parquet")
    lines = spark.read.parquet(path)
    got = {(r.file_path, r.line_no): (r.status, r.column_name)
           for r in ingest.parse_log_lines(lines, PATHS).select(
               "file_path", "line_no", "status", "column_name").collect()}
    want = {(f, n): _reference_status(t) for f, n, t in duckdb.sql(
        f"SELECT file_path, line_no, line FROM read_parquet('{path}')").fetchall()}
    assert got == want


def test_one_file_is_numbered_across_splits(spark):
    root = tempfile.mkdtemp(prefix="splits-")
    lines = [f'{{"userId":{i}}}' if i % 7 else ("" if i % 2 else '{"userId":"x"}\r') for i in range(5000)]
    for name, text in (("a.json", "\n".join(lines) + "\n"), ("b.json", "\n".join(lines[:300])), ("c.json", "")):
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = ingest.read_log_lines(spark, root)
        assert read.rdd.getNumPartitions() > 8
        got = {(r.file_path, r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(f, i + 1): t for f, part in (("a.json", lines), ("b.json", lines[:300])) for i, t in enumerate(part)}
    assert got == want
