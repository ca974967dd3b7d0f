"""Appending new raw log and catalog files to the staged and star tables, once per file.

A run reads the published tables of a namespace, skips files already recorded as
loaded, parses the rest, and writes only new rows: staged events, fact rows numbered
from the stored maximum + 1, merged users, new time rows and the loaded-file list. All
of it is published with one manifest, so a stopped run publishes nothing and its rerun
does the whole step once.

New catalog records can explain plays that were staged long before. Only songs whose artist name or
title is new are joined to the staged log, so the work follows the batch, not the catalog.

Staged events, plays and refused records lie in one part per delivery, the day in the path of their
log file. A faulty delivery is taken back by leaving its parts out of the tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import star, upserts
from playmart.sources import ingest, parts, store

#: The part of rows that came without a log file, or from one outside a day's folder.
UNDATED = "undated"


def delivery_of(file_path: str) -> Column:
    """The day of the folder ``YYYY/MM/DD`` that a log file lies in."""
    day = F.regexp_extract(file_path, r"(?:^|/)(\d{4}/\d{2}/\d{2})/[^/]+$", 1)
    return F.when(day == "", UNDATED).otherwise(F.replace(day, F.lit("/"), F.lit("-")))


def append_log_batch(spark: SparkSession, namespace: str, lines: DataFrame, jsonpaths) -> DataFrame:
    """Load the files of ``lines`` (file_path, line_no, line) not loaded before.

    Returns the appended fact rows (none when every file was loaded already).
    """
    current = store.current_locations(spark, namespace)
    loaded_locs = current.get("loaded_files", [])
    loaded = (spark.read.parquet(*loaded_locs) if loaded_locs
              else spark.createDataFrame([], "file_path string"))
    new_lines = lines.join(loaded, "file_path", "left_anti")
    if new_lines.limit(1).count() == 0:
        return spark.createDataFrame([], schemas.SONGPLAY.schema)
    run_id = store.new_run_id()
    parsed = ingest.parse_log_lines(new_lines, jsonpaths)
    events, rejects = ingest.split_loaded(parsed, schemas.STAGE_EVENTS.schema, "log",
                                          ["file_path", "line_no"], "line", ["file_path"])
    ev_locs = parts.write(events.withColumn("part", delivery_of("file_path")).drop("file_path"), F.col("part"),
                          store.run_folder(namespace, run_id, "stage_events"))
    new_events = spark.read.parquet(*ev_locs)
    catalog = upserts.current_song_records(spark, namespace)
    plays = store.read_current(spark, namespace, "songplay")
    top = plays.agg(F.max("p_songplay_id")).first()[0] or 0
    new_plays, play_rej = star.build_plays(new_events.withColumn("part", parts.of_stored(UNDATED)), catalog, seed=top + 1, carry=("part",))
    locs = {}
    locs["stage_events"] = current["stage_events"] + ev_locs
    fact_locs = parts.write(new_plays, F.col("part"), store.run_folder(namespace, run_id, "songplay"), ["p_songplay_id"])
    locs["songplay"] = current["songplay"] + fact_locs
    written = spark.read.parquet(*fact_locs)
    new_times = star.build_time(written).join(
        store.read_current(spark, namespace, "time_table").select("t_start_time"),
        "t_start_time", "left_anti")
    t_loc = store.run_folder(namespace, run_id, "time_table")
    new_times.write.mode("errorifexists").parquet(t_loc)
    locs["time_table"] = current["time_table"] + [t_loc]
    locs |= upserts.merge_users(spark, namespace, run_id, new_events)
    refused = rejects.select(F.lit("stage_events").alias("table_name"), F.col("reason"),
                             F.to_json(F.struct("file_path", "line_no", "column_name", "raw")).alias("record"),
                             delivery_of("file_path").alias("part")).unionByName(play_rej)
    locs["quarantine"] = current.get("quarantine", []) + parts.write(refused, F.col("part"), store.run_folder(namespace, run_id, "quarantine"))
    f_loc = store.run_folder(namespace, run_id, "loaded_files")
    new_lines.select("file_path").distinct().write.mode("errorifexists").parquet(f_loc)
    locs["loaded_files"] = loaded_locs + [f_loc]
    store.publish(spark, namespace, run_id, locs)
    return written


def retract_delivery(spark: SparkSession, namespace: str, day: _dt.date) -> DataFrame:
    """Take back all log files delivered on ``day``, as if they had never been loaded.

    Their events, plays and refused lines leave the stored tables, users fall back to their latest
    remaining event, and start times without plays go. Other plays keep their ids. The files count as
    not loaded, so a corrected delivery can follow. The daily summary is loaded on its own and stays.
    All tables are published together: a stopped run changed nothing, and one more finds nothing to do.
    Raises ValueError if the plays were rebuilt since the delivery, as they no longer tell their files.

    Returns table_name, rows_before, rows_removed, rows_changed and rows_after.
    """
    run_id, current = store.new_run_id(), store.current_locations(spark, namespace)
    tables = ("stage_events", "songplay", "users", "time_table")
    count = lambda locations: spark.read.parquet(*locations).count()
    before, locs, changed_users = {t: count(current[t]) for t in tables}, {}, 0
    loaded = _stored_or_empty(spark, current.get("loaded_files"), "file_path string")
    if not loaded.where(delivery_of("file_path") == str(day)).isEmpty():
        gone = {}
        for table in ("stage_events", "songplay", "quarantine"):
            gone[table], locs[table] = parts.split(current[table], {str(day)})
        runs = lambda locations: {loc.split("/runs/")[1].split("/")[0] for loc in locations if "/runs/" in loc}
        if not runs(gone["stage_events"]) <= runs(current["songplay"]):
            raise ValueError(f"plays were rebuilt since the delivery of {day}: they don't tell which files they came from")
        if gone["stage_events"]:
            users = spark.read.parquet(*gone["stage_events"]).select("se_userId").where("se_userId is not null").distinct()
            merged, changed_users = upserts.restore_users(spark, namespace, run_id, users, spark.read.parquet(*locs["stage_events"]))
            locs |= merged
        if gone["songplay"]:
            start = F.col("p_start_time").alias("t_start_time")
            unused = spark.read.parquet(*gone["songplay"]).select(start).distinct().join(
                spark.read.parquet(*locs["songplay"]).select(start), "t_start_time", "left_anti")
            times = spark.read.parquet(*current["time_table"])
            locs["time_table"] = [store.run_folder(namespace, run_id, "time_table")]
            times.join(unused, "t_start_time", "left_anti").select(times.columns).write.mode("errorifexists").parquet(*locs["time_table"])
        locs["loaded_files"] = [store.run_folder(namespace, run_id, "loaded_files")]
        loaded.where(delivery_of("file_path") != str(day)).write.mode("errorifexists").parquet(*locs["loaded_files"])
        store.publish(spark, namespace, run_id, locs)
    after = {t: count(locs[t]) if t in locs else before[t] for t in tables}
    rows = [(t, before[t], before[t] - after[t], changed_users if t == "users" else 0, after[t]) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint, rows_after bigint")


def _stored_or_empty(spark: SparkSession, locations: list[str] | None, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*locations) if locations else spark.createDataFrame([], schema)


def append_catalog_batch(spark: SparkSession, namespace: str, files: DataFrame) -> DataFrame:
    """Load the catalog files (file_path, body) not loaded before: merge songs and artists, and append
    the plays of earlier events that match only now.

    Returns table_name, added, changed and row_count for songs, artists, songplay and time_table. An
    event that matched a song under the same name and title before isn't matched again, also where the
    song had another name in between: ``song_names`` keeps the names that songs gave up, and when.
    """
    tables = ("songs", "artists", "songplay", "time_table")
    current = store.current_locations(spark, namespace)
    new_files = files.join(_stored_or_empty(spark, current.get("loaded_catalog_files"), "file_path string"), "file_path", "left_anti")
    changes = dict.fromkeys(tables, (0, 0))
    if new_files.limit(1).count():
        run_id = store.new_run_id()
        at = lambda name: store.run_folder(namespace, run_id, name)

        def append(name: str, rows: DataFrame) -> DataFrame:
            rows.write.mode("errorifexists").parquet(at(name))
            locs[name] = [*current.get(name, []), at(name)]
            return spark.read.parquet(at(name))

        locs: dict[str, list[str]] = {}
        records, rejects = ingest.split_loaded(ingest.parse_song_documents(new_files), schemas.STAGE_SONGS.schema, "catalog", ["file_path"], "body")
        batch = append("stage_songs", records)
        before = upserts.current_song_records(spark, namespace)
        merged, changes["songs"] = upserts.merge_songs(spark, namespace, run_id, batch)
        artists, changes["artists"] = upserts.merge_artists(spark, namespace, run_id, batch)
        locs |= merged | artists
        plays, play_rejects = _newly_matched(spark, current, before, star.choose_song_records(batch)[0], append, run_id,
                                             (store.read_current(spark, namespace, "songplay").agg(F.max("p_songplay_id")).first()[0] or 0) + 1)
        fact_locs = parts.write(plays, F.col("part"), at("songplay"), ["p_songplay_id"])
        locs["songplay"] = [*current["songplay"], *fact_locs]
        written = spark.read.parquet(*fact_locs)
        times = append("time_table", star.build_time(written).join(
            store.read_current(spark, namespace, "time_table").select("t_start_time"), "t_start_time", "left_anti"))
        changes |= {"songplay": (written.count(), 0), "time_table": (times.count(), 0)}
        refused = rejects.select(F.lit("stage_songs").alias("table_name"), "reason", F.to_json(F.struct("file_path", "column_name", "raw")).alias("record"))
        refused = refused.withColumn("part", F.lit(UNDATED)).unionByName(play_rejects)
        locs["quarantine"] = [*current.get("quarantine", []), *parts.write(refused, F.col("part"), at("quarantine"))]
        append("loaded_catalog_files", new_files.select("file_path").distinct())
        store.publish(spark, namespace, run_id, locs)
    rows = [(t, *changes[t], store.read_current(spark, namespace, t).count()) for t in tables]
    return spark.createDataFrame(rows, "table_name string, added bigint, changed bigint, row_count bigint")


def _newly_matched(spark: SparkSession, current: dict[str, list[str]], before: DataFrame, batch: DataFrame, append, run_id: str,
                   seed: int) -> tuple[DataFrame, DataFrame]:
    """Plays of all staged events that match a record of ``batch`` under a name its song didn't have
    when the event was staged or later."""
    name = ["ss_artist_name", "ss_title"]
    old = before.select("ss_song_id", F.struct(*name).alias("_before"))
    renamed = batch.join(old, "ss_song_id", "left").where(~F.struct(*name).eqNullSafe(F.col("_before")))
    given_up = _stored_or_empty(spark, current.get("song_names"), "ss_song_id string, ss_artist_name string, ss_title string, until string")
    again = given_up.groupBy("ss_song_id", *name).agg(F.max("until").alias("_until"))
    append("song_names", renamed.where("_before is not null").select("ss_song_id", "_before.*", F.lit(run_id).alias("until")))
    # Run ids grow with time, and the folder of a staged event names the run that staged it.
    events = spark.read.schema(schemas.STAGE_EVENTS.schema).parquet(*current["stage_events"]).withColumn(
        "_staged", F.regexp_extract(F.col("_metadata.file_path"), r"/runs/([^/]+)/", 1)).withColumn("part", parts.of_stored(UNDATED))
    matches = star.match_events(events, renamed.join(again, ["ss_song_id", *name], "left"), ("_staged", "_until", "part"))
    return star.split_plays(star.fact_columns(matches.where("_until is null or _staged > _until"), carry=("part",)), seed=seed, carry=("part",))
