"""The whole job: stage both raw feeds, build, check and publish the star schema, report.

Every step writes complete new folders and publishes them together only after checks
pass (see ``playmart.sources.store``), so reruns are idempotent and a run stopped at any
point leaves the previously published tables in place.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.constraints import any_null
from playmart.plans import reports, star
from playmart.sources import ingest, store


def load_staging(spark: SparkSession, log_root: str, song_root: str, jsonpaths,
                 namespace: str) -> DataFrame:
    """Load the log by JSON paths and the catalog by name; publish both staged tables.

    Returns one row per staged table: table_name, accepted_rows, rejected_records.
    Neither table is replaced unless both loads are written.
    """
    run_id = store.new_run_id()
    events, ev_rej = ingest.load_events_by_paths(spark, log_root, jsonpaths)
    songs, song_rej = ingest.load_songs_by_name(spark, song_root)
    locs = {}
    for name, df in (("stage_events", events), ("stage_songs", songs),
                     ("load_rejects", ev_rej.unionByName(song_rej))):
        locs[name] = store.run_folder(namespace, run_id, name)
        df.write.mode("errorifexists").parquet(locs[name])
    # A later incremental load skips the files staged here.
    locs["loaded_files"] = store.run_folder(namespace, run_id, "loaded_files")
    ingest.read_whole_files(spark, log_root).select("file_path").distinct().write.parquet(locs["loaded_files"])
    store.publish(spark, namespace, run_id, locs)
    rej = spark.read.parquet(locs["load_rejects"]).groupBy("source").agg(
        F.count(F.lit(1)).alias("rejected_records"))
    counts = [spark.read.parquet(locs[t]).agg(F.count(F.lit(1)).alias("accepted_rows"))
              .select(F.lit(t).alias("table_name"), "accepted_rows",
                      F.lit(src).alias("source"))
              for t, src in (("stage_events", "log"), ("stage_songs", "catalog"))]
    out = reduce(DataFrame.unionByName, counts).join(rej, "source", "left")
    return out.select("table_name", "accepted_rows",
                      F.coalesce("rejected_records", F.lit(0)).cast("bigint")
                      .alias("rejected_records"))


def build_star(stage_events: DataFrame, stage_songs: DataFrame,
               load_time: _dt.datetime | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """All five star tables and the rows set aside while building them."""
    plays, p_rej = star.build_plays(stage_events, stage_songs, load_time=load_time)
    users, u_rej = star.build_users(stage_events)
    songs, s_rej = star.build_songs(stage_songs)
    artists, a_rej = star.build_artists(stage_songs)
    tables = {"songplay": plays, "users": users, "songs": songs, "artists": artists}
    rejects = reduce(DataFrame.unionByName, [p_rej, u_rej, s_rej, a_rej])
    return tables, rejects


def check_table(df: DataFrame, spec: schemas.TableSpec) -> list[str]:
    """Problems with required columns, key uniqueness and, for the fact, ids 1..N."""
    key = list(spec.key)
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(any_null(spec.required)).alias("nulls"),
                 F.count_distinct(*key).alias("keys"),
                 *([F.min(key[0]).alias("lo"), F.max(key[0]).alias("hi")]
                   if spec.name == "songplay" else [])).first()
    problems = []
    if row["nulls"]:
        problems.append(f"{spec.name}: {row['nulls']} rows with NULL in a required column")
    if row["keys"] != row["n"]:
        problems.append(f"{spec.name}: {row['n'] - row['keys']} repeated keys")
    if spec.name == "songplay" and row["n"] and (row["lo"] != 1 or row["hi"] != row["n"]):
        problems.append(f"songplay: ids run {row['lo']}..{row['hi']} for {row['n']} rows")
    return problems


def load_star(spark: SparkSession, stage_events: DataFrame, stage_songs: DataFrame,
              namespace: str, load_time: _dt.datetime | None = None) -> DataFrame:
    """Build, check and publish songplay, users, songs, artists, time_table and quarantine.

    Tables are written to a new run folder, sorted on their keys, then checked from the
    written files; only when every check passes are they published together. Returns one
    row per star table: table_name, row_count, rejected_rows.
    """
    run_id = store.new_run_id()
    tables, rejects = build_star(stage_events, stage_songs, load_time)
    locs = {}
    plays_loc = store.run_folder(namespace, run_id, "songplay")
    # the fact comes out of numbering range-partitioned and sorted on its id
    tables["songplay"].write.mode("errorifexists").parquet(plays_loc)
    locs["songplay"] = plays_loc
    written_plays = spark.read.parquet(plays_loc)
    tables["time_table"] = (star.build_time(written_plays) if load_time is None
                            else star.build_load_time(spark, load_time))
    for name in ("users", "songs", "artists", "time_table"):
        spec = schemas.STAR[name]
        locs[name] = store.run_folder(namespace, run_id, name)
        tables[name].orderBy(*spec.sort).write.mode("errorifexists").parquet(locs[name])
    locs["quarantine"] = store.run_folder(namespace, run_id, "quarantine")
    rejects.write.mode("errorifexists").parquet(locs["quarantine"])
    problems = []
    for name, spec in schemas.STAR.items():
        problems += check_table(spark.read.parquet(locs[name]), spec)
    if problems:
        raise ValueError("star checks failed, nothing replaced: " + "; ".join(problems))
    # What belonged to the replaced tables; the next merges derive it anew.
    locs |= {"user_state": [], "song_records": [], "song_names": []}
    store.publish(spark, namespace, run_id, locs)
    rej = spark.read.parquet(locs["quarantine"]).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rejected_rows"))
    counts = reduce(DataFrame.unionByName, [
        spark.read.parquet(locs[t]).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count") for t in schemas.STAR])
    return counts.join(rej, "table_name", "left").select(
        "table_name", "row_count",
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"))


def run(spark: SparkSession, log_root: str, song_root: str, jsonpaths,
        namespace: str) -> DataFrame:
    """Stage both feeds, load the star schema from the staged tables, report the top title."""
    load_staging(spark, log_root, song_root, jsonpaths, namespace).collect()
    staged_events = store.read_current(spark, namespace, "stage_events")
    staged_songs = store.read_current(spark, namespace, "stage_songs")
    load_star(spark, staged_events, staged_songs, namespace).collect()
    return reports.most_played(store.read_current(spark, namespace, "songplay"),
                               store.read_current(spark, namespace, "songs"))
