"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads the staged Parquet tables it needs from that folder and returns a lazy
DataFrame; nothing is collected. These are the entry points a scheduler calls.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans import (activity, audits, colisten, daily, erasure, estimates, incremental, layouts, log_audits,
                            pipeline, radio, reports, star, upserts, versions)
from playmart.session import new_scratch_dir
from playmart.sources import ingest, store
from playmart.sources.tables import read_parquet_table

DEFAULT_LOAD_TIME = _dt.datetime(2026, 2, 1)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "stage_events")


def _songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "stage_songs")


def _plays(spark, folder, with_ids=False):
    return star.build_plays(_events(spark, folder), _songs(spark, folder), with_ids=with_ids)[0]


def _songs_dim(spark, folder):
    return star.build_songs(_songs(spark, folder))[0]


def _artists_dim(spark, folder):
    return star.build_artists(_songs(spark, folder))[0]


# --- star tables -----------------------------------------------------------------------

def songs_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One row per song id, the record chosen by title, artist id, year, duration, name."""
    return _songs_dim(spark, folder)


def artists_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One row per artist id, preferring a record with coordinates."""
    return _artists_dim(spark, folder)


def users_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user id with the attributes of the user's latest event."""
    return star.build_users(_events(spark, folder))[0]


def songplay_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The play fact with dense ids 1..N in time order."""
    return _plays(spark, folder, with_ids=True)


def time_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct play start time with calendar parts."""
    return star.build_time(_plays(spark, folder))


def songplay_fact_load_time(spark: SparkSession, folder: str,
                            load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The play fact with every play stamped with one run time."""
    return star.build_plays(_events(spark, folder), _songs(spark, folder), load_time=load_time)[0]


def time_dim_load_time(spark: SparkSession, folder: str, load_time: _dt.datetime = DEFAULT_LOAD_TIME,
                       namespace: str | None = None) -> DataFrame:
    """Store the time table of a run with one load time, and return its row with the run's plays."""
    ns, run_id = namespace or new_scratch_dir(spark, "ns"), store.new_run_id()
    location = store.run_folder(ns, run_id, "time_table")
    star.build_load_time(spark, load_time).write.mode("errorifexists").parquet(location)
    store.publish(spark, ns, run_id, {"time_table": location})
    plays = star.build_plays(_events(spark, folder), _songs(spark, folder), load_time=load_time, with_ids=False)[0]
    return store.read_current(spark, ns, "time_table").withColumn("plays", F.lit(plays.count()).cast("bigint"))


def users_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_users(_events(spark, folder), unique=False)[0]


def songs_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_songs(_songs(spark, folder), unique=False)[0]


def artists_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_artists(_songs(spark, folder), unique=False)[0]


# --- reports ---------------------------------------------------------------------------

def most_played_song(spark: SparkSession, folder: str) -> DataFrame:
    """The title with the most plays: (s_title, play_count)."""
    return reports.most_played(_plays(spark, folder), _songs_dim(spark, folder))


def top_songs_by_title(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.top_titles(_plays(spark, folder), _songs_dim(spark, folder), n)


def top_songs_by_id(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.top_song_ids(_plays(spark, folder), _songs_dim(spark, folder), n)


def top_artists(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.top_artists(_plays(spark, folder), _artists_dim(spark, folder), n)


def top_songs_per_day(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return reports.top_songs_per_day(_plays(spark, folder), k)


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plays_by_hour(_plays(spark, folder))


def plays_by_weekday_level(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plays_by_weekday_level(_plays(spark, folder))


def level_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.level_share_daily(_plays(spark, folder))


def plays_by_release_decade(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plays_by_release_decade(_plays(spark, folder), _songs_dim(spark, folder))


def listening_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.listening_cube(_plays(spark, folder), users_dim(spark, folder))


def artist_payouts(spark: SparkSession, folder: str, fee: float = 1.0) -> DataFrame:
    return reports.artist_payouts(_events(spark, folder), _songs(spark, folder), fee)


# --- audits ----------------------------------------------------------------------------


def not_null_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return audits.not_null_rejects(_events(spark, folder), _songs(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_keys(_events(spark, folder), _songs(spark, folder))


def fact_dimension_integrity(spark: SparkSession, folder: str) -> DataFrame:
    events, songs = _events(spark, folder), _songs(spark, folder)
    plays = star.build_plays(events, songs, with_ids=False)[0]
    return audits.fact_dimension_integrity(
        plays, star.build_users(events)[0], star.build_songs(songs)[0],
        star.build_artists(songs)[0], star.build_time(plays))


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.catalog_conflicts(_songs(spark, folder))


def unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_plays(_events(spark, folder), _songs(spark, folder))


def near_miss_matches(spark: SparkSession, folder: str) -> DataFrame:
    return audits.near_miss_matches(_events(spark, folder), _songs(spark, folder))


def song_length_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.song_length_mismatch(_events(spark, folder), _songs(spark, folder))


def shared_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.shared_session_ids(_events(spark, folder))


def user_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.user_attribute_conflicts(_events(spark, folder))


def session_item_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.session_item_gaps(_events(spark, folder))


def catalog_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return audits.catalog_match_rate(_events(spark, folder), _songs(spark, folder))


# --- listener activity -----------------------------------------------------------------

def event_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.event_time_parts(_events(spark, folder))


def dedupe_stage_events(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dedupe_stage_events(_events(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_active_users(_events(spark, folder))


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_level_history(_events(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.session_summary(_events(spark, folder))


def inactivity_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    return activity.inactivity_sessions(_events(spark, folder), gap_minutes)


def listening_time_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return activity.listening_time_per_user(_events(spark, folder))


def paid_conversion_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return activity.paid_conversion_by_week(_events(spark, folder))


def ad_exposure_free_users(spark: SparkSession, folder: str) -> DataFrame:
    return activity.ad_exposure_free_users(_events(spark, folder))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return activity.upgrade_funnel(_events(spark, folder))


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    return activity.churned_users(_events(spark, folder))


def error_rate_by_page(spark: SparkSession, folder: str) -> DataFrame:
    return activity.error_rate_by_page(_events(spark, folder))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.retention_cohorts(_events(spark, folder))


def user_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_activity_span(_events(spark, folder))


def plays_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return activity.plays_by_state(_events(spark, folder))


def platform_share(spark: SparkSession, folder: str) -> DataFrame:
    return activity.platform_share(_events(spark, folder))


def rolling_7day_plays(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_7day_plays(_events(spark, folder))


def song_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return activity.song_feedback(_events(spark, folder))


def concurrent_streams(spark: SparkSession, folder: str) -> DataFrame:
    return activity.concurrent_streams(_events(spark, folder))


# --- raw log audits --------------------------------------------------------------------

def _log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/log_lines.parquet").select(
        "file_path", "line_no", "line")


def _jsonpaths(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/log_jsonpaths.parquet")


def log_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return log_audits.log_file_audit(_log_lines(spark, folder), _jsonpaths(spark, folder))


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    return log_audits.late_events_report(_log_lines(spark, folder), _jsonpaths(spark, folder))


def schema_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    return log_audits.schema_drift_keys(_log_lines(spark, folder), _jsonpaths(spark, folder))


def resent_file_detection(spark: SparkSession, folder: str) -> DataFrame:
    return log_audits.resent_file_detection(_log_lines(spark, folder))


# --- co-listening ----------------------------------------------------------------------

def song_cooccurrence(spark: SparkSession, folder: str, min_sessions: int = 5) -> DataFrame:
    return colisten.song_cooccurrence(_plays(spark, folder), min_sessions)


def next_song_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return colisten.next_song_transitions(_plays(spark, folder, with_ids=True))


def artist_colisten_rank(spark: SparkSession, folder: str) -> DataFrame:
    return colisten.artist_colisten_rank(_plays(spark, folder))


def artist_communities(spark: SparkSession, folder: str, m: int = 3) -> DataFrame:
    return colisten.artist_communities(_plays(spark, folder), m)


# --- estimates -------------------------------------------------------------------------

def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_daily_listeners(_events(spark, folder))


def approx_listeners_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_listeners_per_artist(_plays(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_session_length_quantiles(_events(spark, folder))


def approx_heavy_hitter_songs(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_heavy_hitter_songs(_events(spark, folder))


def artist_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.artist_coordinates(_artists_dim(spark, folder))


# --- storing, merging and appending ---------------------------------------------------

def _star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    tables, _ = pipeline.build_star(_events(spark, folder), _songs(spark, folder))
    tables["time_table"] = star.build_time(tables["songplay"])
    return tables


def load_star(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Build, check and publish the star tables from the staged tables in ``folder``."""
    return pipeline.load_star(spark, _events(spark, folder), _songs(spark, folder),
                              namespace or new_scratch_dir(spark, "ns"))


def bucketed_fact(spark: SparkSession, folder: str, buckets: int = 8,
                  db: str | None = None) -> DataFrame:
    """Store the fact bucketed and sorted on its id; return it as read back."""
    import uuid
    db = db or f"playmart_{uuid.uuid4().hex[:10]}"
    return layouts.store_bucketed(spark, _star_tables(spark, folder), db, buckets,
                                  location=new_scratch_dir(spark, "db"))


def play_mart(spark: SparkSession, folder: str, buckets: int = 8, db: str | None = None) -> DataFrame:
    """Store and return the play fact joined with all its dimensions."""
    import uuid
    return layouts.play_mart(spark, _star_tables(spark, folder), db or f"playmart_{uuid.uuid4().hex[:10]}", buckets,
                             location=new_scratch_dir(spark, "db"))


def append_insert(spark: SparkSession, folder: str, db: str | None = None) -> DataFrame:
    """Store the fact, append a second build numbered on from the stored maximum."""
    import uuid
    db = db or f"playmart_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{new_scratch_dir(spark, 'db')}'")
    events, songs = _events(spark, folder), _songs(spark, folder)
    first = star.build_plays(events, songs)[0]
    return layouts.append_fact(spark, db, first,
                               lambda seed: star.build_plays(events, songs, seed=seed)[0])


def star_partitioned_write(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return layouts.write_partitioned(spark, _star_tables(spark, folder),
                                     root or new_scratch_dir(spark, "star"))


def _load_batch_events(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    parsed = ingest.parse_log_lines(_log_lines(spark, folder), _jsonpaths(spark, folder))
    return ingest.split_loaded(parsed, ingest.schemas.STAGE_EVENTS.schema, "log", ["file_path", "line_no"], "line")


def _batch_events(spark: SparkSession, folder: str) -> DataFrame:
    return _load_batch_events(spark, folder)[0]


def _song_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/song_files.parquet").select("file_path", "body")


def _load_batch_songs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return ingest.split_loaded(ingest.parse_song_documents(_song_files(spark, folder)), ingest.schemas.STAGE_SONGS.schema,
                               "catalog", ["file_path"], "body")


def _with_staged(spark: SparkSession, folder: str, namespace: str | None, *tables: str) -> str:
    """A namespace in which the staged ``tables`` are published; a new one names those of ``folder``."""
    ns = namespace or new_scratch_dir(spark, "ns")
    missing = set(tables) - set(store.current_locations(spark, ns))
    if missing:
        store.publish(spark, ns, store.new_run_id(), {t: f"{folder.rstrip('/')}/{t}.parquet" for t in missing})
    return ns


def _publish_merge(spark: SparkSession, ns: str, run_id: str, table: str, locations: dict[str, list[str]], rejects: DataFrame) -> DataFrame:
    refused = store.run_folder(ns, run_id, "quarantine")
    rejects.write.mode("errorifexists").parquet(refused)
    earlier = store.current_locations(spark, ns).get("load_rejects", [])
    store.publish(spark, ns, run_id, locations | {"load_rejects": [*earlier, refused]})
    return store.read_current(spark, ns, table)


def users_dim_upsert(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Merge the raw log batch into the stored users; returns the whole dimension."""
    ns, run_id = _with_staged(spark, folder, namespace, "stage_events"), store.new_run_id()
    batch, rejects = _load_batch_events(spark, folder)
    return _publish_merge(spark, ns, run_id, "users", upserts.merge_users(spark, ns, run_id, batch), rejects)


def songs_upsert(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Merge the raw catalog files into the stored songs; returns the whole dimension."""
    ns, run_id = _with_staged(spark, folder, namespace, "stage_songs"), store.new_run_id()
    batch, rejects = _load_batch_songs(spark, folder)
    return _publish_merge(spark, ns, run_id, "songs", upserts.merge_songs(spark, ns, run_id, batch)[0], rejects)


def artists_upsert(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Merge the raw catalog files into the stored artists; returns the whole dimension."""
    ns, run_id = _with_staged(spark, folder, namespace, "stage_songs"), store.new_run_id()
    batch, rejects = _load_batch_songs(spark, folder)
    return _publish_merge(spark, ns, run_id, "artists", upserts.merge_artists(spark, ns, run_id, batch)[0], rejects)


def _with_star(spark: SparkSession, folder: str, namespace: str | None) -> str:
    """A namespace that holds the staged and star tables; what is published already stays."""
    ns = _with_staged(spark, folder, namespace, "stage_events", "stage_songs")
    if "songplay" not in store.current_locations(spark, ns):
        pipeline.load_star(spark, store.read_current(spark, ns, "stage_events"),
                           store.read_current(spark, ns, "stage_songs"), ns).collect()
    return ns


def incremental_log_load(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Append the raw log batch to a namespace; an empty one first gets the staged tables and their star.

    What is published already stays, so a rerun appends nothing and a stopped run goes on.
    """
    ns = _with_star(spark, folder, namespace)
    return incremental.append_log_batch(spark, ns, _log_lines(spark, folder), _jsonpaths(spark, folder))


def incremental_catalog_load(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Load the raw catalog files into the stored star schema, earlier plays that they explain included."""
    return incremental.append_catalog_batch(spark, _with_star(spark, folder, namespace), _song_files(spark, folder))


def retract_log_delivery(spark: SparkSession, folder: str, namespace: str | None = None,
                         delivery_date: _dt.date = _dt.date(2026, 1, 29)) -> DataFrame:
    """Take back the log files delivered on one day; a new namespace first loads the whole raw log batch."""
    ns = _with_star(spark, folder, namespace)
    if "loaded_files" not in store.current_locations(spark, ns):
        incremental.append_log_batch(spark, ns, _log_lines(spark, folder), _jsonpaths(spark, folder))
    return incremental.retract_delivery(spark, ns, delivery_date)


def compare_star_versions(spark: SparkSession, folder: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Compare the star tables of two namespaces. By default the old one is built from the staged tables, and
    the new one from these and the accepted records of the raw files."""
    old = _with_star(spark, folder, old)
    if new is None:
        new, run_id, locs = new_scratch_dir(spark, "ns"), store.new_run_id(), {}
        batches = {"stage_events": _load_batch_events(spark, folder), "stage_songs": _load_batch_songs(spark, folder)}
        for name, (rows, _) in batches.items():
            locs[name] = [f"{folder.rstrip('/')}/{name}.parquet", store.run_folder(new, run_id, name)]
            rows.write.mode("errorifexists").parquet(locs[name][1])
        locs["load_rejects"] = store.run_folder(new, run_id, "load_rejects")
        batches["stage_events"][1].unionByName(batches["stage_songs"][1]).write.mode("errorifexists").parquet(locs["load_rejects"])
        store.publish(spark, new, run_id, locs)
    return versions.compare(spark, old, _with_star(spark, folder, new), new_scratch_dir(spark, "differences"))


def erase_cancelled_users(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Erase the users who cancelled from every stored table."""
    return erasure.erase_users(spark, _with_star(spark, folder, namespace))


def refresh_daily_summary(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Bring the stored daily listening summary up to date with the raw log batch."""
    ns = namespace or new_scratch_dir(spark, "ns")
    if "daily_summary" not in store.current_locations(spark, ns):
        daily.refresh(spark, ns, _events(spark, folder)).collect()
    batch, rejects = _load_batch_events(spark, folder)
    return daily.refresh(spark, ns, batch, rejects)


def radio_star_load(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Load the radio plays beside the stored star tables; returns the accepted plays."""
    return radio.load_plays(spark, _with_star(spark, folder, namespace), _radio_plays(spark, folder))


# --- listener models -------------------------------------------------------------------

def _radio_plays(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/radio_plays.parquet").select("play_id", "listener_id", "song_id", "played_at", "seconds")


def listener_segments_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Radio listeners in five segments of similar habits."""
    return radio.listener_segments(_radio_plays(spark, folder))


def song_recommendations_als(spark: SparkSession, folder: str, before: _dt.datetime = _dt.datetime(2026, 1, 1)) -> DataFrame:
    """Ten new songs for each radio listener, learned from the plays ``before`` a UTC time."""
    from playmart.plans import recommend
    songs = _songs_dim(spark, folder).select(F.col("s_song_id").alias("song_id"))
    until = int(before.replace(tzinfo=_dt.timezone.utc).timestamp() * 1000)
    plays = _radio_plays(spark, folder).where(F.col("listener_id").isNotNull() & (F.col("played_at") < until)).distinct()
    return recommend.recommend(plays.join(songs, "song_id", "left_semi"), songs)


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    from playmart.plans import models
    return models.listener_segments(_events(spark, folder))


def churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probabilities per user; ``models.churn_model`` also returns the held-out ROC AUC."""
    from playmart.plans import models
    return models.churn_model(_events(spark, folder))[0]


def upgrade_propensity(spark: SparkSession, folder: str) -> DataFrame:
    from playmart.plans import models
    return models.upgrade_propensity(_events(spark, folder), _batch_events(spark, folder))[0]
