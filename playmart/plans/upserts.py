"""Merging new batches into the stored dimensions without rebuilding them.

Dimensions are stored in hash buckets of their key, and a merge rewrites only the buckets that hold
a key of the batch. Two of them have a companion table in the same buckets: ``user_state`` also has
the position of each user's latest event, and ``song_records`` the whole catalog record behind each
song. A merge returns the new locations; the caller publishes them with the rest of its run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.constraints import keep_first
from playmart.plans import star
from playmart.sources import parts, store

USER_STATE_COLUMNS = ["u_user_id", "u_first_name", "u_last_name", "u_gender", "u_level",
                      "_ts", "_sess", "_item"]


def user_state(events: DataFrame) -> DataFrame:
    """Latest event per user with its ordering key (time, session, item) kept alongside."""
    rows = events.filter(F.col("se_userId").isNotNull()).select(
        F.col("se_userId").alias("u_user_id"), F.col("se_firstName").alias("u_first_name"),
        F.col("se_lastName").alias("u_last_name"), F.col("se_gender").alias("u_gender"),
        F.col("se_level").alias("u_level"), F.col("se_ts").alias("_ts"),
        F.col("se_sessionId").alias("_sess"), F.col("se_itemInSession").alias("_item"))
    return keep_first(rows, ["u_user_id"], star.latest_event_order())


def _catalog_side(df: DataFrame) -> DataFrame:
    return df.select("ss_song_id", "ss_title", "ss_artist_id", "ss_year", "ss_duration", "ss_artist_name")


def _changes(old: DataFrame, new: DataFrame, key: str) -> tuple[int, int]:
    """How many rows of ``new`` have a new key, and how many a known key and another value."""
    before = old.select(F.col(key), F.struct(*new.columns).alias("_old"))
    row = new.join(before, key, "left").agg(
        F.count_if(F.col("_old").isNull()).alias("added"),
        F.count_if(F.col("_old").isNotNull() & ~F.struct(*[F.col(c) for c in new.columns]).eqNullSafe(F.col("_old"))).alias("changed")).first()
    return row.added, row.changed


def merge_users(spark: SparkSession, namespace: str, run_id: str, batch_events: DataFrame) -> dict[str, list[str]]:
    """Users and their state after ``batch_events``: each user's latest event overall decides."""
    current, batch = store.current_locations(spark, namespace), user_state(batch_events)
    merge = parts.KeyedMerge(spark, current.get("user_state", []), "u_user_id", batch)
    old = user_state(store.read_current(spark, namespace, "stage_events")) if merge.whole else merge.old
    rows = keep_first(old.select(USER_STATE_COLUMNS).unionByName(batch.select(USER_STATE_COLUMNS)), ["u_user_id"], star.latest_event_order())
    return _store_users(spark, namespace, run_id, merge, rows)


def restore_users(spark: SparkSession, namespace: str, run_id: str, users: DataFrame, events: DataFrame) -> tuple[dict[str, list[str]], int]:
    """Users and their state after events of ``users`` (se_userId) were taken away and ``events`` remain: each
    of them takes the latest remaining one, or goes. Also returns how many stay with another value."""
    current = store.current_locations(spark, namespace)
    ids = users.select(F.col("se_userId").alias("u_user_id"))
    merge = parts.KeyedMerge(spark, current.get("user_state", []), "u_user_id", ids)
    rows = state = user_state(events if merge.whole else events.join(users, "se_userId", "left_semi"))
    if not merge.whole:
        rows = merge.old.join(ids, "u_user_id", "left_anti").select(USER_STATE_COLUMNS).unionByName(state.select(USER_STATE_COLUMNS))
    changed = _changes(store.read_current(spark, namespace, "users"), state.drop("_ts", "_sess", "_item"), "u_user_id")[1]
    return _store_users(spark, namespace, run_id, merge, rows), changed


def _store_users(spark: SparkSession, namespace: str, run_id: str, merge: parts.KeyedMerge, rows: DataFrame) -> dict[str, list[str]]:
    current = store.current_locations(spark, namespace)
    state, written = merge.store(rows, "u_user_id", store.run_folder(namespace, run_id, "user_state"), current.get("user_state", []))
    users = spark.read.parquet(*written).drop("_ts", "_sess", "_item")
    return {"user_state": state,
            "users": merge.store(users, "u_user_id", store.run_folder(namespace, run_id, "users"), current.get("users", []))[0]}


def current_song_records(spark: SparkSession, namespace: str) -> DataFrame:
    """The catalog record behind each song: as merged, or chosen from the staged catalog before any merge."""
    if store.current_locations(spark, namespace).get("song_records"):
        return store.read_current(spark, namespace, "song_records")
    return _catalog_side(star.choose_song_records(store.read_current(spark, namespace, "stage_songs"))[0])


def merge_songs(spark: SparkSession, namespace: str, run_id: str, batch_records: DataFrame) -> tuple[dict[str, list[str]], tuple[int, int]]:
    """Songs after a batch of catalog records: each song id in it takes the batch's chosen record.

    Also returns the numbers of added and changed songs.
    """
    current = store.current_locations(spark, namespace)
    batch = _catalog_side(star.choose_song_records(batch_records)[0])
    merge = parts.KeyedMerge(spark, current.get("song_records", []), "ss_song_id", batch)
    old = current_song_records(spark, namespace) if merge.whole else merge.old
    rows = old.join(batch, "ss_song_id", "left_anti").unionByName(batch)
    records, written = merge.store(rows, "ss_song_id", store.run_folder(namespace, run_id, "song_records"), current.get("song_records", []))
    songs = star.build_songs(spark.read.parquet(*written), unique=False)[0]
    locations = merge.store(songs, "s_song_id", store.run_folder(namespace, run_id, "songs"), current.get("songs", []))[0]
    dimension = lambda df: star.build_songs(df, unique=False)[0]
    return {"song_records": records, "songs": locations}, _changes(dimension(old), dimension(batch), "s_song_id")


def merge_artists(spark: SparkSession, namespace: str, run_id: str, batch_records: DataFrame) -> tuple[dict[str, list[str]], tuple[int, int]]:
    """Artists after a batch of catalog records: each artist id in it takes the batch's chosen record."""
    stored, batch = store.current_locations(spark, namespace).get("artists", []), star.build_artists(batch_records)[0]
    merge = parts.KeyedMerge(spark, stored, "a_artist_id", batch)
    old = merge.old
    if merge.whole:
        old = spark.read.parquet(*stored) if stored else star.build_artists(store.read_current(spark, namespace, "stage_songs"))[0]
    rows = old.join(batch, "a_artist_id", "left_anti").unionByName(batch)
    locations = merge.store(rows, "a_artist_id", store.run_folder(namespace, run_id, "artists"), stored)[0]
    return {"artists": locations}, _changes(old, batch, "a_artist_id")
