"""Star-schema builders: the play fact and the user, song, artist and time dimensions.

Each builder is a pure function from staged DataFrames to a ``(rows, rejects)`` pair.
Rows that break a required column are set aside with a reason instead of failing the
load; ``unique=False`` keeps one row per source record, as a plain insert-select would.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.dates import calendar_parts, from_epoch_millis
from playmart.operators.constraints import keep_first, nulls_last, split_not_null
from playmart.operators.keys import with_sequence

# The record kept per song id, used by the song dimension and the fact's catalog side.
SONG_CHOICE = ("ss_title", "ss_artist_id", "ss_year", "ss_duration", "ss_artist_name")
# The play fact's id order.
PLAY_ORDER = ("se_ts", "p_user_id", "p_session_id", "se_itemInSession", "p_song_id",
              "p_artist_id", "p_level", "p_location", "p_user_agent")


def _select(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping])


def _rejects(df: DataFrame, table: str) -> DataFrame:
    """Rejected staged rows as (table_name, reason, record as JSON text)."""
    cols = [c for c in df.columns if c != "reject_reason"]
    return df.select(F.lit(table).alias("table_name"), F.col("reject_reason").alias("reason"),
                     F.to_json(F.struct(*cols)).alias("record"))


def choose_song_records(stage_songs: DataFrame, unique: bool = True) -> tuple[DataFrame, DataFrame]:
    """Catalog records with a song id and an artist id, cut to one per song id when unique."""
    ok, rej = split_not_null(stage_songs, ["ss_song_id", "ss_artist_id"])
    if unique:
        ok = keep_first(ok, ["ss_song_id"], nulls_last(SONG_CHOICE))
    return ok, rej


def build_songs(stage_songs: DataFrame, unique: bool = True) -> tuple[DataFrame, DataFrame]:
    ok, rej = choose_song_records(stage_songs, unique)
    rows = _select(ok, [("s_song_id", "ss_song_id"), ("s_title", "ss_title"),
                        ("s_artist_id", "ss_artist_id"), ("s_year", "ss_year"),
                        ("s_duration", "ss_duration")])
    return rows, _rejects(rej, "songs")


def build_artists(stage_songs: DataFrame, unique: bool = True) -> tuple[DataFrame, DataFrame]:
    ok, rej = split_not_null(stage_songs, ["ss_artist_id"])
    rows = _select(ok, [("a_artist_id", "ss_artist_id"), ("a_name", "ss_artist_name"),
                        ("a_location", "ss_artist_location"), ("a_latitude", "ss_artist_latitude"),
                        ("a_longitude", "ss_artist_longitude"), ("_song", "ss_song_id")])
    if unique:
        order = [F.col("a_latitude").isNull().asc()] + nulls_last(
            ["_song", "a_name", "a_location", "a_latitude", "a_longitude"])
        rows = keep_first(rows, ["a_artist_id"], order)
    return rows.drop("_song"), _rejects(rej, "artists")


def build_users(stage_events: DataFrame, unique: bool = True) -> tuple[DataFrame, DataFrame]:
    ok, rej = split_not_null(stage_events, ["se_userId"])
    rows = _select(ok, [("u_user_id", "se_userId"), ("u_first_name", "se_firstName"),
                        ("u_last_name", "se_lastName"), ("u_gender", "se_gender"),
                        ("u_level", "se_level"), ("_ts", "se_ts"), ("_sess", "se_sessionId"),
                        ("_item", "se_itemInSession")])
    if unique:
        rows = keep_first(rows, ["u_user_id"], latest_event_order())
    return rows.drop("_ts", "_sess", "_item"), _rejects(rej, "users")


def latest_event_order() -> list[Column]:
    """Latest event first: greatest time, session, item (NULLs last), then output columns."""
    return (nulls_last(["_ts", "_sess", "_item"], [True, True, True])
            + nulls_last(["u_first_name", "u_last_name", "u_gender", "u_level"]))


def match_events(stage_events: DataFrame, catalog: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Events joined to catalog records on exact artist name and title; NULL never matches.

    ``carry`` names further columns, of either side, that the result keeps.

    The event side can be heavily skewed (a few hit songs take a large share of plays);
    the join is left to adaptive execution, which broadcasts a small catalog by its
    measured size or splits skewed partitions of a shuffled join.
    """
    ev = stage_events.select("se_artist", "se_song", "se_ts", "se_userId", "se_level",
                             "se_sessionId", "se_itemInSession", "se_location", "se_userAgent",
                             "se_length", *[c for c in carry if c in stage_events.columns])
    cat = catalog.select("ss_artist_name", "ss_title", "ss_song_id", "ss_artist_id",
                         "ss_duration", *[c for c in carry if c in catalog.columns])
    return ev.join(cat, (ev.se_artist == cat.ss_artist_name) & (ev.se_song == cat.ss_title),
                   "inner")


def play_candidates(stage_events: DataFrame, stage_songs: DataFrame, unique: bool = True,
                    load_time: _dt.datetime | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """All event-to-song matches in fact columns, before any row is set aside."""
    catalog = choose_song_records(stage_songs, unique)[0] if unique else stage_songs
    return fact_columns(match_events(stage_events, catalog, carry), load_time, carry)


def fact_columns(matches: DataFrame, load_time: _dt.datetime | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Matches of events and songs in fact columns, with what orders and audits them."""
    start = (F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz") if load_time is not None
             else from_epoch_millis("se_ts"))
    return matches.select(
        start.alias("p_start_time"), F.col("se_userId").alias("p_user_id"),
        F.col("se_level").alias("p_level"), F.col("ss_song_id").alias("p_song_id"),
        F.col("ss_artist_id").alias("p_artist_id"), F.col("se_sessionId").alias("p_session_id"),
        F.col("se_location").alias("p_location"), F.col("se_userAgent").alias("p_user_agent"),
        "se_ts", "se_itemInSession", "se_length", "ss_duration", *carry)


def build_plays(stage_events: DataFrame, stage_songs: DataFrame,
                load_time: _dt.datetime | None = None, unique: bool = True, seed: int = 1,
                with_ids: bool = True, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The play fact: matched events with dense ids 1..N in time order.

    Without ``load_time`` the start time is the event time and events lacking it are set
    aside; with it every play carries that one time. ``with_ids=False`` skips numbering for
    consumers that only count rows. Plays and rejects keep the event columns named by ``carry``.
    """
    return split_plays(play_candidates(stage_events, stage_songs, unique, load_time, carry), load_time, seed, with_ids, carry)


def split_plays(cand: DataFrame, load_time: _dt.datetime | None = None, seed: int = 1,
                with_ids: bool = True, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Candidates with every required column as numbered plays, and the others with a reason."""
    required = ["p_user_id", "p_session_id", "p_song_id", "p_artist_id"]
    if load_time is None:
        required = ["p_start_time"] + required
    ok, rej = split_not_null(cand, required)
    cols = [c for c in schemas.SONGPLAY.columns if c != "p_songplay_id"]
    if with_ids:
        # Numbering shuffles and stores its rows, so they bring only what is kept or orders them.
        ok = ok.select(*dict.fromkeys([*cols, *PLAY_ORDER, *carry]))
        ok = with_sequence(ok, "p_songplay_id", nulls_last(PLAY_ORDER), seed=seed)
        ok = ok.select("p_songplay_id", *cols, *carry)
    else:
        ok = ok.select(*cols, *carry)
    rej = rej.select(F.lit("songplay").alias("table_name"), F.col("reject_reason").alias("reason"),
                     F.to_json(F.struct(*cols, "se_itemInSession")).alias("record"), *carry)
    return ok, rej


def build_time(plays: DataFrame) -> DataFrame:
    """One row per distinct play start time with its calendar parts (UTC, zone-less)."""
    t = plays.select(F.col("p_start_time").alias("t_start_time")).filter(
        F.col("t_start_time").isNotNull()).distinct()
    return t.select("t_start_time", *calendar_parts("t_start_time", prefix="t_"))


def build_load_time(spark: SparkSession, load_time: _dt.datetime) -> DataFrame:
    """The time table of a run whose plays all carry ``load_time``: one row, with or without plays."""
    t = spark.range(1).select(F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("t_start_time"))
    return t.select("t_start_time", *calendar_parts("t_start_time", prefix="t_"))
