"""Table specifications for the staged and star tables.

Each :class:`TableSpec` holds the Spark schema, the primary key and the required
(NOT NULL) columns of one table, so builders, validators and writers share one source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    sort: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


STAGE_EVENTS = TableSpec(
    "stage_events",
    _schema([
        ("se_artist", S), ("se_auth", S), ("se_firstName", S), ("se_gender", S),
        ("se_itemInSession", I), ("se_lastName", S), ("se_length", D), ("se_level", S),
        ("se_location", S), ("se_method", S), ("se_page", S), ("se_registration", D),
        ("se_sessionId", I), ("se_song", S), ("se_status", I), ("se_ts", L),
        ("se_userAgent", S), ("se_userId", I),
    ]),
)

STAGE_SONGS = TableSpec(
    "stage_songs",
    _schema([
        ("ss_num_of_songs", I), ("ss_artist_id", S), ("ss_artist_latitude", S),
        ("ss_artist_longitude", S), ("ss_artist_location", S), ("ss_artist_name", S),
        ("ss_song_id", S), ("ss_title", S), ("ss_duration", D), ("ss_year", I),
    ]),
)

SONGPLAY = TableSpec(
    "songplay",
    _schema([
        ("p_songplay_id", L), ("p_start_time", TS), ("p_user_id", I), ("p_level", S),
        ("p_song_id", S), ("p_artist_id", S), ("p_session_id", I), ("p_location", S),
        ("p_user_agent", S),
    ]),
    key=("p_songplay_id",),
    required=("p_songplay_id", "p_start_time", "p_user_id", "p_song_id", "p_artist_id",
              "p_session_id"),
    sort=("p_songplay_id",),
)

USERS = TableSpec(
    "users",
    _schema([("u_user_id", I), ("u_first_name", S), ("u_last_name", S), ("u_gender", S),
             ("u_level", S)]),
    key=("u_user_id",),
    required=("u_user_id",),
    sort=("u_user_id",),
)

SONGS = TableSpec(
    "songs",
    _schema([("s_song_id", S), ("s_title", S), ("s_artist_id", S), ("s_year", I),
             ("s_duration", D)]),
    key=("s_song_id",),
    required=("s_song_id", "s_artist_id"),
    sort=("s_song_id",),
)

ARTISTS = TableSpec(
    "artists",
    _schema([("a_artist_id", S), ("a_name", S), ("a_location", S), ("a_latitude", S),
             ("a_longitude", S)]),
    key=("a_artist_id",),
    required=("a_artist_id",),
    sort=("a_artist_id",),
)

TIME_TABLE = TableSpec(
    "time_table",
    _schema([("t_start_time", TS), ("t_hour", I), ("t_day", I), ("t_week", I),
             ("t_month", I), ("t_year", I), ("t_weekday", I)]),
    key=("t_start_time",),
    required=("t_start_time", "t_hour", "t_day", "t_week", "t_month", "t_year", "t_weekday"),
    sort=("t_start_time",),
)

STAGED = {t.name: t for t in (STAGE_EVENTS, STAGE_SONGS)}
STAR = {t.name: t for t in (SONGPLAY, USERS, SONGS, ARTISTS, TIME_TABLE)}
ALL_TABLES = {**STAGED, **STAR}
