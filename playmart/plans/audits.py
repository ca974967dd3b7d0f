"""Data-quality audits of the staged tables and the star schema.

Each audit is an aggregation that reports defects instead of failing a load: missing
required values, repeated keys, dangling fact keys, conflicting catalog records, and
events that do not match the catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.constraints import gathered, null_counts
from playmart.plans import star

EVENT_COLUMNS_NOTE = "all staged columns take part in row identity, with NULLs equal"


def not_null_rejects(stage_events: DataFrame, stage_songs: DataFrame) -> DataFrame:
    """Per star table and required column, how many candidate rows hold a NULL there."""
    plays = star.play_candidates(stage_events, stage_songs)
    parts = [
        null_counts(plays, ["p_start_time", "p_user_id", "p_song_id", "p_artist_id",
                            "p_session_id"]).withColumn("table_name", F.lit("songplay")),
        null_counts(stage_events.select(F.col("se_userId").alias("u_user_id")), ["u_user_id"])
        .withColumn("table_name", F.lit("users")),
        null_counts(stage_songs.select(F.col("ss_song_id").alias("s_song_id"),
                                       F.col("ss_artist_id").alias("s_artist_id")),
                    ["s_song_id", "s_artist_id"]).withColumn("table_name", F.lit("songs")),
        null_counts(stage_songs.select(F.col("ss_artist_id").alias("a_artist_id")),
                    ["a_artist_id"]).withColumn("table_name", F.lit("artists")),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", F.col("null_rows").cast("bigint"))


def _repeated(df: DataFrame, key: str, table: str) -> DataFrame:
    # Two-level count: first per distinct full row, then per key.
    per_row = gathered(df.filter(F.col(key).isNotNull())).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").cast("bigint").alias("row_count"),
                                       F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.filter("row_count > 1").select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        "row_count", "distinct_rows")


def duplicate_keys(stage_events: DataFrame, stage_songs: DataFrame) -> DataFrame:
    """Key values that repeat in the staged sources of users, songs and artists."""
    return (_repeated(stage_events, "se_userId", "users")
            .unionByName(_repeated(stage_songs, "ss_song_id", "songs"))
            .unionByName(_repeated(stage_songs, "ss_artist_id", "artists")))


def _millis_text(time: Column) -> Column:
    """Text of a zone-less time with exactly three digits of its second's fraction."""
    return F.rpad(F.when(F.length(time) == 19, F.concat(time, F.lit("."))).otherwise(time), 23, "0")


def fact_dimension_integrity(plays: DataFrame, users: DataFrame, songs: DataFrame,
                             artists: DataFrame, time_table: DataFrame) -> DataFrame:
    """Fact key values without a dimension row, with the number of fact rows carrying them.

    The fact is first reduced to its distinct key values with counts, so the anti-join
    only sees one row per value.
    """
    checks = [
        ("p_user_id", users, "u_user_id", F.col("p_user_id").cast("string")),
        ("p_song_id", songs, "s_song_id", F.col("p_song_id")),
        ("p_artist_id", artists, "a_artist_id", F.col("p_artist_id")),
        ("p_start_time", time_table, "t_start_time",
         _millis_text(F.col("p_start_time").cast("string"))),
    ]
    parts = []
    for col, dim, dim_key, text in checks:
        per = plays.groupBy(col).agg(F.count(F.lit(1)).alias("fact_rows"))
        missing = per.join(dim.select(F.col(dim_key).alias(col)), col, "left_anti")
        parts.append(missing.select(F.lit(col).alias("column_name"), text.alias("missing_value"),
                                    "fact_rows"))
    return reduce(DataFrame.unionByName, parts)


def catalog_conflicts(stage_songs: DataFrame) -> DataFrame:
    """Artists whose catalog records disagree on name, location or coordinates."""
    variant = F.struct("ss_artist_name", "ss_artist_location", "ss_artist_latitude",
                       "ss_artist_longitude")
    return (stage_songs.filter(F.col("ss_artist_id").isNotNull()).groupBy("ss_artist_id")
            .agg(F.count_distinct(variant).alias("variants"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_distinct("ss_song_id").alias("songs"))
            .filter("variants > 1"))


def _catalog_pairs(stage_songs: DataFrame) -> DataFrame:
    return stage_songs.select("ss_artist_name", "ss_title").distinct()


def unmatched_plays(stage_events: DataFrame, stage_songs: DataFrame) -> DataFrame:
    """Played (artist, title) pairs with no exact catalog record, with plays and listeners."""
    per_pair = (stage_events.filter(F.col("se_page") == "NextSong")
                .groupBy("se_artist", "se_song")
                .agg(F.count(F.lit(1)).alias("plays"),
                     F.count_distinct("se_userId").alias("listeners")))
    cat = _catalog_pairs(stage_songs)
    cond = (per_pair.se_artist == cat.ss_artist_name) & (per_pair.se_song == cat.ss_title)
    return per_pair.join(cat, cond, "left_anti")


def near_miss_matches(stage_events: DataFrame, stage_songs: DataFrame) -> DataFrame:
    """Unmatched played pairs equal to a catalog pair after NFC, outer trim and lower-casing."""
    from playmart.functions.text import normalize_name

    unmatched = unmatched_plays(stage_events, stage_songs).filter(
        F.col("se_artist").isNotNull() & F.col("se_song").isNotNull())
    left = unmatched.select("se_artist", "se_song", "plays",
                            normalize_name("se_artist").alias("_na"),
                            normalize_name("se_song").alias("_nt"))
    cat = _catalog_pairs(stage_songs).filter(
        F.col("ss_artist_name").isNotNull() & F.col("ss_title").isNotNull())
    right = cat.select("ss_artist_name", "ss_title", normalize_name("ss_artist_name").alias("_na"),
                       normalize_name("ss_title").alias("_nt"))
    return left.join(right, ["_na", "_nt"]).select("se_artist", "se_song", "ss_artist_name",
                                                   "ss_title", "plays")


def song_length_mismatch(stage_events: DataFrame, stage_songs: DataFrame,
                         tolerance_s: float = 1.0) -> DataFrame:
    """Per song, matched plays whose played length differs from the catalog duration."""
    m = star.play_candidates(stage_events, stage_songs).filter(
        F.col("se_length").isNotNull() & F.col("ss_duration").isNotNull())
    diff = F.abs(F.col("se_length") - F.col("ss_duration"))
    return m.groupBy("p_song_id").agg(F.count(F.lit(1)).alias("plays"),
                                      F.count_if(diff > tolerance_s).alias("mismatched"),
                                      F.max(diff).alias("max_abs_diff"))


def shared_session_ids(stage_events: DataFrame) -> DataFrame:
    """Session ids carried by more than one user."""
    return (stage_events.filter(F.col("se_userId").isNotNull()).groupBy("se_sessionId")
            .agg(F.count_distinct("se_userId").alias("users"), F.count(F.lit(1)).alias("events"),
                 F.min("se_ts").alias("first_ts"), F.max("se_ts").alias("last_ts"))
            .filter("users > 1"))


def user_attribute_conflicts(stage_events: DataFrame) -> DataFrame:
    """Users whose events disagree on first name, last name or gender."""
    variant = F.struct("se_firstName", "se_lastName", "se_gender")
    return (stage_events.filter(F.col("se_userId").isNotNull())
            .groupBy(F.col("se_userId").alias("user_id"))
            .agg(F.count_distinct(variant).alias("variants"), F.count(F.lit(1)).alias("events"))
            .filter("variants > 1"))


def session_item_gaps(stage_events: DataFrame) -> DataFrame:
    """Sessions whose item positions 0..max have holes."""
    per = (stage_events.filter(F.col("se_userId").isNotNull())
           .groupBy(F.col("se_userId").alias("user_id"), F.col("se_sessionId").alias("session_id"))
           .agg(F.max("se_itemInSession").alias("max_item"),
                F.count_distinct(F.when(F.col("se_itemInSession") >= 0,
                                        F.col("se_itemInSession"))).alias("_present"),
                F.count(F.lit(1)).alias("records")))
    missing = (F.col("max_item").cast("bigint") + 1 - F.col("_present")).cast("bigint")
    return (per.withColumn("missing", missing).filter("missing > 0")
            .select("user_id", "session_id", "max_item", "missing", "records"))


def catalog_match_rate(stage_events: DataFrame, stage_songs: DataFrame) -> DataFrame:
    """Per UTC day, the share of plays whose artist and title match a catalog record."""
    from playmart.functions.dates import utc_date

    per = (stage_events.filter((F.col("se_page") == "NextSong") & F.col("se_ts").isNotNull())
           .groupBy(utc_date("se_ts").alias("day"), "se_artist", "se_song")
           .agg(F.count(F.lit(1)).alias("n")))
    cat = _catalog_pairs(stage_songs).withColumn("_hit", F.lit(True))
    j = per.join(cat, (per.se_artist == cat.ss_artist_name) & (per.se_song == cat.ss_title), "left")
    out = j.groupBy("day").agg(F.sum("n").cast("bigint").alias("plays"),
                               F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0))
                               .cast("bigint").alias("matched"))
    return out.withColumn("match_rate", F.col("matched") / F.col("plays"))
