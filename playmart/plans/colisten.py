"""Co-listening analytics: song pairs per session, next-song transitions, artist graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.graph import co_membership_pagerank, connected_components
from playmart.session import new_scratch_dir

#: So many of the most played artists are compared with all others before the rest is.
HUBS = 16


def song_cooccurrence(plays: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Pairs of different songs played in the same (user, session), by number of sessions.

    A pair can reach ``min_sessions`` only if each of its songs does, so songs below the
    threshold are dropped before pairs are formed; the pair join then only sees songs
    that can appear in the result.
    """
    sets = plays.select(F.col("p_user_id").alias("u"), F.col("p_session_id").alias("s"),
                        "p_song_id").filter(F.col("p_song_id").isNotNull()).distinct()
    frequent = (sets.groupBy("p_song_id").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= min_sessions).select("p_song_id"))
    sets = sets.join(frequent, "p_song_id", "left_semi")
    a = sets.select("u", "s", F.col("p_song_id").alias("song_a"))
    b = sets.select("u", "s", F.col("p_song_id").alias("song_b"))
    pairs = a.join(b, ["u", "s"]).filter(F.col("song_a") < F.col("song_b"))
    return (pairs.groupBy("song_a", "song_b").agg(F.count(F.lit(1)).alias("sessions"))
            .filter(F.col("sessions") >= min_sessions))


def next_song_transitions(plays: DataFrame) -> DataFrame:
    """Counts and probabilities of moving from one song to the next within a session."""
    w = Window.partitionBy("p_user_id", "p_session_id").orderBy("p_start_time", "p_songplay_id")
    t = plays.select(F.col("p_song_id").alias("from_song_id"),
                     F.lead("p_song_id").over(w).alias("to_song_id"),
                     F.lead("p_songplay_id").over(w).alias("_next"))
    per = t.filter(F.col("_next").isNotNull()).groupBy("from_song_id", "to_song_id").agg(
        F.count(F.lit(1)).alias("transitions"))
    return per.withColumn("probability", F.col("transitions")
                          / F.sum("transitions").over(Window.partitionBy("from_song_id")))


def _shared_listeners(some: DataFrame, listened: DataFrame, m: int) -> DataFrame:
    """Pairs of an artist of ``some`` and any other with at least ``m`` listeners in common."""
    return (some.withColumnRenamed("artist", "src").join(listened.withColumnRenamed("artist", "dst"), "listener")
            .filter("src != dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")).filter(F.col("w") >= m).select("src", "dst"))


def artist_colisten_rank(plays: DataFrame, tol: float = 1e-10) -> DataFrame:
    """PageRank of artists over shared listeners, computed from listener-artist memberships."""
    inc = plays.select(F.col("p_user_id").alias("group"), F.col("p_artist_id").alias("id")).filter(
        F.col("group").isNotNull() & F.col("id").isNotNull())
    r = co_membership_pagerank(inc, tol=tol)
    return r.select(F.col("id").alias("p_artist_id"), "rank")


def artist_communities(plays: DataFrame, m: int = 3) -> DataFrame:
    """Connected components of the artists, linked where at least ``m`` listeners played both.

    Two artists that are connected already need no link of their own. So the most played artists are
    compared with all others first. This joins nearly all artists that belong together, and only those
    outside the largest component found so are then compared with every artist.
    """
    spark, path = plays.sparkSession, new_scratch_dir(plays.sparkSession, "communities")
    (plays.select(F.col("p_user_id").alias("listener"), F.col("p_artist_id").alias("artist")).filter("artist is not null")
     .distinct().write.parquet(f"{path}/listened"))
    listened = spark.read.parquet(f"{path}/listened")
    artists = listened.select(F.col("artist").alias("id")).distinct()
    # An artist with fewer listeners has no link.
    popular = listened.groupBy("artist").agg(F.count("listener").alias("n")).filter(F.col("n") >= m)
    linkable = listened.filter("listener is not null").join(popular, "artist", "left_semi")
    hubs = popular.orderBy(F.col("n").desc(), "artist").limit(HUBS)
    _shared_listeners(linkable.join(hubs, "artist", "left_semi"), linkable, m).write.parquet(f"{path}/links/hubs")
    connected_components(artists, spark.read.parquet(f"{path}/links/hubs")).write.parquet(f"{path}/joined")
    joined = spark.read.parquet(f"{path}/joined")
    largest = joined.groupBy("component").count().orderBy(F.col("count").desc(), "component").limit(1)
    outside = joined.join(largest, "component", "left_anti").select(F.col("id").alias("artist"))
    _shared_listeners(linkable.join(outside, "artist", "left_semi"), linkable, m).write.parquet(f"{path}/links/others")
    links = spark.read.parquet(f"{path}/links/hubs", f"{path}/links/others")
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return connected_components(artists, links).select(
        F.col("id").alias("p_artist_id"), "component", size.cast("bigint").alias("component_size"))
