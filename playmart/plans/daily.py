"""A stored daily listening summary, kept current batch by batch.

Beside the summary lies one small record per distinct play: its day, a digest of the whole log record,
the listener and the length. It tells whether a play of a new batch is a copy of one counted earlier.
Both tables are stored in one part per day, and a batch reads and rewrites only the days it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import utc_date
from playmart.sources import parts, store

PLAY = "day date, digest binary, user_id int, length double"
SUMMARY = "day date, plays bigint, listeners bigint, listen_seconds double"


def play_records(events: DataFrame) -> DataFrame:
    """The distinct plays of ``events``. Records with equal digests are equal in every column, null
    being equal to null."""
    plays = events.where((F.col("se_page") == "NextSong") & F.col("se_ts").isNotNull())
    return plays.select(utc_date("se_ts").alias("day"), F.unhex(F.sha2(F.to_json(F.struct(*sorted(events.columns))), 256)).alias("digest"),
                        F.col("se_userId").alias("user_id"), F.col("se_length").alias("length")).distinct()


def summarize(plays: DataFrame) -> DataFrame:
    return plays.groupBy("day").agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
                                    F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"))


def store_days(spark: SparkSession, plays: DataFrame, at: Callable[[str], str]) -> dict[str, list[str]]:
    """Write play records and their summary, a part per day, into the folders that ``at`` names."""
    records = parts.write(plays, F.col("day"), at("daily_plays"))
    return {"daily_plays": records, "daily_summary": parts.write(summarize(spark.read.schema(PLAY).parquet(*records)), F.col("day"), at("daily_summary"))}


def refresh(spark: SparkSession, namespace: str, events: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    """Add the plays of ``events`` to the summary stored in ``namespace``, and keep ``rejects`` there.

    Returns the new summary row of each day on which ``events`` has plays, with ``previous_plays``. The
    records and the summary are published together, so a stopped run changes nothing.
    """
    run_id, current = store.new_run_id(), store.current_locations(spark, namespace)
    at = lambda name: store.run_folder(namespace, run_id, name)
    play_records(events).write.mode("errorifexists").parquet(at("daily_batch"))
    batch = spark.read.schema(PLAY).parquet(at("daily_batch"))
    days = {str(r.day) for r in batch.select("day").distinct().collect()}  # one row per day

    def stored(name: str, schema: str) -> tuple[DataFrame, list[str]]:
        touched, others = parts.split(current.get(name, []), days)
        return (spark.read.schema(schema).parquet(*touched) if touched else spark.createDataFrame([], schema)), others

    old_plays, other_plays = stored("daily_plays", PLAY)
    old_summary, other_summaries = stored("daily_summary", SUMMARY)
    locs = store_days(spark, old_plays.unionByName(batch).distinct(), at)
    new = spark.read.schema(SUMMARY).parquet(*locs["daily_summary"])
    locs = {"daily_plays": other_plays + locs["daily_plays"], "daily_summary": other_summaries + locs["daily_summary"]}
    if rejects is not None:
        rejects.write.mode("errorifexists").parquet(at("load_rejects"))
        locs["load_rejects"] = [*current.get("load_rejects", []), at("load_rejects")]
    store.publish(spark, namespace, run_id, locs)
    return new.join(old_summary.select("day", F.col("plays").alias("previous_plays")), "day", "left").select(
        *new.columns, F.coalesce("previous_plays", F.lit(0)).cast("bigint").alias("previous_plays"))
