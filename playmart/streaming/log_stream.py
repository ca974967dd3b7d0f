"""Structured Streaming jobs over raw log files arriving in nested folders.

Every job reads new files with the file source (whole files, so line numbers are exact),
types the lines with the batch loader's rules, and keeps its progress in a checkpoint
folder: a restart resumes from the saved offsets and state. Sinks write one folder per
micro-batch id and overwrite it on replay, so a batch re-run after a failure replaces its
own output instead of adding to it; keyed results keep, per key, the row of the latest
batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.functions.dates import from_epoch_millis
from playmart.plans import star, upserts
from playmart.operators.constraints import keep_first

from playmart.sources import ingest

HOUR_MS = 3_600_000


def parsed_log_stream(spark: SparkSession, root: str, jsonpaths,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed log records of files as they arrive under ``root`` (see ``ingest.parse_records``).

    Records leave as rows of a generator. Filters then test its plain columns; pushed into the typing
    expressions instead, several of them at once grow the plan until the driver runs out of memory.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(root).select(
        ingest._relative(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("value").alias("body"))
    typed = ingest.parse_log_lines(ingest.file_lines(files), jsonpaths)
    return typed.select(F.inline(F.array(F.struct(*typed.columns))))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_writer(out: str, name: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, out: str, name: str, schema) -> DataFrame:
    """All micro-batch outputs of sink ``name`` with their ``batch`` number."""
    try:
        return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/{name}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch (update-mode results)."""
    return keep_first(df, key, [F.col("batch").desc()]).drop("batch")


def _with(schema, *fields: tuple[str, str]):
    """A copy of ``schema`` with extra fields (``StructType.add`` changes its receiver)."""
    out = T.StructType(list(schema.fields))
    for name, dtype in fields:
        out = out.add(name, dtype)
    return out


# --- ingest ----------------------------------------------------------------------------

def ingest_log_stream(spark: SparkSession, root: str, jsonpaths, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage arriving log files exactly once; returns the staged rows written so far."""
    parsed = parsed_log_stream(spark, root, jsonpaths, max_files_per_trigger)
    cols = schemas.STAGE_EVENTS.columns

    def write(df: DataFrame, batch_id: int) -> None:
        base = f"{out.rstrip('/')}"
        df = df.persist()
        df.filter(F.col("status") == "ok").select(*cols).write.mode("overwrite").parquet(
            f"{base}/stage_events/batch={batch_id}")
        df.filter(F.col("status").isin("malformed", "bad_value")).select(
            "file_path", "line_no", F.col("status").alias("reason"), "column_name",
            F.col("line").alias("raw")).write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}")
        df.unpersist()
    _run(parsed.writeStream.foreachBatch(write), checkpoint)
    return read_batches(spark, out, "stage_events",
                        _with(schemas.STAGE_EVENTS.schema, ("batch", T.LongType()))).drop("batch")


def _accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == "ok")


def _event_time(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("event_time", from_epoch_millis("se_ts").cast("timestamp"))


# --- windowed counts -------------------------------------------------------------------

def hourly_plays_stream(spark: SparkSession, root: str, jsonpaths, out: str, checkpoint: str,
                        late_days: int = 14) -> DataFrame:
    """Plays and distinct listeners per event-time hour, late records up to ``late_days``.

    State holds one count per (hour, listener) until the watermark passes the hour; each
    batch emits the changed counts, and the result sums them per hour.
    """
    ev = _accepted(parsed_log_stream(spark, root, jsonpaths)).filter(
        (F.col("se_page") == "NextSong") & F.col("se_ts").isNotNull())
    ev = ev.withColumn("hour_ms", F.floor(F.col("se_ts") / HOUR_MS) * HOUR_MS).withColumn(
        "event_time", from_epoch_millis("hour_ms").cast("timestamp"))
    agg = (ev.withWatermark("event_time", f"{late_days} days")
           .groupBy("event_time", "hour_ms", "se_userId").agg(F.count(F.lit(1)).alias("plays")))
    _run(agg.writeStream.outputMode("update").foreachBatch(_batch_writer(out, "hour_user")), checkpoint)
    schema = "event_time timestamp, hour_ms long, se_userId int, plays long, batch long"
    latest = latest_per_key(read_batches(spark, out, "hour_user", schema), ["hour_ms", "se_userId"])
    per = latest.groupBy("hour_ms").agg(F.sum("plays").cast("bigint").alias("plays"),
                                        F.count("se_userId").alias("listeners"))
    return per.select(from_epoch_millis("hour_ms").alias("window_start"),
                      from_epoch_millis(F.col("hour_ms") + HOUR_MS).alias("window_end"),
                      "plays", "listeners")


def top_songs_hourly_stream(spark: SparkSession, root: str, jsonpaths, out: str, checkpoint: str, k: int = 3) -> DataFrame:
    """Top ``k`` (artist, song) pairs per event-time hour over the stream, however late records arrive.

    Each batch stores its own counts, which the result adds up, so no state grows with the stream.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()  # typed once; filters then test plain columns
        plays = _accepted(df).filter((F.col("se_page") == "NextSong") & F.col("se_ts").isNotNull()
                                     & F.col("se_artist").isNotNull() & F.col("se_song").isNotNull())
        counts = plays.groupBy((F.floor(F.col("se_ts") / HOUR_MS) * HOUR_MS).alias("hour_ms"), "se_artist", "se_song").agg(
            F.count(F.lit(1)).alias("plays"))
        _batch_writer(out, "hour_song")(counts, batch_id)
        df.unpersist()
    _run(parsed_log_stream(spark, root, jsonpaths).writeStream.foreachBatch(write), checkpoint)
    schema = "hour_ms long, se_artist string, se_song string, plays long, batch long"
    total = read_batches(spark, out, "hour_song", schema).groupBy("hour_ms", "se_artist", "se_song").agg(F.sum("plays").alias("plays"))
    w = Window.partitionBy("hour_ms").orderBy(F.col("plays").desc(), "se_artist", "se_song")
    top = total.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return top.select(from_epoch_millis("hour_ms").alias("window_start"), "rank",
                      F.col("se_artist").alias("artist"), F.col("se_song").alias("song"), "plays")


# --- record identity -------------------------------------------------------------------

def dedupe_records_stream(spark: SparkSession, root: str, jsonpaths, out: str, checkpoint: str) -> DataFrame:
    """Each distinct typed record once, with its earliest (file, line) occurrence."""
    cols = schemas.STAGE_EVENTS.columns
    ev = _accepted(parsed_log_stream(spark, root, jsonpaths))
    agg = ev.groupBy(*cols).agg(F.min(F.struct("file_path", "line_no")).alias("first"))
    flat = agg.select(*cols, F.col("first.file_path").alias("first_file"),
                      F.col("first.line_no").alias("first_line"))
    _run(flat.writeStream.outputMode("update").foreachBatch(_batch_writer(out, "records")), checkpoint)
    schema = _with(schemas.STAGE_EVENTS.schema, ("first_file", T.StringType()), ("first_line", T.IntegerType()),
                   ("batch", T.LongType()))
    rows = read_batches(spark, out, "records", schema)
    return keep_first(rows, cols, [F.col("first_file"), F.col("first_line")]).drop("batch")


def sessions_stream(spark: SparkSession, root: str, jsonpaths, out: str, checkpoint: str,
                    gap_minutes: int = 30) -> DataFrame:
    """Inactivity sessions over the streamed records (each exact repeated record once).

    The stream stages the distinct records exactly once; sessions are then derived from
    all staged records with the skew-safe batch sessionizer, so late records merge or
    split sessions exactly as a batch run would.
    """
    from playmart.plans import activity
    staged = ingest_log_stream(spark, root, jsonpaths, out, checkpoint)
    s = activity.inactivity_sessions(staged, gap_minutes)
    return s.select("user_id", "start_time", "end_time", "events", "plays")


def user_state_stream(spark: SparkSession, root: str, jsonpaths, initial_events: DataFrame,
                      out: str, checkpoint: str) -> DataFrame:
    """Users dimension kept current: per user, the attributes of the latest event so far."""
    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()  # typed once; the status is then a plain column
        upserts.user_state(_accepted(df)).write.mode("overwrite").parquet(f"{out.rstrip('/')}/users/batch={batch_id}")
        df.unpersist()
    _run(parsed_log_stream(spark, root, jsonpaths).writeStream.foreachBatch(write), checkpoint)
    schema = ("u_user_id int, u_first_name string, u_last_name string, u_gender string, u_level string,"
              " _ts long, _sess int, _item int, batch long")
    streamed = read_batches(spark, out, "users", schema)
    initial = upserts.user_state(initial_events)
    both = initial.select(*upserts.USER_STATE_COLUMNS).unionByName(streamed.select(*upserts.USER_STATE_COLUMNS))
    return keep_first(both, ["u_user_id"], star.latest_event_order()).drop("_ts", "_sess", "_item")


def fact_append_stream(spark: SparkSession, root: str, jsonpaths, stage_songs: DataFrame, first_id: int, out: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append plays for arriving records; ids go on from ``first_id``.

    A micro-batch numbers its plays from the largest id of the batches before it, so a replayed
    batch gives the same range again.
    """
    parsed = parsed_log_stream(spark, root, jsonpaths, max_files_per_trigger)
    cols = schemas.STAGE_EVENTS.columns

    def stored(session: SparkSession) -> DataFrame:
        return read_batches(session, out, "songplay", _with(schemas.SONGPLAY.schema, ("batch", T.LongType())))

    def write(df: DataFrame, batch_id: int) -> None:
        events = df.filter(F.col("status") == "ok").select(*cols)
        largest = stored(df.sparkSession).filter(F.col("batch") < batch_id).agg(F.max("p_songplay_id")).first()[0]
        plays, rejects = star.build_plays(events, stage_songs, seed=first_id if largest is None else largest + 1)
        plays.write.mode("overwrite").parquet(f"{out.rstrip('/')}/songplay/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{out.rstrip('/')}/quarantine/batch={batch_id}")
    _run(parsed.writeStream.foreachBatch(write), checkpoint)
    return stored(spark).drop("batch")


