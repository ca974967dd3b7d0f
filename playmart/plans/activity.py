"""Listener activity analytics over the staged log.

Daily activity, sessions, subscription history, funnels, churn, retention and client
mix. Where a metric counts each exact repeated log row once, the log is first reduced to
its distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import calendar_parts, from_epoch_millis, iso_week_start, utc_date
from playmart.functions.text import platform, state_codes
from playmart.operators.constraints import distinct_rows, gathered
from playmart.operators.sessions import gap_sessions, previous_position, value_runs

NEXT_SONG = "NextSong"


def _is_play() -> F.Column:
    return F.col("se_page") == NEXT_SONG


def event_time_parts(stage_events: DataFrame) -> DataFrame:
    """Every distinct event time with its zone-less timestamp, date and calendar parts."""
    t = stage_events.select("se_ts").filter(F.col("se_ts").isNotNull()).distinct()
    et = from_epoch_millis("se_ts")
    return t.select("se_ts", et.alias("event_time"), F.to_date(et).alias("event_date"),
                    *calendar_parts(et))


def dedupe_stage_events(stage_events: DataFrame) -> DataFrame:
    """One row per distinct log row (NULLs equal) with ``copies``, its number of occurrences."""
    return gathered(stage_events).groupBy(*stage_events.columns).agg(F.count(F.lit(1)).alias("copies"))


def daily_active_users(stage_events: DataFrame) -> DataFrame:
    ev = distinct_rows(stage_events.filter(F.col("se_ts").isNotNull()))
    return ev.groupBy(utc_date("se_ts").alias("day")).agg(
        F.count_distinct("se_userId").alias("active_users"),
        F.count_distinct(F.when(F.col("se_level") == "paid", F.col("se_userId"))).alias("paid_users"),
        F.count_if(_is_play()).alias("play_events"))


def user_level_history(stage_events: DataFrame) -> DataFrame:
    """Subscription level runs per user as validity intervals (a slowly changing dimension)."""
    ev = stage_events.filter(F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull()
                             & F.col("se_level").isNotNull()).select(
        "se_userId", "se_ts", "se_sessionId", "se_itemInSession", "se_level",
        F.floor(F.col("se_ts") / F.lit(86_400_000)).alias("_day"), F.col("se_level").alias("_tie"))
    runs = value_runs(ev, "se_userId", ["se_ts", "se_sessionId", "se_itemInSession", "_tie"],
                      "se_level", "_day")
    w = Window.partitionBy("se_userId").orderBy("version")
    nxt = F.lead("se_ts").over(w)
    return runs.select(
        F.col("se_userId").alias("user_id"), "version", F.col("se_level").alias("level"),
        from_epoch_millis("se_ts").alias("valid_from"), from_epoch_millis(nxt).alias("valid_to"),
        nxt.isNull().alias("is_current"))


def session_summary(stage_events: DataFrame) -> DataFrame:
    ev = distinct_rows(stage_events.filter(F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull()))
    song = F.when(_is_play() & F.col("se_artist").isNotNull() & F.col("se_song").isNotNull(),
                  F.struct("se_artist", "se_song"))
    out = ev.groupBy(F.col("se_userId").alias("user_id"), F.col("se_sessionId").alias("session_id")).agg(
        F.min("se_ts").alias("_lo"), F.max("se_ts").alias("_hi"),
        F.count(F.lit(1)).alias("events"), F.count_if(_is_play()).alias("plays"),
        F.count_distinct(song).alias("distinct_songs"))
    return out.select("user_id", "session_id", from_epoch_millis("_lo").alias("start_time"),
                      from_epoch_millis("_hi").alias("end_time"),
                      ((F.col("_hi") - F.col("_lo")) / 1000.0).alias("duration_s"),
                      "events", "plays", "distinct_songs")


def inactivity_sessions(stage_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions re-derived from event times: a gap of more than ``gap_minutes`` starts a new one."""
    ev = distinct_rows(stage_events.filter(F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull()))
    s = gap_sessions(ev.select("se_userId", "se_ts", _is_play().cast("int").alias("_play")),
                     "se_userId", "se_ts", gap_minutes * 60_000,
                     [F.count(F.lit(1)).alias("events"), F.sum("_play").alias("plays")])
    return s.select(F.col("se_userId").alias("user_id"), "session_no",
                    from_epoch_millis("start_ms").alias("start_time"),
                    from_epoch_millis("end_ms").alias("end_time"), "events", "plays")


def listening_time_per_user(stage_events: DataFrame) -> DataFrame:
    ev = distinct_rows(stage_events.filter(_is_play() & F.col("se_userId").isNotNull()))
    return ev.groupBy(F.col("se_userId").alias("user_id"), F.col("se_level").alias("level")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("se_length"), F.lit(0.0)).alias("listen_seconds"),
        F.count_distinct("se_artist", "se_song").alias("distinct_songs"))


def paid_conversion_by_week(stage_events: DataFrame) -> DataFrame:
    ev = stage_events.filter(F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull())
    per_user = ev.groupBy(iso_week_start("se_ts").alias("week_start"), "se_userId").agg(
        F.max((F.col("se_level") == "free").cast("int")).alias("_free"),
        F.max((F.col("se_page") == "Submit Upgrade").cast("int")).alias("_up"))
    out = per_user.filter("_free = 1").groupBy("week_start").agg(
        F.count(F.lit(1)).alias("free_users"), F.sum("_up").cast("bigint").alias("upgraded"))
    return out.withColumn("conversion", F.col("upgraded") / F.col("free_users"))


def ad_exposure_free_users(stage_events: DataFrame) -> DataFrame:
    ev = distinct_rows(stage_events.filter(F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull()
                                           & (F.col("se_level") == "free")))
    out = ev.groupBy(utc_date("se_ts").alias("day")).agg(
        F.count_distinct("se_userId").alias("users"),
        F.count_if(F.col("se_page") == "Roll Advert").alias("adverts"),
        F.count_if(_is_play()).alias("plays"))
    return out.withColumn("adverts_per_100_plays", F.when(
        F.col("plays") > 0, F.col("adverts") * 100.0 / F.col("plays")))


FUNNEL_STEPS = ["Home", "NextSong", "Upgrade", "Submit Upgrade"]


def upgrade_funnel(stage_events: DataFrame) -> DataFrame:
    """Users reaching each funnel step in order; step k counts from the time of step k-1."""
    spark = stage_events.sparkSession
    ev = stage_events.filter(F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull()
                             & F.col("se_page").isin(*FUNNEL_STEPS)).select("se_userId", "se_page", "se_ts")
    reached = None
    counts = []
    for i, page in enumerate(FUNNEL_STEPS, start=1):
        step = ev.filter(F.col("se_page") == page)
        if reached is not None:
            step = step.join(reached, "se_userId").filter(F.col("se_ts") >= F.col("_t"))
        reached = step.groupBy("se_userId").agg(F.min("se_ts").alias("_t"))
        counts.append(reached.agg(F.count(F.lit(1)).alias("users"))
                      .select(F.lit(i).alias("step_no"), "users"))
    steps = spark.createDataFrame(list(enumerate(FUNNEL_STEPS, start=1)), "step_no int, page string")
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return steps.join(total, "step_no", "left").select(
        "step_no", "page", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def churned_users(stage_events: DataFrame) -> DataFrame:
    ev = stage_events.filter(F.col("se_userId").isNotNull())
    cancel = ev.filter((F.col("se_page") == "Cancellation Confirmation") & F.col("se_ts").isNotNull())
    first = cancel.groupBy("se_userId").agg(F.min("se_ts").alias("_churn"))
    level = (cancel.join(first, "se_userId").filter(F.col("se_ts") == F.col("_churn"))
             .groupBy("se_userId", "_churn").agg(F.min("se_level").alias("level")))
    after = (ev.join(first, "se_userId").groupBy("se_userId")
             .agg(F.count_if(F.col("se_ts") > F.col("_churn")).alias("events_after")))
    before = (distinct_rows(ev.filter(_is_play())).join(first, "se_userId")
              .groupBy("se_userId").agg(F.count_if(F.col("se_ts") < F.col("_churn")).alias("plays_before")))
    out = level.join(after, "se_userId", "left").join(before, "se_userId", "left")
    return out.select(F.col("se_userId").alias("user_id"), from_epoch_millis("_churn").alias("churn_time"),
                      "level", F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
                      F.coalesce("events_after", F.lit(0)).cast("bigint").alias("events_after"))


def error_rate_by_page(stage_events: DataFrame) -> DataFrame:
    out = stage_events.groupBy(F.col("se_page").alias("page"), F.col("se_method").alias("method")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("se_status") == 307).alias("redirects"),
        F.count_if(F.col("se_status") == 404).alias("errors"))
    return out.withColumn("error_rate", F.col("errors") / F.col("events"))


def retention_cohorts(stage_events: DataFrame) -> DataFrame:
    ev = stage_events.filter(F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull())
    active = ev.select("se_userId", iso_week_start("se_ts").alias("week")).distinct()
    cohort = active.groupBy("se_userId").agg(F.min("week").alias("cohort_week"))
    j = active.join(cohort, "se_userId")
    per = j.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")).agg(
        F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return per.withColumn("retention", F.col("users") / size)


def user_activity_span(stage_events: DataFrame) -> DataFrame:
    ev = stage_events.filter(F.col("se_userId").isNotNull())
    out = ev.groupBy(F.col("se_userId").alias("user_id")).agg(
        F.min("se_ts").alias("_lo"), F.max("se_ts").alias("_hi"),
        F.count_distinct(utc_date("se_ts")).alias("active_days"),
        F.count_distinct("se_sessionId").alias("sessions"),
        F.max("se_registration").alias("_reg"))
    return out.select("user_id", from_epoch_millis("_lo").alias("first_seen"),
                      from_epoch_millis("_hi").alias("last_seen"), "active_days", "sessions",
                      from_epoch_millis(F.floor("_reg").cast("bigint")).alias("registered"))


def plays_by_state(stage_events: DataFrame) -> DataFrame:
    ev = distinct_rows(stage_events.filter(_is_play() & F.col("se_location").isNotNull()))
    codes = ev.select("se_userId", F.explode(state_codes(F.col("se_location"))).alias("state"))
    return codes.groupBy("state").agg(F.count(F.lit(1)).alias("plays"),
                                      F.count_distinct("se_userId").alias("listeners"))


def platform_share(stage_events: DataFrame) -> DataFrame:
    ev = distinct_rows(stage_events.filter(F.col("se_userAgent").isNotNull()))
    return ev.groupBy(platform(F.col("se_userAgent")).alias("platform")).agg(
        F.count_distinct("se_userId").alias("users"), F.count_if(_is_play()).alias("plays"))


def rolling_7day_plays(stage_events: DataFrame) -> DataFrame:
    """Per user and active day, plays that day and in the seven days ending that day.

    Plays are first reduced to one row per user and day, so the per-user window runs over
    days, not over events.
    """
    ev = distinct_rows(stage_events.filter(_is_play() & F.col("se_userId").isNotNull()
                                           & F.col("se_ts").isNotNull()))
    per = ev.groupBy(F.col("se_userId").alias("user_id"), utc_date("se_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays_day"))
    dn = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("user_id").orderBy(dn).rangeBetween(-6, 0)
    return per.withColumn("plays_7d", F.sum("plays_day").over(w).cast("bigint"))


FEEDBACK_PAGES = ["Thumbs Up", "Thumbs Down", "Add to Playlist"]


def song_feedback(stage_events: DataFrame) -> DataFrame:
    """Thumbs and playlist actions credited to the latest earlier play of the same session.

    Of several plays at that position, those that had started by the time of the action come first,
    then the latest start, then the greatest artist and title.
    """
    session = ["se_userId", "se_sessionId"]
    ev = distinct_rows(stage_events.filter(F.col("se_userId").isNotNull()
                                           & F.col("se_page").isin(NEXT_SONG, *FEEDBACK_PAGES)))
    count = lambda page, name: F.count_if(F.col("se_page") == page).alias(name)
    actions = ev.filter(~_is_play()).groupBy(*session, "se_itemInSession", "se_ts").agg(
        count("Thumbs Up", "thumbs_up"), count("Thumbs Down", "thumbs_down"), count("Add to Playlist", "playlist_adds"))
    plays = ev.filter(_is_play()).select(
        *session, F.col("se_itemInSession").alias("previous"), F.col("se_ts").alias("_start"), "se_artist", "se_song")
    credited = (actions.join(previous_position(ev, session, "se_itemInSession", _is_play()), [*session, "se_itemInSession"])
                .join(plays, [*session, "previous"]))
    started = F.coalesce(F.col("_start") <= F.col("se_ts"), F.lit(False))
    best = credited.groupBy(*session, "se_itemInSession", "se_ts").agg(
        F.max(F.struct(started, "_start", "se_artist", "se_song")).alias("play"),
        *[F.first(c).alias(c) for c in ("thumbs_up", "thumbs_down", "playlist_adds")])
    return best.groupBy(F.col("play.se_artist").alias("se_artist"), F.col("play.se_song").alias("se_song")).agg(
        *[F.sum(c).alias(c) for c in ("thumbs_up", "thumbs_down", "playlist_adds")])


def concurrent_streams(stage_events: DataFrame) -> DataFrame:
    """Per user the most plays running at once, when that was first so, and the seconds with two or more.

    Starts and ends are summed in time order inside hours of a user, and each hour takes the count that
    was running when it began, so an account shared by many people is not one task.
    """
    plays = distinct_rows(stage_events.filter(_is_play() & F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull()
                                              & (F.col("se_length") >= 1)))
    end = F.col("se_ts") + F.floor("se_length") * 1000
    step = lambda at, by: F.struct(at.alias("t"), F.lit(by).alias("by"))
    steps = (plays.select(F.col("se_userId").alias("user_id"), F.explode(F.array(step(F.col("se_ts"), 1), step(end, -1))).alias("s"))
             .groupBy("user_id", F.col("s.t").alias("t")).agg(F.sum("s.by").alias("by"))
             .withColumn("hour", F.floor(F.col("t") / 3_600_000)))
    inside, across = Window.partitionBy("user_id", "hour").orderBy("t"), Window.partitionBy("user_id").orderBy("hour")
    hours = steps.groupBy("user_id", "hour").agg(F.sum("by").alias("by"), F.min("t").alias("t")).select(
        "user_id", "hour", F.coalesce(F.sum("by").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.lead("t").over(across).alias("next_hour"))
    running = (steps.select("user_id", "hour", "t", F.sum("by").over(inside).alias("here"), F.lead("t").over(inside).alias("until"))
               .join(hours, ["user_id", "hour"]).withColumn("streams", F.col("here") + F.col("carried")))
    peak = F.max(F.struct("streams", (-F.col("t")).alias("t")))
    shared = F.sum(F.when(F.col("streams") >= 2, F.coalesce("until", "next_hour") - F.col("t")).otherwise(0))
    return running.groupBy("user_id").agg(peak.alias("peak"), (shared / 1000).alias("overlap_seconds")).select(
        "user_id", F.col("peak.streams").alias("peak_streams"), from_epoch_millis(-F.col("peak.t")).alias("peak_time"), "overlap_seconds")
