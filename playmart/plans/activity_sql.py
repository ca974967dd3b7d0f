"""Plain SQL statements of the activity analytics, for checking the DataFrame plans (DuckDB)."""

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM stage_events)"
_DAY = "epoch_ms(se_ts)::DATE"
_WEEK = "date_trunc('week', epoch_ms(se_ts))::DATE"

EVENT_TIME_PARTS_SQL = """
SELECT se_ts, epoch_ms(se_ts) AS event_time, epoch_ms(se_ts)::DATE AS event_date,
       hour(epoch_ms(se_ts))::INT AS hour, day(epoch_ms(se_ts))::INT AS day,
       weekofyear(epoch_ms(se_ts))::INT AS week, month(epoch_ms(se_ts))::INT AS month,
       year(epoch_ms(se_ts))::INT AS year, dayofweek(epoch_ms(se_ts))::INT AS weekday
FROM (SELECT DISTINCT se_ts FROM stage_events WHERE se_ts IS NOT NULL)"""

DEDUPED_EVENTS_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM stage_events GROUP BY ALL"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT se_userId)::BIGINT AS active_users,
       count(DISTINCT CASE WHEN se_level = 'paid' THEN se_userId END)::BIGINT AS paid_users,
       count(*) FILTER (WHERE se_page = 'NextSong')::BIGINT AS play_events
FROM {_DISTINCT_EVENTS} WHERE se_ts IS NOT NULL GROUP BY 1"""

SESSION_SUMMARY_SQL = f"""
SELECT se_userId AS user_id, se_sessionId AS session_id, epoch_ms(min(se_ts)) AS start_time,
       epoch_ms(max(se_ts)) AS end_time, (max(se_ts) - min(se_ts)) / 1000.0 AS duration_s,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE se_page = 'NextSong')::BIGINT AS plays,
       count(DISTINCT CASE WHEN se_page = 'NextSong' AND se_artist IS NOT NULL AND se_song IS NOT NULL
                           THEN (se_artist, se_song) END)::BIGINT AS distinct_songs
FROM {_DISTINCT_EVENTS} WHERE se_userId IS NOT NULL AND se_ts IS NOT NULL GROUP BY 1, 2"""

INACTIVITY_SESSIONS_SQL = f"""
WITH ev AS (SELECT se_userId, se_ts, se_page FROM {_DISTINCT_EVENTS}
            WHERE se_userId IS NOT NULL AND se_ts IS NOT NULL),
flag AS (SELECT *, CASE WHEN lag(se_ts) OVER (PARTITION BY se_userId ORDER BY se_ts) IS NULL
                          OR se_ts - lag(se_ts) OVER (PARTITION BY se_userId ORDER BY se_ts) > 1800000
                        THEN 1 ELSE 0 END AS new_s FROM ev),
num AS (SELECT *, sum(new_s) OVER (PARTITION BY se_userId ORDER BY se_ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM flag)
SELECT se_userId AS user_id, sno::INT AS session_no, epoch_ms(min(se_ts)) AS start_time,
       epoch_ms(max(se_ts)) AS end_time, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE se_page = 'NextSong')::BIGINT AS plays
FROM num GROUP BY 1, 2"""

USER_LEVEL_HISTORY_SQL = """
WITH ev AS (SELECT se_userId, se_ts, se_sessionId, se_itemInSession, se_level FROM stage_events
            WHERE se_userId IS NOT NULL AND se_ts IS NOT NULL AND se_level IS NOT NULL),
flag AS (SELECT *, lag(se_level) OVER (PARTITION BY se_userId ORDER BY se_ts, se_sessionId NULLS LAST,
                                       se_itemInSession NULLS LAST, se_level) AS prev FROM ev),
starts AS (SELECT *, row_number() OVER (PARTITION BY se_userId ORDER BY se_ts, se_sessionId NULLS LAST,
                                        se_itemInSession NULLS LAST, se_level) AS version
           FROM flag WHERE prev IS NULL OR prev <> se_level)
SELECT se_userId AS user_id, version::INT AS version, se_level AS level,
       epoch_ms(se_ts) AS valid_from,
       epoch_ms(lead(se_ts) OVER (PARTITION BY se_userId ORDER BY version)) AS valid_to,
       lead(se_ts) OVER (PARTITION BY se_userId ORDER BY version) IS NULL AS is_current
FROM starts"""

LISTENING_TIME_PER_USER_SQL = f"""
SELECT se_userId AS user_id, se_level AS level, count(*)::BIGINT AS plays,
       coalesce(sum(se_length), 0.0) AS listen_seconds,
       count(DISTINCT CASE WHEN se_artist IS NOT NULL AND se_song IS NOT NULL
                           THEN (se_artist, se_song) END)::BIGINT AS distinct_songs
FROM {_DISTINCT_EVENTS} WHERE se_page = 'NextSong' AND se_userId IS NOT NULL GROUP BY 1, 2"""

PAID_CONVERSION_BY_WEEK_SQL = f"""
WITH per AS (SELECT {_WEEK} AS week_start, se_userId,
                    max((se_level = 'free')::INT) AS free, max((se_page = 'Submit Upgrade')::INT) AS up
             FROM stage_events WHERE se_userId IS NOT NULL AND se_ts IS NOT NULL GROUP BY 1, 2)
SELECT week_start, count(*)::BIGINT AS free_users, sum(up)::BIGINT AS upgraded,
       sum(up) / count(*) AS conversion
FROM per WHERE free = 1 GROUP BY 1"""

AD_EXPOSURE_FREE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT se_userId)::BIGINT AS users,
       count(*) FILTER (WHERE se_page = 'Roll Advert')::BIGINT AS adverts,
       count(*) FILTER (WHERE se_page = 'NextSong')::BIGINT AS plays,
       CASE WHEN count(*) FILTER (WHERE se_page = 'NextSong') > 0
            THEN count(*) FILTER (WHERE se_page = 'Roll Advert') * 100.0
                 / count(*) FILTER (WHERE se_page = 'NextSong') END AS adverts_per_100_plays
FROM {_DISTINCT_EVENTS}
WHERE se_userId IS NOT NULL AND se_ts IS NOT NULL AND se_level = 'free' GROUP BY 1"""

UPGRADE_FUNNEL_SQL = """
WITH ev AS (SELECT se_userId, se_page, se_ts FROM stage_events
            WHERE se_userId IS NOT NULL AND se_ts IS NOT NULL),
s1 AS (SELECT se_userId, min(se_ts) AS t FROM ev WHERE se_page = 'Home' GROUP BY 1),
s2 AS (SELECT e.se_userId, min(e.se_ts) AS t FROM ev e JOIN s1 USING (se_userId)
       WHERE e.se_page = 'NextSong' AND e.se_ts >= s1.t GROUP BY 1),
s3 AS (SELECT e.se_userId, min(e.se_ts) AS t FROM ev e JOIN s2 USING (se_userId)
       WHERE e.se_page = 'Upgrade' AND e.se_ts >= s2.t GROUP BY 1),
s4 AS (SELECT e.se_userId, min(e.se_ts) AS t FROM ev e JOIN s3 USING (se_userId)
       WHERE e.se_page = 'Submit Upgrade' AND e.se_ts >= s3.t GROUP BY 1)
SELECT 1 AS step_no, 'Home' AS page, (SELECT count(*) FROM s1)::BIGINT AS users
UNION ALL SELECT 2, 'NextSong', (SELECT count(*) FROM s2)::BIGINT
UNION ALL SELECT 3, 'Upgrade', (SELECT count(*) FROM s3)::BIGINT
UNION ALL SELECT 4, 'Submit Upgrade', (SELECT count(*) FROM s4)::BIGINT"""

CHURNED_USERS_SQL = f"""
WITH cancel AS (SELECT * FROM stage_events WHERE se_userId IS NOT NULL
                  AND se_page = 'Cancellation Confirmation' AND se_ts IS NOT NULL),
first AS (SELECT se_userId, min(se_ts) AS churn FROM cancel GROUP BY 1),
lvl AS (SELECT c.se_userId, min(c.se_level) AS level FROM cancel c JOIN first f
          ON c.se_userId = f.se_userId AND c.se_ts = f.churn GROUP BY 1)
SELECT f.se_userId AS user_id, epoch_ms(f.churn) AS churn_time, l.level,
       (SELECT count(*) FROM {_DISTINCT_EVENTS} d WHERE d.se_userId = f.se_userId
          AND d.se_page = 'NextSong' AND d.se_ts < f.churn)::BIGINT AS plays_before,
       (SELECT count(*) FROM stage_events e WHERE e.se_userId = f.se_userId
          AND e.se_ts > f.churn)::BIGINT AS events_after
FROM first f JOIN lvl l USING (se_userId)"""

ERROR_RATE_BY_PAGE_SQL = """
SELECT se_page AS page, se_method AS method, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE se_status = 307)::BIGINT AS redirects,
       count(*) FILTER (WHERE se_status = 404)::BIGINT AS errors,
       count(*) FILTER (WHERE se_status = 404) / count(*) AS error_rate
FROM stage_events GROUP BY 1, 2"""

RETENTION_COHORTS_SQL = f"""
WITH active AS (SELECT DISTINCT se_userId, {_WEEK} AS week FROM stage_events
                WHERE se_userId IS NOT NULL AND se_ts IS NOT NULL),
cohort AS (SELECT se_userId, min(week) AS cohort_week FROM active GROUP BY 1),
per AS (SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(*)::BIGINT AS users
        FROM active JOIN cohort USING (se_userId) GROUP BY 1, 2)
SELECT cohort_week, week_offset, users,
       users / max(CASE WHEN week_offset = 0 THEN users END) OVER (PARTITION BY cohort_week) AS retention
FROM per"""

USER_ACTIVITY_SPAN_SQL = f"""
SELECT se_userId AS user_id, epoch_ms(min(se_ts)) AS first_seen, epoch_ms(max(se_ts)) AS last_seen,
       count(DISTINCT {_DAY})::BIGINT AS active_days, count(DISTINCT se_sessionId)::BIGINT AS sessions,
       epoch_ms(floor(max(se_registration))::BIGINT) AS registered
FROM stage_events WHERE se_userId IS NOT NULL GROUP BY 1"""

PLAYS_BY_STATE_SQL = f"""
WITH ev AS (SELECT * FROM {_DISTINCT_EVENTS} WHERE se_page = 'NextSong' AND se_location IS NOT NULL
              AND strpos(se_location, ',') > 0),
codes AS (SELECT se_userId, unnest(string_split(regexp_replace(
            split_part(se_location, ',', -1), '^\\s+|\\s+$', '', 'g'), '-')) AS state FROM ev)
SELECT state, count(*)::BIGINT AS plays, count(DISTINCT se_userId)::BIGINT AS listeners
FROM codes GROUP BY 1"""

PLATFORM_SHARE_SQL = f"""
SELECT CASE WHEN strpos(se_userAgent, 'iPhone') > 0 THEN 'iPhone'
            WHEN strpos(se_userAgent, 'iPad') > 0 THEN 'iPad'
            WHEN strpos(se_userAgent, 'Android') > 0 THEN 'Android'
            WHEN strpos(se_userAgent, 'Windows') > 0 THEN 'Windows'
            WHEN strpos(se_userAgent, 'Macintosh') > 0 THEN 'Mac'
            WHEN strpos(se_userAgent, 'Linux') > 0 THEN 'Linux' ELSE 'other' END AS platform,
       count(DISTINCT se_userId)::BIGINT AS users,
       count(*) FILTER (WHERE se_page = 'NextSong')::BIGINT AS plays
FROM {_DISTINCT_EVENTS} WHERE se_userAgent IS NOT NULL GROUP BY 1"""

ROLLING_7DAY_PLAYS_SQL = f"""
WITH per AS (SELECT se_userId AS user_id, {_DAY} AS day, count(*)::BIGINT AS plays_day
             FROM {_DISTINCT_EVENTS} WHERE se_page = 'NextSong' AND se_userId IS NOT NULL
               AND se_ts IS NOT NULL GROUP BY 1, 2)
SELECT a.user_id, a.day, a.plays_day, sum(b.plays_day)::BIGINT AS plays_7d
FROM per a JOIN per b ON a.user_id = b.user_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2, 3"""

SONG_FEEDBACK_SQL = f"""
WITH ev AS (SELECT * FROM {_DISTINCT_EVENTS} WHERE se_userId IS NOT NULL),
acts AS (SELECT *, row_number() OVER () AS act FROM ev WHERE se_page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
ranked AS (SELECT a.se_page, p.se_artist, p.se_song,
                  row_number() OVER (PARTITION BY a.act ORDER BY p.se_itemInSession DESC,
                      coalesce(p.se_ts <= a.se_ts, FALSE) DESC, p.se_ts DESC NULLS LAST,
                      p.se_artist DESC NULLS LAST, p.se_song DESC NULLS LAST) AS place
           FROM acts a JOIN ev p ON p.se_page = 'NextSong' AND p.se_userId = a.se_userId
                AND p.se_sessionId = a.se_sessionId AND p.se_itemInSession < a.se_itemInSession)
SELECT se_artist, se_song, count(*) FILTER (WHERE se_page = 'Thumbs Up')::BIGINT AS thumbs_up,
       count(*) FILTER (WHERE se_page = 'Thumbs Down')::BIGINT AS thumbs_down,
       count(*) FILTER (WHERE se_page = 'Add to Playlist')::BIGINT AS playlist_adds
FROM ranked WHERE place = 1 GROUP BY 1, 2"""

CONCURRENT_STREAMS_SQL = f"""
WITH plays AS (SELECT se_userId AS user_id, se_ts AS a, se_ts + floor(se_length)::BIGINT * 1000 AS b FROM {_DISTINCT_EVENTS}
               WHERE se_page = 'NextSong' AND se_userId IS NOT NULL AND se_ts IS NOT NULL AND se_length >= 1),
instants AS (SELECT user_id, a AS t FROM plays UNION SELECT user_id, b FROM plays),
running AS (SELECT i.user_id, i.t, count(p.user_id) AS streams, lead(i.t) OVER (PARTITION BY i.user_id ORDER BY i.t) AS until
            FROM instants i LEFT JOIN plays p ON p.user_id = i.user_id AND p.a <= i.t AND i.t < p.b GROUP BY i.user_id, i.t)
SELECT user_id, max(streams)::BIGINT AS peak_streams,
       make_timestamp(min(t) FILTER (WHERE streams = top) * 1000) AS peak_time,
       (coalesce(sum(until - t) FILTER (WHERE streams >= 2), 0) / 1000)::DOUBLE AS overlap_seconds
FROM (SELECT *, max(streams) OVER (PARTITION BY user_id) AS top FROM running) GROUP BY user_id"""
