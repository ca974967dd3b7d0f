"""Plain SQL statements of the star-schema reports, for checking the DataFrame plans (DuckDB)."""

from playmart.plans.star_sql import (ARTIST_DIMENSION_SQL, CHOSEN_SONGS_CTE, PLAY_FACT_SQL, PLAYS_CTE, SONG_DIMENSION_SQL, TIME_DIMENSION_SQL,
                                     USER_DIMENSION_SQL)

_TITLE_COUNTS = "WITH " + PLAYS_CTE + """,
title_counts AS (
  SELECT c.ss_title AS s_title, count(*)::BIGINT AS play_count
  FROM plays p JOIN chosen_songs c ON p.p_song_id = c.ss_song_id GROUP BY c.ss_title)"""

MOST_PLAYED_TITLE_SQL = _TITLE_COUNTS + """
SELECT s_title, play_count FROM title_counts
ORDER BY play_count DESC, s_title ASC NULLS LAST LIMIT 1"""

TOP_TITLES_SQL = _TITLE_COUNTS + """
SELECT (row_number() OVER (ORDER BY play_count DESC, s_title ASC NULLS LAST))::INT AS rank,
       s_title, play_count FROM title_counts
ORDER BY play_count DESC, s_title ASC NULLS LAST LIMIT 10"""

TOP_SONG_IDS_SQL = "WITH " + PLAYS_CTE + """,
per AS (SELECT p_song_id, count(*)::BIGINT AS play_count FROM plays GROUP BY p_song_id),
top AS (SELECT (row_number() OVER (ORDER BY play_count DESC, p_song_id ASC))::INT AS rank,
               p_song_id, play_count FROM per ORDER BY play_count DESC, p_song_id LIMIT 10)
SELECT t.rank, t.p_song_id, c.ss_title AS s_title, t.play_count
FROM top t LEFT JOIN chosen_songs c ON t.p_song_id = c.ss_song_id"""

TOP_ARTISTS_SQL = "WITH " + PLAYS_CTE + """,
artists AS (
  SELECT a_artist_id, a_name FROM (
    SELECT ss_artist_id AS a_artist_id, ss_artist_name AS a_name,
           row_number() OVER (PARTITION BY ss_artist_id ORDER BY
             (ss_artist_latitude IS NULL) ASC, ss_song_id ASC NULLS LAST,
             ss_artist_name ASC NULLS LAST, ss_artist_location ASC NULLS LAST,
             ss_artist_latitude ASC NULLS LAST, ss_artist_longitude ASC NULLS LAST) AS rn
    FROM stage_songs WHERE ss_artist_id IS NOT NULL) WHERE rn = 1),
per AS (SELECT p_artist_id, count(*)::BIGINT AS plays,
               count(DISTINCT p_user_id)::BIGINT AS listeners FROM plays GROUP BY p_artist_id),
top AS (SELECT (row_number() OVER (ORDER BY plays DESC, p_artist_id ASC))::INT AS rank, *
        FROM per ORDER BY plays DESC, p_artist_id LIMIT 10)
SELECT t.rank, t.p_artist_id, a.a_name, t.plays, t.listeners
FROM top t LEFT JOIN artists a ON t.p_artist_id = a.a_artist_id"""

TOP_SONGS_PER_DAY_SQL = "WITH " + PLAYS_CTE + """,
per AS (SELECT p_start_time::DATE AS day, p_song_id, count(*)::BIGINT AS plays
        FROM plays GROUP BY ALL)
SELECT day, rank, p_song_id, plays FROM (
  SELECT day, (row_number() OVER (PARTITION BY day ORDER BY plays DESC, p_song_id))::INT AS rank,
         p_song_id, plays FROM per) WHERE rank <= 3"""

PLAYS_BY_HOUR_SQL = "WITH " + PLAYS_CTE + """,
per AS (SELECT hour(p_start_time)::INT AS hour, count(*)::BIGINT AS plays,
               count(DISTINCT p_user_id)::BIGINT AS listeners FROM plays GROUP BY 1),
hours AS (SELECT range::INT AS hour FROM range(24))
SELECT h.hour, coalesce(per.plays, 0)::BIGINT AS plays,
       coalesce(per.listeners, 0)::BIGINT AS listeners,
       CASE WHEN sum(coalesce(per.plays, 0)) OVER () > 0
            THEN coalesce(per.plays, 0) / sum(coalesce(per.plays, 0)) OVER () ELSE 0.0 END AS share
FROM hours h LEFT JOIN per ON h.hour = per.hour"""

PLAYS_BY_WEEKDAY_LEVEL_SQL = "WITH " + PLAYS_CTE + """
SELECT dayofweek(p_start_time)::INT AS weekday, p_level AS level, count(*)::BIGINT AS plays,
       count(DISTINCT p_user_id)::BIGINT AS listeners FROM plays GROUP BY 1, 2"""

LEVEL_SHARE_DAILY_SQL = "WITH " + PLAYS_CTE + """,
per AS (SELECT p_start_time::DATE AS day, p_level AS level, count(*)::BIGINT AS plays
        FROM plays GROUP BY 1, 2)
SELECT day, level, plays, plays / sum(plays) OVER (PARTITION BY day) AS share FROM per"""

PLAYS_BY_RELEASE_DECADE_SQL = "WITH " + PLAYS_CTE + """
SELECT CASE WHEN c.ss_year IS NULL OR c.ss_year = 0 THEN NULL
            ELSE (floor(c.ss_year / 10) * 10)::INT END AS decade,
       count(*)::BIGINT AS plays, count(DISTINCT p.p_song_id)::BIGINT AS songs
FROM plays p JOIN chosen_songs c ON p.p_song_id = c.ss_song_id GROUP BY 1"""

LISTENING_CUBE_SQL = "WITH " + PLAYS_CTE + f""",
users AS ({USER_DIMENSION_SQL}),
rows AS (SELECT date_trunc('month', p_start_time)::DATE AS month, p_level AS level, u_gender AS gender, p_artist_id AS artist_id, p_user_id, p_song_id
         FROM plays LEFT JOIN users ON p_user_id = u_user_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(artist_id) = 0 THEN 'artist_id' END) AS grouped_by,
       month, level, gender, artist_id, count(*)::BIGINT AS plays, count(DISTINCT p_user_id)::BIGINT AS listeners, count(DISTINCT p_song_id)::BIGINT AS songs
FROM rows GROUP BY CUBE (month, level, gender, artist_id) HAVING count(*) > 0"""

ARTIST_PAYOUTS_SQL = "WITH " + CHOSEN_SONGS_CTE + """,
events AS (SELECT row_number() OVER () AS event, * FROM (SELECT DISTINCT * FROM stage_events
           WHERE se_level = 'paid' AND se_userId IS NOT NULL AND se_ts IS NOT NULL)),
matched AS (SELECT DISTINCT event, se_userId, date_trunc('month', make_timestamp(se_ts * 1000))::DATE AS month, ss_artist_id AS artist_id
            FROM events JOIN chosen_songs ON se_artist = ss_artist_name AND se_song = ss_title),
shares AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY event) AS play FROM matched),
totals AS (SELECT *, sum(play) OVER (PARTITION BY se_userId, month) AS all_plays FROM shares)
SELECT month, artist_id, count(DISTINCT se_userId)::BIGINT AS listeners, sum(play) AS plays, sum(play / all_plays) AS payout
FROM totals GROUP BY month, artist_id"""

PLAY_MART_SQL = f"""
SELECT p_songplay_id, p_start_time, p_user_id, u_first_name, u_last_name, u_gender, u_level, p_level, p_song_id, s_title, s_year, s_duration,
       p_artist_id, a_name, a_location, a_latitude, a_longitude, p_session_id, p_location, p_user_agent, t_hour, t_day, t_week, t_month, t_year, t_weekday
FROM ({PLAY_FACT_SQL}) LEFT JOIN ({USER_DIMENSION_SQL}) ON p_user_id = u_user_id LEFT JOIN ({SONG_DIMENSION_SQL}) ON p_song_id = s_song_id
     LEFT JOIN ({ARTIST_DIMENSION_SQL}) ON p_artist_id = a_artist_id LEFT JOIN ({TIME_DIMENSION_SQL}) ON p_start_time = t_start_time"""
