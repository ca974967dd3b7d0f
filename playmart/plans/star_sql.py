"""Plain SQL statements of the star tables, for checking the DataFrame builders.

They are written for DuckDB over views named like the staged tables and state each
table's rows independently of the Spark plans.
"""

CHOSEN_SONGS_CTE = """
chosen_songs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ss_song_id ORDER BY
      ss_title ASC NULLS LAST, ss_artist_id ASC NULLS LAST, ss_year ASC NULLS LAST,
      ss_duration ASC NULLS LAST, ss_artist_name ASC NULLS LAST) AS rn
    FROM stage_songs WHERE ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL)
  WHERE rn = 1)"""

PLAYS_CTE = CHOSEN_SONGS_CTE + """,
plays AS (
  SELECT e.se_ts, epoch_ms(e.se_ts)::TIMESTAMP AS p_start_time, e.se_userId AS p_user_id,
         e.se_level AS p_level, c.ss_song_id AS p_song_id, c.ss_artist_id AS p_artist_id,
         e.se_sessionId AS p_session_id, e.se_location AS p_location,
         e.se_userAgent AS p_user_agent, e.se_itemInSession
  FROM stage_events e JOIN chosen_songs c
    ON e.se_artist = c.ss_artist_name AND e.se_song = c.ss_title
  WHERE e.se_userId IS NOT NULL AND e.se_ts IS NOT NULL AND e.se_sessionId IS NOT NULL)"""

SONG_DIMENSION_SQL = "WITH " + CHOSEN_SONGS_CTE + """
SELECT ss_song_id AS s_song_id, ss_title AS s_title, ss_artist_id AS s_artist_id,
       ss_year AS s_year, ss_duration AS s_duration FROM chosen_songs"""

ARTIST_DIMENSION_SQL = """
SELECT a_artist_id, a_name, a_location, a_latitude, a_longitude FROM (
  SELECT ss_artist_id AS a_artist_id, ss_artist_name AS a_name, ss_artist_location AS a_location,
         ss_artist_latitude AS a_latitude, ss_artist_longitude AS a_longitude,
         row_number() OVER (PARTITION BY ss_artist_id ORDER BY
           (ss_artist_latitude IS NULL) ASC, ss_song_id ASC NULLS LAST,
           ss_artist_name ASC NULLS LAST, ss_artist_location ASC NULLS LAST,
           ss_artist_latitude ASC NULLS LAST, ss_artist_longitude ASC NULLS LAST) AS rn
  FROM stage_songs WHERE ss_artist_id IS NOT NULL) WHERE rn = 1"""

USER_DIMENSION_SQL = """
SELECT u_user_id, u_first_name, u_last_name, u_gender, u_level FROM (
  SELECT se_userId AS u_user_id, se_firstName AS u_first_name, se_lastName AS u_last_name,
         se_gender AS u_gender, se_level AS u_level,
         row_number() OVER (PARTITION BY se_userId ORDER BY se_ts DESC NULLS LAST,
           se_sessionId DESC NULLS LAST, se_itemInSession DESC NULLS LAST,
           se_firstName ASC NULLS LAST, se_lastName ASC NULLS LAST, se_gender ASC NULLS LAST,
           se_level ASC NULLS LAST) AS rn
  FROM stage_events WHERE se_userId IS NOT NULL) WHERE rn = 1"""

PLAY_FACT_SQL = "WITH " + PLAYS_CTE + """
SELECT (row_number() OVER (ORDER BY se_ts ASC NULLS LAST, p_user_id ASC NULLS LAST,
          p_session_id ASC NULLS LAST, se_itemInSession ASC NULLS LAST, p_song_id ASC NULLS LAST,
          p_artist_id ASC NULLS LAST, p_level ASC NULLS LAST, p_location ASC NULLS LAST,
          p_user_agent ASC NULLS LAST))::BIGINT AS p_songplay_id,
       p_start_time, p_user_id, p_level, p_song_id, p_artist_id, p_session_id, p_location,
       p_user_agent
FROM plays"""

TIME_DIMENSION_SQL = "WITH " + PLAYS_CTE + """
SELECT DISTINCT p_start_time AS t_start_time, hour(p_start_time)::INT AS t_hour,
       day(p_start_time)::INT AS t_day, weekofyear(p_start_time)::INT AS t_week,
       month(p_start_time)::INT AS t_month, year(p_start_time)::INT AS t_year,
       dayofweek(p_start_time)::INT AS t_weekday
FROM plays"""

PLAY_FACT_AT_LOAD_TIME_SQL = "WITH " + CHOSEN_SONGS_CTE + """
SELECT (row_number() OVER (ORDER BY e.se_ts ASC NULLS LAST, e.se_userId ASC NULLS LAST,
          e.se_sessionId ASC NULLS LAST, e.se_itemInSession ASC NULLS LAST,
          c.ss_song_id ASC NULLS LAST, c.ss_artist_id ASC NULLS LAST, e.se_level ASC NULLS LAST,
          e.se_location ASC NULLS LAST, e.se_userAgent ASC NULLS LAST))::BIGINT AS p_songplay_id,
       TIMESTAMP '2026-02-01 00:00:00' AS p_start_time, e.se_userId AS p_user_id,
       e.se_level AS p_level, c.ss_song_id AS p_song_id, c.ss_artist_id AS p_artist_id,
       e.se_sessionId AS p_session_id, e.se_location AS p_location,
       e.se_userAgent AS p_user_agent
FROM stage_events e JOIN chosen_songs c
  ON e.se_artist = c.ss_artist_name AND e.se_song = c.ss_title
WHERE e.se_userId IS NOT NULL AND e.se_sessionId IS NOT NULL"""

USERS_ALL_ROWS_SQL = """
SELECT se_userId AS u_user_id, se_firstName AS u_first_name, se_lastName AS u_last_name,
       se_gender AS u_gender, se_level AS u_level
FROM stage_events WHERE se_userId IS NOT NULL"""

SONGS_ALL_ROWS_SQL = """
SELECT ss_song_id AS s_song_id, ss_title AS s_title, ss_artist_id AS s_artist_id,
       ss_year AS s_year, ss_duration AS s_duration
FROM stage_songs WHERE ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL"""

ARTISTS_ALL_ROWS_SQL = """
SELECT ss_artist_id AS a_artist_id, ss_artist_name AS a_name, ss_artist_location AS a_location,
       ss_artist_latitude AS a_latitude, ss_artist_longitude AS a_longitude
FROM stage_songs WHERE ss_artist_id IS NOT NULL"""
