"""Plain SQL statements of the data-quality audits, for checking the DataFrame plans (DuckDB)."""

from playmart.plans.star_sql import CHOSEN_SONGS_CTE, PLAYS_CTE

NOT_NULL_REJECTS_SQL = "WITH " + CHOSEN_SONGS_CTE + """,
cand AS (SELECT e.se_ts, e.se_userId, c.ss_song_id, c.ss_artist_id, e.se_sessionId
         FROM stage_events e JOIN chosen_songs c
           ON e.se_artist = c.ss_artist_name AND e.se_song = c.ss_title)
SELECT 'songplay' AS table_name, 'p_start_time' AS column_name, count(*) FILTER (WHERE se_ts IS NULL)::BIGINT AS null_rows FROM cand
UNION ALL SELECT 'songplay', 'p_user_id', count(*) FILTER (WHERE se_userId IS NULL)::BIGINT FROM cand
UNION ALL SELECT 'songplay', 'p_song_id', count(*) FILTER (WHERE ss_song_id IS NULL)::BIGINT FROM cand
UNION ALL SELECT 'songplay', 'p_artist_id', count(*) FILTER (WHERE ss_artist_id IS NULL)::BIGINT FROM cand
UNION ALL SELECT 'songplay', 'p_session_id', count(*) FILTER (WHERE se_sessionId IS NULL)::BIGINT FROM cand
UNION ALL SELECT 'users', 'u_user_id', count(*) FILTER (WHERE se_userId IS NULL)::BIGINT FROM stage_events
UNION ALL SELECT 'songs', 's_song_id', count(*) FILTER (WHERE ss_song_id IS NULL)::BIGINT FROM stage_songs
UNION ALL SELECT 'songs', 's_artist_id', count(*) FILTER (WHERE ss_artist_id IS NULL)::BIGINT FROM stage_songs
UNION ALL SELECT 'artists', 'a_artist_id', count(*) FILTER (WHERE ss_artist_id IS NULL)::BIGINT FROM stage_songs"""

DUPLICATE_KEYS_SQL = """
SELECT 'users' AS table_name, se_userId::VARCHAR AS key_value, count(*)::BIGINT AS row_count,
       count(DISTINCT stage_events)::BIGINT AS distinct_rows
FROM stage_events WHERE se_userId IS NOT NULL GROUP BY se_userId HAVING count(*) > 1
UNION ALL
SELECT 'songs', ss_song_id, count(*)::BIGINT, count(DISTINCT stage_songs)::BIGINT
FROM stage_songs WHERE ss_song_id IS NOT NULL GROUP BY ss_song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', ss_artist_id, count(*)::BIGINT, count(DISTINCT stage_songs)::BIGINT
FROM stage_songs WHERE ss_artist_id IS NOT NULL GROUP BY ss_artist_id HAVING count(*) > 1"""

CATALOG_CONFLICTS_SQL = """
SELECT ss_artist_id,
       count(DISTINCT (ss_artist_name, ss_artist_location, ss_artist_latitude, ss_artist_longitude))::BIGINT AS variants,
       count(*)::BIGINT AS records, count(DISTINCT ss_song_id)::BIGINT AS songs
FROM stage_songs WHERE ss_artist_id IS NOT NULL GROUP BY 1 HAVING variants > 1"""

UNMATCHED_PLAYS_SQL = """
SELECT se_artist, se_song, count(*)::BIGINT AS plays, count(DISTINCT se_userId)::BIGINT AS listeners
FROM stage_events e
WHERE se_page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM stage_songs s WHERE s.ss_artist_name = e.se_artist AND s.ss_title = e.se_song)
GROUP BY 1, 2"""

SONG_LENGTH_MISMATCH_SQL = "WITH " + CHOSEN_SONGS_CTE + """
SELECT c.ss_song_id AS p_song_id, count(*)::BIGINT AS plays,
       count(*) FILTER (WHERE abs(e.se_length - c.ss_duration) > 1.0)::BIGINT AS mismatched,
       max(abs(e.se_length - c.ss_duration)) AS max_abs_diff
FROM stage_events e JOIN chosen_songs c ON e.se_artist = c.ss_artist_name AND e.se_song = c.ss_title
WHERE e.se_length IS NOT NULL AND c.ss_duration IS NOT NULL GROUP BY 1"""

SHARED_SESSION_IDS_SQL = """
SELECT se_sessionId, count(DISTINCT se_userId)::BIGINT AS users, count(*)::BIGINT AS events,
       min(se_ts) AS first_ts, max(se_ts) AS last_ts
FROM stage_events WHERE se_userId IS NOT NULL GROUP BY 1 HAVING count(DISTINCT se_userId) > 1"""

USER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT se_userId AS user_id, count(DISTINCT (se_firstName, se_lastName, se_gender))::BIGINT AS variants,
       count(*)::BIGINT AS events
FROM stage_events WHERE se_userId IS NOT NULL GROUP BY 1 HAVING variants > 1"""

SESSION_ITEM_GAPS_SQL = """
SELECT se_userId AS user_id, se_sessionId AS session_id, max(se_itemInSession) AS max_item,
       (max(se_itemInSession) + 1 - count(DISTINCT CASE WHEN se_itemInSession >= 0
                                                   THEN se_itemInSession END))::BIGINT AS missing,
       count(*)::BIGINT AS records
FROM stage_events WHERE se_userId IS NOT NULL GROUP BY 1, 2 HAVING missing > 0"""

CATALOG_MATCH_RATE_SQL = """
WITH plays AS (SELECT epoch_ms(se_ts)::DATE AS day,
                      EXISTS (SELECT 1 FROM stage_songs s WHERE s.ss_artist_name = e.se_artist
                                AND s.ss_title = e.se_song) AS hit
               FROM stage_events e WHERE se_page = 'NextSong' AND se_ts IS NOT NULL)
SELECT day, count(*)::BIGINT AS plays, count(*) FILTER (WHERE hit)::BIGINT AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM plays GROUP BY 1"""

FACT_DIMENSION_INTEGRITY_SQL = "WITH " + PLAYS_CTE + """
SELECT 'p_user_id' AS column_name, p_user_id::VARCHAR AS missing_value, count(*)::BIGINT AS fact_rows
FROM plays WHERE p_user_id NOT IN (SELECT se_userId FROM stage_events WHERE se_userId IS NOT NULL)
GROUP BY 1, 2"""
