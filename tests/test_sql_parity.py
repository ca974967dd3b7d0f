"""Each job equals its plain SQL statement (DuckDB) over the sf0.01 tables."""

import pytest

from helpers import assert_same_bag, duck, rows_of_spark, rows_of_sql
from playmart import jobs
from playmart.plans import activity_sql, audits_sql, reports_sql, star_sql

CASES = {
    jobs.songs_dim: star_sql.SONG_DIMENSION_SQL,
    jobs.artists_dim: star_sql.ARTIST_DIMENSION_SQL,
    jobs.users_dim: star_sql.USER_DIMENSION_SQL,
    jobs.songplay_fact: star_sql.PLAY_FACT_SQL,
    jobs.time_dim: star_sql.TIME_DIMENSION_SQL,
    jobs.songplay_fact_load_time: star_sql.PLAY_FACT_AT_LOAD_TIME_SQL,
    jobs.users_all_rows: star_sql.USERS_ALL_ROWS_SQL,
    jobs.songs_all_rows: star_sql.SONGS_ALL_ROWS_SQL,
    jobs.artists_all_rows: star_sql.ARTISTS_ALL_ROWS_SQL,
    jobs.most_played_song: reports_sql.MOST_PLAYED_TITLE_SQL,
    jobs.top_songs_by_title: reports_sql.TOP_TITLES_SQL,
    jobs.top_songs_by_id: reports_sql.TOP_SONG_IDS_SQL,
    jobs.top_artists: reports_sql.TOP_ARTISTS_SQL,
    jobs.top_songs_per_day: reports_sql.TOP_SONGS_PER_DAY_SQL,
    jobs.plays_by_hour: reports_sql.PLAYS_BY_HOUR_SQL,
    jobs.plays_by_weekday_level: reports_sql.PLAYS_BY_WEEKDAY_LEVEL_SQL,
    jobs.level_share_daily: reports_sql.LEVEL_SHARE_DAILY_SQL,
    jobs.plays_by_release_decade: reports_sql.PLAYS_BY_RELEASE_DECADE_SQL,
    jobs.not_null_rejects: audits_sql.NOT_NULL_REJECTS_SQL,
    jobs.duplicate_keys: audits_sql.DUPLICATE_KEYS_SQL,
    jobs.catalog_conflicts: audits_sql.CATALOG_CONFLICTS_SQL,
    jobs.unmatched_plays: audits_sql.UNMATCHED_PLAYS_SQL,
    jobs.song_length_mismatch: audits_sql.SONG_LENGTH_MISMATCH_SQL,
    jobs.shared_session_ids: audits_sql.SHARED_SESSION_IDS_SQL,
    jobs.user_attribute_conflicts: audits_sql.USER_ATTRIBUTE_CONFLICTS_SQL,
    jobs.session_item_gaps: audits_sql.SESSION_ITEM_GAPS_SQL,
    jobs.catalog_match_rate: audits_sql.CATALOG_MATCH_RATE_SQL,
    jobs.event_time_parts: activity_sql.EVENT_TIME_PARTS_SQL,
    jobs.dedupe_stage_events: activity_sql.DEDUPED_EVENTS_SQL,
    jobs.daily_active_users: activity_sql.DAILY_ACTIVE_USERS_SQL,
    jobs.user_level_history: activity_sql.USER_LEVEL_HISTORY_SQL,
    jobs.session_summary: activity_sql.SESSION_SUMMARY_SQL,
    jobs.inactivity_sessions: activity_sql.INACTIVITY_SESSIONS_SQL,
    jobs.listening_time_per_user: activity_sql.LISTENING_TIME_PER_USER_SQL,
    jobs.paid_conversion_by_week: activity_sql.PAID_CONVERSION_BY_WEEK_SQL,
    jobs.ad_exposure_free_users: activity_sql.AD_EXPOSURE_FREE_USERS_SQL,
    jobs.upgrade_funnel: activity_sql.UPGRADE_FUNNEL_SQL,
    jobs.churned_users: activity_sql.CHURNED_USERS_SQL,
    jobs.error_rate_by_page: activity_sql.ERROR_RATE_BY_PAGE_SQL,
    jobs.retention_cohorts: activity_sql.RETENTION_COHORTS_SQL,
    jobs.user_activity_span: activity_sql.USER_ACTIVITY_SPAN_SQL,
    jobs.plays_by_state: activity_sql.PLAYS_BY_STATE_SQL,
    jobs.platform_share: activity_sql.PLATFORM_SHARE_SQL,
    jobs.rolling_7day_plays: activity_sql.ROLLING_7DAY_PLAYS_SQL,
    jobs.song_feedback: activity_sql.SONG_FEEDBACK_SQL,
    jobs.concurrent_streams: activity_sql.CONCURRENT_STREAMS_SQL,
    jobs.listening_cube: reports_sql.LISTENING_CUBE_SQL,
    jobs.artist_payouts: reports_sql.ARTIST_PAYOUTS_SQL,
    jobs.play_mart: reports_sql.PLAY_MART_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job", list(CASES), ids=lambda f: f.__name__)
def test_job_matches_sql(spark, sf001, con, job):
    assert_same_bag(rows_of_spark(job(spark, sf001)), rows_of_sql(con, CASES[job]))


@pytest.mark.parametrize("job", [jobs.songplay_fact, jobs.users_dim, jobs.inactivity_sessions,
                                 jobs.user_level_history, jobs.song_feedback, jobs.concurrent_streams,
                                 jobs.listening_cube, jobs.artist_payouts, jobs.play_mart],
                         ids=lambda f: f.__name__)
def test_job_matches_sql_on_odd_rows(spark, job):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_bag(rows_of_spark(job(spark, odd)), rows_of_sql(duck(odd), CASES[job]))
