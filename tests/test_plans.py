"""Physical plans: no Python in the hot path, pushed filters, map-side limits, top-k."""

from pyspark.sql import functions as F

from playmart import jobs
from playmart.operators.constraints import distinct_rows
from playmart.operators.graph import co_membership_pagerank


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python(spark, sf001):
    plan = _plan(jobs.songplay_fact(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_report_ends_in_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(jobs.most_played_song(spark, sf001))


def test_dimension_choice_limits_before_shuffle(spark, sf001):
    plan = _plan(jobs.users_dim(spark, sf001))
    assert "WindowGroupLimit" in plan and "Python" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(jobs.users_dim(spark, sf001))
    assert "se_userAgent" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_rank_iterations_send_no_state_through_the_driver(spark):
    members = spark.createDataFrame([(g, f"a{(g * i) % 7}") for g in range(9) for i in range(4)], "`group` int, id string")
    ranks = co_membership_pagerank(members, tol=10.0, checkpoint_every=1000)
    plan = ranks._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_distinct_rows_are_gathered_before_they_are_compared(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)], "n int, t string")
    assert sorted(map(str, distinct_rows(rows).collect())) == sorted(map(str, rows.distinct().collect()))
    plan = _plan(distinct_rows(rows))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_numbered_plays_are_stored_in_order_without_another_sort(spark, sf0001):
    stored = jobs.append_insert(spark, sf0001)
    files = stored.groupBy(F.input_file_name().alias("file")).agg(F.min("p_songplay_id").alias("lo"), F.max("p_songplay_id").alias("hi"), F.count("*").alias("n"))
    rows = files.orderBy("lo").collect()
    # Each file holds a run of ids of its own, and the runs follow one another from 1 on.
    assert [r.lo for r in rows] == [1, *(r.hi + 1 for r in rows[:-1])] and all(r.hi - r.lo + 1 == r.n for r in rows)
    plays = "p_start_time p_user_id p_level p_song_id p_artist_id p_session_id p_location p_user_agent".split()
    once = jobs.songplay_fact(spark, sf0001).select(plays)
    assert stored.select(plays).exceptAll(once.unionAll(once)).isEmpty() and stored.count() == 2 * once.count()
    # What numbering stores has no column that plays don't need.
    plan = jobs.songplay_fact(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "ss_duration" not in plan and "se_length" not in plan
