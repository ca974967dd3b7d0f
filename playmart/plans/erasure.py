"""Erasing users from every stored table.

New versions of all tables are written first and published together at the end. A run that stops at
any point has changed nothing, and the next one does the whole erasure. The folders of the versions
before stay on disk, as stored data is never deleted here: ``store.superseded`` lists them for whoever
removes old versions, which completes the erasure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans import activity, daily, incremental
from playmart.sources import parts, store

#: Stored tables that name users, with the column that does.
USER_COLUMNS = {"stage_events": "se_userId", "songplay": "p_user_id", "users": "u_user_id", "user_state": "u_user_id"}
#: The user's id in the text of a refused record, which may be cut off or carry its log line as text.
RECORD_USER = r'(?:userId|p_user_id)\\*"\s*:\s*\\*"?([0-9]+)'


def cancelled_users(events: DataFrame) -> DataFrame:
    return activity.churned_users(events).select("user_id").distinct()


def erase_users(spark: SparkSession, namespace: str, users: DataFrame | None = None) -> DataFrame:
    """Remove every row of ``users`` (user_id; default: those who cancelled) from the stored tables, and
    start times that no remaining play has. All other rows stay as they are.

    Returns table_name, rows_before, rows_removed and rows_after.
    """
    run_id, current = store.new_run_id(), store.current_locations(spark, namespace)
    at = lambda name: store.run_folder(namespace, run_id, name)
    found = users if users is not None else cancelled_users(store.read_current(spark, namespace, "stage_events"))
    found.select(F.col("user_id").cast("int")).write.mode("errorifexists").parquet(at("erased_users"))
    gone = spark.read.schema("user_id int").parquet(at("erased_users"))
    reported = ("stage_events", "songplay", "users", "time_table")
    before = {t: store.read_current(spark, namespace, t).count() for t in reported}
    locs = {}

    def replace(name: str, rows: DataFrame) -> None:
        if "part" in rows.columns:
            locs[name] = parts.write(rows, F.col("part"), at(name))
            return
        rows.write.mode("errorifexists").parquet(at(name))
        locs[name] = [at(name)]

    if not gone.isEmpty():
        for table, column in USER_COLUMNS.items():
            if current.get(table):
                rows = store.read_current(spark, namespace, table)
                if table in ("stage_events", "songplay"):  # they keep telling the delivery of each row
                    rows = rows.withColumn("part", parts.of_stored(incremental.UNDATED))
                replace(table, rows.join(gone, rows[column] == gone.user_id, "left_anti"))
        for table, text in (("quarantine", "record"), ("load_rejects", "raw")):
            if current.get(table):
                rows = store.read_current(spark, namespace, table)
                if table == "quarantine":
                    rows = rows.withColumn("part", parts.of_stored(incremental.UNDATED))
                user = F.regexp_extract(text, RECORD_USER, 1).try_cast("int")
                replace(table, rows.join(gone, user == gone.user_id, "left_anti"))
        if current.get("daily_plays"):
            plays = store.read_current(spark, namespace, "daily_plays")
            locs |= daily.store_days(spark, plays.join(gone, "user_id", "left_anti").select(plays.columns), at)
        plays = spark.read.parquet(*locs["songplay"])
        times = store.read_current(spark, namespace, "time_table")
        replace("time_table", times.join(plays, times.t_start_time == plays.p_start_time, "left_semi"))
        store.publish(spark, namespace, run_id, locs)
    rows = []
    for table in reported:
        after = spark.read.parquet(*locs[table]).count() if table in locs else before[table]
        rows.append((table, before[table], before[table] - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
