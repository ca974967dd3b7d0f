"""Ordered per-key computations that stay safe when one key holds a large share of rows.

A window partitioned only by user sends all of a user's rows to one task, and one shared
account may hold a large part of the log. These operators first work inside
(key, time bucket) partitions, reduce each bucket to a few boundary rows, and only then
look across buckets per key, where the row count is bounded by the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def gap_sessions(events: DataFrame, key: str, ts: str, gap_ms: int,
                 aggs: Sequence[Column], bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sessionize ``events`` per ``key``: a new session starts after more than ``gap_ms``.

    Returns one row per session: key, ``session_no`` (from 1 in time order), ``start_ms``,
    ``end_ms`` and the additive ``aggs`` (sums or counts, named), summed over the session.
    Rows inside one time bucket are split into local sessions by a bucket-local window;
    local sessions are then chained across buckets with a window over local sessions only.
    """
    b = events.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_ms)))
    w = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(w)
    b = b.withColumn("_new", F.when(prev.isNull() | (F.col(ts) - prev > gap_ms), 1).otherwise(0))
    b = b.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = b.groupBy(key, "_bucket", "_local").agg(
        F.min(ts).alias("start_ms"), F.max(ts).alias("end_ms"), *aggs)
    agg_cols = [c for c in local.columns if c not in (key, "_bucket", "_local", "start_ms", "end_ms")]
    wk = Window.partitionBy(key).orderBy("start_ms", "_bucket", "_local")
    prev_end = F.max("end_ms").over(wk.rowsBetween(Window.unboundedPreceding, -1))
    chained = local.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("start_ms") - prev_end > gap_ms), 1).otherwise(0))
    chained = chained.withColumn(
        "session_no", F.sum("_new").over(wk.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return chained.groupBy(key, "session_no").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        *[F.sum(c).cast("bigint").alias(c) for c in agg_cols])


def value_runs(events: DataFrame, key: str, order: Sequence[str], value: str,
               bucket_col: str) -> DataFrame:
    """Maximal runs of equal ``value`` per ``key`` in ``order``: one row per run start.

    Returns key, ``version`` (run number from 1), ``value`` and the run's first ``order``
    values. Inside each (key, bucket) only rows whose value differs from the previous row
    survive; the survivors, a few per bucket, are compared across buckets per key.
    """
    w = Window.partitionBy(key, bucket_col).orderBy(*order)
    local = (events.withColumn("_prev", F.lag(value).over(w))
             .withColumn("_first", F.row_number().over(w) == 1)
             .filter(F.col("_first") | ~F.col("_prev").eqNullSafe(F.col(value))))
    # the last value of each bucket decides whether the next bucket's first row opens a run
    last = (events.groupBy(key, bucket_col)
            .agg(F.max_by(F.struct(*order, value), F.struct(*order)).alias("_last")))
    wk = Window.partitionBy(key).orderBy(bucket_col)
    last = last.withColumn("_prev_bucket_value", F.lag(F.col("_last")[value]).over(wk)).select(
        key, bucket_col, "_prev_bucket_value")
    cand = local.join(last, [key, bucket_col], "left")
    starts = cand.filter(~F.col("_first") | F.col("_prev_bucket_value").isNull()
                         | ~F.col("_prev_bucket_value").eqNullSafe(F.col(value)))
    wv = Window.partitionBy(key).orderBy(*order)
    return starts.withColumn("version", F.row_number().over(wv).cast("int")).select(
        key, "version", value, *order)


def previous_position(rows: DataFrame, keys: Sequence[str], position: str, marked: Column,
                      span: int = 1000) -> DataFrame:
    """For each distinct ``position`` (an integer) of ``keys``, the greatest marked position below it.

    Returns keys, ``position`` and ``previous``, without positions that have none. Positions are
    compared inside stretches of ``span`` first; then each stretch takes the last marked position of
    the stretches before it, so a very long group is several small windows, not one.
    """
    at = (rows.filter(F.col(position).isNotNull()).groupBy(*keys, position)
          .agg(F.max(marked).alias("_marked"))
          .withColumn("_stretch", F.floor(F.col(position) / span))
          .withColumn("_at", F.when(F.col("_marked"), F.col(position))))
    inside = Window.partitionBy(*keys, "_stretch").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = at.groupBy(*keys, "_stretch").agg(F.max("_at").alias("_last")).select(
        *keys, "_stretch", F.max("_last").over(across).alias("_carried"))
    return (at.withColumn("previous", F.max("_at").over(inside)).join(carried, [*keys, "_stretch"])
            .select(*keys, position, F.coalesce("previous", "_carried").alias("previous"))
            .filter(F.col("previous").isNotNull()))
