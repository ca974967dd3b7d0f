"""The radio app's plays: a second fact table, and what they tell about listeners."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import from_epoch_millis
from playmart.operators.constraints import distinct_rows, first_null_column, keep_first
from playmart.plans import star
from playmart.plans.models import _assign, _standardized
from playmart.sources import store

HABITS = ["plays", "mean_seconds", "night_share"]
#: Steps per feature of the grid on which splits are searched, and random starts of the search.
GRID_STEPS, STARTS = 64, 200


def load_plays(spark: SparkSession, namespace: str, radio_plays: DataFrame) -> DataFrame:
    """Store the radio plays of songs in the catalog as ``radio_play`` beside the star tables.

    One play stays per play id. Plays without listener, time or known song go to quarantine, and
    ``time_table`` gains the start times it lacks. Plays stored before aren't added again. Returns the
    stored table.
    """
    run_id, current = store.new_run_id(), store.current_locations(spark, namespace)
    at = lambda name: store.run_folder(namespace, run_id, name)
    once = keep_first(radio_plays, ["play_id"], [F.col(c).asc_nulls_last() for c in radio_plays.columns])
    for table, key in (("radio_play", "r_play_id"), ("radio_rejects", "play_id")):
        if current.get(table):
            once = once.join(store.read_current(spark, namespace, table).select(F.col(key).alias("play_id")), "play_id", "left_anti")
    songs = store.read_current(spark, namespace, "songs").select(F.col("s_song_id").alias("song_id"), F.col("s_artist_id").alias("r_artist_id"))
    reason = F.coalesce(F.concat(F.lit("null:"), first_null_column(["listener_id", "played_at", "song_id"])),
                        F.when(F.col("r_artist_id").isNull(), "unknown_song"))
    once.join(songs, "song_id", "left").withColumn("reason", reason).write.mode("errorifexists").parquet(at("radio_candidates"))
    candidates = spark.read.parquet(at("radio_candidates"))
    accepted = candidates.where("reason is null").select(
        F.col("play_id").alias("r_play_id"), from_epoch_millis("played_at").alias("r_start_time"), F.col("listener_id").alias("r_listener_id"),
        F.col("song_id").alias("r_song_id"), "r_artist_id", F.col("seconds").alias("r_seconds"))
    times = star.build_time(accepted.select(F.col("r_start_time").alias("p_start_time"))).join(
        store.read_current(spark, namespace, "time_table").select("t_start_time"), "t_start_time", "left_anti")
    locs = {}
    for name, rows in (("radio_play", accepted), ("time_table", times), ("radio_rejects", candidates.where("reason is not null").drop("r_artist_id"))):
        rows.write.mode("errorifexists").parquet(at(name))
        locs[name] = [*current.get(name, []), at(name)]
    store.publish(spark, namespace, run_id, locs)
    return store.read_current(spark, namespace, "radio_play")


def habits(radio_plays: DataFrame) -> DataFrame:
    """Per listener the number of distinct plays, their mean length and the share that starts before 06:00 UTC."""
    plays = distinct_rows(radio_plays.where("listener_id is not null and played_at is not null and seconds is not null"))
    # Sums of decimals don't depend on the order of rows.
    return plays.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("plays"), (F.sum(F.col("seconds").cast("decimal(28,9)")).cast("double") / F.count(F.lit(1))).alias("mean_seconds"),
        (F.count_if(F.hour(from_epoch_millis("played_at")) < 6) / F.count(F.lit(1))).alias("night_share"))


def best_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """Centres of the best split found from many random starts, each spread out over the points."""
    rng, best, lowest = np.random.default_rng(seed), None, np.inf
    away = lambda centres: ((points[:, None] - centres[None]) ** 2).sum(2)
    for _ in range(STARTS):
        centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:
            chance = away(centres).min(1) * weights
            centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
        own, moved = None, away(centres).argmin(1)
        while own is None or (moved != own).any():
            own, total = moved, np.bincount(moved, weights, k)
            if not total.all():
                break
            centres = np.column_stack([np.bincount(own, weights * x, k) for x in points.T]) / total[:, None]
            moved = away(centres).argmin(1)
        cost = (away(centres).min(1) * weights).sum()
        if total.all() and cost < lowest:
            best, lowest = centres, cost
    return best


def listener_segments(radio_plays: DataFrame, k: int = 5) -> DataFrame:
    """Listeners in ``k`` segments of similar habits, numbered from 0 by size.

    The split with the least squared distance is searched on a grid: listeners in the same cell count
    together, so the search sees a bounded number of weighted points, however many listeners there are.
    Rounds over all listeners then settle the exact means.
    """
    z = [f"z_{c}" for c in HABITS]
    listeners = _standardized(habits(radio_plays), HABITS).cache()
    span = listeners.agg(*[F.min(c).alias(f"lo_{c}") for c in z], *[F.max(c).alias(f"hi_{c}") for c in z]).first()
    step = lambda c: F.floor((F.col(c) - span[f"lo_{c}"]) / max((span[f"hi_{c}"] - span[f"lo_{c}"]) / GRID_STEPS, 1e-12))
    cells = listeners.groupBy(*[step(c).alias(f"at_{c}") for c in z]).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in z])
    rows = np.array(sorted((*[r[c] for c in z], r.n) for r in cells.collect()), float)  # at most GRID_STEPS ** 3 cells
    centres = best_centres(rows[:, :-1], rows[:, -1], k).tolist()
    while True:
        assigned = _assign(listeners, z, centres)
        found = {r.segment: r for r in assigned.groupBy("segment").agg(
            F.count(F.lit(1)).alias("n"), F.min("listener_id").alias("first"), *[F.avg(c).alias(c) for c in z]).collect()}
        means = [[found[j][c] for c in z] for j in range(k)]
        if np.allclose(means, centres, rtol=0, atol=1e-12):
            break
        centres = means
    order = sorted(range(k), key=lambda j: (-found[j].n, found[j]["first"]))
    number = F.array(*[F.lit(order.index(j)) for j in range(k)])
    return assigned.select("listener_id", *HABITS, number[F.col("segment")].alias("segment"))
