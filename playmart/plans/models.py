"""Listener models trained with Spark ML: behaviour segments, churn and upgrade propensity.

Features are per-user aggregations of the staged log (one row per user), so training
data is small next to the log while every feature is computed in parallel over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans import activity, star

SEGMENT_FEATURES = ["plays", "listen_hours", "sessions", "paid_share"]
# Pages whose per-user rates describe listening behaviour.
BEHAVIOUR_PAGES = ["NextSong", "Thumbs Up", "Thumbs Down", "Roll Advert", "Add Friend",
                   "Add to Playlist", "Downgrade", "Upgrade", "Error", "Help", "Settings", "Home"]


def usage_features(stage_events: DataFrame) -> DataFrame:
    ev = activity.distinct_rows(stage_events.filter(F.col("se_userId").isNotNull()))
    play = F.col("se_page") == "NextSong"
    return ev.groupBy(F.col("se_userId").alias("user_id")).agg(
        F.count_if(play).alias("plays"),
        (F.coalesce(F.sum(F.when(play, F.col("se_length"))), F.lit(0.0)) / 3600.0).alias("listen_hours"),
        F.count_distinct("se_sessionId").alias("sessions"),
        (F.count_if(F.col("se_level") == "paid") / F.count(F.lit(1))).alias("paid_share"))


def _standardized(df: DataFrame, cols: list[str]) -> DataFrame:
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        sd = stats[f"s_{c}"] or 0.0
        z = (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd) if sd > 0 else F.lit(0.0)
        out = out.withColumn(f"z_{c}", z.cast("double"))
    return out


def _assign(df: DataFrame, zcols: list[str], centers: list[list[float]]) -> DataFrame:
    dists = [reduce(lambda a, b: a + b, [(F.col(z) - F.lit(c[i])) ** 2 for i, z in enumerate(zcols)])
             for c in centers]
    best = F.least(*dists)
    seg = F.lit(None).cast("int")
    for j in reversed(range(len(centers))):
        seg = F.when(dists[j] == best, F.lit(j)).otherwise(seg)
    return df.withColumn("segment", seg)


def listener_segments(stage_events: DataFrame, k: int = 5, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """Five behaviour segments by k-means on standardized usage features.

    Spark ML's k-means gives the start; Lloyd rounds then continue until no user changes
    segment, so every user ends nearest to the mean of their own segment.
    """
    feats = _standardized(usage_features(stage_events), SEGMENT_FEATURES).cache()
    zcols = [f"z_{c}" for c in SEGMENT_FEATURES]
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="_v").fit(
        VectorAssembler(inputCols=zcols, outputCol="_v").transform(feats))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(feats, zcols, centers).cache()
    for _ in range(max_rounds):
        means = assigned.groupBy("segment").agg(*[F.avg(z).alias(z) for z in zcols]).collect()
        by_seg = {r["segment"]: [r[z] for z in zcols] for r in means}
        centers = [by_seg.get(j, centers[j]) for j in range(k)]
        nxt = _assign(feats, zcols, centers).cache()
        changed = nxt.join(assigned.select("user_id", F.col("segment").alias("_old")), "user_id") \
            .filter(F.col("segment") != F.col("_old")).limit(1).count()
        assigned = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"listeners still change segment after {max_rounds} rounds")
    return assigned.select("user_id", "plays", "listen_hours", "sessions", "paid_share", "segment")


def _behaviour(events: DataFrame, cutoff: DataFrame | None = None) -> DataFrame:
    """Per-user behaviour features from events strictly before each user's cutoff time."""
    ev = events.filter(F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull())
    if cutoff is not None:
        ev = ev.join(cutoff, "se_userId").filter(F.col("se_ts") < F.col("_cut"))
    n = F.count(F.lit(1))
    aggs = [F.log1p(n).alias("f_events"),
            F.log1p(F.count_distinct("se_sessionId")).alias("f_sessions"),
            (F.count_if(F.col("se_level") == "paid") / n).alias("f_paid"),
            (F.count_if(F.col("se_status") == 404) / n).alias("f_errors"),
            F.log1p((F.max("se_ts") - F.min("se_ts")) / 86_400_000.0).alias("f_span_days")]
    aggs += [(F.count_if(F.col("se_page") == p) / n).alias(f"f_page_{i}") for i, p in enumerate(BEHAVIOUR_PAGES)]
    return ev.groupBy("se_userId").agg(*aggs)


def _fit_score(train: DataFrame, score: DataFrame, label: str) -> tuple[DataFrame, object]:
    fcols = [c for c in train.columns if c.startswith("f_")]
    asm = VectorAssembler(inputCols=fcols, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_v", withMean=True, withStd=True)
    tr = asm.transform(train.fillna(0.0, fcols))
    sm = scaler.fit(tr)
    lr = LogisticRegression(featuresCol="_v", labelCol=label, regParam=0.01, maxIter=200)
    model = lr.fit(sm.transform(tr))
    sc = sm.transform(asm.transform(score.fillna(0.0, fcols)))
    out = model.transform(sc).withColumn("_p", vector_to_array("probability")[1])
    return out, model


def churn_model(stage_events: DataFrame, holdout_mod: int = 5) -> tuple[DataFrame, float]:
    """Churn probability per user and the ROC AUC on held-out users (id % 5 == 0).

    Features use only events before the user's first cancellation, or before their last
    event when they never cancelled, so the label event and anything after it stay out.
    """
    ev = stage_events.filter(F.col("se_userId").isNotNull())
    churned = activity.churned_users(stage_events).select(
        F.col("user_id").alias("se_userId"), F.lit(1.0).alias("label"),
        F.timestamp_diff("MILLISECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
                         F.col("churn_time")).alias("_churn"))
    last = ev.filter(F.col("se_ts").isNotNull()).groupBy("se_userId").agg(F.max("se_ts").alias("_last"))
    cut = last.join(churned, "se_userId", "left").select(
        "se_userId", F.coalesce("_churn", "_last").alias("_cut"), F.coalesce("label", F.lit(0.0)).alias("label"))
    users = ev.select("se_userId").distinct()
    feats = users.join(_behaviour(ev, cut.select("se_userId", "_cut")), "se_userId", "left") \
        .join(cut.select("se_userId", "label"), "se_userId", "left").fillna(0.0, ["label"])
    train = feats.filter(F.col("se_userId") % holdout_mod != 0)
    scored, _ = _fit_score(train, feats, "label")
    held = scored.filter(F.col("se_userId") % holdout_mod == 0)
    auc = BinaryClassificationEvaluator(rawPredictionCol="_p", labelCol="label").evaluate(held) \
        if held.select("label").distinct().count() > 1 else float("nan")
    return scored.select(F.col("se_userId").alias("user_id"),
                         F.col("_p").alias("churn_probability")), auc


def upgrade_propensity(stage_events: DataFrame, batch_events: DataFrame,
                       horizon_days: int = 7) -> tuple[DataFrame, float]:
    """Probability that a free listener submits an upgrade within the next week.

    Trained on the staged history split at its last ``horizon_days`` (features before the
    split, label after it); scored on features of the whole history for users whose latest
    event is at level 'free'; evaluated against upgrades in ``batch_events``.
    """
    ev = stage_events.filter(F.col("se_userId").isNotNull() & F.col("se_ts").isNotNull())
    t_max = ev.agg(F.max("se_ts")).first()[0]
    split = t_max - horizon_days * 86_400_000
    before = ev.filter(F.col("se_ts") < split)
    free_then = star.build_users(before)[0].filter(F.col("u_level") == "free").select(
        F.col("u_user_id").alias("se_userId"))
    upgraded_after = ev.filter((F.col("se_ts") >= split) & (F.col("se_page") == "Submit Upgrade")) \
        .select("se_userId").distinct().withColumn("label", F.lit(1.0))
    train = free_then.join(_behaviour(before), "se_userId", "left") \
        .join(upgraded_after, "se_userId", "left").fillna(0.0, ["label"])
    population = star.build_users(stage_events)[0].filter(F.col("u_level") == "free").select(
        F.col("u_user_id").alias("se_userId"))
    actual = batch_events.filter(F.col("se_userId").isNotNull() & (F.col("se_page") == "Submit Upgrade")) \
        .select("se_userId").distinct().withColumn("label", F.lit(1.0))
    score = population.join(_behaviour(ev), "se_userId", "left").join(actual, "se_userId", "left") \
        .fillna(0.0, ["label"])
    scored, _ = _fit_score(train, score, "label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="_p", labelCol="label").evaluate(scored) \
        if scored.select("label").distinct().count() > 1 else float("nan")
    return scored.select(F.col("se_userId").alias("user_id"),
                         F.col("_p").alias("upgrade_probability")), auc
