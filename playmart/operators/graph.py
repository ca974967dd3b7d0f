"""Graph algorithms as iterative DataFrame plans: weighted PageRank and connected components.

Both keep the graph as an edge DataFrame and the state as a vertex DataFrame; every
iteration is a join plus an aggregation. Lineage is cut every few iterations with a
reliable checkpoint in the session's shared checkpoint folder, so plans stay small and a
lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir, new_scratch_dir


def co_membership_pagerank(incidence: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                           max_iter: int = 500, checkpoint_every: int = 5) -> DataFrame:
    """Weighted PageRank on the graph where w(a, b) counts the groups holding both a and b.

    ``incidence`` has one row per distinct (``group``, ``id``) membership, for example
    (listener, artist). The weighted graph is never materialized: with x(b) = r(b)/W(b)
    and S(g) the sum of x over group g, the rank flowing into a is the sum of S(g) over
    a's groups minus x(a) once per group, and W(b) is the sum over b's groups of the
    group size minus one. Each iteration is therefore two aggregations over the
    membership rows, and no group ever expands into all of its pairs.

    r(a) = (1-d)/N + d * (inflow(a) + D/N), with D the rank of vertices without edges.
    Iterates until the total absolute change is below ``tol``, and raises if it never is. Returns ``id``, ``rank``.
    """
    spark = incidence.sparkSession
    ensure_checkpoint_dir(spark)
    inc = incidence.select("group", "id").distinct().checkpoint(eager=True)
    sizes = inc.groupBy("group").agg(F.count(F.lit(1)).alias("_size"))
    deg = (inc.join(sizes, "group").groupBy("id")
           .agg(F.sum(F.col("_size") - 1).cast("double").alias("_W"),
                F.count(F.lit(1)).alias("_groups")))
    n = deg.count()
    if n == 0:
        return deg.select("id", F.lit(0.0).alias("rank"))
    state = deg.select("id", "_W", "_groups", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    for i in range(max_iter):
        dangling = state.filter(F.col("_W") == 0).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        base = (1.0 - damping) / n + damping * dangling / n
        x = state.filter(F.col("_W") > 0).select("id", (F.col("rank") / F.col("_W")).alias("_x"))
        # Merge joins: broadcasts would send the state through the driver in every iteration.
        x = x.hint("merge")
        group_sum = inc.join(x, "id").groupBy("group").agg(F.sum("_x").alias("_S"))
        inflow = inc.join(group_sum.hint("merge"), "group").groupBy("id").agg(F.sum("_S").alias("_in"))
        new = (state.join(inflow.hint("merge"), "id", "left").join(x, "id", "left").select(
            "id", "_W", "_groups",
            (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0))
                                             - F.col("_groups") * F.coalesce("_x", F.lit(0.0))))
            .alias("rank"), F.col("rank").alias("_old")))
        new = new.checkpoint(eager=True) if (i + 1) % checkpoint_every == 0 else new.cache()
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        state = new.drop("_old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} iterations")
    return state.select("id", "rank")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (``id``) with the smallest vertex id of its component.

    ``edges``: undirected pairs ``src``, ``dst``. Each round links the larger neighbours of every
    vertex, and then the smaller ones, to the smallest, until the graph is a set of stars. The
    number of rounds grows with the logarithm of the longest path. Each round's edges are written
    to the shared checkpoint folder. Returns ``id``, ``component``.
    """
    spark = vertices.sparkSession
    scratch = new_scratch_dir(spark, "components")
    links = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    turn = 0
    while True:
        links.write.parquet(f"{scratch}/{turn}")
        links = spark.read.parquet(f"{scratch}/{turn}")
        # In a set of stars a vertex has one smaller neighbour, or larger ones only.
        ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
                                              F.struct(F.col("v").alias("id"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))).alias("e"))
        seen = ends.groupBy("e.id").agg(F.sum("e.smaller").alias("smaller"), F.max("e.larger").alias("larger"))
        if seen.filter("smaller > 1 or (smaller = 1 and larger = 1)").isEmpty():
            break
        turn += 1
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        links = (large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    return vertices.join(links.select(F.col("u").alias("id"), "v"), "id", "left").select(
        "id", F.coalesce("v", "id").alias("component"))
