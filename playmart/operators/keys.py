"""Dense surrogate keys.

A global ``row_number()`` without a partition moves every row into one task, and
``monotonically_increasing_id`` leaves gaps between partitions. ``with_sequence`` gives
ids seed, seed+step, ... in a total order while staying distributed:

1. range-partition the rows on the full sort order and sort within each partition;
2. materialize that layout once (reliable checkpoint in the cluster's shared checkpoint
   folder), so a recomputation after a lost executor cannot re-split the ranges;
3. count rows per range partition (one small row per partition) and turn the counts into
   starting offsets with a window over those few rows;
4. add the offset of each row's partition to its position inside the partition.

Range partitioning splits on the whole sort key, so a hot value of the leading column is
spread over several partitions instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def with_sequence(df: DataFrame, name: str, order: Sequence[Column], seed: int = 1,
                  step: int = 1, partitions: int | None = None) -> DataFrame:
    """Append column ``name`` numbering the rows densely in ``order``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_seq_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True)
            .withColumn("_seq_part", F.shiftright("_seq_mid", 33)))  # these ids hold the partition above 33 bits
    counts = laid.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"),
                                           F.min("_seq_mid").alias("_seq_mid0"))
    offsets = counts.withColumn(
        "_seq_off",
        F.coalesce(F.sum("_seq_n").over(Window.orderBy("_seq_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    # one row per range partition: a size bound fixed by the partition count
    out = laid.join(F.broadcast(offsets.select("_seq_part", "_seq_mid0", "_seq_off")), "_seq_part")
    pos = F.col("_seq_off") + (F.col("_seq_mid") - F.col("_seq_mid0"))
    return (out.withColumn(name, (F.lit(seed) + pos * F.lit(step)).cast("bigint"))
            .drop("_seq_part", "_seq_mid", "_seq_mid0", "_seq_off", "_seq_n"))
