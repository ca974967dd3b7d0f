"""Tables stored in parts, of which a merge rewrites only those it touches.

A part is a folder: the rows of one hash bucket of a key, of one day, or of one day's delivery. A published table names the
folders of all its parts, so a new version lists the untouched folders again and adds new ones for the
rest. Untouched files are neither read nor written.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PART = re.compile(r"/part=([^/]+)$")
_BUCKET = re.compile(r"/buckets=(\d+)/")


def bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def of_stored(default: str) -> Column:
    """The part that a row just read from a stored table lies in, or ``default``."""
    part = F.regexp_extract(F.col("_metadata.file_path"), "/part=([^/]+)/", 1)
    return F.when(part == "", default).otherwise(part)


def write(rows: DataFrame, part: Column, folder: str, sort: Sequence[str] = ()) -> list[str]:
    """Write ``rows`` below the new ``folder``, one folder per value of ``part``; returns the folders.

    A large part is written by several tasks, and small ones share a task. The first folder returned
    holds no rows, so that a table without any part can be read too. A column named ``part`` isn't stored.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], rows.drop("part").schema).write.mode("errorifexists").parquet(f"{folder}/none")
    (rows.withColumn("part", part).hint("rebalance", "part").sortWithinPartitions("part", *sort)
     .write.mode("errorifexists").partitionBy("part").parquet(f"{folder}/parts"))
    written = spark.read.schema("part string").parquet(f"{folder}/parts").distinct().collect()  # a row per part
    return [f"{folder}/none", *sorted(f"{folder}/parts/part={r.part}" for r in written)]


def split(locations: Sequence[str], touched: set[str]) -> tuple[list[str], list[str]]:
    """Folders of the ``touched`` parts, and all others."""
    of = {loc: m[1] if (m := _PART.search(loc)) else None for loc in locations}
    return [loc for loc in locations if of[loc] in touched], [loc for loc in locations if of[loc] not in touched]


class KeyedMerge:
    """Gives a stored table new rows for the keys of ``batch``.

    ``old`` holds the stored rows of the hash buckets that contain a key of the batch, or is None while
    the table at ``locations`` isn't in buckets yet: then it has to be stored whole, in ``buckets``
    buckets or as many as the session has shuffle partitions.
    """

    def __init__(self, spark: SparkSession, locations: Sequence[str], key: str, batch: DataFrame, buckets: int | None = None):
        sizes = {int(m[1]) for loc in locations if (m := _BUCKET.search(loc))}
        self.key, self.whole = key, not sizes
        self.buckets = sizes.pop() if sizes else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.touched = {str(r[0]) for r in batch.select(bucket(key, self.buckets)).distinct().collect()}  # at most one row per bucket
        none = [loc for loc in locations if loc.endswith("/none")]
        self.old = None if self.whole else spark.read.parquet(*none, *split(locations, self.touched)[0])

    def store(self, rows: DataFrame, key: str, folder: str, locations: Sequence[str]) -> tuple[list[str], list[str]]:
        """Write the new ``rows`` of the touched buckets. Returns all folders of the table that was at
        ``locations``, and those just written. ``key`` is the merge key's name in ``rows``."""
        kept = [] if self.whole else split(locations, self.touched)[1]
        written = write(rows, bucket(key, self.buckets), f"{folder}/buckets={self.buckets}", [key])
        return kept + (written[1:] if kept else written), written
