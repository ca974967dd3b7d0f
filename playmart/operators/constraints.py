"""Required-column and primary-key operators.

Parquet tables accept NOT NULL and PRIMARY KEY clauses without upholding them, so these
operators enforce and audit both as ordinary DataFrame plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def first_null_column(cols: Sequence[str]) -> Column:
    """Name of the first NULL column in ``cols``, or NULL when all are set."""
    expr = F.lit(None).cast("string")
    for c in reversed(list(cols)):
        expr = F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr)
    return expr


def split_not_null(df: DataFrame, cols: Sequence[str], reason: str = "null") -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every column in ``cols`` set and the rest.

    The rejects carry ``reject_reason`` such as ``null:se_userId`` naming the first NULL column.
    """
    accepted = df.filter(~any_null(cols))
    rejected = df.filter(any_null(cols)).withColumn(
        "reject_reason", F.concat(F.lit(f"{reason}:"), first_null_column(cols)))
    return accepted, rejected


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with the number of NULLs in it, from a single aggregation pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")


def require_not_null(df: DataFrame, cols: Sequence[str], table: str = "") -> None:
    """Raise ``ValueError`` when any column in ``cols`` holds a NULL."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    bad = {c: row[c] for c in cols if row[c]}
    if bad:
        raise ValueError(f"NOT NULL violated in {table or 'table'}: {bad}")


def nulls_last(cols: Sequence[str | Column], descending: Sequence[bool] | None = None) -> list[Column]:
    out = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        desc = bool(descending and descending[i])
        out.append(col.desc_nulls_last() if desc else col.asc_nulls_last())
    return out


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``key``: the first by ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a map-side group limit before
    the shuffle, so a key holding a large share of rows sends one row per task, not all.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def gathered(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with equal ones in the same task.

    Grouping by all columns then needs no table of rows before the shuffle. Nearly every row is
    distinct, so that table saves little, and it grows with the part of a file that a task reads.
    """
    return df.repartition(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each exact repeated row once (NULLs equal)."""
    return gathered(df).distinct()


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with their row counts."""
    return (df.filter(~any_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
            .filter("row_count > 1"))
