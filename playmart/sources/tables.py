"""Reading the staged tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, cast to the declared schema when the table has one."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    spec = schemas.ALL_TABLES.get(name)
    if spec is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])
