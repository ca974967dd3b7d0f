"""Incremental loading: a batch counts once, however often it is loaded."""

from pyspark.sql import functions as F
from playmart.sources import ingest

TABLES = ("stage_events", "songplay", "users", "time_table")


def test_numbers_in_text_columns_keep_every_digit(spark):
    cases = {"1.23456789012E-5": "0.0000123456789012", "1.5E-12": "0.0000000000015", "1.0E30": "1" + "0" * 30,
             "-1.25E8": "-125000000", "1.23456789E7": "12345678.9", "1000.0": "1000", "1.50": "1.5", "100": "100", "0.0": "0"}
    rows = spark.createDataFrame(list(cases.items()), "number string, want string")
    assert rows.filter(ingest.shortest_decimal(F.col("number")) != F.col("want")).collect() == []
