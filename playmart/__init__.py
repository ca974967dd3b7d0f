"""playmart: a Spark-native star-schema ETL and analytics library for music listening logs.

Raw JSON listening logs and a song catalog are staged into typed tables, matched into a
play fact with user, song, artist and time dimensions, validated, written as Parquet, and
reported on. Every step is a DataFrame plan that Spark optimizes and distributes.
"""

__version__ = "0.1.0"
