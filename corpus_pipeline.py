"""A cleaning pipeline for training documents.

Each stage takes all documents that the one before it kept and returns documents with the same
columns; the last returns their tokens. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe, decontaminate, language, neardup, personal
from playmart.llm.columns import free_name
from playmart.session import new_scratch_dir

#: A document whose language is less sure than this, or that has none, is rejected.
LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a known language, and sets `lang` to it."""
    found = language.identify(docs, language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)).select(
        *[F.col("lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates: the one with the smallest id. Rows without
    an id, and rows that repeat one, are documents of their own."""
    path, row = new_scratch_dir(spark, "rows"), free_name(docs.columns, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    ids = rows.select(F.col(row).alias("doc"), "doc_id")
    first = (neardup.duplicate_classes(rows, row).join(ids.hint("merge"), "doc").groupBy("class_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc")).alias("first")).select(F.col("first.doc").alias(row)))
    return rows.join(first.hint("merge"), row, "left_semi").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the passages of benchmark items out of every text; a document with nothing left goes."""
    cut = decontaminate.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return with_length(cut.where(F.col("text").rlike(r"\S")), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in every text by its kind."""
    found = personal.find(docs, personal.fit(docs), redacted="redacted_text")
    return with_length(found.drop("text").withColumnRenamed("redacted_text", "text"), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every text's tokens, as little-endian unsigned 32-bit integers. A text that its tokens
    don't give back stops the run."""
    coded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lost = F.raise_error(F.concat_ws(" ", F.lit("tokens don't give back the text of document"), "doc_id"))
    ids = F.when(F.col("decoded_text").eqNullSafe(F.coalesce("text", F.lit(""))), F.col("token_ids")).otherwise(lost.cast("binary"))
    return coded.withColumn("token_ids", ids).select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


def with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.select(*[F.length("text").cast("bigint").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table documents in `sf_dir`."""
    scratch = new_scratch_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    return docs
