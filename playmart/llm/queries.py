"""Corpus jobs over a folder with the tables documents, benchmark, pages and labels."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (bpe, collocations, decontaminate, language, neardup, personal, phrases, quality, resampling, scoring, suffixes,
                          tokenfiles, warc)
from playmart.session import new_scratch_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(divisor: int) -> Column:
    """A stable split of documents: the CRC-32 of the id as text, modulo `divisor`."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_text=False)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a passage of a benchmark item, and the items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.mark(docs, table(spark, folder, "benchmark"), keep_text=False)
    n_hit = F.aggregate(F.transform("hit_spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0), lambda a, b: a + b)
    return found.select("doc_id", "n_words", n_hit.cast("bigint").alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = language.fit(docs.where(remainder(4) != 2))
    found = language.identify(docs.drop("lang"), network, keep_text=False)
    return found.select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict of risk-controlled rules for every document."""
    judged = quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads every capture back."""
    path = new_scratch_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    found = warc.captures(warc.read_records(spark, path, with_payload=False))
    number = lambda name: warc.metadata_field(name).cast("bigint")
    return found.select(number("page-id").alias("page_id"), F.coalesce("response.payload_bytes", number("payload-bytes")).alias("payload_bytes"),
                        F.col("response.payload_digest"), F.col("response.record_type"), number("refers-to-page-id").alias("refers_to"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal.find(docs, personal.fit(docs), keep_text=False)
    count = lambda kind: F.size(F.filter("certain_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(text("certain_spans"), 256).alias("base_sha256"), text("private_spans").alias("spans"))


def without_recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words that recur in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = phrases.remove_recurring(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 100 bytes that occurred earlier in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = suffixes.remove_earlier(docs)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its class of near duplicates."""
    return neardup.duplicate_classes(table(spark, folder, "documents")).withColumnRenamed("doc", "doc_id")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a suffix tree learned from six sevenths of them."""
    scored = scoring.score_documents(table(spark, folder, "documents"), remainder(7) != 2)
    return scored.select(F.col("doc").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of a tenth of the documents, by likeness to the benchmark texts."""
    drawn = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.withColumnRenamed("doc", "doc_id")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the tokens of all documents to files and describes every document as read back."""
    path = new_scratch_dir(spark, "tokens")
    tokenfiles.write(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenfiles.read(spark, path).select(F.col("key").cast("bigint").alias("doc_id"), "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                                               F.crc32("token_ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.mine(table(spark, folder, "documents"))
