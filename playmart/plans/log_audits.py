"""Audits of the raw log files, before or alongside loading.

They take the log as a (file_path, line_no, line) DataFrame, as ``read_log_lines``
returns it, and apply the same parsing rules as the loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.sources import ingest


def _parsed(lines: DataFrame, paths) -> DataFrame:
    return ingest.parse_log_lines(lines, paths)


def file_date(file_path: F.Column) -> F.Column:
    """Date from a path's log_data/YYYY/MM/DD folders."""
    m = F.regexp_extract(file_path, r"(?:^|/)log_data/([0-9]{4})/([0-9]{2})/([0-9]{2})/", 0)
    parts = F.regexp_extract(m, r"([0-9]{4})/([0-9]{2})/([0-9]{2})", 0)
    return F.try_to_date(F.regexp_replace(parts, "/", "-"), "yyyy-MM-dd")


def log_file_audit(lines: DataFrame, paths) -> DataFrame:
    p = _parsed(lines, paths)
    ok = F.col("status") == "ok"
    return p.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.col("status") == "bad_value").alias("bad_value"),
        F.count_if(ok).alias("accepted"),
        F.min(F.when(ok, F.col("se_ts"))).alias("min_ts"),
        F.max(F.when(ok, F.col("se_ts"))).alias("max_ts"))


def late_events_report(lines: DataFrame, paths) -> DataFrame:
    """Per file, accepted records whose event time is before 00:00 UTC of the file's date."""
    p = _parsed(lines, paths).filter(F.col("status") == "ok")
    day = file_date(F.col("file_path"))
    start_ms = F.timestamp_diff("MILLISECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
                                day.cast("timestamp_ntz"))
    p = p.select("file_path", day.alias("file_date"), "se_ts", start_ms.alias("_start"))
    late = F.col("se_ts") < F.col("_start")
    return p.groupBy("file_path", "file_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"),
        F.max(F.when(late, (F.col("_start") - F.col("se_ts")) / 3_600_000.0)).alias("max_late_hours"))


def schema_drift_keys(lines: DataFrame, paths) -> DataFrame:
    """Top-level keys that well-formed records carry but the path list does not expect."""
    path_list = ingest._json_paths(paths)
    expected = [p[2:] if p.startswith("$.") else p for p in path_list]
    p = _parsed(lines, path_list).filter(F.col("status").isin("ok", "bad_value"))
    keys = p.select("file_path", "line_no", F.explode(F.json_object_keys("line")).alias("key_name"))
    extra = keys.filter(~F.col("key_name").isin(*expected)).dropDuplicates(["file_path", "line_no", "key_name"])
    return extra.groupBy("key_name").agg(F.count(F.lit(1)).alias("records"),
                                         F.count_distinct("file_path").alias("files"),
                                         F.min("file_path").alias("example_file"))


def resent_file_detection(lines: DataFrame) -> DataFrame:
    """Files whose content equals, line for line, a file with a smaller path.

    Each file is reduced to a content fingerprint (line count plus two independent sums of
    per-line hashes of line number and text). Within a fingerprint group the smallest path
    is the one every other member is compared with, so no pairs within a group are formed;
    each candidate is then confirmed by comparing every line with that file.
    """
    fp = (lines.select("file_path", F.xxhash64("line_no", "line").cast("decimal(38,0)").alias("_h1"),
                       F.hash("line_no", "line").cast("decimal(38,0)").alias("_h2"))
          .groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.sum("_h1").alias("_s1"),
                                    F.sum("_h2").alias("_s2")))
    canon = fp.groupBy("lines", "_s1", "_s2").agg(F.min("file_path").alias("same_as"))
    cand = (fp.join(canon, ["lines", "_s1", "_s2"]).filter(F.col("file_path") > F.col("same_as"))
            .select("file_path", "same_as", "lines"))
    la = lines.select("file_path", "line_no", F.col("line").alias("_la"))
    lb = lines.select(F.col("file_path").alias("same_as"), "line_no", F.col("line").alias("_lb"))
    checked = (cand.join(la, "file_path").join(lb, ["same_as", "line_no"], "left")
               .groupBy("file_path", "same_as", "lines")
               .agg(F.count_if(~F.col("_la").eqNullSafe(F.col("_lb"))).alias("_diff")))
    return checked.filter("_diff = 0").select("file_path", "same_as", "lines")
