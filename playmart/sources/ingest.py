"""Loading raw JSON feeds into typed staging tables.

Two loaders mirror the two feeds:

* ``load_events_by_paths``: newline-delimited JSON log files; a list of JSON paths fills
  the target columns by position.
* ``load_songs_by_name``: one JSON document per file (possibly pretty-printed); each key
  fills the column of the same name after a prefix.

Both read every file under a folder, nested folders included, parse each record once
into a VARIANT and type every column from it with built-in expressions, so the work
stays in the JVM. Records are never dropped silently: a record is accepted, blank, or
refused with a reason (``malformed`` or ``bad_value`` plus the first offending column).
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.session import ensure_checkpoint_dir

INT_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BLANK_TEXT = r"^\s*$"


# --- reading files ---------------------------------------------------------------------

def _path_part(root: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", root.rstrip("/"))


def _relative(path_col: Column, root: str) -> Column:
    rx = "^.*?" + re.escape(_path_part(root)) + "/(.*)$"
    rel = F.regexp_extract(path_col, rx, 1)
    return F.when(rel == "", path_col).otherwise(rel)


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root`` (nested folders included): ``file_path``, ``body``.

    ``file_path`` is relative to ``root``. A file is read by one task; files are packed
    into partitions by size.
    """
    df = (spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
          .select(_relative(F.col("_metadata.file_path"), root).alias("file_path"),
                  F.col("value").alias("body")))
    return df


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every file under ``root``: ``file_path``, ``line_no`` (from 1), ``line``.

    Lines end at '\\n' and are otherwise unchanged; the empty piece after a final line break is not
    a line. A large file is read by several tasks, one per split. Counting the lines of every split
    first tells each split the number of its first line, so numbers are exact without a task that
    sees the whole file.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n")
             .select(_relative(F.col("_metadata.file_path"), root).alias("file_path"),
                     F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")))
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_path", "_split")
              .agg(F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row"))
              .select("file_path", "_split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
                                              - F.col("_first_row")).alias("_shift")))
    return lines.join(splits, ["file_path", "_split"]).select(
        "file_path", (F.col("_row") + F.col("_shift") + 1).cast("int").alias("line_no"), "line")


def file_lines(files: DataFrame) -> DataFrame:
    """The numbered lines of ``files`` (file_path, body); each text is split once, not per line."""
    pieces = F.split("body", "\n")
    whole = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return (files.select("file_path", F.posexplode(whole).alias("pos", "line"))
            .select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def shortest_decimal(number: Column) -> Column:
    """A number's text without exponent and without closing zeros, however large or small it is."""
    part = lambda i: F.regexp_extract(number, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits, power = F.concat(part(2), F.regexp_replace(part(3), "0+$", "")), part(4).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0"),
                     F.when(F.length(digits) > power + 1, F.concat(F.lit("."), F.substring(digits, power + 2, F.length(digits)))).otherwise(""))
    plain = F.regexp_replace(F.regexp_replace(number, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(power.isNull(), plain).otherwise(F.concat(part(1), F.when(power < 0, small).otherwise(large)))


# --- typing ----------------------------------------------------------------------------

def _json_paths(paths) -> list[str]:
    """A list of JSON paths from a list, a (pos, json_path) DataFrame or a JSON paths file."""
    if isinstance(paths, DataFrame):
        rows = paths.select("pos", "json_path").orderBy("pos").collect()
        return [r["json_path"] for r in rows]
    if isinstance(paths, str):
        spark = SparkSession.getActiveSession()
        body = spark.read.text(paths, wholetext=True).first()[0]
        return list(json.loads(body)["jsonpaths"])
    return list(paths)


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def _extract(v: Column, path: str, i: int, dtype: T.DataType) -> list[Column]:
    """String form ``_s{i}`` of one path and, for text columns, its JSON text ``_j{i}``."""
    lit_path = F.lit(path)
    out = [F.try_variant_get(v, lit_path, "string").alias(f"_s{i}")]
    if _is_text(dtype):
        out.append(F.to_json(F.try_variant_get(v, lit_path, "variant")).alias(f"_j{i}"))
    return out


def _typed(s: Column, j: Column | None, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, is-bad-value) of one path from its string form (and JSON text).

    Numbers and strings both reach numeric columns as text: an integer column takes
    integer text, a double column any decimal or E-notation number, and an empty string is
    NULL. Objects, arrays and booleans never pass the number patterns, so they are bad
    values. A text column keeps its string form and refuses objects and arrays.
    """
    if _is_text(dtype):
        complex_value = j.startswith("{") | j.startswith("[")
        return F.when(complex_value, F.lit(None).cast("string")).otherwise(s), F.coalesce(complex_value, F.lit(False))
    pattern = INT_TEXT if isinstance(dtype, (T.IntegerType, T.LongType)) else NUMBER_TEXT
    value = F.when(s.rlike(pattern), s.try_cast(dtype)).cast(dtype)
    bad = s.isNotNull() & (s != "") & value.isNull()
    return value, bad


def parse_records(records: DataFrame, text_col: str, schema: T.StructType,
                  paths: Sequence[str]) -> DataFrame:
    """Type each JSON record into ``schema``, filling column k from ``paths[k]``.

    Adds ``status`` ('blank', 'malformed', 'bad_value' or 'ok') and ``column_name`` (the
    first column in schema order that could not take its type). The record is parsed
    once; each path is extracted once, then typed, in separate projections so generated
    code stays small.
    """
    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} JSON paths for {len(schema.fields)} columns")
    text = F.col(text_col)
    base = records.columns
    parsed = records.select(*base, F.expr(f"try_parse_json(`{text_col}`)").alias("_v"),
                            text.rlike(BLANK_TEXT).alias("_blank"))
    one_object = F.coalesce(
        F.col("_v").isNotNull() & text.rlike(r"^\s*\{")
        & (F.expr(f"json_array_length('[' || `{text_col}` || ']')") == 1), F.lit(False))
    extracted = parsed.select(*base, "_blank", one_object.alias("_one"),
                              *[c for i, (p, f) in enumerate(zip(paths, schema.fields))
                                for c in _extract(F.col("_v"), p, i, f.dataType)])
    # one lambda writes the numbers of all text columns, so its code exists once
    texts = [i for i, f in enumerate(schema.fields) if _is_text(f.dataType)]
    extracted = extracted.withColumn("_texts", F.transform(
        F.array(*[F.struct(F.col(f"_s{i}").alias("s"), F.col(f"_j{i}").alias("j")) for i in texts]),
        lambda x: F.when(x["j"].rlike("^-?[0-9]"), shortest_decimal(x["s"])).otherwise(x["s"])))
    typed, bads = [], []
    for i, field in enumerate(schema.fields):
        j, s = (F.col(f"_j{i}"), F.col("_texts")[texts.index(i)]) if i in texts else (None, F.col(f"_s{i}"))
        value, bad = _typed(s, j, field.dataType)
        typed.append(value.alias(field.name))
        bads.append(bad.alias(f"_b{i}"))
    flagged = extracted.select(*base, "_blank", "_one", *typed, *bads)
    first_bad = F.lit(None).cast("string")
    for i, field in reversed(list(enumerate(schema.fields))):
        first_bad = F.when(F.col(f"_b{i}"), F.lit(field.name)).otherwise(first_bad)
    status = (F.when(F.col("_blank"), "blank").when(~F.col("_one"), "malformed")
              .when(first_bad.isNotNull(), "bad_value").otherwise("ok"))
    out = flagged.select(*base, *schema.fieldNames(), status.alias("status"),
                         first_bad.alias("_first_bad"))
    return (out.withColumn("column_name", F.when(F.col("status") == "bad_value",
                                                 F.col("_first_bad")))
            .drop("_first_bad"))


def parse_log_lines(lines: DataFrame, paths, schema: T.StructType | None = None) -> DataFrame:
    """Typed log records from a (file_path, line_no, line) DataFrame; see ``parse_records``."""
    schema = schema or schemas.STAGE_EVENTS.schema
    return parse_records(lines, "line", schema, _json_paths(paths))


def name_paths(schema: T.StructType, prefix: str = "", aliases: dict | None = None) -> list[str]:
    """JSON paths for loading by name: column ``prefix + key`` takes key ``key``."""
    aliases = aliases or {}
    out = []
    for f in schema.fields:
        key = aliases.get(f.name, f.name[len(prefix):] if f.name.startswith(prefix) else f.name)
        out.append("$['" + key.replace("'", "\\'") + "']")
    return out


def parse_song_documents(files: DataFrame, schema: T.StructType | None = None,
                         prefix: str = "ss_", aliases: dict | None = None) -> DataFrame:
    """Typed catalog records from a (file_path, body) DataFrame, one document per file."""
    schema = schema or schemas.STAGE_SONGS.schema
    return parse_records(files, "body", schema, name_paths(schema, prefix, aliases))


def split_loaded(parsed: DataFrame, schema: T.StructType, source: str,
                 position_cols: Sequence[str], text_col: str, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Accepted rows in ``schema`` and refused records with their reason and raw text.

    ``carry`` names further columns that accepted rows keep.

    The parsed records are checkpointed once (in the session's shared checkpoint folder)
    and both outputs read that copy: every record is parsed a single time, and the
    status filter is a cheap column test instead of a second pass over the typing plan.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    parsed = parsed.checkpoint(eager=True)
    accepted = parsed.filter(F.col("status") == "ok").select(*schema.fieldNames(), *carry)
    line_no = (F.col("line_no").cast("int") if "line_no" in position_cols
               else F.lit(None).cast("int"))
    rejects = parsed.filter(F.col("status").isin("malformed", "bad_value")).select(
        F.lit(source).alias("source"), F.col("file_path"), line_no.alias("line_no"),
        F.col("status").alias("reason"), F.col("column_name"), F.col(text_col).alias("raw"))
    return accepted, rejects


def load_events_by_paths(spark: SparkSession, root: str, paths,
                         on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Load every log file under ``root`` into ``stage_events`` columns by JSON path.

    Returns ``(rows, rejects)``. With ``on_error='error'`` any refused line raises.
    """
    path_list = _json_paths(paths)
    if len(path_list) != len(schemas.STAGE_EVENTS.schema.fields):
        raise ValueError(f"{len(path_list)} JSON paths for "
                         f"{len(schemas.STAGE_EVENTS.schema.fields)} columns")
    parsed = parse_log_lines(read_log_lines(spark, root), path_list)
    rows, rejects = split_loaded(parsed, schemas.STAGE_EVENTS.schema, "log",
                                 ["file_path", "line_no"], "line")
    if on_error == "error":
        _raise_on_rejects(rejects)
    return rows, rejects


def load_songs_by_name(spark: SparkSession, root: str, prefix: str = "ss_",
                       aliases: dict | None = None,
                       on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Load every catalog file under ``root`` (one JSON document each) into ``stage_songs``."""
    parsed = parse_song_documents(read_whole_files(spark, root), prefix=prefix, aliases=aliases)
    rows, rejects = split_loaded(parsed, schemas.STAGE_SONGS.schema, "catalog",
                                 ["file_path"], "body")
    if on_error == "error":
        _raise_on_rejects(rejects)
    return rows, rejects


def _raise_on_rejects(rejects: DataFrame) -> None:
    first = rejects.select("file_path", "line_no", "reason", "column_name").first()
    if first is not None:
        raise ValueError(f"refused record: {first.asDict()}")
