"""Text helpers: name normalization, state codes and client platforms."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's functions by value, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Client platforms, tried in this order against the user agent; 'Macintosh' reports as 'Mac'.
PLATFORMS = [("iPhone", "iPhone"), ("iPad", "iPad"), ("Android", "Android"),
             ("Windows", "Windows"), ("Macintosh", "Mac"), ("Linux", "Linux")]


def _normalize(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@pandas_udf(StringType())
def _normalize_udf(s: pd.Series) -> pd.Series:
    return s.map(_normalize, na_action="ignore")


def normalize_name(col: Column | str) -> Column:
    """Unicode NFC, outer white space stripped, full lower-casing.

    Spark has no Unicode normalization function, so this one step runs as an
    Arrow-batched pandas UDF; callers apply it to distinct names only.
    """
    return _normalize_udf(F.col(col) if isinstance(col, str) else col)


def strip_outer_space(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def state_codes(location: Column) -> Column:
    """State codes of a 'City, ST' or 'A-B, ST-ST' location: an array, empty without a comma."""
    part = strip_outer_space(F.substring_index(location, ",", -1))
    return F.when(F.instr(location, ",") > 0, F.split(part, "-")).otherwise(
        F.array().cast("array<string>"))


def platform(agent: Column) -> Column:
    """First platform name found in a client string, else 'other'."""
    expr = F.lit("other")
    for needle, label in reversed(PLATFORMS):
        expr = F.when(F.instr(agent, needle) > 0, F.lit(label)).otherwise(expr)
    return expr
