"""Landed scrape text in the metrics exposition format.

Each sample line is ``name{k="v",...} value [timestamp_ms]``; lines that
are blank or start with ``#`` (HELP and TYPE) are skipped.  Label values
escape backslash, double quote and newline with a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Possessive groups read a quoted value of any length without a stack.
QUOTED = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
SAMPLE = (r'^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{((?:[^"}]++|"' + QUOTED + r'")*+)\})?'
          r'[ \t]+(\S+)(?:[ \t]+(-?[0-9]+))?[ \t]*\z')
LABEL = r'([a-zA-Z_][a-zA-Z0-9_]*)="(' + QUOTED + r')"'


def unescape(value: Column) -> Column:
    """Undoes label-value escapes.  Splitting on escaped backslashes first
    keeps a literal backslash followed by ``n`` from turning into a
    newline."""
    pieces = F.split(value, r"\\\\")
    fixed = F.transform(pieces, lambda p: F.replace(F.replace(p, F.lit('\\"'), F.lit('"')),
                                                     F.lit("\\n"), F.lit("\n")))
    return F.array_join(fixed, "\\")


def parse_exposition(lines: DataFrame, column: str = "value") -> DataFrame:
    """``name, labels, ts, value`` from sample lines; ``ts`` comes from the
    line's millisecond timestamp (null when absent)."""
    text = F.col(column)
    samples = lines.filter(~text.rlike(r"^\s*(#|$)") & text.rlike(SAMPLE))
    body = F.regexp_extract(text, SAMPLE, 2)
    keys = F.regexp_extract_all(body, F.lit(LABEL), 1)
    values = F.transform(F.regexp_extract_all(body, F.lit(LABEL), 2), unescape)
    raw_value = F.regexp_extract(text, SAMPLE, 3)
    number = (F.when(raw_value.isin("NaN", "nan"), F.lit(float("nan")))
              .when(raw_value.isin("+Inf", "Inf", "inf"), F.lit(float("inf")))
              .when(raw_value.isin("-Inf", "-inf"), F.lit(float("-inf")))
              .otherwise(raw_value.try_cast("double")))
    ms = F.regexp_extract(text, SAMPLE, 4)
    return samples.select(
        F.regexp_extract(text, SAMPLE, 1).alias("name"),
        F.map_from_arrays(keys, values).alias("labels"),
        F.when(ms != "", F.timestamp_millis(ms.cast("long"))).alias("ts"),
        number.alias("value"))


def read_scrapes(spark: SparkSession, path: str) -> DataFrame:
    """Loads landed scrape text files."""
    return parse_exposition(spark.read.text(path))
