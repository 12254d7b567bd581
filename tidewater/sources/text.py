"""Text-line inputs and tab-separated outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, *paths: str, line_end: str | None = None) -> DataFrame:
    """One row per line of the text files (`value string`). LF, CR and CRLF end a line, or only
    `line_end`, which keeps other such characters in the lines.
    Several inputs are one UNION ALL, so a file given twice counts twice."""
    return spark.read.text(list(paths), lineSep=line_end)


def write_key_value_text(df: DataFrame, path: str, key: str, value: str, sort: bool = True) -> None:
    """Write `key<TAB>value` lines, in UTF-8 byte order of the key when `sort` (a range-
    partitioned sort: part files follow each other in key order)."""
    rows = df.orderBy(F.col(key)) if sort else df
    rows.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value")) \
        .write.mode("errorifexists").text(path)


def read_key_value_text(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read `key<TAB>value` lines back, cut at the first tab."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(F.get(parts, 0).alias(key), F.get(parts, 1).alias(value))
