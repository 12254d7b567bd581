"""Keyed-record files: JSON-lines export of the store and its key-to-file index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import parse_json
from tidewater.operators.records import lookup

RECORD_SCHEMA = "key string, value map<string,string>"


def write_records(state: DataFrame, path: str, max_rows_per_file: int) -> None:
    """Export records as `{"key":...,"value":{...}}` lines, at most `max_rows_per_file` per file."""
    (state.select("key", "value").write.mode("errorifexists")
     .option("maxRecordsPerFile", str(max_rows_per_file)).json(path))


def read_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Read exported records back; the key may have been written as a number."""
    lines = spark.read.schema("value string").text(list(paths))
    parsed = parse_json(F.col("value"), RECORD_SCHEMA)
    return lines.select(parsed["key"].alias("key"), parsed["value"].alias("value"))


def lookup_exported(requests: DataFrame, export: str) -> DataFrame:
    """Answer lookups from the export in the folder `export`, which holds `records` and their key
    `index`, reading only the files that hold a requested key.

    Adds found, value, and file, the name of the file that has the key. The driver gets one name
    for each file to read, as it does when Spark lists a folder."""
    spark = requests.sparkSession
    name = F.element_at(F.split("file", "/"), -1)
    held = (spark.read.parquet(f"{export}/index").join(requests.select("key").distinct(), "key", "left_semi")
            .select("key", name.alias("file")))
    files = [f"{export}/records/{row.file}" for row in held.select("file").distinct().toLocalIterator()]
    if files:
        records = read_records(spark, *files)
    else:
        records = spark.createDataFrame([], RECORD_SCHEMA)
    return lookup(requests, records.join(held, "key").select("key", F.struct("value", "file").alias("value"))).select(
        *requests.columns, "found", F.col("value.value").alias("value"), F.col("value.file").alias("file"))


def record_index(spark: SparkSession, path: str) -> DataFrame:
    """Key-to-file index of an export: which file holds each key."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    return lines.select(F.get_json_object("value", "$.key").alias("key"), "file")


def read_record_batches(spark: SparkSession, *paths: str) -> DataFrame:
    """Batch bodies `{key: {attr: value}, ...}`, one per line, as one row per member
    (line, position, key, value); a member repeated later in a body is a later write."""
    lines = spark.read.text(list(paths)).withColumn("line", F.monotonically_increasing_id())
    members = parse_json(F.col("value"), "map<string,map<string,string>>")
    return (lines.select("line", F.posexplode(F.map_entries(members)).alias("position", "m"))
            .select("line", "position", F.col("m.key").alias("key"), F.col("m.value").alias("value")))
