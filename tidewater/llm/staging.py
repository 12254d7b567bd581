"""Intermediate tables in the shared checkpoint folder, and positions in very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import run_folder

# Rows numbered by one task.
NUMBERED_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the checkpoint folder and read it back.

    Later jobs then read the table instead of repeating the work, also after executors are lost,
    and values that depend on the partitioning no longer change.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, row: str, position: str, rows: int) -> DataFrame:
    """Add `position`: 0, 1, 2... without gaps in each group, whatever the group's size.

    Rows of a group are dealt over buckets by a hash of the unique column `row`, numbered in
    their bucket, and shifted by the rows in the group's earlier buckets. `rows` is the number
    of rows in `df`; about NUMBERED_ROWS of them share a bucket.
    """
    buckets = rows // NUMBERED_ROWS + 1
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(row), F.lit(buckets)))
    inner = Window.partitionBy(group, "_bucket").orderBy(row)
    df = df.withColumn(position, F.row_number().over(inner).cast("long") - 1)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (df.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
              .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift")))
    return (df.join(shifts, [group, "_bucket"])
            .withColumn(position, F.col(position) + F.col("_shift")).drop("_bucket", "_shift"))
