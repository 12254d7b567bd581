"""Text files in which every delivery stays whole, also when its lines come in several micro-batches.

A delivery is given its files when its first lines arrive, and `_places` under the output notes
which. Small deliveries share a file. When more lines of a delivery come later, its files are
written anew. Each step gives the same result when a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.streaming.runner import init_output, read_batches, write_batch

DELIVERY = ("file_name", "arrived_at")
LINES_PER_FILE = 1_000_000
_PLACES = "delivery string, arrived_at timestamp_ntz, files array<string>"


def delivery_id() -> Column:
    """A delivery's name: file name and arrival time to the microsecond. A missing one is left empty."""
    arrived = F.date_format("arrived_at", "yyyyMMdd'T'HHmmssSSSSSS")
    return F.concat(F.coalesce("file_name", F.lit("")), F.lit("@"), F.coalesce(arrived, F.lit("")))


def init_places(lines: DataFrame, root: str) -> None:
    spark = lines.sparkSession
    init_output(spark, f"{root}/_places", spark.createDataFrame([], _PLACES).schema)


def places(batch: DataFrame, root: str, batch_id: int, files_per_delivery: int = 1) -> DataFrame:
    """The files of each delivery in the batch: delivery, files and `since`, the earlier batch that
    chose them, or null for a new delivery."""
    found = batch.groupBy(delivery_id().alias("delivery"), "arrived_at").count()
    total = found.agg(F.sum("count").alias("lines"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")).first()
    slots = 1 + (total.lines or 0) // LINES_PER_FILE
    slot = lambda k: F.pmod(F.xxhash64("delivery") + k, F.lit(slots)).cast("string")
    new = F.array_distinct(F.array(*[F.concat(F.lit(f"batch{batch_id}-"), slot(k)) for k in range(files_per_delivery)]))
    # Only places from the same span of arrival times are read.
    near = F.col("arrived_at").isNull() | F.col("arrived_at").between(F.lit(total.first), F.lit(total.last))
    known = (read_batches(batch.sparkSession, f"{root}/_places").filter((F.col("batch_id") < batch_id) & near)
             .select("delivery", F.col("files").alias("known"), F.col("batch_id").alias("since")))
    placed = found.join(known, "delivery", "left").withColumn("files", F.coalesce("known", new))
    write_batch(placed.filter("since is null").select("delivery", "arrived_at", "files"), f"{root}/_places", batch_id)
    return placed.select("delivery", "files", "since")


def write_files(rows: DataFrame, root: str) -> None:
    """Write rows (file, value) as text, one file for each `file`, replacing only those files."""
    (rows.select("file", "value").repartition("file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file").text(root))


def extend_files(rows: DataFrame, root: str, batch_id: int) -> None:
    """Add rows (file, value) to files written by earlier batches.

    The longer files are first written aside and noted as complete, and then put in place. So a replay
    never adds rows to files that have them already."""
    spark, aside = rows.sparkSession, f"{root}/_longer"
    done = spark.createDataFrame([(True,)], "complete boolean")
    init_output(spark, f"{root}/_complete", done.schema)
    if read_batches(spark, f"{root}/_complete").filter(F.col("batch_id") == batch_id).isEmpty():
        # Lines end at a line feed only, as they were written; other line ends belong to the text.
        earlier = spark.read.text(root, lineSep="\n").join(rows.select("file").distinct(), "file", "left_semi")
        longer = earlier.select("file", "value").unionByName(rows.select("file", "value"))
        write_batch(longer.repartition("file"), aside, batch_id, partition_by=("file",))
        write_batch(done.coalesce(1), f"{root}/_complete", batch_id)
    write_files(spark.read.schema("value string, file string").parquet(f"{aside}/batch_id={batch_id}"), root)
