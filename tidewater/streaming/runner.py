"""Stream sources, batch-idempotent sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def glob_one(path: str) -> str:
    """A glob that matches exactly `path`; a file stream source then accepts a single file as
    well as a folder of files."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def stream_files(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files at `path` (a folder, a file or a glob). Files already present are read
    too; each file is taken once, as recorded in the checkpoint."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(glob_one(path) if fmt == "parquet" and not any(c in path for c in "*?{[") else path)


def stream_lines(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files appearing in `directory` (`value string`)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(directory)


def stream_text_deliveries(spark: SparkSession, directory: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream text files arriving in `directory` as delivered lines: file_name (the file's
    path), arrived_at (its modification time as UTC wall-clock time) and value (one line). Each
    file is one delivery."""
    from pyspark.sql import functions as F

    from tidewater.functions.times import instant_as_wall_clock

    lines = stream_lines(spark, directory, max_files_per_trigger)
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        instant_as_wall_clock(F.col("_metadata.file_modification_time")).alias("arrived_at"),
                        "value")


def stream_socket(spark: SparkSession, host: str, port: int, with_time: bool = False) -> DataFrame:
    """Stream lines received over TCP (`value string`, and `timestamp` of arrival when
    `with_time`). A socket cannot be replayed, so a restart loses lines sent while the query
    was down."""
    reader = spark.readStream.format("socket").option("host", host).option("port", str(port))
    if with_time:
        reader = reader.option("includeTimestamp", "true")
    return reader.load()


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now in as many batches as the source allows, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to their own folder, replacing any earlier attempt, so a
    batch replayed after a failure leaves exactly one copy."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_folder(root, batch_id))


def each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a per-batch function so the batch is computed once for several outputs."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def init_output(spark: SparkSession, root: str, schema, fmt: str = "parquet") -> None:
    """Give a per-batch output its schema before the first batch (an empty `batch_id=-1`), so
    readers work even when no data has arrived yet."""
    spark.createDataFrame([], schema).write.mode("overwrite").format(fmt).save(batch_folder(root, -1))


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All rows written by `write_batch` under `root`, with their `batch_id`."""
    return spark.read.format(fmt).load(root)
