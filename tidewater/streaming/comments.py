"""Streams of comment export lines (file_name, arrived_at, value, ...).

A delivery is all rows sharing (file_name, arrived_at); a file delivered twice is two
deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions import drop_one_trailing_cr
from tidewater.operators import series as S
from tidewater.operators import text as T
from tidewater.streaming.deliveries import DELIVERY, delivery_id, extend_files, init_places, places, write_files
from tidewater.streaming.runner import each_batch, init_output, read_batches, write_batch


def delivery_token_counts(lines: DataFrame) -> DataFrame:
    """Single-space month tokens per delivery: file_name, arrived_at, token, n."""
    return T.token_count(lines.select(*DELIVERY, "value"), "value", by=DELIVERY)


def month_count_writer(lines: DataFrame, counts_root: str, collection: str) -> DataStreamWriter:
    """Per micro-batch, count tokens within each delivery, store the rows under `counts_root`
    and one count document `{token: "n"}` per delivery and token in `collection`.

    Each batch writes its own folder of counts, replaced on replay, so a restart neither loses nor
    repeats a delivery. Counts are never cumulative over deliveries. When a delivery is cut across
    batches, its rows are summed on read, and its documents are replaced by those of the whole."""
    spark = lines.sparkSession
    empty = delivery_token_counts(spark.createDataFrame([], lines.schema))
    init_output(spark, counts_root, empty.select("*", F.lit("").alias("file")).schema)
    init_places(lines, collection)

    def process(batch: DataFrame, batch_id: int) -> None:
        placed = places(batch, collection, batch_id).persist()
        try:
            counts = delivery_token_counts(batch).withColumn("delivery", delivery_id()).join(placed, "delivery")
            write_batch(counts.select(*empty.columns, F.element_at("files", 1).alias("file")), counts_root, batch_id)
            # Batches before the oldest of these files hold none of their deliveries.
            since = placed.agg(F.min("since")).first()[0]
            stored = read_batches(spark, counts_root).filter(F.col("batch_id").between(batch_id if since is None else since, batch_id))
            changed = placed.select(F.element_at("files", 1).alias("file")).distinct()
            totals = delivery_totals(stored.join(changed, "file", "left_semi"), "file")
            write_files(totals.select("file", S.count_document().alias("value")), collection)
        finally:
            placed.unpersist()

    return lines.writeStream.foreachBatch(process)


def delivery_totals(per_batch: DataFrame, *keep: str) -> DataFrame:
    return per_batch.groupBy(*keep, *DELIVERY, "token").agg(F.sum("n").cast("bigint").alias("n"))


def archive_writer(lines: DataFrame, archive: str, files_per_delivery: int = 1) -> DataStreamWriter:
    """Archive each delivery's lines (one trailing CR removed) as text under `archive`, each delivery
    in at most `files_per_delivery` files, also when it is cut across batches. Small deliveries share
    files. No archived line is ever lost or repeated, also when a batch is replayed."""
    init_places(lines, archive)

    def process(batch: DataFrame, batch_id: int) -> None:
        placed = places(batch, archive, batch_id, files_per_delivery).persist()
        try:
            salt = F.pmod(F.xxhash64("value", F.monotonically_increasing_id()), F.size("files")).cast("int")
            rows = (batch.select(delivery_id().alias("delivery"), drop_one_trailing_cr(F.col("value")).alias("value"))
                    .join(placed, "delivery").select(F.get("files", salt).alias("file"), "value", "since"))
            write_files(rows.filter("since is null"), archive)
            if not placed.filter("since is not null").isEmpty():
                extend_files(rows.filter("since is not null"), archive, batch_id)
        finally:
            placed.unpersist()

    return lines.writeStream.foreachBatch(process)


def running_token_totals(lines: DataFrame) -> DataFrame:
    """Cumulative single-space token counts kept in checkpointed state (use update output)."""
    return T.token_count(lines.select("value"), "value")


def totals_writer(lines: DataFrame, root: str) -> DataStreamWriter:
    """Write each batch's updated totals to its own folder; the newest row per token wins."""
    totals = running_token_totals(lines)
    return (totals.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: write_batch(batch, root, batch_id)))


def latest_totals(per_batch: DataFrame) -> DataFrame:
    return per_batch.groupBy("token").agg(F.max_by("n", "batch_id").alias("n"))


def preview_writer(stream: DataFrame, rows: int = 10) -> DataStreamWriter:
    """Show the first `rows` rows of each micro-batch on the console."""
    return stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")


def recorded_preview_writer(stream: DataFrame, root: str, rows: int = 10) -> DataStreamWriter:
    """Show the first `rows` rows of each micro-batch and keep them under `root/batch_id=N`."""
    def process(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(rows)
        head.show(rows, truncate=False)
        write_batch(head, root, batch_id)

    return stream.writeStream.foreachBatch(each_batch(process))
