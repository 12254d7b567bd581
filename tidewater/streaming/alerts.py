"""Air-quality alerts on a stream of feed lines (received_at, feed, value)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.times import instant_as_wall_clock, wall_clock_hour
from tidewater.operators import alerts as A
from tidewater.streaming.completion import Results
from tidewater.streaming.runner import init_output, read_batches, stream_files, stream_lines, stream_socket, write_batch

FEED_KEEP = ("received_at", "feed")


def alerts_with_lines(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    alerts = A.threshold_alerts(readings, keep=keep)
    return alerts.withColumn("line", A.alert_line())


def alert_writer(lines: DataFrame, output: str) -> DataStreamWriter:
    """Per micro-batch: alerts (time, station_id, metric, value, line) to `output/alerts` and
    rejected lines with their reason to `output/rejects`, each batch in its own folder.

    Stateless: no shuffle, and results do not depend on how lines are cut into batches."""
    spark = lines.sparkSession
    parsed_schema = A.with_parsed_fields(lines)
    alert_schema = alerts_with_lines(parsed_schema.filter(F.col("reason").isNull())).schema
    reject_schema = parsed_schema.filter(F.col("reason").isNotNull()).select(*FEED_KEEP, "value", "reason").schema
    init_output(spark, f"{output}/alerts", alert_schema)
    init_output(spark, f"{output}/rejects", reject_schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = A.with_parsed_fields(batch).persist()
        try:
            readings = parsed.filter(F.col("reason").isNull()).select("time", *A.READING_FIELDS)
            write_batch(alerts_with_lines(readings), f"{output}/alerts", batch_id)
            write_batch(parsed.filter(F.col("reason").isNotNull()).select(*FEED_KEEP, "value", "reason"),
                        f"{output}/rejects", batch_id)
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(process)


def distinct_alert_writer(lines: DataFrame, output: str) -> DataStreamWriter:
    """Per micro-batch the alerts of its distinct lines, each batch in its own folder, without those of
    lines that an earlier batch had, however long ago.

    Copies have the same arrival time, so only earlier alerts from the batch's own arrival hours are
    compared; files from other times are skipped."""
    spark, line = lines.sparkSession, (*FEED_KEEP, "delivered")

    def alerts(batch: DataFrame) -> DataFrame:
        distinct = batch.select(*FEED_KEEP, "value").distinct().withColumn("delivered", F.col("value"))
        return A.threshold_alerts(A.parse_readings(distinct, keep=line), keep=line)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = alerts(batch).persist()
        try:
            hours = new.select(wall_clock_hour(F.col("received_at")).alias("hour")).distinct()
            span = new.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
            near = F.col("received_at").isNull() | F.col("received_at").between(F.lit(span.first), F.lit(span.last))
            seen = (read_batches(spark, output).filter((F.col("batch_id") < batch_id) & near)
                    .select(*[F.col(c).alias(f"seen_{c}") for c in line])
                    .join(hours, wall_clock_hour(F.col("seen_received_at")).eqNullSafe(F.col("hour")), "left_semi"))
            copy = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in line]
            write_batch(new.join(seen, copy, "left_anti"), output, batch_id)
        finally:
            new.unpersist()

    init_output(spark, output, alerts(spark.createDataFrame([], lines.schema)).schema)
    return lines.writeStream.foreachBatch(process)


def distinct_alerts(per_batch: DataFrame) -> DataFrame:
    """Alerts from distinct deliveries: lines equal in (received_at, feed, value) are one."""
    return per_batch.drop("delivered", "batch_id")


def _hourly_counts(lines: DataFrame) -> DataFrame:
    alerts = A.threshold_alerts(A.parse_readings(lines, keep=("received_at",)), keep=("received_at",))
    return (alerts.groupBy(wall_clock_hour(F.col("received_at")).alias("hour_start"), "metric")
            .agg(F.count(F.lit(1)).alias("alerts")))


# Alert counts by arrival hour and metric. An hour is complete once a line of a later hour has come.
HOURLY_COUNTS = Results(
    keys=("hour_start", "metric"), values=("alerts",), start="hour_start", end="hour_start",
    clock="received_at", wait=timedelta(hours=1) - timedelta(microseconds=1), reach=timedelta(0),
    summarise=_hourly_counts,
    combine=lambda counts: counts.groupBy("hour_start", "metric").agg(F.sum("alerts").alias("alerts")))


def event_time_count_writer(lines: DataFrame, output: str) -> DataStreamWriter:
    """Per micro-batch alert counts by (station_id, event hour), each batch in its own folder.

    No watermark and no state: a reading hours late still counts in its own hour, and the
    final counts are the per-batch counts summed (`event_time_alert_totals`)."""
    def counts(batch: DataFrame) -> DataFrame:
        readings = A.parse_readings(batch)
        alerts = A.threshold_alerts(readings).withColumn("hour_start", A.event_hour(F.col("time")))
        return (alerts.filter(F.col("hour_start").isNotNull())
                .groupBy("station_id", "hour_start").agg(F.count(F.lit(1)).alias("alerts")))

    init_output(lines.sparkSession, output, counts(lines.sparkSession.createDataFrame([], lines.schema)).schema)
    return lines.writeStream.foreachBatch(lambda batch, batch_id: write_batch(counts(batch), output, batch_id))


def event_time_alert_totals(per_batch: DataFrame) -> DataFrame:
    return per_batch.groupBy("station_id", "hour_start").agg(F.sum("alerts").cast("bigint").alias("alerts"))


def feed_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines as (received_at, feed, value) from `socket://host:port` (arrival time from the
    socket source, feed = host:port), from text files landing in a folder (arrival = file
    modification time, feed = file path), or from files that already carry those columns."""
    if source.startswith("socket://"):
        host, _, port = source.removeprefix("socket://").rpartition(":")
        lines = stream_socket(spark, host, int(port), with_time=True)
        return lines.select(instant_as_wall_clock(F.col("timestamp")).alias("received_at"),
                            F.lit(f"{host}:{port}").alias("feed"), "value")
    if fmt == "text":
        lines = stream_lines(spark, source, max_files_per_trigger)
        return lines.select(instant_as_wall_clock(F.col("_metadata.file_modification_time")).alias("received_at"),
                            F.col("_metadata.file_path").alias("feed"), "value")
    schema = spark.createDataFrame([], "received_at timestamp_ntz, feed string, value string").schema
    return stream_files(spark, source, schema, fmt, max_files_per_trigger)


def socket_alerts(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Alerts with display lines from feed lines received over TCP; start it with
    `.writeStream.trigger(processingTime="1 second")` for one-second batches."""
    lines = stream_socket(spark, host, port)
    return alerts_with_lines(A.parse_readings(lines))
