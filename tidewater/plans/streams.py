"""Streaming queries run over a whole table as a bounded stream: the table's files are
streamed with `availableNow`, the job's sink is read back, and its final result returned.

Each run gets its own folder under the session's checkpoint root holding the checkpoint and
the outputs, so running a query again never mixes with an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import records as R
from tidewater.operators.series import collection_series
from tidewater.session import run_folder
from tidewater.sources.documents import read_collection
from tidewater.sources.tables import table_path, table_schema
from tidewater.sources.text import read_lines
from tidewater.streaming import alerts as SA
from tidewater.streaming import comments as SC
from tidewater.streaming import records as SR
from tidewater.streaming.completion import report_writer, results_at_end
from tidewater.streaming.runner import read_batches, run_available, stream_files


# Files taken per micro-batch: bounds a batch when a large backlog of files is waiting.
FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Stream a table's files, at most `max_files_per_trigger` per micro-batch."""
    return stream_files(spark, table_path(data_dir, name), table_schema(spark, data_dir, name),
                        max_files_per_trigger=max_files_per_trigger)


def air_quality_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed streamed through the alert job; returns all alerts with their display lines."""
    run = run_folder(spark, "air_quality_alert_job")
    lines = table_stream(spark, data_dir, "sensor_lines")
    run_available(SA.alert_writer(lines, f"{run}/out"), f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out/alerts").select("time", "station_id", "metric", "value", "line")


def stream_alerts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from the streamed feed with repeated deliveries dropped, however late they come."""
    run = run_folder(spark, "stream_alerts_dedup")
    run_available(SA.distinct_alert_writer(table_stream(spark, data_dir, "sensor_lines"), f"{run}/alerts"), f"{run}/checkpoint")
    return SA.distinct_alerts(read_batches(spark, f"{run}/alerts")).select(
        "received_at", "feed", "time", "station_id", "metric", "value")


def stream_hourly_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per arrival hour and pollutant from the streamed feed, reported as each hour completes."""
    run = run_folder(spark, "stream_hourly_alert_counts")
    lines = table_stream(spark, data_dir, "sensor_lines")
    run_available(report_writer(lines, run, SA.HOURLY_COUNTS), f"{run}/checkpoint")
    return results_at_end(spark, run, SA.HOURLY_COUNTS, lines.schema)


def stream_event_time_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per station and event-time hour from the streamed feed, late readings included."""
    run = run_folder(spark, "stream_event_time_alert_counts")
    lines = table_stream(spark, data_dir, "sensor_lines")
    run_available(SA.event_time_count_writer(lines, f"{run}/counts"), f"{run}/checkpoint")
    return SA.event_time_alert_totals(read_batches(spark, f"{run}/counts"))


def month_count_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines streamed per delivery; token counts per delivery, also stored as count documents."""
    run = run_folder(spark, "month_count_stream_job")
    lines = table_stream(spark, data_dir, "comment_lines")
    run_available(SC.month_count_writer(lines, f"{run}/counts", f"{run}/monthcount"), f"{run}/checkpoint")
    return SC.delivery_totals(read_batches(spark, f"{run}/counts"))


def comment_month_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month labels of streamed export files stored as count documents, and what was stored
    charted as one series of months."""
    run = run_folder(spark, "comment_month_chart_job")
    lines = table_stream(spark, data_dir, "comment_lines")
    run_available(SC.month_count_writer(lines, f"{run}/counts", f"{run}/monthcount"), f"{run}/checkpoint")
    return collection_series(read_collection(spark, f"{run}/monthcount"), "months")


def comment_archive_job(spark: SparkSession, data_dir: str, files_per_delivery: int = 1) -> DataFrame:
    """Export lines streamed into a text archive, each delivery in one file; returns the archived lines."""
    run = run_folder(spark, "comment_archive_job")
    lines = table_stream(spark, data_dir, "comment_lines")
    run_available(SC.archive_writer(lines, f"{run}/archive", files_per_delivery), f"{run}/checkpoint")
    return read_lines(spark, f"{run}/archive", line_end="\n").select("value")


def stream_month_counts_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token totals kept in checkpointed state over the streamed export lines."""
    run = run_folder(spark, "stream_month_counts_running")
    lines = table_stream(spark, data_dir, "comment_lines")
    run_available(SC.totals_writer(lines, f"{run}/totals"), f"{run}/checkpoint")
    return SC.latest_totals(read_batches(spark, f"{run}/totals"))


def preview_stream_batches(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first rows of each micro-batch of the streamed export lines, shown and kept."""
    run = run_folder(spark, "preview_stream_batches")
    lines = table_stream(spark, data_dir, "comment_lines")
    run_available(SC.recorded_preview_writer(lines, f"{run}/preview", rows), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/preview")


def record_upsert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store kept current from streamed write requests, then compacted; returns the state."""
    run = run_folder(spark, "record_upsert_stream_job")
    requests = table_stream(spark, data_dir, "put_requests")
    run_available(SR.upsert_writer(requests, f"{run}/log", f"{run}/rejects"), f"{run}/checkpoint")
    snapshot = SR.compact(spark, f"{run}/log", f"{run}/compacted")
    return R.latest_records(snapshot).select("key", "value", "last_request_id")


def stream_write_bursts(spark: SparkSession, data_dir: str, gap_seconds: float = 4.0) -> DataFrame:
    """Each node's write bursts from streamed write requests, reported as each burst closes."""
    run = run_folder(spark, "stream_write_bursts")
    requests, bursts = table_stream(spark, data_dir, "put_requests"), SR.burst_results(gap_seconds)
    run_available(report_writer(requests, run, bursts), f"{run}/checkpoint")
    return results_at_end(spark, run, bursts, requests.schema)
