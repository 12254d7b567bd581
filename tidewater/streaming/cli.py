"""Run a streaming job on a folder of arriving files.

    python -m tidewater.streaming.cli JOB --input DIR --output DIR --checkpoint DIR
        [--format parquet] [--trigger "1 second" | --once] [--files-per-trigger N]

JOB is one of: alerts, alerts-dedup, hourly-alerts, event-time-alerts, month-counts, archive,
running-totals, upserts, bursts. The input files carry the columns of the matching table
(feed lines: received_at, feed, value; comment export lines: file_name, arrived_at, value;
write requests: request_id, received_at, node, path, body). With --format text, the comment
jobs read plain text export files instead (each arriving file is one delivery) and the alert jobs
read plain feed files. An alert job's --input may also be socket://HOST:PORT, a TCP feed whose
lines are stamped with their arrival time (run it with --trigger "1 second"). With --once the job processes what
is there and stops; otherwise it runs until stopped, restarting from the checkpoint.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidewater.streaming import alerts as SA
from tidewater.streaming import comments as SC
from tidewater.streaming import records as SR
from tidewater.streaming.completion import report_writer
from tidewater.streaming.runner import stream_files, stream_text_deliveries

SCHEMAS = {
    "feed": "received_at timestamp_ntz, feed string, value string",
    "lines": "line_id bigint, file_name string, product_id bigint, arrived_at timestamp_ntz, line_no int, value string",
    "requests": "request_id bigint, received_at timestamp_ntz, node string, path string, body string",
}


JOBS = {
    "alerts": ("feed", lambda s, out: SA.alert_writer(s, out)),
    "alerts-dedup": ("feed", lambda s, out: SA.distinct_alert_writer(s, out)),
    "hourly-alerts": ("feed", lambda s, out: report_writer(s, out, SA.HOURLY_COUNTS)),
    "event-time-alerts": ("feed", lambda s, out: SA.event_time_count_writer(s, out)),
    "month-counts": ("lines", lambda s, out: SC.month_count_writer(s, f"{out}/counts", f"{out}/monthcount")),
    "archive": ("lines", lambda s, out: SC.archive_writer(s, out)),
    "running-totals": ("lines", lambda s, out: SC.totals_writer(s, out)),
    "upserts": ("requests", lambda s, out: SR.upsert_writer(s, f"{out}/log", f"{out}/rejects")),
    "bursts": ("requests", lambda s, out: report_writer(s, out, SR.burst_results())),
}


def start(spark: SparkSession, job: str, input_dir: str, output: str, checkpoint: str,
          fmt: str = "parquet", trigger: str | None = None, once: bool = False,
          files_per_trigger: int | None = None):
    """Start one job; returns the running query."""
    table, build = JOBS[job]
    if table == "feed":
        lines = SA.feed_stream(spark, input_dir, fmt, files_per_trigger)
    elif table == "lines" and fmt == "text":
        lines = stream_text_deliveries(spark, input_dir, files_per_trigger)
    else:
        lines = stream_files(spark, input_dir, spark.createDataFrame([], SCHEMAS[table]).schema, fmt,
                             files_per_trigger)
    writer = build(lines, output).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def main(argv: list[str], spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater.streaming.cli")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--trigger", default=None)
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)
    own = spark is None
    if own:
        from tidewater.session import build_session
        spark = build_session(f"tidewater-{args.job}")
    query = start(spark, args.job, args.input, args.output, args.checkpoint, args.format,
                  args.trigger, args.once, args.files_per_trigger)
    query.awaitTermination()
    if own:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
