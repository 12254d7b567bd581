"""Results of a stream are reported when complete, and again only if later rows change them."""

import datetime as dt
import random

from tidewater.operators.ordered import sessions
from tidewater.streaming import records as SR
from tidewater.streaming.completion import report_writer, reported, results_at_end
from tidewater.streaming.runner import read_batches, run_available, stream_files

SCHEMA = "request_id bigint, received_at timestamp_ntz, node string, path string, body string"
MIDNIGHT = dt.datetime(2018, 1, 2)


def request(seconds, node="n1"):
    return (0, MIDNIGHT + dt.timedelta(seconds=seconds), node, "/process", "")


def stream(spark, root, batches):
    """Runs the stream over one file for each batch, restarted after the third."""
    schema = spark.createDataFrame([], SCHEMA).schema
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/in/part{number:03d}")
        if number in (2, len(batches) - 1):
            requests = stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
            run_available(report_writer(requests, f"{root}/out", SR.burst_results()), f"{root}/checkpoint")
    return read_batches(spark, f"{root}/out/reports").collect()


def test_a_burst_is_reported_when_it_closes_and_when_it_changes(spark, tmp_path):
    batches = [
        ([request(-10), request(-8), request(-8)], []),  # may still go on
        ([request(-4)], []),  # four seconds are no gap
        ([request(1), request(20, "n2")], [("n1", -10, -4, 4), ("n1", 1, 1, 1)]),
        ([request(21, "n2")], []),  # nothing is reported twice
        ([request(-1)], [("n1", -10, 1, 6), ("n1", 1)]),  # a late row joins two bursts over midnight into one
        ([request(90_000)], [("n2", 20, 21, 2)]),
        ([request(50_000)], [("n1", 50_000, 50_000, 1)])]  # late, and nothing else changes
    found = [[] for _ in batches]
    for r in stream(spark, str(tmp_path), [rows for rows, _ in batches]):
        start, end = ((t - MIDNIGHT).total_seconds() for t in (r.burst_start, r.burst_end or MIDNIGHT))
        found[r.batch_id].append((r.node, start) if r.withdrawn else (r.node, start, end, r.requests))
    assert list(map(sorted, found)) == [sorted(reports) for _, reports in batches]


def test_any_order_gives_the_bursts_of_the_whole_table(spark, tmp_path):
    choose, root = random.Random(3), str(tmp_path)
    rows = [request(choose.randrange(0, 200_000, 1000) + choose.randrange(12), f"n{choose.randrange(3)}") for _ in range(900)]
    reports = stream(spark, root, [rows[k:k + 300] for k in range(0, 900, 300)])
    bursts, schema = SR.burst_results(), spark.createDataFrame([], SCHEMA).schema
    expected = sorted(map(tuple, sessions(spark.createDataFrame(rows, SCHEMA), "node", "received_at").collect()))
    assert sorted(map(tuple, results_at_end(spark, f"{root}/out", bursts, schema).collect())) == expected
    newest = max(r[1] for r in rows)
    closed = [b for b in expected if newest - b[2] > dt.timedelta(seconds=4)]
    assert sorted(tuple(r)[:4] for r in reported(spark, f"{root}/out", bursts).collect()) == closed
    # No report repeats the one before it.
    last = {}
    for r in sorted(reports, key=lambda r: r.batch_id):
        told = (r.burst_end, r.requests, r.withdrawn)
        assert last.get((r.node, r.burst_start)) != told
        last[r.node, r.burst_start] = told
