"""Streams driven from small files, several micro-batches, restarted on the same checkpoint."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tidewater.operators import alerts as A
from tidewater.streaming import alerts as SA
from tidewater.streaming import comments as SC
from tidewater.streaming import records as SR
from tidewater.streaming.completion import report_writer, results_at_end
from tidewater.streaming.runner import read_batches, run_available, stream_files, write_batch

FEED_SCHEMA = "received_at timestamp_ntz, feed string, value string"
LINES_SCHEMA = "line_id bigint, file_name string, arrived_at timestamp_ntz, value string"


def _stage(spark, folder, index, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{index:03d}")


def _feed_rows(start_hour, n):
    base = dt.datetime(2018, 3, 1, start_hour)
    rows = []
    for i in range(n):
        at = base + dt.timedelta(minutes=7 * i)
        rows.append((at, f"feed-0{i % 3}", f"{at:%Y-%m-%d %H:%M:%S},{i % 4},{140 + i},{340 + i},0,{55 + i},0,0"))
    rows.append((base, "feed-09", "bad,line"))
    return rows


def test_alert_job_restart_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="alerts-")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    _stage(spark, f"{root}/in", 0, _feed_rows(1, 20), FEED_SCHEMA)
    _stage(spark, f"{root}/in", 1, _feed_rows(5, 20), FEED_SCHEMA)

    def run():
        lines = stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
        run_available(SA.alert_writer(lines, f"{root}/out"), f"{root}/ck")

    run()
    _stage(spark, f"{root}/in", 2, _feed_rows(9, 20) + _feed_rows(9, 2), FEED_SCHEMA)
    run()
    run()
    got = sorted(tuple(r) for r in read_batches(spark, f"{root}/out/alerts").select("time", "station_id", "metric", "value").collect())
    every = spark.read.parquet(f"{root}/in/*")
    want = sorted(tuple(r) for r in A.threshold_alerts(A.parse_readings(every)).collect())
    assert got == want and len(want) > 20
    assert read_batches(spark, f"{root}/out/rejects").count() == 4
    assert read_batches(spark, f"{root}/out/alerts").select("batch_id").distinct().count() == 3


def test_replayed_batch_leaves_one_copy(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    batch = spark.createDataFrame(_feed_rows(1, 10), FEED_SCHEMA)
    alerts = SA.alerts_with_lines(A.parse_readings(batch))
    write_batch(alerts, f"{root}/out/alerts", 0)
    write_batch(alerts, f"{root}/out/alerts", 0)
    assert read_batches(spark, f"{root}/out/alerts").count() == alerts.count()


def test_repeated_lines_are_dropped_before_they_are_stored(spark):
    root = tempfile.mkdtemp(prefix="repeats-")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    at, text = dt.datetime(2018, 3, 1, 1), "2018-03-01 01:00:00,7,150,350,0,0,0,0"
    first = [(at, "feed-01", text), (at, "feed-01", text), (None, None, text)]
    later = [(at, "feed-02", text), (at + dt.timedelta(minutes=1), "feed-01", text)]
    for part, rows in enumerate([first, later, [], first + later]):
        _stage(spark, f"{root}/in", part, rows, FEED_SCHEMA)
    for _ in range(2):
        lines = stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
        run_available(SA.distinct_alert_writer(lines, f"{root}/alerts"), f"{root}/ck")
    stored = read_batches(spark, f"{root}/alerts").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in stored} == {0: 4, 1: 4}


def test_event_time_and_hourly_counts(spark):
    root = tempfile.mkdtemp(prefix="hours-")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    late = [(dt.datetime(2018, 3, 2, 9), "feed-01", "2018-03-01 02:10:00,5,200,0,0,0,0,0"),
            (dt.datetime(2018, 3, 2, 9), "feed-01", "2018/03/01 02:10:00,5,200,0,0,0,0,0")]
    _stage(spark, f"{root}/in", 0, _feed_rows(1, 20), FEED_SCHEMA)
    _stage(spark, f"{root}/in", 1, late, FEED_SCHEMA)
    lines = stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
    run_available(SA.event_time_count_writer(lines, f"{root}/counts"), f"{root}/ck1")
    totals = {(r.station_id, r.hour_start): r.alerts for r in SA.event_time_alert_totals(read_batches(spark, f"{root}/counts")).collect()}
    every = spark.read.parquet(f"{root}/in/*")
    alerts = A.threshold_alerts(A.parse_readings(every)).withColumn("h", A.event_hour(F.col("time")))
    want = {(r.station_id, r.h): r.n for r in alerts.filter(F.col("h").isNotNull()).groupBy("station_id", "h")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert totals == want and want[(5, dt.datetime(2018, 3, 1, 2))] >= 1


def test_month_counts_per_delivery(spark):
    root = tempfile.mkdtemp(prefix="months-")
    t0, t1 = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)
    _stage(spark, f"{root}/in", 0, [(1, "f1", t0, "a b\r"), (2, "f1", t0, "a\r")], LINES_SCHEMA)
    _stage(spark, f"{root}/in", 1, [(3, "f2", t1, "a c")], LINES_SCHEMA)
    schema = spark.createDataFrame([], LINES_SCHEMA).schema

    def run():
        lines = stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
        run_available(SC.month_count_writer(lines, f"{root}/counts", f"{root}/monthcount"), f"{root}/ck")

    run()
    _stage(spark, f"{root}/in", 2, [(4, "f1", t1, "a")], LINES_SCHEMA)
    run()
    got = {(r.file_name, r.arrived_at, r.token): r.n for r in SC.delivery_totals(read_batches(spark, f"{root}/counts")).collect()}
    assert got == {("f1", t0, "a"): 2, ("f1", t0, "b"): 1, ("f2", t1, "a"): 1, ("f2", t1, "c"): 1, ("f1", t1, "a"): 1}
    docs = sorted(r.value for r in spark.read.text(f"{root}/monthcount").collect())
    assert docs == sorted(['{"a":"2"}', '{"b":"1"}', '{"a":"1"}', '{"c":"1"}', '{"a":"1"}'])


def test_running_totals_and_archive(spark):
    root = tempfile.mkdtemp(prefix="totals-")
    t0 = dt.datetime(2018, 1, 1)
    _stage(spark, f"{root}/in", 0, [(1, "f1", t0, "2018-01\r"), (2, "f1", t0, "  "), (3, "f1", t0, "")], LINES_SCHEMA)
    _stage(spark, f"{root}/in", 1, [(4, "f1", t0 + dt.timedelta(days=1), "2018-01"), (5, "f2", t0, "x\ty ")], LINES_SCHEMA)
    schema = spark.createDataFrame([], LINES_SCHEMA).schema
    lines = stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
    run_available(SC.totals_writer(lines, f"{root}/totals"), f"{root}/ck1")
    got = {r.token: r.n for r in SC.latest_totals(read_batches(spark, f"{root}/totals")).collect()}
    assert got == {"2018-01": 2, "": 1, "x\ty": 1}
    lines = stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
    run_available(SC.archive_writer(lines, f"{root}/archive", 2), f"{root}/ck2")
    archived = sorted(r.value for r in spark.read.text(f"{root}/archive").collect())
    assert archived == sorted(["2018-01", "  ", "", "2018-01", "x\ty "])
    files = spark.read.text(f"{root}/archive").select("value", F.col("_metadata.file_path").alias("f"))
    staged = spark.read.parquet(f"{root}/in/*").select(SC.delivery_id().alias("d"), F.regexp_replace("value", "\\r$", "").alias("value"))
    per_delivery = (files.join(staged, "value").groupBy("d").agg(F.count_distinct("f").alias("files")).collect())
    assert all(r.files <= 2 for r in per_delivery)


def test_upsert_stream_and_bursts(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    schema_text = "request_id bigint, received_at timestamp_ntz, node string, path string, body string"
    t = dt.datetime(2018, 1, 1)
    first = [(1, t, "n1", "/process", '{"key": "a", "value": {"v": "1"}}'),
             (2, t + dt.timedelta(seconds=3), "n1", "/batchProcess", '{"a": {"v": "2"}, "b": {}}')]
    second = [(3, t + dt.timedelta(seconds=20), "n1", "/process", '{"key": "b", "value": {"v": "3"}}'),
              (4, t + dt.timedelta(seconds=21), "n2", "/process", "not json")]
    _stage(spark, f"{root}/in", 0, first, schema_text)
    _stage(spark, f"{root}/in", 1, second, schema_text)
    schema = spark.createDataFrame([], schema_text).schema
    requests = stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
    run_available(SR.upsert_writer(requests, f"{root}/log", f"{root}/rejects"), f"{root}/ck")
    run_available(SR.upsert_writer(stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1),
                                   f"{root}/log", f"{root}/rejects"), f"{root}/ck")
    state = {r.key: (r.value, r.last_request_id) for r in SR.current_state(spark, f"{root}/log").collect()}
    assert state == {"a": ({"v": "2"}, 2), "b": ({"v": "3"}, 3)}
    snapshot = SR.compact(spark, f"{root}/log", f"{root}/compacted")
    assert snapshot.count() == 2
    third = [(5, t + dt.timedelta(seconds=40), "n1", "/process", '{"key": "a", "value": {"v": "4"}}')]
    _stage(spark, f"{root}/in", 2, third, schema_text)
    run_available(SR.upsert_writer(stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1),
                                   f"{root}/log", f"{root}/rejects"), f"{root}/ck")
    after = {r.key: (r.value, r.last_request_id, r.writes)
             for r in SR.current_state(spark, f"{root}/log", f"{root}/compacted").collect()}
    assert after == {"a": ({"v": "4"}, 5, 2), "b": ({"v": "3"}, 3, 1)}
    assert read_batches(spark, f"{root}/rejects").count() == 1
    times = stream_files(spark, f"{root}/in/part00[01]", schema, max_files_per_trigger=1)
    run_available(report_writer(times, f"{root}/bursts", SR.burst_results()), f"{root}/ck-times")
    final = sorted(tuple(r) for r in results_at_end(spark, f"{root}/bursts", SR.burst_results(), schema).collect())
    assert final == [("n1", t, t + dt.timedelta(seconds=3), 2), ("n1", t + dt.timedelta(seconds=20), t + dt.timedelta(seconds=20), 1),
                     ("n2", t + dt.timedelta(seconds=21), t + dt.timedelta(seconds=21), 1)]


def test_streams_are_complete_in_any_order_and_after_restart(spark, dataset):
    from tidewater.operators import ordered as O

    root = tempfile.mkdtemp(prefix="any-order-")
    tables = {name: spark.read.parquet(f"{dataset}/{name}.parquet") for name in ("sensor_lines", "put_requests")}
    for name, table in tables.items():
        for part, rows in enumerate(table.randomSplit([1.0] * 4, 7)):
            rows.coalesce(1).write.parquet(f"{root}/{name}/part{part}")
    jobs = {"alerts": ("sensor_lines", SA.distinct_alert_writer), "hours": ("sensor_lines", lambda lines, out: report_writer(lines, out, SA.HOURLY_COUNTS)),
            "bursts": ("put_requests", lambda requests, out: report_writer(requests, out, SR.burst_results()))}
    for job, (name, writer) in jobs.items():
        for parts in ("part[12]", "part*"):  # the second run restarts with two more files
            lines = stream_files(spark, f"{root}/{name}/{parts}", tables[name].schema, max_files_per_trigger=1)
            run_available(writer(lines, f"{root}/{job}"), f"{root}/ck-{job}")
    same = lambda got, want: sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    keep = ("received_at", "feed")
    distinct = tables["sensor_lines"].select(*keep, "value").distinct()
    alerts = A.threshold_alerts(A.parse_readings(distinct, keep=keep), keep=keep)
    assert same(SA.distinct_alerts(read_batches(spark, f"{root}/alerts")), alerts)
    received = A.threshold_alerts(A.parse_readings(tables["sensor_lines"], keep=keep), keep=keep)
    hours = received.selectExpr("cast(date_trunc('hour', received_at) as timestamp_ntz) as hour_start", "metric")
    assert same(results_at_end(spark, f"{root}/hours", SA.HOURLY_COUNTS, tables["sensor_lines"].schema), hours.groupBy("hour_start", "metric").count())
    assert same(results_at_end(spark, f"{root}/bursts", SR.burst_results(), tables["put_requests"].schema), O.sessions(tables["put_requests"], "node", "received_at"))


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from tidewater.operators import ordered as O
    from tidewater.operators import text as T

    rows = _feed_rows(1, 20) + _feed_rows(13, 5)
    frame = spark.createDataFrame(rows, FEED_SCHEMA)

    def run(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        root = tempfile.mkdtemp(prefix="zone-")
        schema = spark.createDataFrame([], FEED_SCHEMA).schema
        frame.coalesce(1).write.parquet(f"{root}/in/part000")
        run_available(report_writer(stream_files(spark, f"{root}/in/*", schema), f"{root}/hours", SA.HOURLY_COUNTS), f"{root}/ck")
        hours = sorted(tuple(r) for r in results_at_end(spark, f"{root}/hours", SA.HOURLY_COUNTS, schema).collect())
        event_hours = A.event_hour(F.lit("2018-03-11 02:30:00"))
        hours += [(spark.range(1).select(event_hours).first()[0], "event hour", 0)]
        bursts = sorted(tuple(r) for r in O.sessions(frame, "feed", "received_at", 300.0).collect())
        months = sorted(tuple(r) for r in T.month_counts(frame, "received_at").collect())
        return hours, bursts, months

    try:
        utc = run("UTC")
        shifted = run("America/New_York")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted
    assert all(h[0].minute == 0 for h in utc[0])
