"""Episodes, opinions, key repairs, attribute changes and exported-store lookups against plain
Python statements of their rules."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewater.operators import joins as J
from tidewater.operators import records as R
from tidewater.operators.alerts import DEFAULT_LIMITS, EVENT_TIME_PATTERN
from tidewater.plans import comments, persons, records, sensor, streams
from tidewater.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pollution_episodes(spark, dataset):
    measured = defaultdict(dict)
    for r in sensor.readings(spark, dataset).filter(F.col("time").rlike(EVENT_TIME_PATTERN)).collect():
        try:
            at = dt.datetime.strptime(r.time, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        for metric, column, _ in DEFAULT_LIMITS if r.station_id else ():
            times = measured[r.station_id, metric]
            times[at] = max(r[column], times.get(at, r[column]))
    limits = {metric: limit for metric, _, limit in DEFAULT_LIMITS}
    want = []
    for (station, metric), times in measured.items():
        run = []
        for at, value in [*sorted(times.items()), (None, None)]:
            if at and value >= limits[metric]:
                run.append((at, value))
            elif run:
                want.append((station, metric, run[0][0], run[-1][0], len(run), max(v for _, v in run)))
                run = []
    assert want and _rows(sensor.pollution_episodes(spark, dataset)) == sorted(want, key=repr)


def test_episodes_cross_days_and_read_the_feed_once(spark, tmp_path):
    # Made-up feed lines for the test; PM2.5 alerts from 150 on.
    def line(time, pm2_5, station=7):
        return f"{time},{station},{pm2_5},0,0,0,0,0"

    lines = [line("2018-01-01 22:00:00", 149), line("2018-01-01 23:00:00", 150), line("2018-01-02 12:00:00", 180),
             line("2018-01-05 01:00:00", 160), line("2018-01-05 01:00:00", 20), line("2018-01-05 01:00:00", 160),
             line("2018-01-06 01:00:00", 10), line("2018-01-07 01:00:00", 151), line("2018-01-07 02:00:00", -5),
             line("2018-01-07 03:00:00", 152), line("2018-01-07 04:00:00", 900, 0), line("2018-02-30 00:00:00", 900),
             line("", 900), line("2018-01-07 05:00:00", "x"), "", None]
    spark.createDataFrame([(v,) for v in lines], "value string").write.parquet(f"{tmp_path}/sensor_lines.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        episodes = sensor.pollution_episodes(spark, str(tmp_path))
        got = sorted((r.station_id, r.metric, str(r.started_at), str(r.ended_at), r.measurements, r.peak) for r in episodes.collect())
        plan = episodes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == [(7, "PM2.5", "2018-01-01 23:00:00", "2018-01-05 01:00:00", 3, 180),
                   (7, "PM2.5", "2018-01-07 01:00:00", "2018-01-07 01:00:00", 1, 151),
                   (7, "PM2.5", "2018-01-07 03:00:00", "2018-01-07 03:00:00", 1, 152)]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_product_opinions(spark, dataset):
    polarity = {r.word: r.polarity for r in read_table(spark, dataset, "adjectives").collect()}
    texts = read_table(spark, dataset, "comment_texts").collect()
    found = defaultdict(Counter)
    for r in texts:
        for char in "\t\n\r\f":
            r = r if r.content is None else type(r)(**{**r.asDict(), "content": r.content.replace(char, " ")})
        found[r.product_id].update(w for w in (r.content or "").split(" ") if w in polarity)
    got = {r.product_id: r for r in comments.product_opinions(spark, dataset).collect()}
    assert set(got) == set(found)
    for product, words in found.items():
        scores = [r.score for r in texts if r.product_id == product and r.score is not None]
        row = got[product]
        assert row.comments == sum(r.product_id == product for r in texts)
        assert row.mean_score is None if not scores else abs(row.mean_score - sum(scores) / len(scores)) < 1e-9
        for side, count, best in (("pos", row.positive, row.praise), ("neg", row.negative, row.complaint)):
            own = {w: n for w, n in words.items() if polarity[w] == side}
            assert count == sum(own.values())
            assert best == min(own, key=lambda w: (-own[w], w.encode()), default=None)


def test_order_key_repairs(spark, dataset):
    def plain(key):
        key = key.strip(" \t")
        return key.lstrip("0") or key[:1]

    keys = {r.key for r in persons.persons(spark, dataset).collect()}
    meant = defaultdict(set)
    for key in keys:
        meant[plain(key)].add(key)
    want = [(r.line_id, r.key, sorted(meant[plain(r.key)], key=str.encode))
            for r in persons.orders(spark, dataset, keep=("line_id",)).collect()
            if r.key not in keys and plain(r.key) and meant.get(plain(r.key))]
    assert want and _rows(persons.order_key_repairs(spark, dataset)) == sorted(want, key=repr)
    odd = spark.createDataFrame([("000",), (" 007\t",), ("0x",), (" ",), ("",)], "key string")
    assert [r[0] for r in odd.select(J.plain_key(F.col("key"))).collect()] == ["0", "7", "x", "", ""]


def test_attribute_changes_and_size(spark, dataset):
    log = sorted(records.record_writes(spark, dataset).collect(), key=lambda r: (r.received_at, r.request_id, r.position))
    state, want, size, by_day = {}, [], 0, {}
    for r in log:
        old = state.get(r.key, {})
        for name in {**old, **r.value}:
            change = "added" if name not in old else "removed" if name not in r.value else "changed"
            if change != "changed" or old[name] != r.value[name]:
                want.append((r.request_id, r.position, r.key, name, change, old.get(name), r.value.get(name)))
        state[r.key] = r.value
        size += len(r.value) - len(old)
        by_day[r.received_at.date()] = size
    assert _rows(records.record_attribute_changes(spark, dataset)) == sorted(want, key=repr)
    assert dict(map(tuple, records.record_attribute_size_by_day(spark, dataset).collect())) == by_day


def test_exported_lookups_equal_lookups_in_the_store(spark, dataset):
    answers = records.record_export_lookup_job(spark, dataset, max_rows_per_file=20)
    assert _rows(answers.drop("file")) == _rows(records.record_lookup_job(spark, dataset))
    files = {(r.key, r.file) for r in answers.collect() if r.found}
    assert len(files) == len({key for key, _ in files}) and len({file for _, file in files}) > 1
    assert answers.filter("found <> (file is not null)").isEmpty()


def test_charts_of_stored_counts(spark, dataset):
    def chart(counts):
        return {r[0]: r[1] for r in counts.collect() if not r[0].endswith("_id")}

    for job, counts in ((streams.comment_month_chart_job, comments.month_label_counts),
                        (comments.comment_adjective_chart_job, comments.vocabulary_counts)):
        row, = job(spark, dataset).collect()
        assert row.labels == sorted(row.labels, key=str.encode)
        assert dict(zip(row.labels, row.counts)) == chart(counts(spark, dataset))


def test_lookups_of_a_hot_key_are_split(spark):
    keys = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"))
    writes = keys.select(F.col("id").alias("request_id"), F.lit(dt.datetime(2018, 1, 1)).cast("timestamp_ntz").alias("received_at"),
                         F.lit("n").alias("node"), F.lit(0).alias("position"), "key", F.create_map(F.lit("a"), F.lit("b")).alias("value"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        answers = R.lookup(keys.repartition(8), R.latest_records(writes))
        assert len(answers.filter("found").collect()) == 40_000
        found = answers.filter("found")
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
