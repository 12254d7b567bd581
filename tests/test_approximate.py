"""Approximate queries checked against exact answers within their stated error."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewater.operators import text as T
from tidewater.plans import comments as C
from tidewater.plans import sensor as S


def test_pollutant_quantile_ranks(spark, sf001):
    readings = S.readings(spark, sf001).collect()
    values = defaultdict(list)
    for r in readings:
        for metric, column in [("PM2.5", "pm2_5"), ("PM10", "pm10"), ("SO2", "so2"), ("CO", "co"),
                               ("NO2", "no2"), ("O3", "o3")]:
            values[(r.station_id, metric)].append(getattr(r, column))
    rows = S.approx_pollutant_quantiles(spark, sf001).collect()
    assert len(rows) == len(values)
    for row in rows:
        vs = sorted(values[(row.station_id, row.metric)])
        n = len(vs)
        assert row.readings == n
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, "quantile must be an observed value"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_words_estimates(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/comment_texts.parquet")
    exact = {r.product_id: r.d for r in T.explode_words(texts, "content", keep=("product_id",))
             .groupBy("product_id").agg(F.count_distinct("word").alias("d")).collect()}
    got = {r.product_id: r.distinct_words for r in C.approx_distinct_words_by_product(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = sorted(abs(got[p] - exact[p]) / exact[p] for p in exact)
    assert errors[-1] <= 0.10
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_top_words(spark, sf001):
    counts = Counter(r.word for r in T.explode_words(spark.read.parquet(f"{sf001}/comment_texts.parquet"), "content").collect())
    total = sum(counts.values())
    k = 100
    ck = sorted(counts.values(), reverse=True)[k - 1]
    got = {r.word: r.n for r in C.approx_top_words(spark, sf001).collect()}
    assert len(got) <= k
    for word, n in got.items():
        assert abs(n - counts[word]) <= 0.001 * total
        assert counts[word] >= ck - 0.002 * total
    for word, n in counts.items():
        if n > ck + 0.002 * total:
            assert word in got


def test_reading_arrival_delay(spark, sf001):
    import datetime as dt
    import re

    rows = S.readings(spark, sf001, keep=("received_at", "feed")).collect()
    delays = defaultdict(list)
    for r in rows:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", r.time):
            try:
                event = dt.datetime.strptime(r.time, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            delays[r.feed].append((r.received_at - event).total_seconds())
    got = {r.feed: r for r in S.reading_arrival_delay(spark, sf001).collect()}
    assert set(got) == set(delays)
    for feed, values in delays.items():
        row = got[feed]
        values.sort()
        assert row.readings == len(values)
        assert abs(row.mean_delay_s - sum(values) / len(values)) < 1e-6
        assert abs(row.max_delay_s - values[-1]) < 1e-6
        assert row.over_one_hour == sum(1 for v in values if v > 3600)
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - row.p99_delay_s) < 1e-6]
        assert ranks and min(abs(k - 0.99 * len(values)) for k in ranks) <= 0.01 * len(values) + 1
