"""Queries over the air-quality feed table `sensor_lines` (received_at, feed, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import alerts as A
from tidewater.sources.tables import read_table

FEED_COLUMNS = ("received_at", "feed")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw air-quality feed (received_at, feed, value)."""
    return read_table(spark, data_dir, "sensor_lines")


def readings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed readings; only the `keep` columns of the feed ride along, so the scan reads just
    what the query needs."""
    return A.parse_readings(feed_lines(spark, data_dir), keep=keep)


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings (received_at, feed, time and seven integers) of every feed line that parses."""
    return readings(spark, data_dir, keep=FEED_COLUMNS)


def reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that do not parse, as stored, with the reason: too_few_fields or bad_integer."""
    return A.reading_rejects(feed_lines(spark, data_dir), keep=FEED_COLUMNS)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per parsed reading and pollutant at or over its limit; station 0 never alerts."""
    return A.threshold_alerts(readings(spark, data_dir))


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts rendered as display lines: time, station, metric and value joined by " | "."""
    return A.format_alerts(threshold_alerts(spark, data_dir))


def alert_counts_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per station and pollutant."""
    return A.alert_counts_by_station(threshold_alerts(spark, data_dir))


def station_exceedance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: parsed readings, readings with any alert, and their share."""
    return A.station_exceedance_share(readings(spark, data_dir))


def peak_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest value of each pollutant per station, every station id included."""
    return A.peak_reading_per_station(readings(spark, data_dir))


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and pollutant: reading count and approximate median and 95th percentile."""
    return A.pollutant_quantiles(readings(spark, data_dir))


def feed_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: lines received, lines rejected for each reason, and the rejected share."""
    parsed = A.with_parsed_fields(feed_lines(spark, data_dir).select("feed", "value"))
    return parsed.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason") == A.TOO_FEW_FIELDS, 1)).alias("too_few_fields"),
        F.count(F.when(F.col("reason") == A.BAD_INTEGER, 1)).alias("bad_integer"),
    ).withColumn("rejected_share", (F.col("too_few_fields") + F.col("bad_integer")) / F.col("lines"))


def alert_counts_by_feed_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per feed, arrival hour and metric: shows which feed reports the exceedances."""
    alerts = A.threshold_alerts(readings(spark, data_dir, keep=FEED_COLUMNS), keep=FEED_COLUMNS)
    hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz")
    return alerts.groupBy("feed", hour.alias("hour_start"), "metric").agg(F.count(F.lit(1)).alias("alerts"))


def reading_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, how long after their event time readings arrive (seconds; negative when the
    sender's clock runs ahead): readings with a parseable time, mean, maximum, approximate p99,
    and readings more than an hour late. This is the input for choosing a stream's watermark."""
    parsed = readings(spark, data_dir, keep=FEED_COLUMNS)
    event = A.event_time(F.col("time"))
    delay = (F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(event)) / F.lit(1_000_000)
    timed = parsed.select("feed", delay.alias("delay")).filter(F.col("delay").isNotNull())
    return timed.groupBy("feed").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("delay").alias("mean_delay_s"),
        F.max("delay").alias("max_delay_s"), F.percentile_approx("delay", 0.99, 10000).alias("p99_delay_s"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("over_one_hour"))


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station (not the placeholder id 0) and event day: parsed readings, readings with at
    least one alert, and alert rows. Readings whose time text is not `yyyy-MM-dd HH:mm:ss` have
    no event day and are left out."""
    parsed = A.drop_sentinel(readings(spark, data_dir))
    day = F.to_date(A.event_time(F.col("time")))
    alerts_per_reading = F.lit(0)
    for _, column, limit in A.DEFAULT_LIMITS:
        alerts_per_reading = alerts_per_reading + (F.col(column) >= limit).cast("int")
    dated = parsed.select("station_id", day.alias("day"), alerts_per_reading.alias("_alerts"))
    return (dated.filter(F.col("day").isNotNull()).groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("_alerts") > 0, 1)).alias("alerted"),
                 F.sum("_alerts").cast("bigint").alias("alerts")))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive alerts of a station and pollutant joined into episodes with start, end and peak."""
    return A.pollution_episodes(readings(spark, data_dir))
