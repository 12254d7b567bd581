"""Air-quality feed: parse readings, quarantine bad lines, raise threshold alerts.

A feed line is `time,station_id,pm2_5,pm10,so2,co,no2,o3`. Every line is one reading; lines
with fewer than eight comma-separated fields or a bad integer in fields 2 to 8 are rejected
with a reason. All operators here are narrow (no shuffle) and work on streams unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import strict_int
from tidewater.functions.times import wall_clock_hour

# The integer fields of a reading, in feed order after the time text.
READING_FIELDS = ("station_id", "pm2_5", "pm10", "so2", "co", "no2", "o3")

# Alert limits, tested in this order; a value at or over its limit alerts.
# (metric label, reading column, inclusive limit)
DEFAULT_LIMITS = (
    ("PM2.5", "pm2_5", 150),
    ("PM10", "pm10", 350),
    ("SO2", "so2", 800),
    ("CO", "co", 60),
    ("NO2", "no2", 1200),
    ("O3", "o3", 400),
)

# Readings from this station id never alert (a placeholder id in the feed).
SENTINEL_STATION = 0

# Event time of a reading: its time text in exactly this form.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"


def with_parsed_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add `time`, the seven integer fields and `reason` (NULL when the line parses).

    The fields are computed once in one projection; `reason` refers to them by name."""
    parts = F.split(F.col(value), ",")
    ints = [strict_int(F.get(parts, i + 1)).alias(name) for i, name in enumerate(READING_FIELDS)]
    parsed = lines.select("*", F.size(parts).alias("_fields"), F.get(parts, 0).alias("time"), *ints)
    any_bad = F.lit(False)
    for name in READING_FIELDS:
        any_bad = any_bad | F.col(name).isNull()
    reason = (F.when(F.col(value).isNull() | (F.col("_fields") < 8), F.lit(TOO_FEW_FIELDS))
              .when(any_bad, F.lit(BAD_INTEGER)))
    return parsed.withColumn("reason", reason).drop("_fields")


def _rows_where(condition, *columns: str):
    """One-row array of `columns` where `condition` holds, else NULL; `inline` of it keeps or
    drops the row. Unlike a filter, it is not pushed below the parse and re-evaluated there."""
    return F.inline(F.when(condition, F.array(F.struct(*columns))))


def parse_readings(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of the lines that parse: `keep` columns, time and the seven integers."""
    parsed = with_parsed_fields(lines, value)
    return parsed.select(_rows_where(F.col("reason").isNull(), *keep, "time", *READING_FIELDS))


def reading_rejects(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that do not parse, as stored, with `reason` (too_few_fields or bad_integer)."""
    parsed = with_parsed_fields(lines, value)
    return parsed.select(_rows_where(F.col("reason").isNotNull(), *keep, value, "reason"))


def drop_sentinel(readings: DataFrame, sentinel: int = SENTINEL_STATION) -> DataFrame:
    return readings.filter(F.col("station_id") != sentinel)


def _limit_checks(limits) -> Column:
    return F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.col(column).alias("value"),
                 F.lit(limit).alias("limit"))
        for metric, column, limit in limits
    ])


def any_alert(limits=DEFAULT_LIMITS) -> Column:
    """True when a reading has at least one metric at or over its limit."""
    result = F.lit(False)
    for _, column, limit in limits:
        result = result | (F.col(column) >= limit)
    return result


def threshold_alerts(readings: DataFrame, limits=DEFAULT_LIMITS, keep: tuple[str, ...] = (),
                     sentinel: int = SENTINEL_STATION) -> DataFrame:
    """One row per reading and metric at or over its limit: keep columns, time, station_id,
    metric, value. A reading gives 0 to len(limits) rows, in limit order."""
    hits = F.filter(_limit_checks(limits), lambda c: c["value"] >= c["limit"])
    return (drop_sentinel(readings, sentinel)
            .select(*keep, "time", "station_id", F.inline(hits))
            .select(*keep, "time", "station_id", "metric", "value"))


def format_alerts(alerts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Display line `time | station_id | metric | value`."""
    return alerts.select(*keep, alert_line().alias("line"))


def alert_line() -> Column:
    return F.concat_ws(" | ", F.coalesce(F.col("time"), F.lit("null")),
                       F.col("station_id").cast("string"), F.col("metric"),
                       F.col("value").cast("string"))


def alert_counts_by_station(alerts: DataFrame) -> DataFrame:
    """Alerts per station and metric (partial aggregation before the shuffle)."""
    return alerts.groupBy("station_id", "metric").agg(F.count(F.lit(1)).alias("alerts"))


def station_exceedance_share(readings: DataFrame, limits=DEFAULT_LIMITS,
                             sentinel: int = SENTINEL_STATION) -> DataFrame:
    """Per station (not the sentinel): readings, readings with any alert, and their share."""
    return (drop_sentinel(readings, sentinel)
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(any_alert(limits), 1)).alias("alerted"))
            .withColumn("share", F.col("alerted") / F.col("readings")))


def peak_reading_per_station(readings: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    """Largest value of each metric per station, every station id included."""
    wide = readings.groupBy("station_id").agg(
        *[F.max(column).alias(column) for _, column, _ in limits])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.col(column).alias("peak"))
        for metric, column, _ in limits]))
    return wide.select("station_id", stacked)


def pollutant_quantiles(readings: DataFrame, limits=DEFAULT_LIMITS, accuracy: int = 10000) -> DataFrame:
    """Per station and metric: exact reading count and approximate p50 and p95.

    `percentile_approx` keeps a mergeable sketch per group, so a busy station is combined from
    per-partition partial sketches; its rank error is at most 1/accuracy of the count.
    """
    wide = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.percentile_approx(column, [0.5, 0.95], accuracy).alias(column) for _, column, _ in limits])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.get(F.col(column), 0).alias("p50"),
                 F.get(F.col(column), 1).alias("p95"))
        for metric, column, _ in limits]))
    return (wide.select("station_id", "readings", stacked)
            .select("station_id", "metric", "readings", "p50", "p95"))


def event_time(time_text: Column) -> Column:
    """A reading's event time, parsed from its time text; NULL when the text has another form
    or is not a real date and time."""
    return F.when(time_text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(time_text, F.lit(EVENT_TIME_FORMAT)))


def event_wall_clock(time_text: Column) -> Column:
    """A reading's event time as written (timestamp_ntz), NULL when unparseable."""
    return F.when(time_text.rlike(EVENT_TIME_PATTERN), time_text.try_cast("timestamp_ntz"))


def event_hour(time_text: Column) -> Column:
    """Start of the event hour of a reading's time text (timestamp_ntz), NULL when unparseable."""
    return wall_clock_hour(event_wall_clock(time_text))


def pollution_episodes(readings: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    """Per station and metric, maximal runs of measurements at or over the limit, by event time.

    Readings of one station and time are one measurement with the highest values. Measurements of
    an episode have in common how many measurements under the limit came before them. These are
    counted within the day, and for earlier days in one row per station and day, so a busy station is
    spread over as many tasks as it has days.

    Only values at or over their limit are kept, which leaves little to send. Both counts read one
    exchange of measurements, as both filter on the day and count by `at`: Spark shares an exchange
    only between plans with equal filters and columns."""
    metrics = [column for _, column, _ in limits]
    over = [F.when(F.col(column) >= limit, F.col(column)).alias(column) for _, column, limit in limits]
    measured = (drop_sentinel(readings).select("station_id", event_wall_clock(F.col("time")).alias("at"), *over)
                .groupBy("station_id", "at").agg(*[F.max(m).alias(m) for m in metrics])
                .withColumn("_day", F.to_date("at")).filter(F.col("_day").isNotNull())
                .repartition("station_id", "_day"))
    every = F.count("at")
    days = measured.groupBy("station_id", "_day").agg(
        (F.count(F.coalesce(*metrics)) > 0).alias("_any"), *[(every - F.count(m)).alias(f"_calm_{m}") for m in metrics])
    earlier = Window.partitionBy("station_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = (days.select("station_id", "_day", "_any", *[F.sum(f"_calm_{m}").over(earlier).alias(f"_before_{m}") for m in metrics])
              .filter("_any").drop("_any"))
    day = Window.partitionBy("station_id", "_day").orderBy("at")
    counted = measured.select("*", *[(every.over(day) - F.count(m).over(day)).alias(f"_calm_{m}") for m in metrics])
    runs = F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.col(column).alias("value"),
                 (F.col(f"_calm_{column}") + F.coalesce(f"_before_{column}", F.lit(0))).alias("calm"))
        for metric, column, _ in limits])
    return (counted.filter(F.coalesce(*metrics).isNotNull()).join(before, ["station_id", "_day"])
            .select("station_id", "at", F.inline(F.filter(runs, lambda r: r["value"].isNotNull())))
            .groupBy("station_id", "metric", "calm")
            .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"),
                 F.count(F.lit(1)).alias("measurements"), F.max("value").alias("peak")).drop("calm"))
