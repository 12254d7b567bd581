"""Results reported as soon as the stream has passed them, and again only if later rows change them.

A result, such as an hour's count or a burst of requests, is complete once the newest time seen lies
far enough past its end. Rows may still arrive late, so no result is ever dropped: all are kept by
month, and a micro-batch reads and rewrites only the months that its rows can change, and those with
results still open. Each batch writes its own folders, from what earlier batches left. So a batch that
is replayed after a failure replaces what it wrote, and reports nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.streaming.runner import init_output, read_batches, write_batch

_INDEX = "month date, first timestamp_ntz, last timestamp_ntz, open boolean, newest timestamp_ntz"


class Results(NamedTuple):
    """What a stream of rows with the column `clock` is summed up to.

    `summarise` gives the results of a batch, with the columns `keys` and `values`; `combine` joins
    results of several batches into the same columns. `start` and `end` name the columns with a
    result's first and last time. It is complete when the stream has passed its end by more than
    `wait`, and rows further than `reach` from it leave it as it is.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    start: str
    end: str
    clock: str
    wait: timedelta
    reach: timedelta
    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def _months(spark: SparkSession, root: str, before: int | None = None) -> dict:
    """The newest entry of each month that batches earlier than `before` wrote; under None, the newest
    time seen. Days are few, whatever the number of rows."""
    entries = read_batches(spark, f"{root}/months")
    if before is not None:
        entries = entries.filter(F.col("batch_id") < before)
    entry = F.struct("batch_id", "first", "last", "open")
    rows = entries.groupBy("month").agg(F.max_by(entry, "batch_id").alias("entry"), F.max("newest").alias("newest")).collect()
    return {r.month: r.newest if r.month is None else r.entry for r in rows}


def _kept(spark: SparkSession, root: str, schema, months: dict) -> DataFrame:
    """The newest rows of the given months; other months and older versions are not read."""
    filled = {month: entry for month, entry in months.items() if entry.first is not None}
    if not filled:
        return spark.createDataFrame([], schema)
    version = F.create_map(*[F.lit(x) for month, entry in filled.items() for x in (month, entry.batch_id)])
    rows = spark.read.schema(f"{schema.toDDL()}, batch_id int, month date").parquet(f"{root}/results")
    return rows.filter(F.col("batch_id") == version[F.col("month")]).select(*schema.fieldNames())


def _state_schema(stream_schema, results: Results, spark: SparkSession):
    rows = results.summarise(spark.createDataFrame([], stream_schema)).select(*results.keys, *results.values)
    return rows.withColumn("reported", F.when(F.lit(False), F.struct(*results.values))).schema


def report_writer(rows: DataFrame, root: str, results: Results) -> DataStreamWriter:
    """Keep the results of a stream under `root`, and report them to `root/reports`: columns keys,
    values and `withdrawn`, true for an earlier report that later rows joined to another one."""
    spark, keys, values = rows.sparkSession, list(results.keys), list(results.values)
    schema = _state_schema(rows.schema, results, spark)
    init_output(spark, f"{root}/months", spark.createDataFrame([], _INDEX).schema)
    reports = spark.createDataFrame([], schema).select(*keys, *values, F.lit(False).alias("withdrawn"))
    init_output(spark, f"{root}/reports", reports.schema)
    month = F.trunc(results.start, "month").alias("month")
    span = [F.min(results.start).alias("first"), F.max(results.end).alias("last")]

    def process(batch: DataFrame, batch_id: int) -> None:
        known = _months(spark, root, before=batch_id)
        times = [t for t in (known.pop(None, None), batch.agg(F.max(results.clock)).first()[0]) if t is not None]
        newest = max(times, default=None)
        new = results.summarise(batch).select(*keys, *values).persist()
        spans = new.groupBy(month).agg(*span).collect()
        written = {s.month for s in spans}
        near = lambda entry: entry.first is not None and any(
            entry.first - results.reach <= s.last and s.first <= entry.last + results.reach for s in spans)
        touched = {d: entry for d, entry in known.items() if d in written or entry.open or near(entry)}

        old = _kept(spark, root, schema, touched)
        merged = results.combine(old.select(*keys, *values).unionByName(new)).select(*keys, *values, F.lit(True).alias("_here"))
        earlier = old.filter("reported is not null").select(*keys, "reported")
        complete = F.timestamp_diff("MICROSECOND", F.col(results.end), F.lit(newest).cast("timestamp_ntz")) > results.wait / timedelta(microseconds=1)
        both = (merged.join(earlier, keys, "full_outer").withColumn("withdrawn", F.col("_here").isNull())
                .withColumn("_complete", ~F.col("withdrawn") & complete).persist())
        changed = ~F.struct(*values).eqNullSafe(F.col("reported"))
        try:
            write_batch(both.filter(F.col("withdrawn") | (F.col("_complete") & changed)).select(*reports.columns), f"{root}/reports", batch_id)
            kept = both.filter(~F.col("withdrawn"))
            reported = F.when(F.col("_complete"), F.struct(*values)).otherwise(F.col("reported")).alias("reported")
            # One file for each month: its results are bounded by its length, not by the number of rows.
            by_day = kept.select(*keys, *values, reported, month).repartition("month")
            write_batch(by_day, f"{root}/results", batch_id, partition_by=("month",))
            written = {r.month: r for r in kept.groupBy(month).agg(*span, F.max(~F.col("_complete")).alias("open")).collect()}
            emptied = [Row(month=d, first=None, last=None, open=False, newest=None) for d in touched if d not in written]
            entries = [Row(month=d, first=r.first, last=r.last, open=r.open, newest=None) for d, r in written.items()]
            clock = Row(month=None, first=None, last=None, open=None, newest=newest)
            write_batch(spark.createDataFrame([*map(tuple, [*entries, *emptied, clock])], _INDEX).coalesce(1), f"{root}/months", batch_id)
        finally:
            both.unpersist()
            new.unpersist()

    return rows.writeStream.foreachBatch(process)


def reported(spark: SparkSession, root: str, results: Results) -> DataFrame:
    """What has been reported so far: the newest report of each result, less the withdrawn ones, with
    the batch that reported it."""
    rest = F.struct("batch_id", "withdrawn", *results.values)
    newest = read_batches(spark, f"{root}/reports").groupBy(*results.keys).agg(F.max_by(rest, "batch_id").alias("r"))
    return newest.filter("not r.withdrawn").select(*results.keys, *[f"r.{v}" for v in results.values], "r.batch_id")


def results_at_end(spark: SparkSession, root: str, results: Results, stream_schema) -> DataFrame:
    """All results once no more rows come: those reported, and those that were still open."""
    months = {d: entry for d, entry in _months(spark, root).items() if d is not None}
    return _kept(spark, root, _state_schema(stream_schema, results, spark), months).select(*results.keys, *results.values)


def open_results(spark: SparkSession, root: str, results: Results, stream_schema) -> DataFrame:
    """Results not reported yet, or changed since."""
    months = {d: entry for d, entry in _months(spark, root).items() if d is not None and entry.open}
    kept = _kept(spark, root, _state_schema(stream_schema, results, spark), months)
    return kept.filter(~F.struct(*results.values).eqNullSafe(F.col("reported"))).select(*results.keys, *results.values)
