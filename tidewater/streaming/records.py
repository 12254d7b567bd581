"""The record store kept current from a stream of write requests, and write bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.operators import records as R
from tidewater.operators.ordered import joined_sessions, sessions
from tidewater.streaming.completion import Results
from tidewater.streaming.runner import init_output, read_batches, write_batch

LOG_COLUMNS = ("request_id", "received_at", "node", "position", "key", "value")
LOG_SCHEMA = "request_id bigint, received_at timestamp_ntz, node string, position int, key string, value map<string,string>"
# A compaction writes whole groups of keys anew. More groups save work where few keys change.
KEY_GROUPS = 64


def upsert_writer(requests: DataFrame, log_root: str, rejects_root: str) -> DataStreamWriter:
    """Persist each batch's parsed writes to the write log and its rejected requests to
    quarantine, each batch in its own folder (replaced on replay, so nothing repeats)."""
    spark = requests.sparkSession
    empty = spark.createDataFrame([], requests.schema)
    init_output(spark, log_root, R.parse_writes(empty).select(*LOG_COLUMNS).schema)
    init_output(spark, rejects_root, R.write_rejects(empty).schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = R.with_write_entries(batch).persist()
        try:
            write_batch(R.writes_from_entries(parsed).select(*LOG_COLUMNS), log_root, batch_id)
            write_batch(parsed.filter(F.col("entries").isNull()).drop("entries"), rejects_root, batch_id)
        finally:
            parsed.unpersist()

    return requests.writeStream.foreachBatch(process)


def current_state(spark: SparkSession, log_root: str, snapshot: str | None = None) -> DataFrame:
    """Each key's last write: over the whole log, or over a compacted snapshot plus only the log
    batches written after it (older batch folders are pruned, not read)."""
    log = read_batches(spark, log_root)
    if snapshot:
        through = max(_versions(spark, snapshot).values(), default=-1)
        log = read_snapshot(spark, snapshot).unionByName(log.filter(F.col("batch_id") > through).select(*LOG_COLUMNS))
    else:
        log = log.select(*LOG_COLUMNS)
    return R.latest_records(log)


def compact(spark: SparkSession, log_root: str, snapshot: str) -> DataFrame:
    """Bring the snapshot, one write per key, up to the newest batch of the write log.

    Only log batches after the last compaction are read, and only key groups with new writes are
    written anew, into a folder of their own. A group's former rows stay, so readers and a
    compaction that failed halfway do no harm."""
    init_output(spark, f"{snapshot}/groups", spark.createDataFrame([], "key_group int").schema)
    versions = _versions(spark, snapshot)
    log = read_batches(spark, log_root).filter(F.col("batch_id") > max(versions.values(), default=-1))
    log = log.withColumn("key_group", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS)).cast("int"))
    changed = log.groupBy("key_group").agg(F.max("batch_id").alias("batch_id")).collect()
    if changed:
        through = max(row.batch_id for row in changed)
        former = _state_rows(spark, snapshot, {row.key_group: versions[row.key_group] for row in changed if row.key_group in versions})
        state = R.latest_records(former.unionByName(log.select(*LOG_COLUMNS, "key_group")), by=("key_group",))
        rows = state.select(F.col("last_request_id").alias("request_id"), F.col("last_at").alias("received_at"),
                            F.lit(None).cast("string").alias("node"), F.col("last_position").alias("position"),
                            "key", "value", "key_group")
        write_batch(rows.repartitionByRange("key_group", "key"), f"{snapshot}/state", through, partition_by=("key_group",))
        groups = spark.createDataFrame([(row.key_group,) for row in changed], "key_group int")
        write_batch(groups.coalesce(1), f"{snapshot}/groups", through)
    return read_snapshot(spark, snapshot)


def _versions(spark: SparkSession, snapshot: str) -> dict[int, int]:
    """The log batch up to which each key group was last written."""
    groups = read_batches(spark, f"{snapshot}/groups").groupBy("key_group").agg(F.max("batch_id").alias("batch_id"))
    return {row.key_group: row.batch_id for row in groups.collect()}


def _state_rows(spark: SparkSession, snapshot: str, versions: dict[int, int]) -> DataFrame:
    """The rows of the given key groups; folders of other groups and versions are not read."""
    if not versions:
        return spark.createDataFrame([], f"{LOG_SCHEMA}, key_group int")
    version = F.create_map(*[F.lit(x) for item in versions.items() for x in item])
    rows = spark.read.schema(f"{LOG_SCHEMA}, batch_id int, key_group int").parquet(f"{snapshot}/state")
    return rows.filter(F.col("batch_id") == version[F.col("key_group")]).drop("batch_id")


def read_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    return _state_rows(spark, snapshot, _versions(spark, snapshot)).select(*LOG_COLUMNS)


def burst_results(gap_seconds: float = 4.0) -> Results:
    """Bursts of requests per node: a burst closes when the stream has passed it by more than the gap."""
    gap = timedelta(seconds=gap_seconds)
    return Results(
        keys=("node", "burst_start"), values=("burst_end", "requests"), start="burst_start", end="burst_end",
        clock="received_at", wait=gap, reach=gap,
        summarise=lambda batch: sessions(batch, "node", "received_at", gap_seconds),
        combine=lambda bursts: joined_sessions(bursts, "node", gap_seconds))
