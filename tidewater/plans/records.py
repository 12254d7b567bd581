"""Queries over the record store's request logs: `put_requests` (posted writes) and
`get_requests` (lookups)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import ordered as O
from tidewater.operators import records as R
from tidewater.plans.jobs import DEFAULT_MAX_ROWS_PER_FILE, record_store_flush
from tidewater.session import run_folder
from tidewater.sources.records import lookup_exported
from tidewater.sources.tables import read_table

DEFAULT_CUT = "2018-07-01 00:00:00"
DEFAULT_KEY = "100"
DEFAULT_CONDITIONS = {"tier": "gold"}
DEFAULT_ATTRIBUTES = ["tier", "city"]
BURST_GAP_SECONDS = 4.0


def put_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posted write requests (request_id, received_at, node, path, body)."""
    return read_table(spark, data_dir, "put_requests")


def writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The write log parsed from all posted requests."""
    return R.parse_writes(put_requests(spark, data_dir))


def state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's last write over the whole write log."""
    return R.latest_records(writes(spark, data_dir))


def record_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat write log of all valid request bodies, with request and position."""
    return writes(spark, data_dir).select("request_id", "position", "received_at", "node", "key", "value")


def put_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write requests whose body is not valid for their path, as stored."""
    return R.write_rejects(put_requests(spark, data_dir)).select(
        "request_id", "received_at", "node", "path", "body")


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state: each key's last written map and which write it came from."""
    return state(spark, data_dir).select("key", "value", "last_request_id", "last_position")


def merge_records(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Bulk upsert of the writes from the cut time on into the state built before it."""
    return R.merge_at(writes(spark, data_dir), cut)


def get_record(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """The current map of one key, or no row."""
    return R.get_record(state(spark, data_dir), key)


def count_matching(spark: SparkSession, data_dir: str, conditions: dict | None = None) -> DataFrame:
    """Number of current records whose attributes equal all given values."""
    return R.count_matching(state(spark, data_dir), DEFAULT_CONDITIONS if conditions is None else conditions)


def group_count(spark: SparkSession, data_dir: str, attributes: list | None = None) -> DataFrame:
    """Current records per combination of the chosen attributes' values."""
    return R.group_count(state(spark, data_dir), DEFAULT_ATTRIBUTES if attributes is None else attributes)


def record_write_bursts(spark: SparkSession, data_dir: str, gap_seconds: float = BURST_GAP_SECONDS) -> DataFrame:
    """Each node's write requests grouped into bursts separated by idle gaps."""
    return O.sessions(put_requests(spark, data_dir), "node", "received_at", gap_seconds).select(
        "node", "burst_start", "burst_end", "requests")


def flush_records_per_burst(spark: SparkSession, data_dir: str,
                            gap_seconds: float = BURST_GAP_SECONDS) -> DataFrame:
    """Per node burst, each key's last written map within the burst."""
    requests = put_requests(spark, data_dir)
    times = O.sessionize(requests.select("node", "received_at").distinct(), "node", "received_at", gap_seconds)
    burst_writes = R.parse_writes(requests.join(times, ["node", "received_at"]),
                                  keep=("request_id", "received_at", "node", "burst_start"))
    return R.latest_records(burst_writes, by=("node", "burst_start")).select(
        "node", "burst_start", "key", "value")


def record_versions_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: writes, first and last write time, and receiving nodes."""
    return R.versions_per_key(writes(spark, data_dir))


def answer_get_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup answered with its key's value at the moment the lookup arrived."""
    gets = read_table(spark, data_dir, "get_requests").select("request_id", "received_at", "key")
    answered = O.asof_last(gets, writes(spark, data_dir), "key", "received_at",
                           ["request_id", "position"], "value")
    return answered.select("request_id", "key", "found", "value")


def record_attribute_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current records carry each attribute name."""
    return R.attribute_frequency(state(spark, data_dir))


def approx_hot_record_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keys receiving at least the given share of all writes, with estimated write counts."""
    return R.hot_keys(writes(spark, data_dir), share)


def record_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup answered with its key's current value in the store."""
    gets = read_table(spark, data_dir, "get_requests").select("request_id", "key")
    return R.lookup(gets, state(spark, data_dir)).select("request_id", "key", "found", "value")


def record_store_flush_job(spark: SparkSession, data_dir: str,
                           max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> DataFrame:
    """Apply all writes and export the store as bounded JSON-lines files with an index and quarantine."""
    return record_store_flush(spark, put_requests(spark, data_dir), run_folder(spark, "record_store_flush_job"),
                              max_rows_per_file)


def record_export_lookup_job(spark: SparkSession, data_dir: str,
                             max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> DataFrame:
    """Each lookup answered from the exported store, reading only the files that hold its key."""
    run = run_folder(spark, "record_export_lookup_job")
    record_store_flush(spark, put_requests(spark, data_dir), run, max_rows_per_file)
    gets = read_table(spark, data_dir, "get_requests").select("request_id", "key")
    return lookup_exported(gets, run)


def record_attribute_size_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day with writes, the number of attributes the whole store holds at the end of the day."""
    return R.attribute_size_by_day(writes(spark, data_dir))


def record_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute that a write added, changed or removed."""
    return R.attribute_changes(writes(spark, data_dir))


def record_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of the store: every write of every key with the interval it was current."""
    return R.key_history(writes(spark, data_dir))


def record_store_size_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day with writes: writes, keys first written that day, and live keys at the day's end."""
    return R.store_size_by_day(writes(spark, data_dir))
