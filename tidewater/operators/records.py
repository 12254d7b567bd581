"""Schemaless keyed records: parse posted writes, reduce them to current state, query it.

A write request is a `/process` body `{"key": K, "value": {...}}` (one write, position 0) or a
`/batchProcess` body `{K: {...}, ...}` (one write per member, positions 0, 1, ... in member
order). K is a string's content or a number as written. A value becomes `map<string,string>`:
strings keep their content, null stays null, anything else keeps its compact JSON text, and a
repeated attribute keeps its last occurrence. Writes apply in the order
(received_at, request_id, position); the last write of a key replaces its whole map.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import has_type, last_wins, parse_json
from tidewater.operators.ordered import next_time, previous_value

SINGLE_PATH = "/process"
BATCH_PATH = "/batchProcess"
WRITE_ORDER = ("received_at", "request_id", "position")
REQUEST_COLUMNS = ("request_id", "received_at", "node")

# Keys that a sketch of frequent keys tracks, and the share of all writes by which its counts may
# be off (3.5 / SKETCHED_KEYS at most).
SKETCHED_KEYS = 10_000
TOLERANCE = 0.001

_SINGLE = "key string, value map<string,string>"
_BATCH = "map<string,map<string,string>>"


def _key_is_scalar_text(body: Column, key_text: Column) -> Column:
    """The single-record key was a JSON string or number, not a boolean, object or array.

    The string parse gives objects, arrays and booleans as JSON text, so only texts that could
    be one of those are parsed again with the matching type."""
    return (F.when(key_text.isin("true", "false"), ~has_type(body, "key", "boolean"))
            .when(key_text.startswith("{"), ~has_type(body, "key", "map<string,string>"))
            .when(key_text.startswith("["), ~has_type(body, "key", "array<string>"))
            .otherwise(key_text.isNotNull()))


def _parsed_bodies(requests: DataFrame, path: str, body: str) -> DataFrame:
    """Parse each body once, with the schema of its own path: `_single` for single-record
    bodies (NULL otherwise) and `_batch` for batch bodies (NULL otherwise)."""
    b = F.col(body)
    return requests.select(
        "*",
        F.when(F.col(path) == SINGLE_PATH, parse_json(b, _SINGLE)).alias("_single"),
        F.when(F.col(path) == BATCH_PATH, parse_json(b, _BATCH)).alias("_batch"))


def _entries_of_parsed(body: str) -> Column:
    """The array of (key, value) writes from the parsed columns, NULL when the body is invalid."""
    single, batch = F.col("_single"), F.col("_batch")
    single_ok = single["value"].isNotNull() & _key_is_scalar_text(F.col(body), single["key"])
    batch_ok = ~F.exists(F.map_values(batch), lambda v: v.isNull())
    return (F.when(single.isNotNull() & single_ok,
                   F.array(F.struct(single["key"].alias("key"), single["value"].alias("value"))))
            .when(batch.isNotNull() & batch_ok, F.map_entries(batch)))


def with_write_entries(requests: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """Add `entries`, the array of (key, value) writes of a valid body, NULL when invalid."""
    parsed = _parsed_bodies(requests, path, body)
    return parsed.withColumn("entries", _entries_of_parsed(body)).drop("_single", "_batch")


def parse_writes(requests: DataFrame, keep: tuple[str, ...] = REQUEST_COLUMNS,
                 path: str = "path", body: str = "body") -> DataFrame:
    """Flat write log: keep columns, position, key, value (one row per write).

    Bodies are parsed once in a projection; the entries are exploded as an expression over the
    parsed columns, because exploding a plain projected column would let the optimizer add a
    non-empty filter below the projection and parse every body a second time."""
    parsed = _parsed_bodies(requests, path, body)
    exploded = parsed.select(*keep, F.posexplode(_entries_of_parsed(body)).alias("position", "w"))
    return _flatten(exploded, keep)


def writes_from_entries(with_entries: DataFrame, keep: tuple[str, ...] = REQUEST_COLUMNS) -> DataFrame:
    """One row per entry of an `entries` column (see `with_write_entries`)."""
    return _flatten(with_entries.select(*keep, F.posexplode("entries").alias("position", "w")), keep)


def _flatten(exploded: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return exploded.select(*keep, F.col("position").cast("int").alias("position"),
                           F.col("w.key").alias("key"), last_wins(F.col("w.value")).alias("value"))


def write_rejects(requests: DataFrame) -> DataFrame:
    """Requests whose body is not a valid single or batch body for its path, as stored."""
    return with_write_entries(requests).filter(F.col("entries").isNull()).drop("entries")


def _order() -> Column:
    return F.struct(*[F.col(c) for c in WRITE_ORDER])


def latest_records(writes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Current state: per key (and `by`), the last write's map and where it came from.

    `max_by` is combined per task before the shuffle, so a hot key sends one row per task.
    Columns: by..., key, value, last_request_id, last_position, last_at, writes."""
    last = F.max_by(F.struct("value", "request_id", "position", "received_at"), _order())
    return (writes.groupBy(*by, "key")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("writes"))
            .select(*by, "key", F.col("_last.value").alias("value"),
                    F.col("_last.request_id").alias("last_request_id"),
                    F.col("_last.position").alias("last_position"),
                    F.col("_last.received_at").alias("last_at"), "writes"))


def merge_records(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Bulk upsert of two states (key, value): updates win, other current keys stay.
    Columns key, value, source (`update` or `current`). There is no delete."""
    up = updates.select("key", "value", F.lit("update").alias("source"))
    kept = (current.select("key", "value").join(updates.select("key"), "key", "left_anti")
            .select("key", "value", F.lit("current").alias("source")))
    return up.unionByName(kept)


def merge_at(writes: DataFrame, cut: str, time: str = "received_at") -> DataFrame:
    """`merge_records` of the state before `cut` and the updates from `cut` on, in one pass:
    per key, the last write on each side of the cut (`max_by` skips rows whose ordering is NULL,
    so each side only sees its own writes), then the update if there is one."""
    at = F.lit(cut).cast(writes.schema[time].dataType)
    late = F.col(time) >= at
    row = F.struct("value")
    merged = writes.groupBy("key").agg(
        F.max_by(row, F.when(late, _order())).alias("_update"),
        F.max_by(row, F.when(~late, _order())).alias("_current"))
    return merged.select(
        "key", F.coalesce(F.col("_update.value"), F.col("_current.value")).alias("value"),
        F.when(F.col("_update").isNotNull(), F.lit("update")).otherwise(F.lit("current")).alias("source"))


def get_record(state: DataFrame, key: str) -> DataFrame:
    """The current map of one key (exact text), or no row."""
    return state.filter(F.col("key") == F.lit(key)).select("key", "value")


def lookup(requests: DataFrame, state: DataFrame, key: str = "key", keep_missing: bool = True) -> DataFrame:
    """Answer lookups against a state: found and value (NULL when the key was never written).
    With `keep_missing=False` only lookups of written keys are returned.

    The state has one row per key, but comes out of an aggregation, and Spark splits a hot key
    only where both sides are shuffled for the join. A second join column, a hash of the key,
    makes it shuffle both, so the lookups of a hot key are dealt over several tasks."""
    answers = state.select(F.col("key").alias("_k"), F.hash("key").alias("_h"), F.col("value").alias("_v"),
                           F.lit(True).alias("_f"))
    joined = requests.join(answers, (F.col(key) == F.col("_k")) & (F.hash(key) == F.col("_h")),
                           "left" if keep_missing else "inner")
    return joined.select(*requests.columns, F.coalesce(F.col("_f"), F.lit(False)).alias("found"),
                         F.col("_v").alias("value"))


def matches_all(conditions: dict[str, str]) -> Column:
    result = F.lit(True)
    for attribute, wanted in conditions.items():
        result = result & F.coalesce(F.try_element_at(F.col("value"), F.lit(attribute)) == F.lit(wanted),
                                     F.lit(False))
    return result


def count_matching(state: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """One row: n, the current records whose attributes equal all given values (exact text)."""
    return state.filter(matches_all(conditions)).agg(F.count(F.lit(1)).alias("n"))


def group_count(state: DataFrame, attributes: list[str]) -> DataFrame:
    """Current records per combination of attribute values; missing or null groups as NULL."""
    groups = [F.try_element_at(F.col("value"), F.lit(a)).alias(a) for a in attributes]
    return state.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))


def attribute_frequency(state: DataFrame) -> DataFrame:
    """How many current records carry each attribute name (null values included)."""
    names = state.select(F.explode(F.map_keys("value")).alias("attribute"))
    return names.groupBy("attribute").agg(F.count(F.lit(1)).alias("records"))


def versions_per_key(writes: DataFrame) -> DataFrame:
    """Per key: number of writes, first and last write time, and distinct receiving nodes."""
    return writes.groupBy("key").agg(
        F.count(F.lit(1)).alias("writes"), F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"), F.count_distinct("node").alias("nodes"))


def hot_keys(writes: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys receiving at least `share` of all writes, with their estimated write counts.

    One pass: each task keeps a sketch of its frequent keys, and only sketches are shuffled. A
    count is off by at most TOLERANCE of all writes; so many keys are asked for that none of those
    over the share can be missing."""
    keys = math.ceil(1 / max(share - TOLERANCE, TOLERANCE)) + 1
    top = writes.agg(F.count(F.lit(1)).alias("_all"), F.expr(f"approx_top_k(key, {keys}, {max(SKETCHED_KEYS, keys)})").alias("_top"))
    return (top.select("_all", F.inline("_top")).filter(F.col("count") >= F.lit(share) * F.col("_all"))
            .select(F.col("item").alias("key"), F.col("count").alias("writes")))


def key_history(writes: DataFrame) -> DataFrame:
    """Every write with the interval in which its value was the key's current value:
    valid_from (its received_at) and valid_to (the next write's received_at, NULL while current).
    Writes with equal times follow request_id and position, so a later one in that order
    replaces the earlier one at once (an empty interval)."""
    timed = next_time(writes.select("key", "request_id", "position", "received_at", "value"),
                      "key", "received_at", ["request_id", "position"], name="valid_to")
    return timed.select("key", "request_id", "position", F.col("received_at").alias("valid_from"),
                        "valid_to", "value")


def store_size_by_day(writes: DataFrame) -> DataFrame:
    """Per day with writes: writes that day, keys written for the first time that day, and live
    keys at the end of the day (every key ever written, as there is no delete).

    First-write days come from one grouped minimum per key; the running total runs over the
    per-day table, whose size is the number of days, not the number of keys or writes."""
    day = F.to_date(F.col("received_at"))
    per_day = writes.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("writes"))
    first = writes.groupBy("key").agg(F.min(day).alias("day"))
    new_keys = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_keys"))
    daily = per_day.join(new_keys, "day", "left").withColumn("new_keys", F.coalesce("new_keys", F.lit(0)))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("live_keys", F.sum("new_keys").over(running).cast("bigint")).select(
        "day", "writes", F.col("new_keys").cast("bigint").alias("new_keys"), "live_keys")


def attribute_size_by_day(writes: DataFrame) -> DataFrame:
    """Per day with writes, the attributes that all records together hold at the end of the day.

    Each key gives one row for each day on which it was written: by how much its last write of the
    day made it grow or shrink. The running total runs over one row per day."""
    day = F.to_date(F.col("received_at")).alias("day")
    last = writes.groupBy("key", day).agg(F.max_by(F.size("value"), _order()).alias("held"))
    before = F.lag("held", 1, 0).over(Window.partitionBy("key").orderBy("day"))
    daily = last.select("day", (F.col("held") - before).alias("growth")).groupBy("day").agg(F.sum("growth").alias("growth"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", F.sum("growth").over(running).cast("bigint").alias("attributes"))


def attribute_changes(writes: DataFrame) -> DataFrame:
    """One row per write and attribute that it added, changed or removed, against the same key's
    previous write. A write replaces the whole record, so attributes it leaves out are lost."""
    compared = previous_value(writes, "key", "received_at", ["request_id", "position"], "value", "old")
    old = F.coalesce(F.col("old"), F.create_map().cast("map<string,string>"))
    new = F.col("value")

    def change(name: Column) -> Column:
        was, now = F.try_element_at(old, name), F.try_element_at(new, name)
        kind = (F.when(~F.map_contains_key(old, name), "added").when(~F.map_contains_key(new, name), "removed")
                .when(~was.eqNullSafe(now), "changed"))
        return F.struct(name.alias("attribute"), kind.alias("change"), was.alias("old_value"), now.alias("new_value"))

    names = F.array_union(F.map_keys(old), F.map_keys(new))
    changes = F.filter(F.transform(names, change), lambda c: c["change"].isNotNull())
    return compared.select("request_id", "position", "key", F.inline(changes))
