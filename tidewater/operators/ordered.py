"""Order-dependent operators that stay parallel when one key holds a large share of rows.

A window partitioned by the key alone would put every row of a hot key (one node of three,
one record key with a tenth of the writes) into one task. These operators partition by
(key, time bucket) instead and carry what crosses a bucket edge through small per-bucket
tables, whose size grows with the time span, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = "hour"

# Slots over which keys are dealt by hash, to tell keys that nobody asks for.
KEY_SLOTS = 65_536


def _apart(earlier: Column, later: Column) -> Column:
    """Seconds from `earlier` to `later`, on the values themselves (no time-zone conversion)."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1_000_000)


def sessionize(events: DataFrame, by: str, time: str, gap_seconds: float = 4.0,
               bucket: str = DEFAULT_BUCKET, name: str = "burst_start") -> DataFrame:
    """Add `name`, the start of each row's session: per `by`, rows sorted by `time` share a
    session while each comes at most `gap_seconds` after the previous one.

    Rows are processed in (by, bucket) partitions. A bucket's first row looks back to the last
    time of the previous non-empty bucket, and a bucket without a session start inherits the
    last start of earlier buckets; both come from a per-bucket table.
    """
    gap = F.lit(float(gap_seconds))
    part = [by, "_bucket"]
    rows = events.withColumn("_bucket", F.date_trunc(bucket, F.col(time)))
    in_bucket = Window.partitionBy(*part).orderBy(time)
    lagged = rows.withColumn("_prev", F.lag(time).over(in_bucket))
    inner_start = F.col("_prev").isNotNull() & (_apart(F.col("_prev"), F.col(time)) > gap)
    lagged = lagged.withColumn("_inner_start", inner_start)

    per_bucket = lagged.groupBy(*part).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"),
        F.max(F.when(F.col("_inner_start"), F.col(time))).alias("_last_inner_start"))
    across = Window.partitionBy(by).orderBy("_bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(across))
    per_bucket = per_bucket.withColumn(
        "_first_start",
        F.col("_prev_last").isNull() | (_apart(F.col("_prev_last"), F.col("_first")) > gap))
    per_bucket = per_bucket.withColumn(
        "_bucket_last_start",
        F.coalesce(F.col("_last_inner_start"), F.when(F.col("_first_start"), F.col("_first"))))
    per_bucket = per_bucket.withColumn(
        "_carry_start", F.last("_bucket_last_start", ignorenulls=True).over(before))
    carry = per_bucket.select(*part, "_first_start", "_carry_start")

    joined = lagged.join(carry, part, "inner")
    is_start = F.col("_inner_start") | (F.col("_prev").isNull() & F.col("_first_start"))
    # A RANGE frame takes in every row with the same time, so the result does not depend on how
    # rows with equal times happen to be ordered in either window.
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.max(F.when(is_start, F.col(time))).over(upto), F.col("_carry_start"))
    return joined.withColumn(name, start).drop(
        "_bucket", "_prev", "_inner_start", "_first_start", "_carry_start")


def sessions(events: DataFrame, by: str, time: str, gap_seconds: float = 4.0,
             bucket: str = DEFAULT_BUCKET, start: str = "burst_start", end: str = "burst_end",
             count: str = "requests", weight: str | None = None) -> DataFrame:
    """One row per session: by, start, end (first and last time) and its number of rows, or the
    sum of `weight`. Rows of one time are merged first, so a busy time is one row to the windows."""
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    times = events.groupBy(by, time).agg(rows.alias("_rows"))
    tagged = sessionize(times, by, time, gap_seconds, bucket, start)
    return tagged.groupBy(by, start).agg(F.max(time).alias(end), F.sum("_rows").cast("bigint").alias(count))


def joined_sessions(parts: DataFrame, by: str, gap_seconds: float = 4.0, start: str = "burst_start",
                    end: str = "burst_end", count: str = "requests") -> DataFrame:
    """Sessions of rows that were formed into sessions apart, such as batch by batch.

    Two sessions that overlap, or lie at most `gap_seconds` apart, are one: any time within a session
    has another of its times as near. One row per session enters, so a window holds as many rows as
    there are sessions, not rows."""
    order = Window.partitionBy(by).orderBy(start, end)
    last = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(last.isNull() | (_apart(last, F.col(start)) > F.lit(float(gap_seconds))), F.col(start))
    first = F.last("_begins", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    tagged = parts.withColumn("_begins", begins).withColumn("_first", first)
    return (tagged.groupBy(by, F.col("_first").alias(start))
            .agg(F.max(end).alias(end), F.sum(count).cast("bigint").alias(count)))


def asof_last(probes: DataFrame, facts: DataFrame, key: str, time: str, order: list[str],
              value: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """For each probe row, the `value` of the last fact with the same key and a time at or
    before the probe's time (facts ordered by time, then `order`). Adds `found` and `value`.

    Within a (key, bucket) partition, probes and facts are merged in time order (facts first at
    equal times) and each probe takes the last fact seen. A probe whose bucket has no earlier
    fact takes the carry: the last fact of the key's earlier buckets, found on a small
    per-(key, bucket) timeline. Both read one exchange, in which a busy key is spread by bucket.

    Facts of keys that no probe asks for are left out first, as far as the keys' slots tell: there
    are KEY_SLOTS of them at most, so the list of slots asked for is small for any number of probes."""
    def slot(column: str) -> Column:
        return F.pmod(F.hash(column), F.lit(KEY_SLOTS))

    asked = probes.select(slot(key).alias("_slot")).distinct()
    facts = (facts.filter(F.col(key).isNotNull()).withColumn("_slot", slot(key))
             .join(F.broadcast(asked), "_slot", "left_semi"))
    ranks = [f"_o{i}" for i in range(len(order))]
    fact_rows = facts.select(F.col(key).alias("_k"), F.col(time).alias("_t"), *[F.col(c).alias(r) for c, r in zip(order, ranks)],
                             F.struct(F.col(value).alias("v")).alias("_w"))
    rest = [c for c in probes.columns if c not in (key, time)]
    probe_rows = probes.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(time).alias("_t"), F.struct(*rest).alias("_probe"))
    merged = (fact_rows.unionByName(probe_rows, allowMissingColumns=True)
              .withColumn("_b", F.date_trunc(bucket, F.col("_t"))).repartition("_k", "_b"))

    # Last fact of each (key, bucket), and for each bucket with probes the last fact of earlier buckets.
    is_probe = F.col("_probe").isNotNull()
    timeline = merged.groupBy("_k", "_b").agg(
        F.max_by("_w", F.when(~is_probe, F.struct("_t", *ranks))).alias("_w"), F.max(is_probe).alias("_asked"))
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (timeline.withColumn("_carry", F.last("_w", ignorenulls=True).over(before))
             .filter("_asked and _carry is not null").select("_k", "_b", "_carry"))

    upto = (Window.partitionBy("_k", "_b").orderBy("_t", is_probe, *ranks)
            .rowsBetween(Window.unboundedPreceding, 0))
    answered = (merged.withColumn("_seen", F.last("_w", ignorenulls=True).over(upto))
                .filter(is_probe)
                .join(carry, ["_k", "_b"], "left")
                .select(F.col("_k").alias(key), F.col("_t").alias(time), "_probe.*", F.coalesce("_seen", "_carry").alias("_hit")))
    # A probe with a NULL key matches no fact (NULL never equals a key) and comes out not found.
    keyless = probes.filter(F.col(key).isNull()).select("*", F.lit(False).alias("found"))
    return answered.select(*probes.columns, F.col("_hit").isNotNull().alias("found"),
                           F.col("_hit.v").alias("value")).unionByName(keyless, allowMissingColumns=True)


def next_time(events: DataFrame, key: str, time: str, order: list[str], name: str = "next_at",
              bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add `name`, the time of the next row of the same key in (time, *order) order, NULL for
    the last row. A bucket's last row looks ahead to the first time of the key's next non-empty
    bucket, taken from a per-(key, bucket) table."""
    rows = events.withColumn("_bucket", F.date_trunc(bucket, F.col(time)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time, *order)
    ahead = rows.withColumn("_next", F.lead(time).over(in_bucket))
    # Aggregated from the windowed rows, which are already partitioned by (key, bucket): no
    # second shuffle, and the input is computed once.
    firsts = ahead.groupBy(key, "_bucket").agg(F.min(time).alias("_first"))
    following = firsts.withColumn(
        "_following", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket"))).drop("_first")
    joined = ahead.join(following, [key, "_bucket"], "inner")
    return joined.withColumn(name, F.coalesce("_next", "_following")).drop("_bucket", "_next", "_following")


def previous_value(events: DataFrame, key: str, time: str, order: list[str], value: str, name: str,
                   bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add `name`, the `value` of the previous row of the same key in (time, *order) order, NULL
    for the first row. Rows without a key or time are left out; one without a time still counts as
    earlier than the key's other rows.

    Rows are sent to their (key, bucket) once. There each row finds its previous one, except for a
    bucket's first row: that one is the last row of an earlier bucket. So only the first and last
    rows of the buckets are sent on and brought together by key. Rows that are equal in time and
    order count as first or last together, so each row comes out once however they are sorted."""
    place = F.struct(time, *order)
    rows = (events.withColumn("_bucket", F.date_trunc(bucket, F.col(time)))
            .filter(F.col(key).isNotNull()).repartition(key, "_bucket"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time, *order)
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = rows.select("*", F.lag(value).over(in_bucket).alias(name),
                         (place == F.min(place).over(whole)).alias("_first"),
                         (place == F.max(place).over(whole)).alias("_last"))
    across = Window.partitionBy(key).orderBy(time, *order)
    firsts = placed.filter("_first or _last").withColumn(name, F.lag(value).over(across))
    columns = [*events.columns, name]
    # New names for the columns of the union let Spark simplify the plans below it alike, and so
    # parse and send the rows once for both parts.
    timed = F.col(time).isNotNull()
    others = placed.filter(~F.col("_first") & timed).select(*[F.col(c).alias(c) for c in columns])
    return others.unionByName(firsts.filter(F.col("_first") & timed).select(*columns))
