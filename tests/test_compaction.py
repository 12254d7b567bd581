"""Compacting the write log step by step gives the state of the whole log."""

import datetime as dt

from tidewater.streaming import records as SR
from tidewater.streaming.runner import init_output, write_batch

START = dt.datetime(2018, 1, 1)


def writes(spark, *rows):
    """Made-up writes (request number, key, text)."""
    return spark.createDataFrame([(n, START + dt.timedelta(seconds=n), "n1", 0, key, {"v": v}) for n, key, v in rows], SR.LOG_SCHEMA)


def values(state):
    return {r.key: r.value["v"] for r in state.collect()}


def test_each_compaction_reads_new_batches_and_writes_changed_groups(spark, tmp_path):
    log, snapshot = f"{tmp_path}/log", f"{tmp_path}/snapshot"
    init_output(spark, log, writes(spark).schema)
    assert SR.compact(spark, log, snapshot).count() == 0
    first = [(k, f"k{k}", "old") for k in range(40)]
    write_batch(writes(spark, *first), log, 0)
    assert values(SR.compact(spark, log, snapshot)) == {key: "old" for _, key, _ in first}

    # A batch that the snapshot covers is not read again, so its lines do not matter any more.
    write_batch(writes(spark, (99, "k1", "must not be read")), log, 0)
    write_batch(writes(spark, (50, "k7", "new"), (51, "k90", "new"), (3, "k5", "late")), log, 1)
    expected = {key: "old" for _, key, _ in first} | {"k7": "new", "k90": "new"}
    assert values(SR.current_state(spark, log, snapshot)) == expected
    late = SR.compact(spark, log, snapshot)
    assert values(late) == expected and late.count() == 41
    rewritten = spark.read.parquet(f"{snapshot}/state/batch_id=1")
    assert rewritten.select("key_group").distinct().count() <= 3 and rewritten.count() < 10

    files = len(late.inputFiles())
    assert values(SR.compact(spark, log, snapshot)) == expected and len(late.inputFiles()) == files
