"""Deliveries that are cut across micro-batches are stored like those that come at once."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.sources.documents import read_collection
from tidewater.streaming import comments as SC
from tidewater.streaming.deliveries import extend_files, write_files
from tidewater.streaming.runner import read_batches, run_available, stream_files

SCHEMA = "file_name string, arrived_at timestamp_ntz, value string"
T0, T1 = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)
BATCHES = [
    [("f1", T0, "a b\r"), ("f2", T0, "a"), (None, T0, "x")],
    [("f1", T0, "a c"), ("f1", T1, "a"), (None, T0, "x"), ("f3", None, "")],
    [],
    [("f1", T0, "a\rb"), ("f3", None, "y"), ("f1", T1, "b")],
]


def run(spark, root, writer):
    """One file for each batch; the stream is restarted after the second."""
    schema = spark.createDataFrame([], SCHEMA).schema
    for number, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/in/part{number}")
        if number in (1, 3):
            lines = stream_files(spark, f"{root}/in/*", schema, max_files_per_trigger=1)
            run_available(writer(lines), f"{root}/checkpoint")


def test_one_document_for_each_delivery_and_token(spark, tmp_path):
    root = str(tmp_path)
    run(spark, root, lambda lines: SC.month_count_writer(lines, f"{root}/counts", f"{root}/monthcount"))
    docs = sorted(r.doc for r in read_collection(spark, f"{root}/monthcount").collect())
    assert docs == sorted([
        '{"a":"2"}', '{"b":"1"}', '{"c":"1"}', '{"a\\rb":"1"}',  # f1, first delivery
        '{"a":"1"}', '{"b":"1"}',  # f1, second delivery
        '{"a":"1"}', '{"x":"2"}', '{"":"1"}', '{"y":"1"}'])
    totals = SC.delivery_totals(read_batches(spark, f"{root}/counts"))
    assert totals.count() == len(docs)


def test_a_delivery_stays_in_one_archive_file(spark, tmp_path):
    root = str(tmp_path)
    run(spark, root, lambda lines: SC.archive_writer(lines, f"{root}/archive"))
    stored = spark.read.text(f"{root}/archive", lineSep="\n").select("value", F.col("_metadata.file_path").alias("path"))
    assert sorted(r.value for r in stored.collect()) == sorted(v.removesuffix("\r") for rows in BATCHES for _, _, v in rows)
    whole = {r.value: r.path for r in stored.collect() if r.value in ("a b", "a c", "a\rb")}
    assert len(whole) == 3 and len(set(whole.values())) == 1


def test_a_replayed_batch_adds_its_lines_once(spark, tmp_path):
    rows = lambda *values: spark.createDataFrame([("batch0-0", v) for v in values], "file string, value string")
    write_files(rows("a", "b"), str(tmp_path))
    for _ in range(2):
        extend_files(rows("c"), str(tmp_path), 1)
    extend_files(rows("c"), str(tmp_path), 2)
    assert sorted(r.value for r in spark.read.text(str(tmp_path)).collect()) == ["a", "b", "c", "c"]
