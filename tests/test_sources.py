"""Readers and writers at the edges: record export and index, batch bodies, text and documents."""

import os
import tempfile

from tidewater.sources.documents import append_documents, read_collection
from tidewater.sources.records import read_record_batches, read_records, record_index, write_records
from tidewater.sources.text import read_key_value_text, read_lines, write_key_value_text

STATE_SCHEMA = "key string, value map<string,string>"


def test_record_export_round_trip_and_index(spark):
    out = tempfile.mkdtemp(prefix="records-")
    state = spark.createDataFrame(
        [("a", {"tier": "gold", "note": None}), ("100", {}), (" 7", {"tags": '{"x":1}', "city": "东港"})]
        + [(f"k{i}", {"n": str(i)}) for i in range(20)], STATE_SCHEMA)
    write_records(state, f"{out}/records", max_rows_per_file=5)
    back = {r.key: r.value for r in read_records(spark, f"{out}/records").collect()}
    assert back == {r.key: r.value for r in state.collect()}
    index = record_index(spark, f"{out}/records").collect()
    assert {r.key for r in index} == set(back)
    per_file = {}
    for r in index:
        per_file[r.file] = per_file.get(r.file, 0) + 1
    assert max(per_file.values()) <= 5


def test_read_records_accepts_numeric_keys(spark):
    folder = tempfile.mkdtemp(prefix="bodies-")
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write('{"key": 7, "value": {"tier": "gold"}}\n{"key": "8", "value": {"visits": 2}}\n')
    got = {r.key: r.value for r in read_records(spark, folder).collect()}
    assert got == {"7": {"tier": "gold"}, "8": {"visits": "2"}}


def test_read_record_batches_keep_member_order(spark):
    folder = tempfile.mkdtemp(prefix="batches-")
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write('{"7": {"visits": 1}, "8": {"visits": 2}, "7": {"visits": 3}}\n')
    got = [(r.position, r.key, r.value) for r in read_record_batches(spark, folder).orderBy("position").collect()]
    assert got == [(0, "7", {"visits": "1"}), (1, "8", {"visits": "2"}), (2, "7", {"visits": "3"})]


def test_key_value_text_is_sorted_by_bytes(spark):
    out = tempfile.mkdtemp(prefix="kv-") + "/out"
    df = spark.createDataFrame([("b", 1), ("10", 2), ("2", 3), ("é", 4), ("Z", 5)], "word string, n bigint")
    write_key_value_text(df.repartition(3), out, "word", "n")
    lines = [r.value for r in read_lines(spark, out).collect()]
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode())
    assert {(r.word, r.n) for r in read_key_value_text(spark, out, "word", "n").collect()} == {
        ("b", "1"), ("10", "2"), ("2", "3"), ("é", "4"), ("Z", "5")}


def test_documents_append_only(spark):
    collection = tempfile.mkdtemp(prefix="collection-") + "/monthcount"
    docs = spark.createDataFrame([('{"2018-01":"3"}',)], "value string")
    first = append_documents(docs, collection)
    second = append_documents(docs, collection)
    assert first != second
    assert [r.doc for r in read_collection(spark, collection).collect()] == ['{"2018-01":"3"}'] * 2


def test_documents_through_another_format(spark):
    collection = tempfile.mkdtemp(prefix="collection-fmt-") + "/wordcount"
    docs = spark.createDataFrame([('{"good":"3"}',), ('{"bad":"1"}',)], "value string")
    append_documents(docs, collection, fmt="parquet")
    append_documents(docs, collection, fmt="parquet")
    got = sorted(r.doc for r in read_collection(spark, collection, fmt="parquet").collect())
    assert got == ['{"bad":"1"}', '{"bad":"1"}', '{"good":"3"}', '{"good":"3"}']


def test_lookup_hits_only(spark):
    from tidewater.operators.records import lookup

    state = spark.createDataFrame([("a", {"t": "1"})], STATE_SCHEMA)
    gets = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "request_id bigint, key string")
    assert sorted((r.request_id, r.found) for r in lookup(gets, state).collect()) == [(1, True), (2, False), (3, False)]
    assert [(r.request_id, r.value) for r in lookup(gets, state, keep_missing=False).collect()] == [(1, {"t": "1"})]


def test_checkpoint_root_comes_from_the_session(spark):
    from tidewater.session import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    assert root and spark.sparkContext.getCheckpointDir()
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_read_lines_handles_crlf_and_several_inputs(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("oak elm\r\noak\r\n\r\nlast")
    got = [r.value for r in read_lines(spark, f"{folder}/a.txt", f"{folder}/a.txt").collect()]
    assert sorted(got) == sorted(["oak elm", "oak", "", "last"] * 2)


def test_json_text_holds_one_object_and_nothing_else(spark):
    from pyspark.sql import functions as F

    from tidewater.functions import json_object_map

    good = ['{"a": "1"}', ' {"a": 2} ', '{}']
    bad = ['{"a": "1"} junk', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": NaN}', "{'a': 1}", '{"a": 1', "null", "[]", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    found = [r[0] is not None for r in rows.select(json_object_map(F.col("text"))).collect()]
    assert found == [True] * len(good) + [False] * len(bad)
