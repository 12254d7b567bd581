"""JSON objects are read without loss, and nothing may follow them."""

import pytest
from pyspark.sql import functions as F

from tidewater.functions import json_object_map
from tidewater.operators.records import parse_writes

OBJECTS = {
    '{"a":1.50,"b":1e2,"c":2.20,"d":null,"e":-0,"f":12345678901234567890123.10}':
        {"a": "1.50", "b": "1e2", "c": "2.20", "d": "null", "e": "-0", "f": "12345678901234567890123.10"},
    ' {"a" : [1.50, {"b": 2.0}], "t": "1.50 \\"2.50\\" x", "u": "", "n": 7} ': {"a": '[1.50,{"b":2.0}]', "t": '1.50 "2.50" x', "u": "", "n": "7"},
    '{"a":[{"b":1}]}': {"a": '[{"b":1}]'}, '{"a":"}]","b":1.0}': {"a": "}]", "b": "1.0"}, "{}": {},
    '{"a":"1"}] xyz': None, '{"a":"1"}] {"b":2}': None, '{"a":"1"},{"a":"1"}] {}': None, '{"a":1.5}] junk': None, '{"a":1} x': None,
    '{"a":01.5}': None, '{"a":1.}': None, "{1.5:2}": None, '{"a":1.5': None, "1.5": None, "[1.5]": None, '"a"': None, "": None, None: None,
}


def test_objects_and_what_is_none(spark):
    texts = spark.createDataFrame(list(enumerate(OBJECTS)), "k int, text string")
    found = {r.k: r.m for r in texts.select("k", json_object_map(F.col("text")).alias("m")).collect()}
    assert {text: found[k] for k, text in enumerate(OBJECTS)} == OBJECTS


@pytest.mark.parametrize("body, key", [
    ('{"key":1.50,"value":{"x":2.20,"y":null}}', "1.50"), ('{"key":1e2,"value":{"x":2.20,"y":null}}', "1e2"),
    ('{"key":"a","value":{"x":"1"}}] junk', None), ('{"key":[1.5],"value":{}}', None), ('{"key":true,"value":{"x":1.5}}', None)])
def test_write_bodies(spark, body, key):
    requests = spark.createDataFrame([(1, "/process", body)], "request_id int, path string, body string")
    found = [(r.key, r.value) for r in parse_writes(requests, keep=("request_id",)).collect()]
    assert found == ([(key, {"x": "2.20", "y": None})] if key else [])
